"""Test free-text address parsing with synthetic addresses."""

from statistics import mean

from postalmanac.operators.relational import create_report_df
from postalmanac.plans.addresses.jobs import address_parse_free_text
from postalmanac.plans.addresses.parsing import parse_lines, candidate_name_ends
from postalmanac.sources.tables import read_table
from tests.support import query_duckdb, collect_row_counts, collect_rows, table

STREETS = [
    ("Rua", "das Flores", "R das Flores"),
    ("Rua", "18", "R. 18"),
    ("Avenida", "7 de Maio", "Av 7 de Maio"),
    ("Avenida", "Sol, Lua", "Av Sol, Lua"),
    ("Quadra", "Setor Sul Quadra 12", "St Sul Qd 12"),
    ("Quadra", "Setor Sul Quadra 13", "St Sul Qd 13"),
    ("Estrada", "Velha", "Est Velha"),
    ("Estrada Municipal", "Boa Vista", "Est Mun Boa Vista"),
    ("Caminho de Servidão de Passagem Particular", "Azul", None),
]

EXPECTED_PARSES = {
    "Rua das Flores, 10": ("Rua", "das Flores", 10, None, True),
    "R.DAS  FLORES ,010 - Apto 3": ("Rua", "DAS FLORES", 10, "Apto 3", True),
    "rua das flores 10 Casa 2": ("Rua", "das flores", 10, "Casa 2", True),
    "Rua das Flores 10, 2 andar": ("Rua", "das Flores", 10, "2 andar", True),
    "Rua das Flores, nº 10, perto do\nrio": (
        "Rua",
        "das Flores",
        10,
        "perto do rio",
        True,
    ),
    "Rua das Flores, s/n, Lote 4": ("Rua", "das Flores", None, "Lote 4", True),
    "Rua das Flores, Lote 4": ("Rua", "das Flores", None, "Lote 4", True),
    "Rau das Flores 10": ("Rua", "das Flores", 10, None, True),
    "Avenid 7 de Maio, 31": ("Avenida", "7 de Maio", 31, None, True),
    "Estrada Municipal Boa Vista 10": (
        "Estrada Municipal",
        "Boa Vista",
        10,
        None,
        True,
    ),
    "Est. Mun. Boa Vista, 10": ("Estrada Municipal", "Boa Vista", 10, None, True),
    "Estrada Municipl Boa Vista": ("Estrada Municipal", "Boa Vista", None, None, True),
    "Estrada Municipal Nova 4": ("Estrada Municipal", "Nova", 4, None, False),
    "Estrada Velha - 8": ("Estrada", "Velha", 8, None, True),
    "Caminho de Servidao de Pasagem Particular Azul 1": (
        STREETS[-1][0],
        "Azul",
        1,
        None,
        True,
    ),
    "Rui Perdido, 3": (None, "Rui Perdido", 3, None, False),
    "Rua 18": ("Rua", "18", None, None, True),
    "Rua 18 200": ("Rua", "18", 200, None, True),
    "Av 7 de Maio 31": ("Avenida", "7 de Maio", 31, None, True),
    "Avenida Sol, Lua, 5": ("Avenida", "Sol, Lua", 5, None, True),
    "Setor Sul Quadra 12": (None, "Setor Sul Quadra 12", None, None, True),
    "Setor Sul Quadra 12 40": (None, "Setor Sul Quadra 12", 40, None, True),
    "Setor Slu Quadra 12 40": (None, "Setor Slu Quadra 12", 40, None, False),
    "Rua Perdida 9 Sala 1": ("Rua", "Perdida", 9, "Sala 1", False),
    "Rua Perdida, Sala 1": ("Rua", "Perdida", None, "Sala 1", False),
    "Rua Perdida,": ("Rua", "Perdida", None, None, False),
    "Rua": (None, "Rua", None, None, False),
    ", 5": (None, None, 5, None, False),
    "": (None, None, None, None, False),
    None: (None, None, None, None, False),
}


def parse(spark, lines, streets):
    entries = [
        {"address_id": index, "endereco": line} for index, line in enumerate(lines)
    ]
    parsed = parse_lines(table(spark, "address_entries", entries * 2), streets)
    return [row[1:] for row in sorted(collect_rows(parsed))]


def test_parses_edge_cases(spark):
    streets = [dict(zip(("tlo_tx", "log_no", "log_no_abrev"), row)) for row in STREETS]
    parsed = parse(spark, EXPECTED_PARSES, table(spark, "log_logradouro", streets))
    assert dict(zip(EXPECTED_PARSES, parsed, strict=True)) == EXPECTED_PARSES


def test_fully_parses_line_with_thousands_of_commas_in_linear_space(spark):
    complement = ", ".join(f"x{n:05d}" for n in range(8000))
    line = f"Rua das Flores, 10, {complement}"
    streets = table(
        spark, "log_logradouro", [{"tlo_tx": "Rua", "log_no": "das Flores"}]
    )
    assert parse(spark, [line], streets) == [
        ("Rua", "das Flores", 10, complement, True)
    ]

    schema = (
        "address_id long, line string, start int, street_type string, is_guess boolean"
    )
    candidates = candidate_name_ends(
        create_report_df(spark, [(1, line, 0, None, False)], schema), 100
    ).toArrow()
    assert len(candidates) > 8000 and candidates.nbytes < 20 * len(line)


def test_parses_known_streets_from_lines_without_commas(spark, data_folders):
    streets = read_table(spark, data_folders["medium"], "log_logradouro")
    common_type_streets = streets.filter(
        "tlo_tx IN ('Rua', 'Avenida', 'Praça') AND log_no IS NOT NULL"
    )
    components = [
        (*row, 17, "Bloco 2")
        for row in collect_rows(common_type_streets.select("tlo_tx", "log_no"))
    ]
    parsed = parse(spark, (" ".join(map(str, row)) for row in components), streets)
    assert (
        mean(
            actual[:4] == expected
            for actual, expected in zip(parsed, components, strict=True)
        )
        >= 0.98
    )


def test_returns_one_row_per_dirty_entry(spark, data_folders):
    folder = data_folders["dirty"]
    expected = query_duckdb(folder, "SELECT DISTINCT address_id FROM address_entries")
    parsed = address_parse_free_text(spark, folder).toArrow()
    assert collect_row_counts(parsed.select(["address_id"])) == collect_row_counts(
        expected
    )
