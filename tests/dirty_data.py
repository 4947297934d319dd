"""Generate small synthetic input tables with frequent data quality issues of every kind.

IDs, codes and names are drawn from small pools, so duplicate keys, collisions, cycles, ties and
overlaps occur naturally. All text is synthetic, and some of it is deliberately corrupted.
"""

import random
from datetime import UTC, date, datetime, timedelta

from postalmanac.layouts import RELEASE_TABLES, LAYOUTS, SOURCE_TABLES, STREETS, Field
from postalmanac.sources.tables import STAGED_TABLES
from tests import sample_release

_START = datetime(2026, 3, 1, tzinfo=UTC)
_N_IDS = {"log_localidade": 40, "log_bairro": 15, STREETS: 120}
_N_ROWS = {
    "log_localidade": 50,
    "log_bairro": 20,
    STREETS: 200,
    "log_num_sec": 300,
    "log_faixa_localidade": 120,
}

_NAMES = [
    "São João",
    "SAO  JOAO",
    "Sa\N{COMBINING TILDE}o João",
    "São Joãos",
    "Sao Jose",
]
_NAMES += ["Ipê", "Ipe 2", "A"]
_EDGE_CASE_TEXTS = ["", " ", "NULL", "--", 'q"uo\\te\t', "\N{KELVIN SIGN}"]
_EDGE_CASE_TEXTS += ["\N{POSTBOX}" * 37, "x" * 73, "y " * 60]
_MALFORMED_CODES = [
    "",
    "0099999",
    "009999990",
    "0099999X",
    "00999990\n",
    "\N{FULLWIDTH DIGIT ZERO}" * 8,
]
_MALFORMED_CODES += ["00000000", "99999999"]
_ADDRESS_SUFFIXES = [
    "",
    ",",
    ", 1",
    ", 1",
    ",2",
    ", 007 b, c",
    " ,\u200310",
    ", 1234567890",
    ", s/n",
    ", 25",
]
_BOUNDS = [
    "0",
    "1",
    "2",
    "007",
    "9",
    "10",
    "11",
    "25",
    "100",
    "9999999999",
    "12A",
    "-1",
    "",
    None,
]
_BAD_INTEGERS = ["1.0", "1e1", "1_0", "²", "1 0", "9" * 20, "+", "\x011", str(2**63)]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    staged = {table: _random_table(rng, table) for table in STAGED_TABLES}
    return staged | {
        "release_lines": _random_archive(rng),
        "delta_logradouro": _with_duplicates(
            rng, [_random_change(rng, n) for n in range(300)]
        ),
        "cep_lookups": _with_duplicates(
            rng, [_random_lookup(rng, n) for n in range(900)]
        ),
        "address_entries": _with_duplicates(
            rng, [_random_entry(rng, n) for n in range(-20, 400)]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.06) -> object:
    return None if rng.random() < null_rate else value


def _random_id(rng: random.Random, table: str) -> int:
    row_id = rng.randrange(-1, _N_IDS.get(table, 30))
    return row_id + 2**40 if row_id == 7 else row_id


def _random_code(rng: random.Random, spread: int = 300) -> str:
    """Return a postal code, usually near a power of ten, where ranges split into the most blocks."""
    if rng.random() < 0.08:
        return rng.choice(_MALFORMED_CODES)
    if rng.random() < 0.03:
        return rng.choice(sample_release.EXPECTED_DIRECTORY)[0]
    return f"{1_000_000 + rng.randint(-spread, spread):08d}"


def _random_name(rng: random.Random) -> str:
    return rng.choice(_EDGE_CASE_TEXTS if rng.random() < 0.08 else _NAMES)


def _random_value(rng: random.Random, table: str, field: Field) -> object:
    name = field.name
    if name == "loc_nu_sub":
        return _maybe_null(rng, _random_id(rng, table), 0.35)
    if field.is_integer:
        return _random_id(rng, field.references or table)
    if field.domain:
        return rng.choice([*field.domain * 8, field.domain[0].lower(), "XX"])
    if "cep" in name:
        return _random_code(rng)
    if name.startswith(("sec_nu", "cpc_inicial", "cpc_final")):
        return rng.choice(_BOUNDS)
    if name.endswith("endereco"):
        return _random_name(rng) + rng.choice(_ADDRESS_SUFFIXES)
    pools = {
        1: ["S"] * 20 + ["N", "s", "SS"],
        2: ["PA"] * 20 + ["GO", "GO", "pa", "PAR"],
    }
    return (
        "Rua"
        if name == "tlo_tx"
        else rng.choice(pools.get(field.length) or [_random_name(rng)])
    )


def _random_row(rng: random.Random, table: str) -> tuple:
    first, *rest = (_random_value(rng, table, field) for field in LAYOUTS[table].fields)
    return first, *(_maybe_null(rng, value) for value in rest)


def _random_table(rng: random.Random, table: str) -> list[tuple]:
    rows = [_random_row(rng, table) for _ in range(_N_ROWS.get(table, 30))]
    if table == "log_localidade":
        rows = [(*row[:-1], _maybe_null(rng, row[-1], 0.3)) for row in rows]
    return _with_duplicates(rng, rows)


def _random_timestamp(rng: random.Random, day_offsets: list[int]) -> datetime | None:
    minutes = rng.choice([0, 0, 30, 59, 60, 1439])
    return _maybe_null(
        rng, _START + timedelta(days=rng.choice(day_offsets), minutes=minutes)
    )


def _random_raw_code(rng: random.Random, spread: int) -> str | None:
    code = _random_code(rng, spread)
    variants = [
        code,
        code,
        f"{code[:5]}-{code[5:]}",
        f"- {code}\u3000",
        f"{code[:2]}.{code[2:]}",
    ]
    return _maybe_null(rng, rng.choice(variants))


def _random_change(rng: random.Random, change_id: int) -> tuple:
    operation = rng.choice(["INS", "DEL", "upd", None, *["UPD"] * 6])
    street = list(_random_row(rng, STREETS))
    street[0] = rng.choice([3, street[0], street[0] + 60])
    street[7] = _maybe_null(rng, _random_code(rng, 25))
    received_at = _START + timedelta(hours=rng.randrange(500))
    previous_code = _maybe_null(rng, _random_code(rng, 25), 0.2)
    return (
        change_id,
        _random_timestamp(rng, [1, 2]),
        received_at,
        operation,
        *street,
        previous_code,
    )


def _random_lookup(rng: random.Random, lookup_id: int) -> tuple:
    requested_at = _random_timestamp(rng, [0, 1, 1, 1, 14, 15, 30, 45, 60, 75])
    received_at = _START + timedelta(hours=rng.randrange(2000))
    caller_id = _maybe_null(rng, rng.randrange(6))
    return (
        lookup_id,
        requested_at,
        received_at,
        caller_id,
        _random_raw_code(rng, rng.choice([3, 400])),
    )


def _random_entry(rng: random.Random, address_id: int) -> tuple:
    street = f"Rua {_random_name(rng)}"
    for _ in range(rng.choice([0, 0, 0, 1, 2, 3])):
        pos = rng.randrange(len(street))
        street = (
            street[:pos] + rng.choice(["", "s", " "]) + street[pos + rng.randrange(2) :]
        )
    raw_fields = (
        street + rng.choice(_ADDRESS_SUFFIXES),
        _random_name(rng),
        _random_name(rng),
        rng.choice(["PA", "pa ", "GO"]),
    )
    label = _maybe_null(rng, _random_code(rng, 40), 0.5)
    return (
        address_id,
        _random_raw_code(rng, 40),
        *(_maybe_null(rng, text) for text in raw_fields),
        label,
    )


def _corrupt_line(rng: random.Random, table: str, row: tuple) -> str:
    fields = []
    for field, value in zip(LAYOUTS[table].fields, row):
        text = "" if value is None else str(value).replace("\n", "")
        if field.is_integer and rng.random() < 0.08:
            text = rng.choice([f"+{text}", f"00{text}", "", rng.choice(_BAD_INTEGERS)])
        prefix, suffix = rng.choices(["", "", "", "\xa0", "\x1c ", "\x85\t"], k=2)
        fields.append(prefix + text + suffix)
    if rng.random() < 0.08:
        fields = rng.choice(
            [[], fields[:-1], fields[:2], fields[1:], [*fields, "", "more"]]
        )
    return "@".join(fields) + rng.choice(["", "\r"])


def _random_archive(rng: random.Random) -> list[tuple]:
    """Generate six releases: two valid, one incomplete, two corrupt and one with a benign defect."""
    valid = sample_release.RELEASE_LINES
    updated = valid | {
        STREETS: [
            valid[STREETS][0].replace("00700030", "00700039"),
            *valid[STREETS][1:],
        ],
        "log_bairro": [" 020@PA@+10@Ribeira@@surplus", "21@GO@12@Centro Velho"],
        "log_var_loc": [],
    }
    corrupted = {
        table: [_corrupt_line(rng, table, row) for row in _random_table(rng, table)]
        + valid.get(table, [])
        for table in RELEASE_TABLES
    }
    drifted = corrupted | {
        table: [line for line in corrupted[table] if rng.random() < 0.8]
        for table in SOURCE_TABLES
    }
    releases = [
        valid,
        updated,
        valid,
        corrupted,
        valid | {"log_num_sec": ["99@1@2@A"]},
        drifted,
    ]

    rows = []
    for release_index, release in enumerate(releases):
        release_date = date(2026, 3, 2) + timedelta(weeks=2 * release_index)
        for unexpected_name in (
            "",
            "..",
            "log_cpc.txt",
            "LOG_LOGRADOURO.TXT",
            "a/b:c",
            "Delimitado",
        ):
            rows.append((release_date, unexpected_name, b"1@stray"))
        for table in RELEASE_TABLES[: -1 if release_index == 2 else None]:
            pattern = LAYOUTS[table].file_pattern
            rows.append((release_date, pattern.replace("*", "EMPTY"), None))
            for line in release.get(table, []):
                file_name = pattern.replace("*", rng.choice(["PA", "", "São [2]+50%"]))
                encoding = (
                    "latin-1" if all(ord(char) < 256 for char in line) else "utf-8"
                )
                rows.append((release_date, file_name, line.encode(encoding)))
    return [(3 * line_id, *row) for line_id, row in enumerate(rows)]
