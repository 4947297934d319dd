"""Test jobs on small synthetic inputs with hand-computed expected results."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from postalmanac.catalog import JOBS
from postalmanac.layouts import RELEASE_TABLES, LAYOUTS
from tests.support import collect_row_counts, write_tables

FIRST, INCOMPLETE, SECOND, THIRD = (date(2026, 3, day) for day in (2, 9, 16, 30))

# (street ID, postal code, name) per release. Street 1 is renamed and then reverted, street 2 changes
# code, street 3 is missing from SECOND, and street 5 replaces street 4 at the same address.
STREETS = {
    FIRST: [(1, 1, "Alta"), (2, 2, "Baixa"), (3, 3, "Curta"), (4, 4, "Dupla")],
    INCOMPLETE: [(1, 1, "Perdida")],
    SECOND: [(1, 1, "Altiva"), (2, 9, "Baixa"), (5, 4, "Dupla")],
    THIRD: [(1, 1, "Alta"), (2, 9, "Baixa"), (3, 3, "Curta"), (5, 4, "Dupla")],
}


def code(number):
    return f"{number:08d}"


def make_timestamp(day, hour=0, minute=0):
    return datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def make_archive_rows():
    lines = []
    for release_date, streets in STREETS.items():
        lines += [(release_date, "LOG_LOCALIDADE.TXT", b"1@PA@Porto@@1@M@@@7")]
        lines += [(release_date, "LOG_BAIRRO.TXT", b"1@PA@1@Centro@")]
        for log_nu, cep, name in streets:
            line = f"{log_nu}@PA@1@1@@{name}@@{code(cep)}@Rua@N@"
            lines.append((release_date, "LOG_LOGRADOURO_PA.TXT", line.encode()))
        for table in RELEASE_TABLES if release_date != INCOMPLETE else ():
            lines.append(
                (release_date, LAYOUTS[table].file_pattern.replace("*", "PA"), None)
            )
    return [(line_id, *line) for line_id, line in enumerate(lines)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *columns, **tables):
        return collect_row_counts(
            JOBS[job](spark, write_tables(tmp_path, tables)).select(*columns or "*")
        )

    return run_job


def test_release_diff(run):
    assert run("release_diff", release_lines=make_archive_rows()) == Counter(
        [
            (SECOND, code(1), "changed", "logradouro", None),
            (SECOND, code(2), "removed", None, code(9)),
            (SECOND, code(3), "removed", None, None),
            (SECOND, code(9), "added", None, None),
            (THIRD, code(1), "changed", "logradouro", None),
            (THIRD, code(3), "added", None, None),
        ]
    )


def test_directory_history(run):
    columns = "cep", "version_no", "valid_from", "valid_to", "logradouro"
    assert run(
        "directory_history", *columns, release_lines=make_archive_rows()
    ) == Counter(
        [
            (code(1), 1, FIRST, SECOND, "Alta"),
            (code(1), 2, SECOND, THIRD, "Altiva"),
            (code(1), 3, THIRD, None, "Alta"),
            (code(2), 1, FIRST, SECOND, "Baixa"),
            (code(3), 1, FIRST, SECOND, "Curta"),
            (code(3), 2, THIRD, None, "Curta"),
            (code(4), 1, FIRST, None, "Dupla"),
            (code(9), 1, SECOND, None, "Baixa"),
        ]
    )


def test_lookup_as_of_release(run):
    request_times = [
        make_timestamp(1),
        make_timestamp(15, 23, 59),
        make_timestamp(16),
        None,
    ]
    lookups = [
        (n, time, make_timestamp(31), 1, "00000-001")
        for n, time in enumerate(request_times)
    ]
    lookups += [(9, make_timestamp(20), make_timestamp(31), 1, code(3))] * 2
    columns = "lookup_id", "released_on", "is_found", "logradouro"
    actual = run(
        "lookup_as_of_release",
        *columns,
        release_lines=make_archive_rows(),
        cep_lookups=lookups,
    )
    assert actual == Counter(
        [
            (0, None, False, None),
            (1, FIRST, True, "Alta"),
            (2, SECOND, True, "Altiva"),
            (3, None, False, None),
            (9, SECOND, False, None),
        ]
    )


def test_lookup_range_fallback(run):
    localities = [
        {
            "loc_nu": 1,
            "ufe_sg": "PA",
            "loc_no": "Porto",
            "cep": code(150),
            "mun_nu": 71,
        },
        {"loc_nu": 2, "mun_nu": 79},
        {"loc_nu": 2, "mun_nu": 72},
    ]
    ranges = [
        (1, 100, 199, "T"),
        (3, 120, 129, "T"),
        (2, 125, 134, "T"),
        (1, 300, 399, "C"),
    ]
    ranges.append((1, 599, 500, "T"))
    entered_codes = [
        code(150),
        code(199),
        code(120),
        code(125),
        code(300),
        code(550),
        "123",
        None,
    ]
    actual = run(
        "lookup_range_fallback",
        *("lookup_id", "match_level", "range_loc_nu", "municipio_cod_ibge"),
        log_localidade=localities,
        log_faixa_localidade=[
            (n, code(lo), code(hi), range_type) for n, lo, hi, range_type in ranges
        ],
        cep_lookups=[
            (n, make_timestamp(1), make_timestamp(1), 1, text)
            for n, text in enumerate(entered_codes)
        ],
    )
    assert actual == Counter(
        [
            (0, "code", None, 71),
            (1, "range", 1, 71),
            (2, "range", 3, None),
            (3, "range", 2, 72),
            (4, "none", None, None),
            (5, "none", None, None),
            (6, "malformed", None, None),
            (7, "malformed", None, None),
        ]
    )


def test_street_delta_conflicts(run):
    columns = "change_id", "changed_at", "operacao", "log_nu", "cep", "cep_ant"
    changes = [
        (5, make_timestamp(1), "UPD", 1, code(3), code(2)),
        (4, make_timestamp(2), "UPD", 1, code(4), code(1)),
        (6, make_timestamp(2), "DEL", 1),
        (7, make_timestamp(3), "DEL", 1),
        (8, make_timestamp(4), "UPD", 1, code(5)),
        (9, make_timestamp(5), "INS", 1, code(6)),
        (10, None, "del", 1),
        (11, None, "DEL", 1),
        (12, make_timestamp(1), "INS", 2, code(7)),
    ]
    actual = run(
        "street_delta_conflicts",
        log_logradouro=[{"log_nu": 1, "cep": code(n)} for n in (1, 2)],
        delta_logradouro=[
            dict(zip(columns, change), received_at=make_timestamp(9))
            for change in changes * 2
        ],
    )
    assert actual == Counter(
        [
            (4, 1, "old_code_mismatch", 5),
            (7, 1, "delete_absent", 6),
            (8, 1, "update_absent", 7),
            (9, 1, "insert_exists", 8),
            (10, 1, "bad_operation", None),
            (11, 1, "no_time", None),
        ]
    )


def test_audit_place_mismatches(run):
    localities = [
        (1, "PA"),
        {"loc_nu": 2, "ufe_sg": "PA", "loc_nu_sub": 1},
        (3, "GO"),
        (3, "TO"),
    ]
    streets = [(1, "PA", 2, 10), (2, "pa", 1, 10), (3, "TO", 3, 10)]
    streets += [(4, None, 1, 99), (5, "XX", 99, 10)]
    actual = run(
        "audit_place_mismatches",
        log_localidade=localities,
        log_bairro=[(10, "PA", 1), (11, "PA", 3)],
        log_logradouro=streets * 2,
        log_unid_oper=[(6, "GO", 1, 11)],
    )
    assert actual == Counter(
        [
            ("log_bairro", 11, 3, "state"),
            ("log_logradouro", 2, 1, "state"),
            ("log_logradouro", 3, 3, "district"),
            ("log_unid_oper", 6, 1, "state"),
            ("log_unid_oper", 6, 1, "district"),
        ]
    )
