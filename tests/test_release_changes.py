"""Test release diffs: edge cases in postal code history and the number of directory scans."""

from datetime import date

import pytest

from postalmanac.layouts import ADDRESS_COLUMNS
from postalmanac.operators.relational import create_report_df
from postalmanac.plans.releases.history import release_changes
from postalmanac.plans.releases.jobs import release_diff
from tests.support import get_final_plan, collect_rows, written_plans

RELEASE_DATES = [date(2026, month, 1) for month in (1, 2, 3, 4)]


@pytest.fixture
def directories(spark, tmp_path):
    """Return each code's source ID and street in the first three releases. The fourth is empty."""
    histories = {
        "returns": [(1, "A"), None, (1, "A")],
        "blanked": [(2, None), (2, None), (2, "")],
        "handed over": [(3, "B"), (4, "B"), (4, "B")],
        "given up": [(5, "C"), None, None],
        "spare 1": [(5, "C"), (5, "C"), (5, "C")],
        "spare 2": [None, (5, "C"), None],
        "ownerless 1": [(None, "D"), None, None],
        "ownerless 2": [(None, "D"), (None, "D"), None],
    }
    rows = [
        (
            release_date,
            cep,
            "logradouros",
            *record,
            *[None] * (len(ADDRESS_COLUMNS) - 1),
        )
        for cep, records in histories.items()
        for release_date, record in zip(RELEASE_DATES, records)
        if record
    ]
    address_schema = ", ".join(f"{column} string" for column in ADDRESS_COLUMNS)
    schema = f"released_on date, cep string, src string, src_id long, {address_schema}"
    create_report_df(spark, rows, schema).write.parquet(
        f"{tmp_path}/directories.parquet"
    )
    return spark.read.parquet(f"{tmp_path}/directories.parquet")


@pytest.mark.parametrize("n_releases", [0, 1, 2, 4])
def test_handles_gaps_nulls_and_source_ids_with_multiple_codes(directories, n_releases):
    expected = [
        (RELEASE_DATES[1], "given up", "removed", None, "spare 1"),
        (RELEASE_DATES[1], "ownerless 1", "removed", None, None),
        (RELEASE_DATES[1], "returns", "removed", None, None),
        (RELEASE_DATES[1], "spare 2", "added", None, None),
        (RELEASE_DATES[2], "blanked", "changed", "logradouro", None),
        (RELEASE_DATES[2], "ownerless 2", "removed", None, None),
        (RELEASE_DATES[2], "returns", "added", None, None),
        (RELEASE_DATES[2], "spare 2", "removed", None, "spare 1"),
        (RELEASE_DATES[3], "blanked", "removed", None, None),
        (RELEASE_DATES[3], "handed over", "removed", None, None),
        (RELEASE_DATES[3], "returns", "removed", None, None),
        (RELEASE_DATES[3], "spare 1", "removed", None, None),
    ]
    releases = RELEASE_DATES[:n_releases]
    actual = collect_rows(release_changes(directories, releases))
    assert sorted(actual) == [row for row in expected if row[0] in releases]


def test_directories_are_scanned_once(spark, directories):
    with written_plans(spark) as plans:
        plans.append(get_final_plan(release_changes(directories, RELEASE_DATES)))
    assert "".join(plans).count("directories.parquet") == 1


def test_release_diff_does_not_materialize_directories(spark, data_folders):
    with written_plans(spark) as plans:
        plans.append(get_final_plan(release_diff(spark, data_folders["dirty"])))
    assert "/localities-" in "".join(plans) and "/directories-" not in "".join(plans)
