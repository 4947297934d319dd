"""Test that sketch estimates stay within their documented error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from postalmanac.plans.lookups import jobs, sketches
from postalmanac.plans.releases.jobs import approx_release_profile
from postalmanac.statements import load_statement
from tests.support import query_duckdb, collect_rows


def query_exact_counts(data_dir, columns, statement_name, condition="true"):
    query = (
        f"SELECT {columns} FROM ({load_statement(statement_name)}) WHERE {condition}"
    )
    return collect_rows(query_duckdb(data_dir, query))


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize("data", ["dirty", "large"])
def test_distinct_codes(spark, data_folders, data):
    codes_by_day = defaultdict(set)
    condition = "is_well_formed AND asked_on IS NOT NULL"
    for day, code in query_exact_counts(
        data_folders[data], "asked_on, cep", "distinct_requests", condition
    ):
        codes_by_day[day].add(code)

    def count_distinct_codes(end_date, n_days):
        days = (
            day
            for day in codes_by_day
            if end_date - timedelta(n_days) < day <= end_date
        )
        return len(set().union(*(codes_by_day[day] for day in days)))

    expected = [
        (day, *(approx_count(count_distinct_codes(day, n)) for n in (1, 7, 9999)))
        for day in sorted(codes_by_day)
    ]
    assert (
        sorted(collect_rows(jobs.approx_distinct_codes(spark, data_folders[data])))
        == expected
    )


def assert_hot_key_estimates(actual, exact_counts):
    total = exact_counts.total()
    estimates = {code: estimate for code, estimate, _ in actual}
    assert {n_total for _, _, n_total in actual} == {total}
    assert estimates.keys() >= {
        code for code, n in exact_counts.items() if n * 1000 >= total
    }
    for code, estimate in estimates.items():
        assert (
            exact_counts[code] * 2000
            >= total
            >= abs(estimate - exact_counts[code]) * 2000
        )


@pytest.mark.parametrize("data", ["dirty", "large"])
def test_hot_codes(spark, data_folders, data):
    requested_codes = query_exact_counts(
        data_folders[data], "cep", "lookup_codes_bulk", "cep SIMILAR TO '[0-9]{8}'"
    )
    actual = collect_rows(jobs.approx_hot_codes(spark, data_folders[data]))
    assert_hot_key_estimates(actual, Counter(code for (code,) in requested_codes))


def test_hot_codes_near_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "if(id % 2 = 0, 1000000 + id, floor(sqrt(id)))"
    ids_df = spark.range(400_000, numPartitions=5)
    lookups_df = ids_df.selectExpr(f"lpad({code_expr}, 8, '0') AS cep_text")
    exact_counts = Counter(code for (code,) in collect_rows(lookups_df))
    assert_hot_key_estimates(collect_rows(sketches.hot_codes(lookups_df)), exact_counts)


@pytest.mark.parametrize("data", ["dirty", "large"])
def test_code_filter(spark, warehouse, data_folders, data):
    data_dir = data_folders[data]
    actual = collect_rows(jobs.approx_code_filter(spark, data_dir, warehouse.root))
    ground_truth = dict(
        query_exact_counts(
            data_dir, "cep, is_found", "lookup_codes_bulk", "cep IS NOT NULL"
        )
    )
    assert sorted(code for code, _ in actual) == sorted(ground_truth)
    confusion_matrix = Counter(
        (ground_truth[code], may_exist) for code, may_exist in actual
    )
    assert confusion_matrix.keys() <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= confusion_matrix[False, False] / 100 + 3

    (filter_dir,) = warehouse.current().folders(sketches.CODE_FILTER_TABLE)
    [(n_codes,)] = query_exact_counts(data_dir, "count(*)", "unified_directory")
    assert (
        sum(path.stat().st_size for path in Path(filter_dir).iterdir())
        <= 3 * n_codes + 4096
    )


@pytest.mark.parametrize("data", ["dirty", "medium"])
def test_release_profile(spark, data_folders, data):
    columns = "released_on, table_name, column_name, list(raw_value)"
    column_values = query_exact_counts(
        data_folders[data], columns, "release_cells", "true GROUP BY ALL"
    )
    profile_df = approx_release_profile(spark, data_folders[data])
    profile = {row[:3]: row[3:] for row in collect_rows(profile_df)}
    assert len(profile) == len(column_values)
    for *column_key, values in column_values:
        *counts, median, p95 = profile[tuple(column_key)]
        lengths = [len(value) for value in values if value]
        n_distinct = approx_count(len(set(values) - {None})) if lengths else 0
        assert counts == [
            len(values),
            values.count(None),
            max(lengths, default=None),
            n_distinct,
        ]
        for percentile, length in ((50, median), (95, p95)):
            assert length in (lengths or [None])
            assert 100 * sum(n <= length for n in lengths) >= (percentile - 1) * len(
                lengths
            )
            assert 100 * sum(n < length for n in lengths) <= (percentile + 1) * len(
                lengths
            )
