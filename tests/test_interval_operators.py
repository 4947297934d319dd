"""Test interval operators against brute-force computations on sets of integers."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from postalmanac.operators import intervals
from postalmanac.operators.ordered import assign_range_slices, with_preceding_max
from postalmanac.operators.relational import create_report_df
from tests.support import collect_row_counts, collect_rows

DIGITS = 4
SCHEMA = "owner bigint, lo bigint, hi bigint"


def make_random_intervals(seed, n_owners, offset=0):
    rng = random.Random(seed)
    rows = {(0, 0, 9999), (1, 1000, 1999), (1, 999, 2000), (2, 9999, 9999)}
    for _ in range(120):
        lo = rng.randrange(10_000)
        hi = min(lo + rng.randrange(rng.choice([2, 30, 1500])), 9999)
        rows.add((rng.randrange(n_owners), lo, hi))
    return [(owner, lo + offset, hi + offset) for owner, lo, hi in sorted(rows)]


def count_covered_points(rows):
    return Counter((owner, n) for owner, lo, hi in rows for n in range(lo, hi + 1))


def test_point_joins_each_containing_interval_exactly_once(spark):
    rows = make_random_intervals(1, 5)
    blocks_df = intervals.decompose_into_blocks(
        create_report_df(spark, rows, SCHEMA), DIGITS
    )
    joined_df = intervals.explode_enclosing_blocks(
        spark.range(10_000), "id", DIGITS
    ).join(blocks_df, "block")
    assert collect_row_counts(joined_df.select("owner", "id")) == count_covered_points(
        rows
    )
    assert max(collect_row_counts(blocks_df.drop("block")).values()) <= 18 * DIGITS


def test_make_disjoint_preserves_coverage(spark):
    rows = make_random_intervals(2, 5)
    disjoint_df = intervals.make_disjoint(
        create_report_df(spark, rows * 2, SCHEMA), ["owner"], DIGITS
    )
    assert count_covered_points(collect_rows(disjoint_df)) == Counter(
        set(count_covered_points(rows))
    )


@pytest.mark.parametrize("offset", [0, 995_000])
def test_covered_counts_within_and_across_buckets(spark, offset):
    inner = make_random_intervals(3, 9, offset)
    outer = make_random_intervals(4, 8, offset)
    covered_points = count_covered_points(outer)
    counts_df = intervals.with_covered_counts(
        create_report_df(spark, inner, SCHEMA),
        create_report_df(spark, outer, SCHEMA),
        ["owner"],
    )
    assert sorted(collect_rows(counts_df)) == [
        (*row, len(count_covered_points([row]).keys() & covered_points.keys()))
        for row in inner
    ]


@pytest.mark.parametrize("n_used", [12, 8000])
def test_occupancy(spark, n_used):
    rows = make_random_intervals(5, 3)
    used_numbers = set(random.Random(6).sample(range(10_000), n_used))
    expected = []
    for owner, lo, hi in rows:
        runs = groupby(range(lo, hi + 1), used_numbers.__contains__)
        longest_gap = max(
            (list(run) for is_used, run in runs if not is_used), key=len, default=[]
        )
        n_in_range = sum(lo <= number <= hi for number in used_numbers)
        expected.append(
            (
                owner,
                lo,
                hi,
                n_in_range,
                len(longest_gap),
                longest_gap[0] if longest_gap else None,
            )
        )
    numbers_df = create_report_df(
        spark, ([number] for number in used_numbers), "number bigint"
    )
    result_df = intervals.compute_occupancy(
        create_report_df(spark, rows, SCHEMA), numbers_df, DIGITS
    )
    assert sorted(collect_rows(result_df)) == expected


def test_preceding_max_for_group_spanning_multiple_partitions(spark):
    input_df = spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id % 10) AS key", "id")
    sliced_df = assign_range_slices(input_df, ["key"], ["id"])
    assert sliced_df.filter("key = 0").select("slice").distinct().count() > 2
    result_df = with_preceding_max(sliced_df, ["key"], ["id"], col("id"), "previous")
    for key, row_id, previous_id in collect_rows(result_df):
        step = 10 if key else 2
        assert previous_id == (row_id - step if row_id >= step else None)
