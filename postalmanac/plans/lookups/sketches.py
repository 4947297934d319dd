"""Probabilistic sketches of lookup traffic and the directory, with bounded error."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    unix_date,
)

from postalmanac.functions.codes import code_to_number, number_to_code, normal_code
from postalmanac.functions.times import utc_day
from postalmanac.operators import bloom
from postalmanac.sinks.warehouse import Version, Warehouse

DAILY_SKETCHES_TABLE = "daily_code_sketches"
CODE_FILTER_TABLE = "code_filter"

_HLL_PRECISION = 14  # 2**14 registers: 8 KB per sketch, 0.8% standard error.
_SKETCH_MERGE_GROUPS = 256
_FILTER_BLOCKS_PER_FILE = 4_000_000
_FILTER_SIZE_PROPERTY = f"{CODE_FILTER_TABLE}.n_blocks"


def _requested_code_numbers(lookups: DataFrame) -> DataFrame:
    parsed = lookups.withColumn("number", code_to_number(normal_code("cep_text")))
    return parsed.filter("number IS NOT NULL")


def daily_sketches(lookups: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of well-formed codes per UTC day, mergeable by union."""
    return (
        _requested_code_numbers(lookups.filter("asked_at IS NOT NULL"))
        .groupBy(utc_day("asked_at").alias("asked_on"))
        .agg(hll_sketch_agg("number", _HLL_PRECISION).alias("sketch"))
    )


def distinct_code_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct codes. Expects one row per day."""
    date_window = Window.orderBy(unix_date("asked_on"))
    frame_starts = {
        "day_codes": 0,
        "week_codes": -6,
        "total_codes": Window.unboundedPreceding,
    }
    estimates = {
        name: hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
        )
        for name, start in frame_starts.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def hot_codes(lookups: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters in one pass: codes with at least ``1 / one_in`` of well-formed lookups.

    There are no false negatives, no code below half the threshold is reported, and the estimation
    error is under a quarter of the threshold: a frequent-items sketch tracking ``n`` items has an
    error below ``3 / n`` of the total. Only sketches are shuffled, and they are merged in two stages.
    """
    max_items_tracked = 12 * one_in
    partial_sketches = (
        _requested_code_numbers(lookups)
        .groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(number, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant because Spark cannot combine an empty set of sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("n_total"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "n_total"
        )
        .filter(f"count * {one_in} >= n_total")
        .withColumn("cep", number_to_code(col("item")))
        .selectExpr("cep", "count AS est_lookups", "n_total")
    )


def publish_code_filter(directory: DataFrame, warehouse: Warehouse) -> Version:
    """Publish a Bloom filter of the directory's codes, using about 2.3 bytes per code."""
    n_blocks = bloom.required_block_count(directory.count())
    blocks = bloom.build_bloom_filter(directory, "cep", n_blocks)
    n_files = math.ceil(n_blocks / _FILTER_BLOCKS_PER_FILE)
    with warehouse.publishing() as draft:
        sorted_blocks = blocks.repartitionByRange(
            n_files, "block"
        ).sortWithinPartitions("block")
        draft.write(CODE_FILTER_TABLE, sorted_blocks)
        draft.properties[_FILTER_SIZE_PROPERTY] = n_blocks
    return draft


def screen_codes(lookups: DataFrame, version: Version) -> DataFrame:
    """Compute ``may_exist`` per distinct requested code using only the published Bloom filter."""
    codes = lookups.filter("cep_text IS NOT NULL").select(
        normal_code("cep_text").alias("cep")
    )
    n_blocks = version.properties[_FILTER_SIZE_PROPERTY]
    return bloom.probe_bloom_filter(
        codes.distinct(), "cep", version.read(CODE_FILTER_TABLE), n_blocks
    )
