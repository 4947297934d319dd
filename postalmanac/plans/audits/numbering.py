"""Audit the allocation of postal codes and house numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    expr,
    greatest,
    least,
)

from postalmanac.functions.addresses import street_name
from postalmanac.functions.codes import CODE_DIGITS, code_to_number, number_to_code
from postalmanac.functions.text import fold
from postalmanac.layouts import POSTAL_CODE_TABLES, LAYOUTS, LOCALITIES, LOCALITY_RANGES
from postalmanac.operators import intervals
from postalmanac.operators.relational import (
    skew_join,
    repartition_for_parallelism,
    union_all,
)
from postalmanac.plans.ranges import (
    POSITION_DIGITS,
    municipality_ranges,
    position_to_house_number,
    section_position_ranges,
    valid_ranges,
)
from postalmanac.sinks.scratch import materialize_concurrently
from postalmanac.sources.tables import Tables

_MOST_POOLS_PER_LOCALITY = 8


def codes_outside_ranges(tables: Tables) -> DataFrame:
    """Return codes outside all ranges of their locality and its parent, with the ``problem``.

    Most codes fall in the widest range, so only the remainder are checked against the others.
    """
    ranges = valid_ranges(tables[LOCALITY_RANGES]).selectExpr(
        "loc_nu AS holder", "lo", "hi"
    )
    links = ranges.selectExpr("holder AS owner", "holder").union(
        tables[LOCALITIES].select("loc_nu", "loc_nu_sub")
    )
    pools, pooled_ranges = intervals.pool_intervals(
        links, ranges, most_pools=_MOST_POOLS_PER_LOCALITY
    )
    widest_ranges = pooled_ranges.groupBy("pool").agg(
        expr("max(struct(hi - lo, lo, hi)) AS widest")
    )
    localities = (
        skew_join(pools, widest_ranges, "pool")
        .groupBy(col("owner").alias("loc_nu"))
        .agg(collect_list("pool").alias("pools"), F.max("widest").alias("widest"))
    )
    blocks = intervals.decompose_into_blocks(pooled_ranges, CODE_DIGITS).selectExpr(
        "pool", "block", "true AS is_inside"
    )

    row_keys = ["table_name", "row_id", "loc_nu", "cep"]
    codes = union_all(
        tables[table]
        .selectExpr(f"'{table}'", LAYOUTS[table].id_column, "loc_nu", "cep")
        .toDF(*row_keys)
        for table in POSTAL_CODE_TABLES
    )
    numeric_codes = codes.dropna().withColumn("number", code_to_number("cep"))
    remaining_codes = (
        skew_join(numeric_codes, localities, "loc_nu", "left")
        .filter("(number BETWEEN widest.lo AND widest.hi) IS NOT TRUE")
        .withColumn("pool", explode_outer("pools"))
    )
    probes = intervals.explode_enclosing_blocks(remaining_codes, "number", CODE_DIGITS)
    problem_sql = """
        CASE WHEN count(number) = 0 THEN 'malformed'
             WHEN count(pool) = 0 THEN 'no_range'
             WHEN count(is_inside) = 0 THEN 'outside'
        END AS problem"""
    return (
        skew_join(probes, blocks.distinct(), ["pool", "block"], "left", exploded=True)
        .groupBy(row_keys)
        .agg(expr(problem_sql))
        .filter("problem IS NOT NULL")
    )


def range_overlaps(locality_ranges: DataFrame) -> DataFrame:
    """Return the intersections between the code ranges of different municipalities."""
    pairs = intervals.find_overlapping_pairs(
        municipality_ranges(locality_ranges), "loc_nu", CODE_DIGITS
    )
    return pairs.select(
        least("owner_a", "owner_b").alias("loc_a"),
        greatest("owner_a", "owner_b").alias("loc_b"),
        number_to_code(col("lo")).alias("shared_ini"),
        number_to_code(col("hi")).alias("shared_fim"),
        expr("hi - lo + 1 AS n_shared"),
    ).distinct()


def section_overlaps(streets: DataFrame, sections: DataFrame) -> DataFrame:
    """Return pairs of overlapping sections of a street, with their lowest shared house number.

    An overlap always begins at the start of one of the two ranges. Both join sides have one row
    per section id and block, so an id with many overlapping rows causes no self-join fan-out.
    """
    position_ranges = intervals.make_disjoint(
        section_position_ranges(sections), ["log_nu"], POSITION_DIGITS
    )
    street_keys = ["loc_nu", "street"]
    names = (
        skew_join(streets, sections.select("log_nu").distinct(), "log_nu", "left_semi")
        .select("log_nu", "loc_nu", fold(street_name()).alias("street"))
        .distinct()
    )
    position_ranges, names = materialize_concurrently(
        doors=position_ranges, names=names
    )
    multi_section_streets = names.groupBy(street_keys).count().filter("count > 1")
    position_ranges = repartition_for_parallelism(
        skew_join(
            position_ranges,
            skew_join(names, multi_section_streets, street_keys, "left_semi"),
            "log_nu",
        )
    )

    join_keys = [*street_keys, "block"]
    range_starts = (
        intervals.explode_enclosing_blocks(position_ranges, "lo", POSITION_DIGITS)
        .groupBy(*join_keys, "log_nu")
        .agg(expr(f"min({position_to_house_number('lo')}) AS first_shared"))
    )
    covered_blocks = intervals.decompose_into_blocks(
        position_ranges, POSITION_DIGITS
    ).selectExpr(*join_keys, "log_nu AS other_nu")
    return (
        skew_join(range_starts, covered_blocks.distinct(), join_keys, exploded=True)
        .filter("log_nu != other_nu")
        .groupBy(
            least("log_nu", "other_nu").alias("log_a"),
            greatest("log_nu", "other_nu").alias("log_b"),
        )
        .agg(F.min("first_shared").alias("first_shared"))
    )


def free_codes(tables: Tables) -> DataFrame:
    """Count the used and free codes in each municipality range and find its largest gap."""
    used_codes = union_all(tables[table].select("cep") for table in POSTAL_CODE_TABLES)
    used_numbers = (
        used_codes.select(code_to_number("cep").alias("number")).dropna().distinct()
    )
    ranges = municipality_ranges(tables[LOCALITY_RANGES])
    return intervals.compute_occupancy(ranges, used_numbers, CODE_DIGITS).select(
        "loc_nu",
        number_to_code(col("lo")).alias("loc_cep_ini"),
        number_to_code(col("hi")).alias("loc_cep_fim"),
        "n_used",
        expr("hi - lo + 1 - n_used AS n_free"),
        col("free_length").alias("longest_free"),
        number_to_code(col("free_start")).alias("free_ini"),
    )
