"""Postal code range containment checks and mailbox capacity from a release's range tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from postalmanac.functions.codes import number_to_code
from postalmanac.functions.text import to_integer
from postalmanac.layouts import (
    COMMUNITY_BOX_RANGES,
    DISTRICT_RANGES,
    DISTRICTS,
    LAYOUTS,
    LOCALITIES,
    LOCALITY_RANGES,
    STATE_RANGES,
    UNIT_BOX_RANGES,
)
from postalmanac.operators.intervals import (
    compute_coverage_depths,
    with_covered_counts,
    pool_intervals,
)
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.plans.ranges import valid_ranges
from postalmanac.sinks.scratch import materialize
from postalmanac.sources.tables import Tables

NESTING_TABLES = (STATE_RANGES, LOCALITY_RANGES, DISTRICT_RANGES, LOCALITIES, DISTRICTS)
MAILBOX_TABLES = (COMMUNITY_BOX_RANGES, UNIT_BOX_RANGES)

_MAX_BOX_NUMBER = 999_999


def range_nesting_violations(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Find district and locality ranges not fully covered by their parent locality or state."""

    def area_key_sql(kind: str, id_column: str) -> str:
        return f"struct('{kind}' AS kind, CAST({id_column} AS string) AS id)"

    kind_by_table = {
        STATE_RANGES: "state",
        LOCALITY_RANGES: "locality",
        DISTRICT_RANGES: "district",
    }
    ranges = union_all(
        valid_ranges(tables[table], table).selectExpr(
            *scope,
            f"{area_key_sql(kind, LAYOUTS[table].id_column)} AS holder",
            "lo",
            "hi",
        )
        for table, kind in kind_by_table.items()
    )
    ranges = materialize(ranges.filter("holder.id IS NOT NULL").distinct(), "ranges")
    parent_links = union_all(
        tables[table].selectExpr(
            *scope,
            f"{area_key_sql(*child)} AS owner",
            f"{area_key_sql(*parent)} AS holder",
        )
        for table, child, parent in (
            (DISTRICTS, ("district", "bai_nu"), ("locality", "loc_nu")),
            (LOCALITIES, ("locality", "loc_nu"), ("state", "ufe_sg")),
        )
    )
    pools, parent_ranges = pool_intervals(parent_links, ranges, scope)
    child_ranges = ranges.filter("holder.kind != 'state'").withColumnRenamed(
        "holder", "owner"
    )
    child_ranges = skew_join(child_ranges, pools, [*scope, "owner"], "left")
    return (
        with_covered_counts(child_ranges, parent_ranges, [*scope, "pool"])
        .select(
            *scope,
            "owner.kind",
            expr("CAST(owner.id AS bigint) AS owner_id"),
            number_to_code(col("lo")).alias("cep_ini"),
            number_to_code(col("hi")).alias("cep_fim"),
            expr("hi - lo + 1 - n_covered AS n_outside"),
            isnotnull("pool").alias("has_outer"),
        )
        .filter("n_outside > 0")
    )


def mailbox_capacity(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Count valid and invalid ranges, and distinct and duplicated box numbers, per site or unit."""

    def parse_box_ranges(table: str) -> DataFrame:
        owner_col, start_col, end_col = LAYOUTS[table].columns
        return tables[table].select(
            *scope,
            lit(table).alias("table_name"),
            col(owner_col).alias("owner_id"),
            to_integer(col(start_col).cast("string")).alias("lo"),
            to_integer(col(end_col).cast("string")).alias("hi"),
        )

    owner_keys = [*scope, "table_name", "owner_id"]
    is_valid = f"(lo >= 0 AND hi BETWEEN lo AND {_MAX_BOX_NUMBER}) IS TRUE"
    ranges = (
        union_all(map(parse_box_ranges, MAILBOX_TABLES))
        .filter("owner_id IS NOT NULL")
        .withColumn("is_good", expr(is_valid))
    )
    return (
        union_all(
            [ranges, compute_coverage_depths(ranges.filter("is_good"), owner_keys)]
        )
        .groupBy(owner_keys)
        .agg(
            expr("count_if(is_good) AS n_good"),
            expr("count_if(NOT is_good) AS n_bad"),
            expr("sum(if(depth > 0, length, 0)) AS n_boxes"),
            expr("sum(if(depth > 1, length, 0)) AS n_doubled"),
        )
    )
