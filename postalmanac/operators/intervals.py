"""Operations on intervals of non-negative integers with inclusive bounds ``lo`` and ``hi``.

A range join makes Spark compare all pairs of rows that share the other join keys. This module
avoids that with two techniques.

*Prefix blocks.* A block is the set of numbers that share a decimal prefix. Any interval, however
wide, is the disjoint union of a few dozen blocks, and a number lies in one block per prefix length.
Containment therefore becomes an equi-join on blocks, with no false or duplicate matches, and either
side can be pre-aggregated per block. A block's id is its prefix with a leading 1.

*Sweep line.* Coverage is a running sum over interval boundaries. Intervals are first split into
buckets of a million numbers and boundary events are summed per position, which bounds the size of
every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    lag,
    lead,
    least,
    when,
)

from postalmanac.operators.ordered import with_preceding_max
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.sinks.scratch import materialize

_BUCKET_WIDTH = 1_000_000


def decompose_into_blocks(intervals: DataFrame, digits: int) -> DataFrame:
    """Explode each interval into one row per prefix ``block``, for ``digits``-digit numbers."""
    sizes = [10**level for level in range(digits)]
    id_offset = 10**digits
    # At each size, blocks `head` to `tail` lie inside the interval. Blocks `inner_head` to
    # `inner_tail` form complete blocks of the next size up, so they are handled at that size.
    return (
        intervals.withColumn(
            "size", expr(f"explode(array({', '.join(map(str, sizes))}))")
        )
        .selectExpr(
            "*",
            f"({id_offset} + lo + size - 1) div size AS head",
            f"({id_offset} + hi + 1) div size - 1 AS tail",
            "(head + 9) div 10 * 10 AS inner_head",
            "(tail + 1) div 10 * 10 - 1 AS inner_tail",
            f"if(size < {sizes[-1]}, greatest(inner_tail - inner_head + 1, 0), 0) AS n_inner",
        )
        .filter("head <= tail - n_inner")
        .withColumn("block", expr("explode(sequence(head, tail - n_inner))"))
        .selectExpr(
            *intervals.columns,
            "if(block < inner_head, block, block + n_inner) AS block",
        )
    )


def enclosing_block_ids(
    number_col: str, digits: int, levels: range | None = None
) -> Column:
    """Return the ids of the blocks containing a number; ``levels`` selects sizes by power of ten."""
    blocks = (
        f"({10**digits} + {number_col}) div {10**level}"
        for level in levels or range(digits)
    )
    return expr(f"array({', '.join(blocks)})")


def explode_enclosing_blocks(df: DataFrame, number_col: str, digits: int) -> DataFrame:
    """Explode each row into one row per ``block`` containing its ``number_col`` value."""
    return df.withColumn("block", explode(enclosing_block_ids(number_col, digits)))


def find_overlapping_pairs(
    intervals: DataFrame, owner_col: str, digits: int
) -> DataFrame:
    """Find pairs of overlapping intervals with different owners.

    Returns ``owner_a``, ``owner_b`` and the overlap's ``lo`` and ``hi``. Two intervals overlap if
    one starts within the other; pairs with the same start appear in both orders. Owners are paired
    before their intervals are, so intervals of the same owner are never joined to each other.
    """
    start_blocks = explode_enclosing_blocks(intervals, "lo", digits).selectExpr(
        "block", f"{owner_col} AS owner_a", "lo", "hi AS hi_a"
    )
    interval_blocks = decompose_into_blocks(intervals, digits).selectExpr(
        "block", f"{owner_col} AS owner_b", "hi AS hi_b"
    )
    owner_pairs = skew_join(
        start_blocks.select("block", "owner_a").distinct(),
        interval_blocks.select("block", "owner_b").distinct(),
        "block",
        exploded=True,
    ).filter("owner_a != owner_b")
    matched_starts = skew_join(
        start_blocks, owner_pairs, ["block", "owner_a"], exploded=True
    )
    pairs = skew_join(
        interval_blocks, matched_starts, ["block", "owner_b"], exploded=True
    )
    return pairs.selectExpr("owner_a", "owner_b", "lo", "least(hi_a, hi_b) AS hi")


def make_disjoint(intervals: DataFrame, keys: Sequence[str], digits: int) -> DataFrame:
    """Return non-overlapping intervals that cover the same numbers in each group."""
    longest = intervals.groupBy(*keys, "lo").agg(F.max("hi").alias("hi"))
    sliced = longest.withColumn("slice", expr(f"lo div {10 ** (digits // 2)}"))
    return (
        with_preceding_max(sliced, keys, ["lo"], col("hi"), "covered_to")
        .selectExpr(*keys, "greatest(lo, covered_to + 1) AS lo", "hi")
        .filter("lo <= hi")
    )


def _boundary_events(intervals: DataFrame) -> DataFrame:
    """Emit the start (``step`` 1) and end (-1) ``position`` per interval and bucket (``slab``)."""
    bucketed = intervals.withColumn(
        "slab",
        expr(f"explode(sequence(lo div {_BUCKET_WIDTH}, hi div {_BUCKET_WIDTH}))"),
    )
    start = f"greatest(lo, slab * {_BUCKET_WIDTH})"
    end = f"least(hi + 1, (slab + 1) * {_BUCKET_WIDTH})"
    return bucketed.selectExpr(
        "*", f"stack(2, {start}, 1, {end}, -1) AS (position, step)"
    )


def _sweep_line(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys, "slab").orderBy("position")
    return (
        events.groupBy(*keys, "slab", "position")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "depth": F.sum("step").over(window),
                "length": lead("position").over(window) - col("position"),
            }
        )
    )


def compute_coverage_depths(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's constant-coverage segments: ``length`` and ``depth`` (interval count)."""
    segments = _sweep_line(_boundary_events(intervals.select(*keys, "lo", "hi")), keys)
    return segments.filter("depth > 0").select(*keys, "length", "depth")


def with_covered_counts(
    inner: DataFrame, outer: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``n_covered``, the count of numbers in each distinct ``inner`` row that ``outer`` covers.

    The count is the difference between running totals at the inner interval's two boundaries, so
    inner and outer intervals are never joined pairwise. Only intervals with equal keys count.
    """
    probes = _boundary_events(inner)
    join_keys = [*keys, "slab", "position"]
    events = union_all(
        [
            _boundary_events(outer.select(*keys, "lo", "hi")).select(
                *join_keys, "step"
            ),
            probes.selectExpr(*join_keys, "0 AS step"),
        ]
    )
    window = Window.partitionBy(*keys, "slab").orderBy("position")
    covered_before = F.sum(expr("if(depth > 0, length, 0)")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = _sweep_line(events, keys).select(
        *join_keys, covered_before.alias("covered_before")
    )
    return (
        skew_join(probes, totals, join_keys, "left", exploded=True)
        .groupBy(*inner.columns)
        .agg(expr("coalesce(sum(-step * covered_before), 0) AS n_covered"))
    )


def pool_intervals(
    links: DataFrame,
    intervals: DataFrame,
    scope: Sequence[str] = (),
    most_pools: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Group the intervals of each owner's holders under at most ``most_pools`` join keys.

    ``links`` has ``owner`` and ``holder``; ``intervals`` has ``holder``, ``lo`` and ``hi``. Returns
    the ``owner``-to-``pool`` mapping, for owners that have intervals, and the intervals by ``pool``.
    Normally each holder is one shared pool, so its intervals are not duplicated per owner. An owner
    with more than ``most_pools`` holders instead gets a single dedicated pool of copied intervals,
    so that its own rows do not fan out in a join either.
    """
    holder_keys = [*scope, "holder"]
    owner_keys = [*scope, "owner"]
    matched_links = skew_join(
        links, intervals.select(*holder_keys).distinct(), holder_keys, "left_semi"
    ).distinct()
    sharing_flags = matched_links.groupBy(*owner_keys).agg(
        expr(f"count(*) <= {most_pools} AS is_shared")
    )
    pooled_links = skew_join(matched_links, sharing_flags, owner_keys).selectExpr(
        *owner_keys,
        "holder",
        "struct(is_shared, if(is_shared, holder, owner) AS id) AS pool",
    )
    pooled_links = materialize(pooled_links, "pools")
    pool_holders = pooled_links.select(*holder_keys, "pool").distinct()
    return (
        pooled_links.select(*owner_keys, "pool").distinct(),
        skew_join(intervals, pool_holders, holder_keys).select(
            *scope, "pool", "lo", "hi"
        ),
    )


def compute_occupancy(
    intervals: DataFrame, numbers: DataFrame, digits: int
) -> DataFrame:
    """Compute the occupancy of distinct ``intervals`` by the distinct values of ``numbers.number``.

    Adds ``n_used``, plus ``free_length`` and ``free_start`` for the longest run of unused numbers.
    Ties go to the lowest start, and ``free_start`` is null for a full interval.

    Each block is summarized once, and each interval merges the summaries of its few blocks. The
    cost does not depend on interval width or on how much the intervals overlap.
    """
    mid_level = digits // 2
    leaf_summaries = numbers.selectExpr(
        "number AS first_used",
        "number AS last_used",
        "1L AS n_used",
        "CAST(NULL AS struct<rank: bigint, start: bigint>) AS gap",
    )
    fine_summaries = _roll_up_block_summaries(
        leaf_summaries, digits, range(mid_level + 1)
    )
    mid_summaries = fine_summaries.filter(
        f"block < {2 * 10 ** (digits - mid_level)}"
    ).drop("block")
    coarse_summaries = _roll_up_block_summaries(
        mid_summaries, digits, range(mid_level + 1, digits)
    )

    blocks = decompose_into_blocks(intervals, digits)
    block_summaries = skew_join(
        blocks,
        fine_summaries.unionByName(coarse_summaries),
        "block",
        "left",
        exploded=True,
    )
    window = Window.partitionBy(*intervals.columns).orderBy("first_used")
    interval_summaries = (
        block_summaries.withColumn("used_before", lag("last_used").over(window))
        .groupBy(*intervals.columns)
        .agg(*_summary_aggregates())
    )
    leading_gap = _gap("lo - 1", "coalesce(first_used, hi + 1)")
    trailing_gap = _gap("last_used", "hi + 1")
    return interval_summaries.withColumn(
        "gap", least("gap", leading_gap, trailing_gap)
    ).selectExpr(
        *intervals.columns,
        "coalesce(n_used, 0) AS n_used",
        "coalesce(-gap.rank, 0) AS free_length",
        "gap.start AS free_start",
    )


def _gap(lower: str, upper: str) -> Column:
    """Return the gap between two exclusive bounds, or null if empty. Longer gaps sort first."""
    length = f"({upper}) - ({lower}) - 1"
    return expr(
        f"if({length} > 0, struct(-({length}) AS rank, {lower} + 1 AS start), NULL)"
    )


def _summary_aggregates() -> list[Column]:
    """Return the aggregates that merge adjacent summaries. Requires a ``used_before`` column."""
    return [
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
        F.sum("n_used").alias("n_used"),
        F.min(least("gap", _gap("used_before", "first_used"))).alias("gap"),
    ]


def _roll_up_block_summaries(
    summaries: DataFrame, digits: int, levels: range
) -> DataFrame:
    """Roll up summaries of disjoint ranges into the blocks at the given levels."""
    window = Window.partitionBy(expr(f"first_used div {10 ** levels[-1]}")).orderBy(
        "first_used"
    )
    previous_blocks = enclosing_block_ids("used_before", digits, levels)
    in_same_block = array_contains(previous_blocks, col("block"))
    return (
        summaries.withColumn("used_before", lag("last_used").over(window))
        .withColumn("block", explode(enclosing_block_ids("first_used", digits, levels)))
        .withColumn("used_before", when(in_same_block, col("used_before")))
        .groupBy("block")
        .agg(*_summary_aggregates())
    )
