"""Similarity joins on names.

Both joins compute *signatures* (blocking keys) that similar names share, equi-join on them, and
score only the resulting candidate pairs. Larger groups use longer signatures to keep buckets small.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    levenshtein,
    lit,
    xxhash64,
)

from postalmanac.operators.relational import (
    get_shuffle_parallelism,
    skew_join,
    repartition_for_parallelism,
    union_all,
)
from postalmanac.sinks.scratch import materialize_concurrently, write_scratch

MAX_EDITS = 2
_SEGMENTS = 5
_FEW_NAMES = 128

_MISS_RATE_AT_THRESHOLD = 0.01
_MIN_BANDS = 24
_BAND_WIDTHS = range(2, 13)
_NAMES_PER_PART = 32_768
_NAMES_PER_BLOCK = 256


class _SegmentMask(NamedTuple):
    """Two segment ranges excluded from a signature, and each one's length change due to edits."""

    first_start: int
    first_end: int
    second_start: int
    second_end: int
    first_growth: int = 0
    second_growth: int = 0


_TWO_SEGMENT_MASKS = [
    _SegmentMask(i, i + 1, j, j + 1)
    for i, j in combinations(range(_SEGMENTS), MAX_EDITS)
]
_LENGTH_ONLY_MASKS = [_SegmentMask(0, 0, 0, _SEGMENTS)]


def fuzzy_match_names(
    typed_df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each ``typed_name`` to every ``known_name`` within two edits that has the same keys.

    Returns the distinct pairs with their Levenshtein distance in ``n_edits``.
    """
    return (
        find_fuzzy_candidates(typed_df, known_df, keys)
        .withColumn("n_edits", levenshtein("typed_name", "known_name", MAX_EDITS))
        .filter("n_edits >= 0")
        .distinct()
    )


def find_fuzzy_candidates(
    typed_df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Generate candidate pairs for :func:`fuzzy_match_names`, one row per shared signature.

    The first pass blocks on name length only. In an oversized bucket, the unhashed remainder of
    each known name is split into five segments, at least three of which are unchanged by two edits.
    Its signature is extended with every combination of three segments, and typed names probe every
    offset those segments could have shifted to. Names with a long common substring are therefore
    separated by their remaining characters.
    """

    def init_signatures(df: DataFrame, name_col: str) -> DataFrame:
        deduplicated = repartition_for_parallelism(
            df.select(*keys, name_col).dropna(), *keys, name_col
        ).distinct()
        hashed = deduplicated.withColumn("signature", xxhash64(lit(0), *keys))
        return hashed.selectExpr(
            "*", f"{name_col} AS rest", "int(NULL) AS known_length"
        )

    typed_df, known_df = init_signatures(typed_df, "typed_name"), init_signatures(
        known_df, "known_name"
    )
    candidate_dfs, masks = [], _LENGTH_ONLY_MASKS
    while True:
        typed_df, known_df = materialize_concurrently(typed=typed_df, known=known_df)
        typed_df, known_df = _add_signatures(
            typed_df, _expand_length_changes(masks)
        ), _add_signatures(known_df, masks)
        bucket_sizes = (
            known_df.filter(F.length("rest") > MAX_EDITS).groupBy("signature").count()
        )
        oversized = write_scratch(
            bucket_sizes.filter(col("count") > _FEW_NAMES), "crowds", n=count("*")
        )
        final_buckets = skew_join(known_df, oversized.rows, "signature", "left_anti")
        join_inputs = (
            df.drop("rest", "known_length") for df in (typed_df, final_buckets)
        )
        candidate_dfs.append(
            skew_join(*join_inputs, ["signature", *keys], exploded=True).drop(
                "signature"
            )
        )
        if not oversized.metrics["n"]:
            return union_all(candidate_dfs)
        typed_df = skew_join(typed_df, oversized.rows, "signature", "left_semi")
        typed_df = repartition_for_parallelism(typed_df, *keys, "typed_name").distinct()
        known_df = repartition_for_parallelism(
            skew_join(known_df, oversized.rows, "signature", "left_semi")
        )
        masks = _TWO_SEGMENT_MASKS


def _expand_length_changes(masks: list[_SegmentMask]) -> list[_SegmentMask]:
    """Expand each mask with every possible length change of its two ranges.

    For adjacent ranges only the total change matters, which also covers two edits in one range.
    """
    separate_deltas = list(product((-1, 0, 1), repeat=2))
    adjacent_deltas = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
    return [
        mask._replace(first_growth=first, second_growth=second)
        for mask in masks
        for first, second in (
            adjacent_deltas if mask.first_end == mask.second_start else separate_deltas
        )
    ]


def _add_signatures(names: DataFrame, masks: list[_SegmentMask]) -> DataFrame:
    """Extend each name's signature by applying every mask to its unhashed remainder, ``rest``.

    The new ``signature`` hashes in the mask, the pre-edit length of ``rest`` and the unmasked
    segments. The masked segments become the new ``rest``. All known names in a bucket have the same
    remainder length, ``known_length``, so later masks that imply a different length cannot match
    and are skipped.
    """
    length = "(length(rest) - first_growth - second_growth)"
    first_start, first_end, second_start, second_end = (
        f"({length} * {boundary} div {_SEGMENTS})"
        for boundary in _SegmentMask._fields[:4]
    )
    middle = f"{first_end} + first_growth + 1, {second_start} - {first_end}"
    n_hashed = f"{first_start} + {second_start} - {first_end} + {length} - {second_end}"
    signature = f"""xxhash64(
        signature, first_start, second_start, {length},
        left(rest, {first_start}), substr(rest, {middle}), right(rest, {length} - {second_end}))"""
    remainder = f"substr(overlay(rest, '', {middle}), {first_start} + 1, length(rest) - ({n_hashed}))"
    mask_structs = ", ".join(f"struct{tuple(mask)}" for mask in masks)
    column_exprs = {
        "signature": signature,
        "rest": remainder,
        "known_length": f"int({length} - ({n_hashed}))",
    }
    return (
        names.selectExpr(
            "*", f"inline(array({mask_structs})) AS ({', '.join(_SegmentMask._fields)})"
        )
        .filter(f"known_length IS NULL OR known_length = {length}")
        .withColumns({column: F.expr(expr) for column, expr in column_exprs.items()})
        .drop(*_SegmentMask._fields)
    )


def similar_pairs(
    names: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find pairs of distinct names with the same keys and trigram similarity >= ``threshold``.

    Returns ``name_a`` < ``name_b`` and their exact Jaccard ``similarity``. In large groups, up to
    1% of pairs exactly at the threshold may be missed. The false negative rate is negligible for
    more similar pairs and for groups of a few hundred names.
    """
    intersection_size = (
        f"size(array_intersect({_trigrams('name_a')}, {_trigrams('name_b')}))"
    )
    union_size = f"size(array_union({_trigrams('name_a')}, {_trigrams('name_b')}))"
    return (
        similar_candidates(names, keys, threshold)
        .filter("name_a < name_b")
        .groupBy(*keys, "name_a", "name_b")
        .agg(
            F.expr(f"{intersection_size} AS n_shared"),
            F.expr(f"{union_size} AS n_either"),
        )
        .filter(
            f"n_shared * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
        .selectExpr(*keys, "name_a", "name_b", "n_shared / n_either AS similarity")
    )


def similar_candidates(
    names: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs for :func:`similar_pairs`, one row per shared MinHash LSH band.

    Names that share only one word match on about a quarter of their MinHashes. The band width
    therefore grows by one each time the group size quadruples, keeping false positives per name
    and band roughly constant. The number of bands is then chosen to reach the target recall.

    Pairs are generated within each bucket's partition. Only oversized buckets are shuffled again.
    """
    bucket_window = Window.partitionBy("signature", *keys, "part")
    signatures = _band_signatures(names, keys, threshold)
    signatures = signatures.withColumn("n_names", count("*").over(bucket_window))
    is_oversized = col("n_names") > _NAMES_PER_BLOCK
    local_pairs = (
        signatures.filter(~is_oversized)
        .withColumn("names", collect_list("name").over(bucket_window))
        .selectExpr(*keys, "name AS name_a", "explode(names) AS name_b")
    )
    return union_all(
        [local_pairs, _pairs_by_block(signatures.filter(is_oversized), keys)]
    )


def _band_signatures(
    names: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return one row per distinct name and band, colocating equal signatures within each group.

    Each group's signatures are sharded by ``part`` according to group size; most need one shard.
    A name is shuffled once per shard with an array of signatures, which is exploded afterwards.
    """
    names = names.select(*keys, "name").dropna().filter("length(name) >= 3").distinct()
    names, metrics, _ = write_scratch(names, "names", n=count("*"))
    names = names.withColumn("group", xxhash64(lit(0), *keys))
    band_width = f"least(greatest(ceil(log(4, count(*))) - 2, {_BAND_WIDTHS[0]}), {_BAND_WIDTHS[-1]})"
    group_params = names.groupBy("group").agg(
        F.expr(f"int({band_width}) AS width"),
        F.expr(f"ceil(count(*) / {_NAMES_PER_PART}) AS n_parts"),
    )
    required_bands = f"ceil({math.log(_MISS_RATE_AT_THRESHOLD)}D / log1p(-pow({float(threshold)}, width)))"
    bands = f"sequence(1, greatest({required_bands}, {_MIN_BANDS}))"
    min_hashes = ", ".join(
        f"if({i} < width, array_min(transform(trigrams, t -> xxhash64(t, b, {i}))), NULL)"
        for i in range(_BAND_WIDTHS[-1])
    )
    shard_ids = "array_distinct(transform(signatures, s -> pmod(s, n_parts)))"
    n_partitions = max(
        get_shuffle_parallelism(names.sparkSession), metrics["n"] // _NAMES_PER_PART
    )
    # explode_outer avoids an inferred non-empty filter, which would evaluate each array twice.
    return (
        repartition_for_parallelism(
            skew_join(names, group_params, "group"), *keys, "name"
        )
        .withColumn(
            "trigrams", F.expr(f"transform({_trigrams('name')}, t -> xxhash64(t))")
        )
        .withColumn(
            "signatures", F.expr(f"transform({bands}, b -> xxhash64(b, {min_hashes}))")
        )
        .withColumn("part", F.expr(f"explode_outer({shard_ids})"))
        .withColumn(
            "signatures", F.expr("filter(signatures, s -> pmod(s, n_parts) = part)")
        )
        .repartition(n_partitions, *keys, "part")
        .select(*keys, "part", "name", explode_outer("signatures").alias("signature"))
    )


def _pairs_by_block(oversized: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate all name pairs per bucket, processing each block pair separately to limit skew."""
    n_blocks = f"least(ceil(n_names / {_NAMES_PER_BLOCK}), {get_shuffle_parallelism(oversized.sparkSession)})"
    block_pair_keys = [*keys, "signature", "low", "high"]
    replicated = (
        oversized.withColumn("own", F.expr(f"pmod(xxhash64(name), {n_blocks})"))
        .withColumn("other", F.expr(f"explode(sequence(0, {n_blocks} - 1))"))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    )
    block_aggs = (
        F.expr(f"collect_list(if(own = {side}, name, NULL)) AS {side}s")
        for side in block_pair_keys[-2:]
    )
    return (
        repartition_for_parallelism(replicated, *block_pair_keys)
        .groupBy(block_pair_keys)
        .agg(*block_aggs)
        .withColumn("a", explode("lows"))
        .withColumn("b", explode("highs"))
        .filter("low < high OR a <= b")
        .selectExpr(*keys, "least(a, b) AS name_a", "greatest(a, b) AS name_b")
    )


def _trigrams(column: str) -> str:
    return f"array_distinct(regexp_extract_all({column}, '(?s)(?=(...))'))"
