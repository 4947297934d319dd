"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) with tiled candidate generation.

Each tree indexes a text by a *path* of eight one-byte MinHash labels. A path is packed into a long
with the first label in the most significant byte, so a tree's sorted paths form a trie: each trie
node is a range of longs, and a right shift gives a shorter prefix. Two texts are a candidate pair
at a given depth if they share a prefix of that length in any tree.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from postalmanac.llm.arrays import mix64, random_uint64
from postalmanac.llm.runtime import store
from postalmanac.operators.relational import skew_join
from postalmanac.sinks.scratch import ScratchTable

FULL_DEPTH = 8
_LABEL_BITS = 8


def compute_minhash_paths(
    shingles: np.ndarray, offsets: np.ndarray, n_trees: int
) -> np.ndarray:
    """Return one row of ``n_trees`` paths per text, skipping texts without shingles."""
    values = (shingles >> 32).astype(np.uint32) | 1
    starts = offsets[np.flatnonzero(np.diff(offsets))]
    multipliers = (random_uint64(0, n_trees * FULL_DEPTH) >> 32).astype(np.uint32) | 1
    minhashes = np.empty((len(multipliers), len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(multipliers, minhashes, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    labels = (mix64(minhashes.T.astype(np.uint64)) >> (64 - _LABEL_BITS)).astype(
        np.uint8, order="C"
    )
    return labels.reshape(-1).view(">i8").astype(np.int64).reshape(-1, n_trees)


def _shift(depth: int) -> int:
    return _LABEL_BITS * (FULL_DEPTH - depth)


def share_prefix(paths: np.ndarray, depth: int) -> np.ndarray:
    """Return a pairwise mask of rows that share a prefix of length ``depth`` in any tree."""
    prefixes = paths >> _shift(depth)
    return (prefixes[:, None, :] == prefixes[None, :, :]).any(axis=2)


def candidate_probability(similarity: float, depth: int, n_trees: int) -> float:
    return 1 - (1 - similarity**depth) ** n_trees


def depth_for_recall(
    found: Mapping[float, float],
    searched_depth: int,
    n_trees: int,
    target_recall: float,
) -> int:
    """Return the largest depth whose estimated recall meets ``target_recall``.

    ``found`` maps each similarity to the number of pairs observed at ``searched_depth``. A pair
    with detection probability ``p`` is weighted by ``1 / p`` to estimate the corpus total.
    """
    pair_counts = {
        s: n / candidate_probability(s, searched_depth, n_trees)
        for s, n in found.items()
    }
    for depth in range(searched_depth, 0, -1):
        recalled = sum(
            n * candidate_probability(s, depth, n_trees) for s, n in pair_counts.items()
        )
        if recalled >= target_recall * sum(pair_counts.values()):
            return depth
    raise ValueError(
        f"{n_trees} trees cannot reach a recall of {target_recall} at this threshold"
    )


def _with_prefix(leaves: DataFrame, depth: int) -> DataFrame:
    prefix = xxhash64("tree", shiftright("path", _shift(depth)))
    return leaves.withColumn("prefix", prefix)


def build_forest(texts: DataFrame, min_depth: int) -> ScratchTable:
    """Build sorted tries, one row per leaf, from texts with ``node``, ``weight`` and ``paths``.

    Branches with only one text at ``min_depth`` cannot produce candidate pairs and are pruned.
    """
    leaves = texts.select("node", "weight", posexplode("paths").alias("tree", "path"))
    leaves = _with_prefix(leaves, min_depth)
    shared_prefixes = (
        leaves.groupBy("prefix").count().filter("count > 1").select("prefix")
    )
    forest = skew_join(leaves, shared_prefixes, "prefix", "left_semi").drop("prefix")
    return store(forest.sortWithinPartitions("tree", "path"), "forest")


def find_neighbourhoods(forest: DataFrame, depth: int) -> DataFrame:
    """Return the ``weight``, shared ``prefixes`` and ``home`` of each ``node`` with a candidate.

    ``home`` is the minimum node ID across the node's LSH buckets. Nodes with the same ``home``
    form a neighbourhood.
    """
    leaves = _with_prefix(forest, depth).select("prefix", "node", "weight")
    buckets = leaves.groupBy("prefix").agg(
        F.min("node").alias("head"), count("*").alias("n")
    )
    neighbourhoods = (
        skew_join(leaves, buckets.filter("n > 1"), "prefix")
        .groupBy("node", "weight")
        .agg(F.min("head").alias("home"), collect_list("prefix").alias("prefixes"))
    )
    return store(neighbourhoods, "homes").rows


def salt_neighbourhoods(homes: DataFrame, target_weight: int) -> DataFrame:
    """Add a ``part`` salt that splits each neighbourhood into groups of about ``target_weight``.

    The salt is null for neighbourhoods that do not need splitting.
    """
    n_parts = ceil(F.sum("weight") / target_weight).alias("n_parts")
    oversized = homes.groupBy("home").agg(n_parts).filter("n_parts > 1")
    salt = pmod(xxhash64("node"), "n_parts")
    return (
        skew_join(homes, oversized, "home", "left")
        .withColumn("part", salt)
        .drop("n_parts")
    )


def tile_seats(homes: DataFrame, cliques: DataFrame, block_weight: int) -> DataFrame:
    """Return the ``block`` and comparison blocks (``partners``) of each ``node`` to verify.

    A *block* is a subset of a neighbourhood or clique, and a *tile* is a pair of blocks. Every
    candidate pair not contained in a single clique belongs to exactly one tile. This avoids
    materialising the pairs and splits a skewed prefix into many small tiles.
    """
    # Node IDs are non-negative, so negative keys give each clique its own neighbourhood.
    home_key = coalesce(-1 - col("clique"), "home")
    nodes = homes.join(cliques.select("node", "clique"), "node", "left").withColumn(
        "home", home_key
    )
    block = xxhash64("home", "part").alias("block")
    prefix = explode("prefixes").alias("prefix")
    node_blocks = salt_neighbourhoods(nodes, block_weight).select(
        "node", "clique", block, prefix
    )
    by_clique = node_blocks.groupBy("prefix", col("clique").alias("their_clique"))
    prefix_blocks = by_clique.agg(collect_set("block").alias("blocks"))
    joined = skew_join(node_blocks, prefix_blocks, "prefix", exploded=True)
    partners = array_distinct(flatten(collect_set("blocks"))).alias("partners")
    return (
        joined.filter("(clique = their_clique) IS NOT TRUE")
        .groupBy("node", "block")
        .agg(partners)
    )
