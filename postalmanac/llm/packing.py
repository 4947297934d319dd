"""Bin-pack pieces into training sequences and report each partition's optimality gap.

Pieces are hashed into partitions of bounded size. Each partition is packed with best-fit decreasing
and compared with a lower bound from dual-feasible functions. Partitions above their bound reopen
every sequence with spare capacity, while provably optimal ones reopen only underfilled sequences.
Open sequences are repartitioned and repacked until the sequence count stops falling. Only piece
IDs and lengths are shuffled before the final join.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from postalmanac.llm.arrays import lengths_to_offsets
from postalmanac.llm.runtime import prepare_session, store
from postalmanac.operators.relational import get_shuffle_parallelism, union_all

PIECES_PER_PARTITION = 10_000

_FILL_RATIO_THRESHOLD = 0.99
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, gap long, open boolean"
)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, assigning items longest first to the fullest bin they fit in."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    assignments, n_bins = [], 0
    for length in lengths[order].tolist():
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            free_size = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        assignments.append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def bin_count_lower_bound(
    lengths: np.ndarray, capacity: int, n_staircases: int = 6
) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual-feasible function transforms lengths so that items that fit in one bin still fit, making
    the transformed total divided by the capacity a valid bound. The functions used here drop
    lengths below a threshold and round up those within that threshold of the capacity. Each is
    evaluated alone and composed with staircase functions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.arange(capacity // 2 + 1)
    lower_idx = np.searchsorted(sizes, thresholds)
    upper_idx = np.searchsorted(sizes, capacity - thresholds, "right")
    n_rounded_up = counts.sum() - lengths_to_offsets(counts)[upper_idx]

    def compute_bound(values: np.ndarray, bin_size: int) -> int:
        totals = lengths_to_offsets(values * counts)
        return int(
            (n_rounded_up - (totals[lower_idx] - totals[upper_idx]) // bin_size).max()
        )

    def staircase_bound(k: int) -> int:
        level, remainder = np.divmod(sizes * (k + 1), capacity)
        return compute_bound(
            np.where(remainder == 0, sizes * k, level * capacity), k * capacity
        )

    return max(
        compute_bound(sizes, capacity),
        *map(staircase_bound, range(1, n_staircases + 1)),
    )


def _pack_partition(
    items: pa.Table, first_id: int, id_step: int, capacity: int
) -> pa.Table:
    """Pack one partition, keeping the previous assignment if it uses fewer sequences."""
    items = items.sort_by("item")
    lengths = items["length"].to_numpy()
    bins = best_fit_decreasing(lengths, capacity)
    if "sequence_id" in items.column_names:
        previous_bins = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        bins = previous_bins if previous_bins.max() < bins.max() else bins
    loads = np.bincount(bins, lengths).astype(np.int64)
    gap = len(loads) - bin_count_lower_bound(lengths, capacity)
    is_open = loads < (capacity if gap else _FILL_RATIO_THRESHOLD * capacity)

    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    placements = {
        "sequence_id": first_id + bins * id_step,
        "offset": lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(loads)[bins],
        "gap": np.full(len(bins), gap),
        "open": is_open[bins],
    }
    return pa.table(
        {name: items[name].take(order) for name in ("item", "length")} | placements
    )


def _pack_partitions(
    items: DataFrame,
    partition_key: str,
    n_partitions: int,
    first_id: int,
    capacity: int,
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        partition = group["partition"][0].as_py()
        return _pack_partition(group, first_id + partition, n_partitions, capacity)

    partition = pmod(xxhash64(partition_key), lit(n_partitions)).cast("int")
    n_tasks = min(n_partitions, get_shuffle_parallelism(items.sparkSession))
    partitioned = items.withColumn("partition", partition).repartitionById(
        n_tasks, "partition"
    )
    return partitioned.groupBy("partition").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_exchanges: int | None = None,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding ``sequence_id``, ``offset`` and ``gap``.

    Each row needs a ``length`` from 1 to ``capacity``; null or out-of-range lengths raise
    ``ValueError``. Every row is assigned exactly once, including duplicates. ``gap`` is the
    optimality gap of the partition where the piece was last packed: zero proves that the partition
    cannot be packed into fewer sequences.

    Repacking stops when a round saves no sequences, or after ``max_exchanges`` rounds.
    """
    prepare_session(pieces.sparkSession)
    length = col("length").cast("long")
    indexed = pieces.drop("sequence_id", "offset", "gap").select(
        struct("*").alias("row"), length, monotonically_increasing_id().alias("item")
    )
    indexed = store(
        indexed,
        "pieces",
        n=F.count("*"),
        n_fitting=count_if(length.between(1, capacity)),
    )
    if indexed.metrics["n_fitting"] < indexed.metrics["n"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    pending = indexed.rows.select("item", "length")
    n_pieces = indexed.metrics["n"]
    n_sequences = math.inf
    closed_dfs = []
    partition_key = "item"
    first_id = 0
    for _ in count() if max_exchanges is None else range(max_exchanges + 1):
        n_partitions = max(math.ceil(n_pieces / partition_pieces), 1)
        packed, metrics, _ = store(
            _pack_partitions(pending, partition_key, n_partitions, first_id, capacity),
            "packing",
            sequences=expr("count_if(offset = 0)"),
            open_sequences=expr("count_if(open AND offset = 0)"),
            open_pieces=count_if("open"),
            last_id=F.max("sequence_id"),
        )
        closed_dfs.append(packed.filter("NOT open"))
        pending = packed.filter("open")
        if (
            n_partitions == 1
            or metrics["sequences"] == n_sequences
            or metrics["open_sequences"] < 2
        ):
            break
        n_pieces = metrics["open_pieces"]
        n_sequences = metrics["open_sequences"]
        partition_key = "sequence_id"
        first_id = metrics["last_id"] + 1
    placements = union_all([*closed_dfs, pending]).select(
        "item", "sequence_id", "offset", "gap"
    )
    return indexed.rows.join(placements, "item").select(
        "row.*", "sequence_id", "offset", "gap"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
