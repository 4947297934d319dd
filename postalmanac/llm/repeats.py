"""Exact substring deduplication: remove repeated passages using sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a text. Its *anchor* (a minimizer) is the minimum
rolling hash over its shorter, fixed-width substrings. Identical windows have the same anchor, so
the corpus's suffixes can be sharded by anchor and each shard sorted independently. Consecutive
windows with the same anchor are grouped into a *snippet*, initially represented only by hashes:

1. A snippet whose anchor occurs only once in the corpus cannot contain a repeat and is dropped.
2. Identical snippets are counted and deduplicated. Any number of copies costs no more than two,
   and a shard in which every snippet has a duplicate needs no sorting.
3. The remaining snippets of an anchor are highly repetitive. Their suffix array is built by
   prefix-free parsing, and adjacent suffixes are compared byte by byte.
4. An anchor with too many distinct snippets is resharded by wider anchors, up to whole windows.
   Even a passage that occurs in a third of all documents is therefore never sent to a single task.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from postalmanac.llm.arrays import (
    RollingHasher,
    distinct,
    merge_spans,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from postalmanac.llm.prefix_free import suffix_array
from postalmanac.llm.runtime import (
    KEY_TYPE,
    Batches,
    Columns,
    document_key,
    map_batches,
    store,
    rebatch_by_group,
    text_or_empty,
    join_by_document_key,
)
from postalmanac.llm.texts import (
    CHUNK_BYTES,
    TextChunk,
    iter_text_chunks,
    to_text_chunk,
)
from postalmanac.operators.relational import (
    skew_join,
    repartition_for_parallelism,
    union_all,
)
from postalmanac.sinks.scratch import ScratchTable

MAX_SNIPPETS_PER_ANCHOR = 1000
"""Anchors with more distinct snippets than this are resharded. Does not affect results."""

_MAX_SNIPPET_WINDOWS = 1024
_COMPARISON_BATCH_BYTES = 2**20
_SNIPPET_KEYS = ["anchor", "digest"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class PassageThresholds:
    """Thresholds for removing maximal spans covered by repeated windows of ``min_bytes``.

    A span with fewer than ``min_words`` words is kept unless it has at least ``long_bytes`` bytes
    (by default, twice the window size).
    """

    min_bytes: int = 400
    min_words: int = 0
    long_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.min_bytes < 2:
            raise ValueError("a passage must have at least two bytes")

    def takes(self, span: bytes) -> bool:
        long_bytes = 2 * self.min_bytes if self.long_bytes is None else self.long_bytes
        return len(span) >= long_bytes or len(span.split()) >= self.min_words


def annotate_repeated_spans(
    documents: DataFrame,
    passage: PassageThresholds = PassageThresholds(),
    max_snippets: int = MAX_SNIPPETS_PER_ANCHOR,
    *,
    reported: PassageThresholds | None = None,
) -> DataFrame:
    """Add the removed ``spans`` (``start``, exclusive ``end``) and the ``kept`` bytes to each row.

    A window of UTF-8 bytes is repeated if it also occurs at any other position in the same or
    another document, including overlapping positions. Every occurrence is removed, so duplicate
    rows lose all their text. Matches never cross documents; null, empty and short texts have
    nothing removed.

    If ``reported`` is set, a second search of the input adds ``reported_spans``, the spans those
    thresholds would remove. This does not affect ``spans`` or ``kept``.
    """
    thresholds = {"cut": passage}
    output_cols = {"spans": "cut.spans", "kept": "cut.kept"}
    if reported:
        thresholds["report"], output_cols["reported_spans"] = reported, "report.spans"
    annotated = _remove_document_spans(
        documents.drop(*output_cols), thresholds, max_snippets
    )
    return annotated.select(
        "row.*", *(col(field).alias(name) for name, field in output_cols.items())
    )


def strip_repeated_spans(
    documents: DataFrame, passage: PassageThresholds = PassageThresholds()
) -> DataFrame:
    """Remove the spans found by :func:`annotate_repeated_spans` from ``text``, adding no columns.

    Partially removed UTF-8 characters are dropped, as are rows whose entire text was removed.
    """
    thresholds = {"cut": passage}
    annotated = _remove_document_spans(
        documents, thresholds, MAX_SNIPPETS_PER_ANCHOR, whole_characters=True
    )
    is_unchanged = F.size("cut.spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("cut.kept").cast("string"))
    remaining = annotated.where(is_unchanged | (octet_length("cut.kept") > 0))
    return remaining.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_document_spans(
    documents: DataFrame,
    thresholds: Mapping[str, PassageThresholds],
    max_snippets: int,
    whole_characters: bool = False,
) -> DataFrame:
    """Return documents as ``row`` structs, plus a (spans, kept) struct per ``thresholds`` key."""
    # Match the stored keys' exact type so that joining on them can reuse a shuffle of the texts.
    key = document_key().cast(KEY_TYPE).alias("key")
    texts = documents.select(key, text_or_empty().cast("binary").alias("content"))
    spans_by_window = _find_merged_spans(
        texts, (passage.min_bytes for passage in thresholds.values()), max_snippets
    )
    span_dfs, removal_cols = [], []
    for name, passage in thresholds.items():
        span_dfs.append(spans_by_window[passage.min_bytes].toDF("key", name))
        removal_cols.append(
            _span_removal_column(name, passage, whole_characters).alias(name)
        )
    joined_spans = reduce(lambda left, right: left.join(right, "key", "full"), span_dfs)
    return join_by_document_key(documents, joined_spans, "left").select(
        "row", *removal_cols
    )


def _find_merged_spans(
    texts: DataFrame, window_sizes: Iterable[int], max_snippets: int
) -> dict[int, DataFrame]:
    """For each window size, return the merged spans (``covered``) of every ``key`` with repeats."""
    anchor_widths = {
        size: sorted({max(size // 4, 1), size - size // 20, size})
        for size in window_sizes
    }
    spans_by_window = {}
    for window, spans in _find_repeated_spans(
        texts, anchor_widths, max_snippets
    ).items():
        runs = spans.groupBy("key").agg(
            collect_set(struct("start", "end")).alias("runs")
        )
        merged = map_batches(
            runs, _merge_runs, f"key {KEY_TYPE}, covered {_SPANS_TYPE}"
        )
        spans_by_window[window] = store(merged, "repeats").rows
    return spans_by_window


def _merge_runs(batches: Batches) -> Iterator[Columns]:
    def merge_row(runs: pa.ListScalar) -> list[tuple[int, int]]:
        starts, ends = merge_spans(
            *(bounds.to_numpy() for bounds in runs.values.flatten())
        )
        return list(zip(starts.tolist(), ends.tolist(), strict=True))

    for batch in batches:
        yield batch["key"], list(map(merge_row, batch["runs"]))


def _span_removal_column(
    covered: str, passage: PassageThresholds, whole_characters: bool
) -> Column:
    spark_type = DataType.fromDDL(f"spans {_SPANS_TYPE}, kept binary")
    arrow_type = to_arrow_type(spark_type)
    remove_row_spans = partial(
        _remove_spans, passage=passage, whole_characters=whole_characters
    )

    def remove_batch_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_row_spans, contents.fill_null(b"").to_pylist(), spans),
            arrow_type,
        )

    # Mark as nondeterministic so that a downstream filter does not make Spark run the UDF twice.
    removal_udf = arrow_udf(remove_batch_spans, spark_type).asNondeterministic()
    return removal_udf(col("row.text").cast("binary"), covered)


def _remove_spans(
    content: bytes,
    covered: pa.ListScalar,
    passage: PassageThresholds,
    whole_characters: bool,
) -> tuple[list[tuple[int, int]], bytes]:
    if not covered.is_valid:
        return [], content
    merged_spans = zip(
        *(bounds.to_pylist() for bounds in covered.values.flatten()), strict=True
    )
    spans = [
        (start, end) for start, end in merged_spans if passage.takes(content[start:end])
    ]
    offsets = [0, *(offset for span in spans for offset in span), len(content)]
    parts = [
        content[start:end]
        for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return spans, b"".join(parts)


def _find_repeated_spans(
    texts: DataFrame, anchor_widths: Mapping[int, Sequence[int]], max_snippets: int
) -> dict[int, DataFrame]:
    """For each window size, return the repeated spans in ``content`` as (key, start, end) rows.

    Each size in ``anchor_widths`` is searched separately, but the texts are shuffled only once.
    """
    candidates = {}
    distinct_snippets = {}
    requests = {}
    spans_by_window = {}
    for window, (width, *remaining_widths) in anchor_widths.items():
        candidates[window] = _find_candidate_snippets(texts, window, width)
        distinct_snippets[window] = _deduplicate_snippets(candidates[window])
        requests[window] = _select_snippets_to_fetch(
            distinct_snippets[window],
            max_snippets,
            can_shard_again=bool(remaining_widths),
        )
    snippet_table = _fetch_snippets(texts, requests)
    for window, (_, *remaining_widths) in anchor_widths.items():
        snippet_spans = _search_shards(
            snippet_table, window, remaining_widths, max_snippets
        )
        spans_by_window[window] = _map_spans_to_texts(
            candidates[window], distinct_snippets[window], snippet_spans
        )
    snippet_table.discard()
    return spans_by_window


def _find_candidate_snippets(
    texts: DataFrame, window: int, anchor_width: int
) -> DataFrame:
    """Find snippets that may contain a repeat. Those not marked ``to_sort`` are exact duplicates.

    To limit skew, only the first snippet of an anchor in each batch is shuffled, so even the most
    frequent anchor sends just one row per batch to a task. The others are always candidates.
    """
    snippets = map_batches(
        texts,
        partial(_compute_snippet_metadata, window=window, anchor_width=anchor_width),
        f"""key {KEY_TYPE}, offset int, size int, anchor long, digest long, recurs boolean,
            is_first boolean""",
    )
    snippets = store(snippets, "snippets")
    by_anchor = Window.partitionBy("anchor")
    digests_differ = F.min("digest").over(by_anchor) != F.max("digest").over(by_anchor)
    first_snippets = snippets.rows.where("is_first").withColumns(
        {
            "shared": count("*").over(by_anchor) > 1,
            "to_sort": digests_differ | F.max("recurs").over(by_anchor),
        }
    )
    other_snippets = snippets.rows.where("NOT is_first").withColumn(
        "to_sort", lit(True)
    )
    candidates = (
        first_snippets.where("shared OR to_sort")
        .drop("shared")
        .unionByName(other_snippets)
    )
    candidates = store(candidates.drop("recurs", "is_first"), "suspects").rows
    snippets.discard()
    return candidates


def _deduplicate_snippets(candidates: DataFrame) -> DataFrame:
    """Deduplicate ``to_sort`` snippets, keeping a count (``copies``) and a location (``place``)."""
    grouped = candidates.where("to_sort").groupBy(*_SNIPPET_KEYS, "size")
    location = F.min(struct("key", "offset")).alias("place")
    return store(grouped.agg(count("*").alias("copies"), location), "variants").rows


def _select_snippets_to_fetch(
    distinct_snippets: DataFrame, max_snippets: int, can_shard_again: bool
) -> DataFrame:
    """Select the snippets of every shard in which at least one snippet has no duplicate.

    ``crowded`` flags oversized shards that will be resharded.
    """
    needs_resharding = ((count("*") > max_snippets) & lit(can_shard_again)).alias(
        "crowded"
    )
    shards = distinct_snippets.groupBy("anchor").agg(
        needs_resharding, expr("min(copies) = 1 AS is_open")
    )
    selected = skew_join(distinct_snippets, shards.where("is_open"), "anchor")
    return selected.select("place.*", "size", *_SNIPPET_KEYS, "crowded")


def _fetch_snippets(
    texts: DataFrame, requests: Mapping[int, DataFrame]
) -> ScratchTable:
    """Extract the requested snippets for all window sizes in a single pass over the texts."""
    requests_by_key = (
        union_all(
            df.withColumn("window", lit(window)) for window, df in requests.items()
        )
        .select(
            "key",
            struct("offset", "size", "window", *_SNIPPET_KEYS, "crowded").alias(
                "snippet"
            ),
        )
        .groupBy("key")
        .agg(collect_list("snippet").alias("wanted"))
    )
    snippets = map_batches(
        texts.dropDuplicates(["key"]).join(requests_by_key, "key").drop("key"),
        _extract_snippets,
        "window int, anchor long, digest long, crowded boolean, content binary",
    )
    windows_to_reshard = collect_set(when(col("crowded"), col("window")))
    return store(snippets, "snippet-bytes", crowded_windows=windows_to_reshard)


def _search_shards(
    snippet_table: ScratchTable,
    window: int,
    remaining_widths: Sequence[int],
    max_snippets: int,
) -> DataFrame:
    """Find the spans that repeat among the fetched snippets of one window size."""
    snippets = snippet_table.rows.where(col("window") == window)
    shards = repartition_for_parallelism(
        snippets.where("NOT crowded").select(*_SNIPPET_KEYS, "content"), "anchor"
    )
    shard_spans = map_batches(
        shards.sortWithinPartitions("anchor"),
        partial(_search_suffix_arrays, window=window),
        "anchor long, digest long, start int, end int",
    )
    span_dfs = [store(shard_spans, "repeats-in-shards").rows]
    if window in snippet_table.metrics["crowded_windows"]:
        snippet_texts = snippets.where("crowded").selectExpr(
            "named_struct('id', anchor, 'hash', digest) AS key", "content"
        )
        resharded_spans = _find_repeated_spans(
            snippet_texts, {window: remaining_widths}, max_snippets
        )[window]
        span_dfs.append(
            resharded_spans.selectExpr(
                "key.id AS anchor", "key.hash AS digest", "start", "end"
            )
        )
    return union_all(span_dfs)


def _map_spans_to_texts(
    candidates: DataFrame, distinct_snippets: DataFrame, snippet_spans: DataFrame
) -> DataFrame:
    """Map duplicate snippets and snippet-relative spans to byte offsets in the source texts."""
    full_span = "0 AS start", "size AS end"
    spans = (
        distinct_snippets.where("copies > 1")
        .selectExpr(*_SNIPPET_KEYS, *full_span)
        .union(snippet_spans)
    )
    exact_duplicates = candidates.where("NOT to_sort").selectExpr("*", *full_span)
    occurrences = exact_duplicates.unionByName(
        skew_join(candidates.where("to_sort"), spans, _SNIPPET_KEYS)
    )
    return occurrences.selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _compute_snippet_metadata(
    batches: Batches, window: int, anchor_width: int
) -> Iterator[Columns]:
    """Yield each snippet's key and metadata, flagging the first snippet per anchor in each batch.

    ``recurs`` is set if an anchor has several snippets in the batch, so the first can represent all.
    """
    for batch in batches:
        parts = (
            _split_into_snippets(chunk, window, anchor_width)
            for chunk in iter_text_chunks(batch["content"])
        )
        row_indices, offsets, sizes, anchors, digests, recurs = map(
            np.hstack, zip(*parts, strict=True)
        )
        first_indices, inverse = distinct(anchors.view(np.uint64))
        is_first = first_indices[inverse] == np.arange(len(anchors))
        recurs |= np.bincount(inverse)[inverse] > 1
        columns = offsets, sizes, anchors, digests, recurs, is_first
        # Emit the two groups separately so that a filter on is_first can skip Parquet pages.
        for mask in (is_first, ~is_first):
            yield batch["key"].take(row_indices[mask]), *(
                column[mask] for column in columns
            )


def _split_into_snippets(chunk: TextChunk, window: int, anchor_width: int) -> Columns:
    """Return each snippet's row, offset, size, anchor, digest and whether its anchor recurs.

    Recurrence is checked within the chunk. Windows can repeat within a single snippet only if its
    anchor occurs at least twice in it.
    """
    hashes = RollingHasher(chunk.data).windows(anchor_width)
    min_hashes = _sliding_minimum(hashes, window - anchor_width + 1)
    window_ends = np.maximum(chunk.offsets[1:] - window + 1, chunk.offsets[:-1])
    bounds = np.unique(np.hstack([run_offsets(min_hashes), chunk.offsets, window_ends]))
    text_indices = np.searchsorted(chunk.offsets, bounds[:-1], "right") - 1
    n_parts = -(-np.diff(bounds) // _MAX_SNIPPET_WINDOWS) * (
        bounds[:-1] < window_ends[text_indices]
    )
    starts = (
        np.repeat(bounds[:-1], n_parts)
        + concat_ranges(0, n_parts) * _MAX_SNIPPET_WINDOWS
    )
    ends = (
        np.minimum(np.repeat(bounds[1:], n_parts), starts + _MAX_SNIPPET_WINDOWS)
        + window
        - 1
    )
    text_indices = np.repeat(text_indices, n_parts)
    anchors = min_hashes[starts]

    content = memoryview(chunk.data)
    snippets = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, snippets), np.uint64, len(starts)
    )
    sorted_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    recurs = (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )
    locations = (
        chunk.rows.start + text_indices,
        starts - chunk.offsets[text_indices],
        ends - starts,
    )
    return *locations, anchors.view(np.int64), digests.view(np.int64), recurs


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_snippets(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["content"], 4 * CHUNK_BYTES):
            requests = batch["wanted"][chunk.rows]
            offset, size, *metadata = requests.flatten().flatten()
            starts = (
                np.repeat(chunk.offsets[:-1], requests.value_lengths())
                + offset.to_numpy()
            )
            slices = map(slice, starts.tolist(), (starts + size.to_numpy()).tolist())
            yield *metadata, list(map(chunk.data.tobytes().__getitem__, slices))


def _search_suffix_arrays(batches: Batches, window: int) -> Iterator[Columns]:
    for shard in rebatch_by_group(batches, "anchor", "content", CHUNK_BYTES):
        text, offsets, _ = to_text_chunk(shard["content"])
        order = suffix_array(
            text, concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
        )
        is_repeated = np.zeros(len(text), bool)
        match_indices = np.flatnonzero(_shares_prefix_with_next(text, order, window))
        is_repeated[order[match_indices]] = is_repeated[order[match_indices + 1]] = True
        starts, ends = find_true_runs(is_repeated)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        spans = starts - offsets[row_indices], ends - offsets[row_indices] + window - 1
        yield shard["anchor"].take(row_indices), shard["digest"].take(
            row_indices
        ), *spans


def _shares_prefix_with_next(
    text: np.ndarray, order: np.ndarray, window: int
) -> np.ndarray:
    """Check whether each suffix shares its first ``window`` bytes with the next in ``order``."""
    windows = sliding_window_view(text, window)
    batch_size = max(_COMPARISON_BATCH_BYTES // window, 1)
    is_match = np.zeros(len(order) - 1, bool)
    for start in range(0, len(is_match), batch_size):
        prefixes = windows[order[start : start + batch_size + 1]]
        is_match[start : start + batch_size] = (prefixes[1:] == prefixes[:-1]).all(
            axis=1
        )
    return is_match
