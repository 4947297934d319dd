"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a table of *segments*. Each segment covers a few megabytes of whole documents, numbers
their words consecutively, and stores a sorted posting list of positions for each term. Because the
index is partitioned by document rather than by term, building it needs no shuffle, postings for
frequent terms are spread across segments, and each segment can be queried independently. Terms are
64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from postalmanac.llm.arrays import (
    HashIndex,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    iter_chunk_slices,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from postalmanac.llm.runtime import (
    KEY_TYPE,
    Batches,
    Columns,
    document_key,
    list_array,
    map_batches,
    store,
)
from postalmanac.llm.texts import tokenize_column, iter_text_chunks, word_windows
from postalmanac.operators.relational import union_all

SEGMENT_BYTES = 2 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20
"""Approximate bytes of query text per broadcast."""

_CANDIDATE_BATCH_SIZE = 2**20
_POSITION_BITS = 32
_POSITION_DTYPE = np.dtype("<u4")
_TERM_DTYPE = np.dtype("<u8")


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the index segments in scratch storage. Write them elsewhere to retain them.

    Each row has a unique ``segment`` ID, its ``documents`` with their ``key`` and ``n_words``,
    and the binary-encoded ``terms``, ``list_lengths`` and ``postings``.
    """

    def build_segments(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], segment_bytes):
                yield _build_segment(batch[chunk.rows])

    index = map_batches(
        documents.select(document_key(), "text"),
        build_segments,
        f"documents array<struct<key: {KEY_TYPE}, n_words: long>>,"
        " terms binary, list_lengths binary, postings binary",
    )
    return store(
        index.withColumn("segment", monotonically_increasing_id()), "phrase-index"
    ).rows


def _build_segment(documents: pa.RecordBatch) -> Columns:
    tokens = tokenize_column(documents["text"])
    postings = stable_argsort(tokens.hashes)
    list_offsets = run_offsets(tokens.hashes[postings])
    doc_metadata = pa.StructArray.from_arrays(
        [documents["key"], np.diff(tokens.offsets)], ["key", "n_words"]
    )
    return (
        list_array(doc_metadata, np.array([0, len(doc_metadata)])),
        [tokens.hashes[postings[list_offsets[:-1]]].astype(_TERM_DTYPE).tobytes()],
        [np.diff(list_offsets).astype(_POSITION_DTYPE).tobytes()],
        [postings.astype(_POSITION_DTYPE).tobytes()],
    )


class _Postings:
    """A segment's posting lists, stored as sorted (term ID, position) keys for binary search."""

    def __init__(self, segment: pa.RecordBatch):
        def decode_column(name: str, dtype: np.dtype) -> np.ndarray:
            return np.frombuffer(segment[name][0].as_py(), dtype)

        self.terms = HashIndex(decode_column("terms", _TERM_DTYPE))
        self.list_offsets = lengths_to_offsets(
            decode_column("list_lengths", _POSITION_DTYPE)
        )
        self.positions = decode_column("postings", _POSITION_DTYPE).astype(np.int64)
        self.document_offsets = lengths_to_offsets(
            segment["n_words"][0].values.to_numpy()
        )
        keys = (parent_indices(self.list_offsets) << _POSITION_BITS) + self.positions
        self._keys = np.r_[-(2**62), keys, 2**62]

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is far past the end of the segment.
        """
        base = terms << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, base + positions)] - base

    def last_until(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before the given position.

        If there is none, the result is a large negative value.
        """
        base = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base + positions, "right") - 1]
            - base
        )

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_offsets, positions, "right") - 1


def _find_phrase_occurrences(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as (phrase indices, first positions, last positions).

    Each row of ``phrases`` holds the term IDs of one phrase.
    """
    frequencies = np.diff(postings.list_offsets)[phrases]
    by_rarity = np.argsort(frequencies, axis=1)
    n_candidates = frequencies.min(axis=1)
    for batch_slice in iter_chunk_slices(
        lengths_to_offsets(n_candidates), _CANDIDATE_BATCH_SIZE
    ):
        rows = np.arange(batch_slice.start, batch_slice.stop)
        rarest_list_starts = postings.list_offsets[phrases[rows, by_rarity[rows, 0]]]
        anchor = postings.positions[
            concat_ranges(rarest_list_starts, n_candidates[batch_slice])
        ]
        rows = np.repeat(rows, n_candidates[batch_slice])
        for rank in range(1, phrases.shape[1]):
            offset = by_rarity[rows, rank]
            expected = anchor + offset - by_rarity[rows, 0]
            in_range = (
                postings.first_from(phrases[rows, offset], expected - slop)
                <= expected + slop
            )
            rows, anchor = rows[in_range], anchor[in_range]
        first, last = _find_shortest_spans(
            postings, phrases[rows], by_rarity[rows, 0], anchor, slop
        )
        is_match = last - first < phrases.shape[1] + slop
        is_match &= postings.document_of(first) == postings.document_of(last)
        yield rows[is_match], first[is_match], last[is_match]


def _find_shortest_spans(
    postings: _Postings,
    phrases: np.ndarray,
    offset: np.ndarray,
    anchor: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest span with all terms in order, given term ``offset`` at ``anchor``."""
    width = phrases.shape[1]
    if slop == 0:
        return anchor - offset, anchor - offset + width - 1
    sentinel = 2 ** (_POSITION_BITS - 2)

    def find_earliest_end(
        position: np.ndarray, start_idx: np.ndarray | int
    ) -> np.ndarray:
        for term_idx in range(1, width):
            next_pos = postings.first_from(phrases[:, term_idx], position + 1).clip(
                max=sentinel
            )
            position = np.where(term_idx > start_idx, next_pos, position)
        return position

    first = find_earliest_end(anchor, offset)
    for term_idx in reversed(range(width - 1)):
        first = postings.last_until(phrases[:, term_idx], first - 1).clip(min=-sentinel)
    return first, find_earliest_end(first, 0)


class _QueryBlock:
    """A batch of query items, tokenized and split into sliding word windows."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        tokens = tokenize_column(items["text"])
        self._words = tokens.hashes
        self._starts, self._widths, offsets = word_windows(tokens.offsets, window)
        self._items = parent_indices(offsets)

    def search(
        self, postings: _Postings, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (item, document, start, end) arrays for the word spans matched by query windows."""
        terms = postings.terms.find(self._words)
        n_missing = lengths_to_offsets(terms < 0)
        has_all_terms = (
            n_missing[self._starts + self._widths] == n_missing[self._starts]
        )
        for width in np.unique(self._widths[has_all_terms]):
            windows = np.flatnonzero(has_all_terms & (self._widths == width))
            phrases = terms[self._starts[windows, None] + np.arange(width)]
            for phrase_idx, first, last in _find_phrase_occurrences(
                postings, phrases, slop
            ):
                yield _merge_match_spans(
                    postings, self._items[windows[phrase_idx]], first, last
                )


def _merge_match_spans(
    postings: _Postings, items: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge match spans per item and document, shifting groups apart to merge them in one pass."""
    shift = (items << _POSITION_BITS) + postings.document_of(first)
    starts, ends = merge_spans(first + shift, last + 1 + shift)
    items, positions = np.divmod(starts, 2**_POSITION_BITS)
    shifted_offsets = postings.document_offsets + np.arange(
        len(postings.document_offsets)
    )
    documents = np.searchsorted(shifted_offsets, positions, "right") - 1
    relative_starts = positions - shifted_offsets[documents]
    return items, documents, relative_starts, relative_starts + ends - starts


def _search_segments(
    batches: Batches, block: Broadcast, slop: int
) -> Iterator[Columns]:
    for batch in batches:
        for row, segment in enumerate(batch["segment"].to_pylist()):
            for items, *span_columns in block.value.search(
                _Postings(batch[row : row + 1]), slop
            ):
                yield block.value.item_ids.take(items), np.full(
                    len(items), segment
                ), *span_columns


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words from each query item.

    Items shorter than ``window`` are matched whole. With ``slop``, a match is a shortest span
    containing the window's words in order with at most ``slop`` other words between them. Matches
    never cross document boundaries.

    Each result row gives a word span, ``start`` to ``end`` (exclusive), covered by matches of
    ``item_id`` in the document at index ``document`` of ``segment``. Spans may overlap. ``item_id``
    is cast to a string, and null becomes an empty string. Items are broadcast one block at a time,
    so there is no limit on their number.
    """
    spark = index.sparkSession
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    size = F.sum(octet_length("text") + octet_length("item_id") + 16)
    queries = store(
        items.select(item_id, "text").dropna().distinct(), "query-items", size=size
    )
    n_blocks = math.ceil((queries.metrics["size"] or 0) / block_bytes)
    segments = index.withColumn("n_words", col("documents.n_words")).drop("documents")
    schema = "item_id string, segment long, document int, start int, end int"
    match_dfs = [spark.createDataFrame([], schema).limit(0)]
    for block_id in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        if len(block_items := queries.rows.filter(in_block).toArrow()):
            block = spark.sparkContext.broadcast(_QueryBlock(block_items, window))
            search = partial(_search_segments, block=block, slop=slop)
            match_dfs.append(
                store(map_batches(segments, search, schema), "matches").rows
            )
            block.unpersist()
    queries.discard()
    return union_all(match_dfs)
