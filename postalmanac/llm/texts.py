"""Convert Arrow text columns to flat arrays of bytes, code points and words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postalmanac.llm.arrays import (
    RollingHasher,
    lengths_to_offsets,
    parent_indices,
    iter_chunk_slices,
    concat_ranges,
    run_offsets,
    stable_argsort,
)

CHUNK_BYTES = 2**18
ROW_BITS = 12
"""Sort key bits reserved for the row index. A chunk holds at most ``2**ROW_BITS`` texts."""

# Keep digits, letters and non-ASCII bytes, lowercasing A-Z. All other bytes map to 0 (separator).
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class TextChunk(NamedTuple):
    """The bytes of consecutive ``rows`` of a column, stored as a ragged array."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Word hashes and byte lengths, with ``offsets`` marking the boundaries between texts."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def to_text_chunk(texts: pa.Array | pa.ChunkedArray) -> TextChunk:
    """Convert a string or binary column to a single chunk, treating nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return TextChunk(content, bounds - bounds[0], slice(0, len(binary)))


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """Yield chunks of whole texts, small enough for their working arrays to fit in CPU cache."""
    data, offsets, _ = to_text_chunk(texts)
    for rows in iter_chunk_slices(offsets, chunk_bytes, 2**ROW_BITS):
        bounds = offsets[rows.start : rows.stop + 1]
        yield TextChunk(data[bounds[0] : bounds[-1]], bounds - bounds[0], rows)


def find_runs_within_texts(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def words(slab: TextChunk) -> Words:
    """Tokenize a chunk into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    normalized = np.frombuffer(slab.data.tobytes().translate(_WORD_BYTES), np.uint8)
    starts, ends = find_runs_within_texts(normalized != 0, slab.offsets)
    hashes = RollingHasher(normalized).spans(starts, ends)
    return Words(hashes, ends - starts, np.searchsorted(starts, slab.offsets))


def tokenize_column(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize every text in a column, which must have at least one row."""
    hashes, lengths, offsets = zip(*map(words, iter_text_chunks(texts)), strict=True)
    counts = np.concatenate([np.diff(bounds) for bounds in offsets])
    return Words(
        np.concatenate(hashes), np.concatenate(lengths), lengths_to_offsets(counts)
    )


def word_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and per-text offsets of all sliding windows of ``width`` words.

    A text with at least one but fewer than ``width`` words produces a single window.
    """
    n_words = np.diff(offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    lengths = np.repeat(np.minimum(n_words, width), counts)
    return concat_ranges(offsets[:-1], counts), lengths, lengths_to_offsets(counts)


def hash_shingles(tokens: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all :func:`word_windows` and their per-text offsets."""
    starts, lengths, offsets = word_windows(tokens.offsets, width)
    return RollingHasher(tokens.hashes).spans(starts, starts + lengths), offsets


def deduplicate_shingles(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs, sorted by hash."""
    hashes = hashes[offsets[0] : offsets[-1]]
    order = stable_argsort(hashes)
    hashes = hashes[order]
    text_indices = parent_indices(offsets)[order]
    first_indices = run_offsets(hashes, text_indices)[:-1]
    return hashes[first_indices], text_indices[first_indices]


def space_prefixed_code_points(slab: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a space and return the code points and per-text offsets."""
    content = slab.data.tobytes()
    bounds = slab.offsets.tolist()
    texts = [
        content[start:end].decode(errors="replace")
        for start, end in zip(bounds, bounds[1:])
    ]
    code_points = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
