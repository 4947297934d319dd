"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postalmanac.llm.arrays import (
    RollingHasher,
    distinct,
    lengths_to_offsets,
    concat_ranges,
)
from postalmanac.llm.runtime import Batches, Columns, list_array, map_batches
from postalmanac.llm.texts import (
    TextChunk,
    find_runs_within_texts,
    iter_text_chunks,
    to_text_chunk,
)

_CHUNK_BYTES = 2**19 - 1
_CACHE_BITS = 21
_CACHED_IDS = 7
_WORDS_PER_CALL = 256
_SEPARATOR = " \x01 "
_IS_PUNCTUATION = bytes(byte in b".,;:!?#$%&*)" for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 words... (é ́ ΟΔΟΣ) \v\f! e.g. a&b; yes!?"


class Encoder:
    """Encodes text chunks with a ``tokenizers`` model, without special tokens, padding or truncation.

    Models that drop whitespace and split on punctuation encode each word independently. For these,
    token IDs are stored in a fixed-size cache keyed by the word's 64-bit hash, and the tokenizer
    is called only on cache misses. All other models encode whole texts.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        words = _decode_spans(
            probe.encode(), *_word_spans(to_text_chunk(pa.array([probe])))
        )
        self._encodes_by_word = self._ids(probe) == [
            n for word in words for n in self._ids(word)
        ]
        self._separator = self._ids(_SEPARATOR)
        self._cached_words = np.zeros(2**_CACHE_BITS, np.uint64)
        id_dtype = np.min_scalar_type(max(self._library.get_vocab().values()))
        self._cached = np.zeros((2**_CACHE_BITS, 1 + _CACHED_IDS), id_dtype)

    def _ids(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of the chunk's texts as a ragged array of (IDs, offsets)."""
        content = chunk.data.tobytes()
        if not self._encodes_by_word:
            texts = _decode_spans(content, chunk.offsets[:-1], chunk.offsets[1:])
            ids = [np.array(self._ids(text), np.uint32) for text in texts]
            return np.hstack(ids), lengths_to_offsets(
                np.array([len(part) for part in ids])
            )

        starts, ends = _word_spans(chunk)
        hashes = RollingHasher(chunk.data).spans(starts, ends)
        first, inverse = distinct(hashes)
        buffer, offsets, counts = self._look_up(
            content, starts[first], ends[first], hashes[first]
        )
        ids = buffer.take(concat_ranges(offsets[inverse], counts[inverse]))
        return (
            ids,
            lengths_to_offsets(counts[inverse])[np.searchsorted(starts, chunk.offsets)],
        )

    def _look_up(
        self, content: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token ID buffer with each distinct word's offset and token count.

        Cache misses are encoded, then cached if they have at most ``_CACHED_IDS`` tokens.
        """
        slots = (hashes >> (64 - _CACHE_BITS)).view(np.int64)
        entries = self._cached[slots]
        counts = entries[:, 0].astype(np.int64)
        offsets = np.arange(len(slots)) * entries.shape[1] + 1
        misses = np.flatnonzero(self._cached_words[slots] != hashes)
        parts = [entries.ravel()]
        for batch in np.split(
            misses, range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL)
        ):
            ids, counts[batch] = self._encode_words(
                _decode_spans(content, starts[batch], ends[batch])
            )
            parts.append(ids)
        offsets[misses] = entries.size + lengths_to_offsets(counts[misses])[:-1]
        buffer = np.hstack([*parts, np.zeros(_CACHED_IDS, np.uint32)])

        to_cache = misses[counts[misses] <= _CACHED_IDS]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        self._cached_words[slots[to_cache]] = hashes[to_cache]
        self._cached[slots[to_cache], 0] = counts[to_cache]
        self._cached[slots[to_cache], 1:] = buffer[
            offsets[to_cache, None] + np.arange(_CACHED_IDS)
        ]
        return buffer, offsets, counts

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, Sequence[int]]:
        """Return the concatenated token IDs and the token count of each word.

        Uses one tokenizer call, falling back to one call per word if the separator is not a single
        token or also occurs in the words.
        """
        ids = np.array(self._ids(_SEPARATOR.join([*words, ""])), np.uint32)
        ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) == 1 and len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        encodings = [self._ids(word) for word in words]
        return np.array([n for ids in encodings for n in ids], np.uint32), list(
            map(len, encodings)
        )


def _word_spans(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return spans of non-whitespace bytes, also splitting where punctuation follows a letter."""
    tables = _IS_NON_WHITESPACE, _IS_LETTER, _IS_PUNCTUATION
    non_space, letter, punct = (
        np.frombuffer(chunk.data.tobytes().translate(t), bool) for t in tables
    )
    boundaries = np.append(chunk.offsets, np.flatnonzero(letter[:-1] & punct[1:]) + 1)
    return find_runs_within_texts(non_space, boundaries)


def _decode_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    spans = map(slice, starts.tolist(), ends.tolist())
    return [content[span].decode(errors="replace") for span in spans]


@lru_cache(1)
def _get_encoder(definition: str) -> Encoder:
    """Return a per-process encoder so that tasks in the same worker share its cache."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    eos_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    ``eos_id`` is appended to every document, so a null or empty one yields a piece of length one.
    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Duplicate
    rows produce duplicate pieces. The checksum covers the token IDs as little-endian 32-bit
    integers. Set ``keep_ids=False`` to omit ``ids`` and plan a packing without shuffling them.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = _get_encoder(definition.value).encode(chunk)
                ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                n_pieces = -(-sizes // capacity)
                rows = np.repeat(np.arange(len(sizes)), n_pieces)
                piece_idx = concat_ranges(0, n_pieces)
                lengths = np.minimum(sizes[rows] - piece_idx * capacity, capacity)
                bounds = lengths_to_offsets(lengths)
                checksums = [zlib.crc32(piece) for piece in np.split(ids, bounds[1:-1])]
                doc_ids = batch["doc_id"][chunk.rows].take(rows)
                columns = [doc_ids, piece_idx, piece_idx * capacity, lengths, checksums]
                yield [*columns, list_array(ids, bounds)] if keep_ids else columns

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    df = documents.select("doc_id", "text")
    return map_batches(
        df, tokenize_batches, f"{schema}, ids array<int>" if keep_ids else schema
    )
