"""Compute exact SentencePiece BPE token counts for every text prefix using dynamic programming.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*, meaning
that encoding their concatenation yields the same two tokens. The last token of a prefix is thus
the unique token ending there that is compatible with the last token of the preceding prefix, and

    count[end] = count[end - token length] + token cost.

No token spans two characters that are never adjacent in the vocabulary. Texts are split into
*segments* at these boundaries, and the recurrence is evaluated once per distinct segment,
vectorised across segments.
"""

from functools import lru_cache

import numpy as np
import sentencepiece

from postalmanac.llm.arrays import (
    HashIndex,
    RollingHasher,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from postalmanac.llm.texts import TextChunk, space_prefixed_code_points

_SPACE = "▁"
_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 21
# Longer segments are too rare to benefit from vectorisation and are processed individually.
_MAX_STEPPED_SEGMENT_LENGTH = 48


class PrefixTokenCounter:
    """Counts prefix tokens for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        reserved_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in reserved_checks)
        ]
        ranks = np.unique([-sp.get_score(i) for i in ids], return_inverse=True)[1]
        self._rank = dict(zip(sp.id_to_piece(ids), ranks.tolist(), strict=True))

        # Token 0 represents all out-of-vocabulary characters; known characters take the next IDs.
        characters = sorted({character for piece in self._rank for character in piece})
        histories = {piece: self._merges(piece) for piece in (*characters, *self._rank)}
        histories = {
            piece: steps for piece, steps in histories.items() if len(steps[-1][0]) == 1
        }
        self._token = {piece: token_id for token_id, piece in enumerate(histories, 1)}
        self._longest = max(map(len, histories))
        self._index_characters(characters)
        self._index_tokens(list(histories))
        self._index_merges(histories)
        self._memo = np.zeros(2**_CACHE_BITS, np.int64)
        self._stay_apart = lru_cache(2**16)(self._encodes_apart)

    def _merges(self, text: str) -> list[tuple[list[str], int]]:
        """Return the BPE merge history as (symbols, next merge rank), including the final state."""
        symbols, steps = list(text), []
        while True:
            ranks = [
                self._rank.get(a + b, _NO_MERGE_RANK)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_rank = min(ranks, default=_NO_MERGE_RANK)
            steps.append((symbols, best_rank))
            if best_rank == _NO_MERGE_RANK:
                return steps
            idx = ranks.index(best_rank)
            symbols = [
                *symbols[:idx],
                symbols[idx] + symbols[idx + 1],
                *symbols[idx + 2 :],
            ]

    def _encodes_apart(self, left: str, right: str) -> bool:
        return self._merges(left + right)[-1][0] == [left, right]

    def _index_characters(self, characters: list[str]) -> None:
        self._characters = np.array(["", *characters], object)
        self._symbol = np.zeros(0x110000, np.int32)
        self._symbol[list(map(ord, characters))] = np.arange(1, len(characters) + 1)
        self._symbol[ord(" ")] = self._symbol[ord(_SPACE)]
        self._cost = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], range(0x110000), "right"
        )
        self._cost = self._cost.astype(np.int8)
        self._cost[[ord(piece) for piece in self._rank if len(piece) == 1]] = 1
        self._neighbours = np.zeros((len(self._characters),) * 2, bool)
        for left, right in {
            pair for piece in self._rank for pair in zip(piece, piece[1:])
        }:
            self._neighbours[self._token[left], self._token[right]] = True

    def _index_tokens(self, pieces: list[str]) -> None:
        symbols = self._symbol[
            np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ]
        bounds = lengths_to_offsets(np.array([len(piece) for piece in pieces]))
        hashes = RollingHasher(symbols).spans(bounds[:-1], bounds[1:])
        self._spellings = HashIndex(hashes)
        self._token_of_spelling = np.append(np.argsort(hashes) + 1, 0)

    def _index_merges(self, histories: dict[str, list[tuple[list[str], int]]]) -> None:
        """Index each token's first symbol, last symbol and next merge rank at every merge step."""
        shape = len(histories) + 1, self._longest
        self._first, self._last, self._next = (
            np.zeros(shape, np.int32) for _ in range(3)
        )
        pair_ranks = {}
        for piece, steps in histories.items():
            for step, (symbols, rank) in enumerate(steps):
                idx = self._token[piece], step
                self._first[idx], self._last[idx] = (
                    self._token[symbols[0]],
                    self._token[symbols[-1]],
                )
                self._next[idx] = rank
            for split in range(1, len(piece)):
                if piece[:split] in self._token and piece[split:] in self._token:
                    pair_key = (
                        self._token[piece[:split]] << 31 | self._token[piece[split:]]
                    )
                    pair_ranks[pair_key] = self._rank[piece]
        hashes = mix64(np.array(list(pair_ranks), np.uint64))
        self._pairs = HashIndex(hashes)
        self._rank_of_pair = np.append(
            np.array(list(pair_ranks.values()))[np.argsort(hashes)], _NO_MERGE_RANK
        )

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 31 | right
        slots = (mix64(pair_keys.view(np.uint64)) >> (64 - _CACHE_BITS)).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = pair_keys[misses] << 1 | self._replay(
            left[misses], right[misses]
        )
        self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and return True where no cross-boundary merge takes priority."""
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._longest
        right = right * self._longest
        while len(pending):
            boundary_keys = self._last.take(left).astype(
                np.int64
            ) << 31 | self._first.take(right)
            cross_rank = self._rank_of_pair[
                self._pairs.find(mix64(boundary_keys.view(np.uint64)))
            ]
            left_rank = self._next.take(left)
            right_rank = self._next.take(right)
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            compatible[pending[merges_across]] = False
            active = ~merges_across & (
                np.minimum(left_rank, right_rank) != _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            left = left[active]
            right = right[active]
            pending = pending[active]
        return compatible

    def prefix_counts(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of token counts for each text's first 0, 1, 2, ... characters."""
        code_points, offsets = space_prefixed_code_points(chunk)
        symbols = self._symbol.take(code_points)
        can_merge = np.zeros(len(code_points) + 1, bool)
        can_merge[1:-1] = self._neighbours.take(
            symbols[:-1] * len(self._neighbours) + symbols[1:]
        )
        can_merge[offsets] = False
        bounds = np.flatnonzero(~can_merge)
        lengths = np.diff(bounds)
        first, inverse = distinct(
            RollingHasher(code_points).spans(bounds[:-1], bounds[1:])
        )
        distinct_offsets = lengths_to_offsets(lengths[first])
        distinct_code_points = code_points[concat_ranges(bounds[first], lengths[first])]
        counts = self._count_segments(distinct_code_points, distinct_offsets)

        deltas = np.diff(counts, prepend=0).astype(np.int32)
        deltas[distinct_offsets[:-1]] = counts[distinct_offsets[:-1]]
        deltas = deltas.take(concat_ranges(distinct_offsets[inverse], lengths))
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        token_counts = np.cumsum(deltas, dtype=np.int32)
        # The leading space is SentencePiece's dummy prefix, which is not added to empty text.
        token_counts[offsets[:-1]] = 0
        return token_counts, offsets

    def _count_segments(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the token count of every non-empty prefix of each segment."""
        symbols = self._symbol.take(code_points)
        costs = self._cost.take(code_points)
        hasher = RollingHasher(symbols)
        counts = np.zeros(len(code_points), np.int64)
        last_token = np.zeros(len(code_points), np.int64)
        starts, lengths = offsets[:-1], np.diff(offsets)
        counts[starts], last_token[starts] = costs[starts], symbols[starts]
        is_short = lengths <= _MAX_STEPPED_SEGMENT_LENGTH
        for segment in map(slice, starts[~is_short], offsets[1:][~is_short]):
            text = "".join(self._characters[symbols[segment]])
            counts[segment] = self._count_one_segment(text, costs[segment].tolist())

        starts = starts[is_short]
        lengths = lengths[is_short]
        for prefix_length in range(2, lengths.max(initial=0) + 1):
            starts = starts[lengths >= prefix_length]
            lengths = lengths[lengths >= prefix_length]
            ends = starts + prefix_length
            for length in range(1, min(prefix_length, self._longest) + 1):
                hash_idx = self._spellings.find(hasher.spans(ends - length, ends))
                tokens = self._token_of_spelling[hash_idx]
                hits, previous_counts = np.flatnonzero(tokens), 0
                if length < prefix_length:
                    hits = hits[
                        self._compatible(
                            last_token[ends[hits] - length - 1], tokens[hits]
                        )
                    ]
                    previous_counts = counts[ends[hits] - length - 1]
                idx = ends[hits] - 1
                counts[idx] = previous_counts + (costs[idx] if length == 1 else 1)
                last_token[idx] = tokens[hits]
                if not len(ends := np.delete(ends, hits)):
                    break
        return counts

    def _count_one_segment(self, text: str, costs: list[int]) -> list[int]:
        counts, last_token = [0], [""]
        for end in range(1, len(text) + 1):
            start = next(
                start
                for start in range(end - 1, max(end - self._longest, 0) - 1, -1)
                if text[start:end] in self._token
                and (start == 0 or self._stay_apart(last_token[start], text[start:end]))
            )
            counts.append(counts[start] + (costs[start] if end - start == 1 else 1))
            last_token.append(text[start:end])
        return counts[1:]
