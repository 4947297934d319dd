"""Array helpers for the work inside tasks: ragged arrays, 64-bit hashes and look-ups.

A ragged array is a flat array with ``offsets``: part ``i`` lies at ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 2**19
# Polynomial hashes modulo 2**64 have known collisions among long strings.
_MAX_POLYNOMIAL_SPAN = 128


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The part that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each part; zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all columns stay the same."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gap = starts[1:] > ends[:-1]
    return starts[np.append(True, gap)], ends[np.append(gap, True)]


def iter_chunk_slices(
    offsets: np.ndarray, size: int, max_parts: int = 2**31
) -> Iterator[slice]:
    """Consecutive parts with at most ``size`` elements in all; a larger part comes alone."""
    first, n_parts = 0, len(offsets) - 1
    while first < n_parts:
        fitting = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(fitting, first + 1), first + max_parts)
        yield slice(first, end)
        first = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Unsigned 64-bit values that depend on the seed alone, whatever the NumPy version."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _HASH_BASE + seed % 2**64)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """A stable argsort of well-mixed hashes, by a plain sort with the index in the low bits."""
    bits = len(hashes).bit_length()
    packed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & (2**bits - 1)).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        return order[np.argsort(ordered, kind="stable")]
    return order


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash first occurs, and which of them each hash is."""
    order = stable_argsort(hashes)
    offsets = run_offsets(hashes[order])
    which = np.empty(len(hashes), np.int64)
    which[order] = parent_indices(offsets)
    return order[offsets[:-1]], which


class HashIndex:
    """Finds well-mixed hashes among its sorted distinct ``keys``, in constant time each."""

    def __init__(self, hashes: np.ndarray):
        ordered = np.sort(hashes)
        self._keys = np.append(ordered[run_offsets(ordered)[:-1]], np.uint64(2**64 - 1))
        bits = len(self._keys).bit_length() + 1
        self._shift = 64 - bits
        sizes = np.bincount(
            (self.keys >> self._shift).view(np.int64), minlength=2**bits
        )
        self._first = lengths_to_offsets(sizes).astype(np.int32)

    @property
    def keys(self) -> np.ndarray:
        return self._keys[:-1]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the keys, or -1."""
        places = self._first.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        behind = np.flatnonzero(self._keys.take(places) < hashes)
        while len(behind):
            places[behind] += 1
            behind = behind[self._keys[places[behind]] < hashes[behind]]
        found = (self._keys.take(places) == hashes) & (places < len(self.keys))
        return (places + 1) * found - 1


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


_cached_powers = cache(_powers)


class RollingHasher:
    """Rolling hashes: equal stretches of ``values`` hash alike, in this array or any other."""

    def __init__(self, values: np.ndarray):
        self._values = values
        count = len(values) + 1
        powers = _powers if count > _CACHED_POWERS else _cached_powers
        self._inverses = powers(pow(_HASH_BASE, -1, 2**64), max(count, _CACHED_POWERS))
        self._sums = np.zeros(count, np.uint64)
        self._sums[1:] = values
        self._sums *= powers(_HASH_BASE, max(count, _CACHED_POWERS))[:count]
        np.cumsum(self._sums, out=self._sums)

    def windows(self, width: int) -> np.ndarray:
        """A hash of every ``width`` consecutive values. Only its high bits are well mixed."""
        count = max(len(self._sums) - width, 0)
        hashes = self._sums[width:] - self._sums[:count]
        hashes *= self._inverses[:count]
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A well-mixed hash of each half-open span."""
        lengths = ends - starts
        hashes = (
            self._sums.take(ends) - self._sums.take(starts)
        ) * self._inverses.take(starts)
        for span in np.flatnonzero(lengths > _MAX_POLYNOMIAL_SPAN):
            hashes[span] = xxhash.xxh3_64_intdigest(
                self._values[starts[span] : ends[span]]
            )
        return mix64(hashes + lengths.view(np.uint64))
