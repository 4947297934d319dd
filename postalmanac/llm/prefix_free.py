"""Build suffix arrays for repetitive text using prefix-free parsing (Boucher et al., 2019).

A rolling hash selects *trigger* strings. A *phrase* runs from one trigger through the next, the
*dictionary* holds the distinct phrases, and the *parse* is the text as a sequence of phrase IDs. No
phrase suffix longer than a trigger is a proper prefix of another, so text suffixes can be ordered
by phrase suffix and then by parse suffix. Only the dictionary and the parse need suffix sorting,
and both are small for repetitive text.
"""

from typing import NamedTuple

import numpy as np

from postalmanac.llm.arrays import RollingHasher, lengths_to_offsets, run_offsets

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 32


class PrefixFreeParse(NamedTuple):
    """The distinct phrases as a ragged array, with each occurrence's phrase ID and start offset."""

    dictionary: np.ndarray
    dictionary_offsets: np.ndarray
    parse: np.ndarray
    starts: np.ndarray


def parse_text(text: np.ndarray) -> PrefixFreeParse:
    """Split a byte array into phrases that overlap by one trigger string."""
    is_trigger = RollingHasher(text).windows(TRIGGER_BYTES) < 2**64 // MEAN_PHRASE_BYTES
    triggers = np.flatnonzero(is_trigger[1:]) + 1
    starts = np.append(0, triggers)
    ends = np.append(triggers + TRIGGER_BYTES, len(text))
    content, phrase_ids = text.tobytes(), {}
    phrases = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    parse = np.array(
        [phrase_ids.setdefault(phrase, len(phrase_ids)) for phrase in phrases]
    )
    lengths = np.fromiter(map(len, phrase_ids), np.int64)
    return PrefixFreeParse(
        np.frombuffer(b"".join(phrase_ids), np.uint8),
        lengths_to_offsets(lengths),
        parse,
        starts,
    )


def _sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative key-value pairs by key, bit-packing each into one integer if they fit."""
    value_bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (2**value_bits - 1)


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the strings' inverse suffix array by prefix doubling. Equal suffixes share a rank."""
    size = len(symbols)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max((63 - size.bit_length()) // symbol_bits, 1)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for i in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[i : i + size]
    excess_bits = np.maximum(prefix_length - remaining, 0) * symbol_bits
    keys, suffixes = _sort_pairs(keys >> excess_bits << excess_bits, np.arange(size))

    # ``suffixes`` holds the suffixes still tied, and ``slots`` their positions in the suffix array.
    # The extra entry in ``ranks`` is the end-of-string sentinel.
    ranks = np.zeros(size + 1, np.int32)
    slots = np.arange(1, size + 1)
    while len(suffixes):
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        group_ranks = np.repeat(slots[group_offsets[:-1]], group_sizes)
        ranks[suffixes] = group_ranks
        unresolved = (group_sizes > 1) & (
            remaining[suffixes[group_offsets[:-1]]] >= prefix_length
        )
        tied = np.flatnonzero(np.repeat(unresolved, group_sizes))
        suffixes, slots = suffixes[tied], slots[tied]
        next_ranks = ranks[
            np.where(
                remaining[suffixes] > prefix_length, suffixes + prefix_length, size
            )
        ]
        keys, suffixes = _sort_pairs(
            group_ranks[tied] * (size + 1) + next_ranks, suffixes
        )
        prefix_length *= 2
    return ranks[:size].astype(np.int64)


def suffix_array(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the given byte positions sorted by the lexicographic order of their suffixes."""
    if not len(positions):
        return positions
    dictionary, dictionary_offsets, parse, starts = parse_text(text)
    dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets)
    phrase_ranks = dictionary_ranks[dictionary_offsets[parse]]
    parse_ranks = np.append(suffix_ranks(phrase_ranks, np.array([0, len(parse)])), 0)

    idx = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        dictionary_offsets[parse[idx]] + positions - starts[idx]
    ]
    return _sort_pairs(
        phrase_suffix_ranks * len(parse_ranks) + parse_ranks[idx + 1], positions
    )[1]
