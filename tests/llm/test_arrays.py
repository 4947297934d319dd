import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postalmanac.llm.arrays import HashIndex, merge_spans, stable_argsort
from postalmanac.llm.runtime import rebatch_by_group
from postalmanac.llm.texts import tokenize_column
from tests.llm.corpora import reference_tokenize

no_deadline = settings(deadline=None, database=None)
hashes = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)).map(
    lambda values: np.array(values, np.uint64)
)


@no_deadline
@given(hashes, hashes)
def test_argsort_and_lookup_handle_skewed_hashes(keys, extra_keys):
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    ranks = {key: rank for rank, key in enumerate(sorted(set(keys.tolist())))}
    queries = np.append(keys, extra_keys)
    assert HashIndex(keys).find(queries).tolist() == [
        ranks.get(key, -1) for key in queries.tolist()
    ]


@no_deadline
@given(st.lists(st.none() | st.text("aB9 -_é\n\x00"), min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    tokens = tokenize_column(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in reference_tokenize(text)]
    assert np.diff(tokens.offsets).tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]
    pairs = set(zip(expected, tokens.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(tokens.hashes.tolist()))


def test_thue_morse_words_do_not_collide():
    words = [
        "".join(letters[n.bit_count() % 2] for n in range(4096))
        for letters in ("ab", "ba")
    ]
    assert len(set(tokenize_column(pa.array(words)).hashes)) == 2


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([8, 0, 1, 4, 12]), np.array([9, 4, 2, 6, 13]))
    assert (starts.tolist(), ends.tolist()) == ([0, 8, 12], [6, 9, 13])


def test_rebatching_does_not_split_groups():
    table = pa.table({"key": [1, 1, 2, 2, 2, 2, 2, 3, 4], "content": ["abc"] * 9})
    batches = rebatch_by_group(iter(table.to_batches(2)), "key", "content", 8)
    assert [batch["key"].to_pylist() for batch in batches] == [[1, 1], [2] * 5, [3, 4]]
