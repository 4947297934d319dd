import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postalmanac.llm.jobs import PACKING_TOKENIZER
from postalmanac.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from postalmanac.llm.pieces import Encoder, tokenize_into_pieces
from postalmanac.llm.texts import to_text_chunk
from postalmanac.operators.relational import create_report_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    tokenizer_file,
    with_colliding_columns,
)
from tests.support import collect_rows


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = (n for n, load in enumerate(loads) if load + first <= capacity)
    candidates = [
        (*loads[:n], loads[n] + first, *loads[n + 1 :]) for n in feasible_bins
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in [*candidates, (*loads, first)]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=8), st.sampled_from([24, 25]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    assert loads.max() <= capacity
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= min_bin_count(lengths, capacity)
        <= len(loads)
    )


def test_lower_bound_exceeds_volume_bound_and_best_fit_picks_tightest_bin():
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert bin_count_lower_bound(np.array([75, 75, 75, 30, 30]), 100) == 4
    assert best_fit_decreasing(np.array([1, 5, 7, 4]), 10).tolist() == [1, 1, 0, 1]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_with_cold_and_warm_cache(name):
    rng = random.Random(3)
    parts = [*"ab Σİ1\n\t.,!'\x01\x1c\xa0\u2003\u0301)", "'s", "日本"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [random_text(1, 2000), "x" * 3000]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encoder = Encoder(tokenizer.to_str())
    for batch in (texts[-2:], texts, texts, [""]):
        ids, offsets = encoder.encode(to_text_chunk(pa.array(batch)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_assembled_sequences(spark):
    path = tokenizer_file(PACKING_TOKENIZER)
    capacity = 64
    rows = (
        [(n, random_text(n, n)) for n in range(40)]
        + [(50, "a " * 63), (51, "a " * 64)]
        + EDGE_CASE_ROWS
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), path, capacity, 1), capacity
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert max(map(len, sequences.values())) <= capacity

    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected[
                doc_id,
                piece,
                start,
                zlib.crc32(np.array(piece_tokens, "<u4")),
                piece_tokens,
            ] += 1
    placements_df = packed_df[
        "doc_id", "piece", "start", "ids_crc32", "sequence_id", "offset", "length"
    ]
    assert expected == Counter(
        (*piece, sequences[sequence_id][offset : offset + length])
        for *piece, sequence_id, offset, length in collect_rows(placements_df)
    )


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(4)
    lengths = [rng.randint(1, 70) for _ in range(600)]
    pieces_df = with_colliding_columns(
        create_report_df(spark, zip(lengths), "length long")
    )

    def count_sequences(max_exchanges):
        packed_df = pack_pieces(
            pieces_df, 100, partition_pieces=20, max_exchanges=max_exchanges
        )
        loads = defaultdict(int)
        for sequence_id, offset, length in sorted(
            collect_rows(packed_df["sequence_id", "offset", "length"])
        ):
            assert offset == loads[sequence_id]
            loads[sequence_id] += length
        assert max(loads.values()) <= 100 and sum(loads.values()) == sum(lengths)
        return len(loads)

    assert count_sequences(3) <= 1.02 * sum(lengths) / 100 < count_sequences(0)


def test_exchanges_continue_while_sequence_count_decreases(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 70) for _ in range(200)]
    pieces_df = create_report_df(spark, zip(lengths), "length long").coalesce(1)

    def compute_loads(**kwargs):
        packed_df = pack_pieces(pieces_df, 100, partition_pieces=4, **kwargs)
        return [
            load
            for _, load in collect_rows(packed_df.groupBy("sequence_id").sum("length"))
        ]

    converged_loads = compute_loads()
    assert max(converged_loads) <= 100 and sum(converged_loads) == sum(lengths)
    assert len(converged_loads) < len(compute_loads(max_exchanges=3))


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(create_report_df(spark, [(5,), (length,)], "length long"), 100)


def test_empty_table(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 64, 1
    )
    assert not collect_rows(pack_pieces(pieces_df, 64))
