"""Test the token count recurrence against SentencePiece for every prefix."""

import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from postalmanac.llm.jobs import COUNTING_TOKENIZER
from postalmanac.llm.prefix_bpe import PrefixTokenCounter
from postalmanac.llm.texts import to_text_chunk
from postalmanac.llm.token_counts import (
    count_tokens,
    longest_prefix,
    with_prefix_counts,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, tokenizer_file
from tests.support import collect_row_counts, collect_rows


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=str(model))


def count_prefix_tokens(tokenizer, text):
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


def test_prefix_counts_match_sentencepiece(model, library):
    rng = random.Random(2)
    pieces = library.id_to_piece(list(range(len(library))))
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(150)]
    texts += [
        "".join(rng.choices(pieces[:3000], k=25)).replace("▁", "") for _ in range(80)
    ]
    for alphabet in (
        " a",
        "ab",
        " \n\r\t;)",
        "-=",
        "the ",
        "日本é́\x00\U000e0041▁ \ufffd",
    ):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(15)
        ]
    texts += ["", " " * 47, " " * 130, "a" * 47, "=" * 200]
    prefix_counts, _ = PrefixTokenCounter(model.read_bytes()).prefix_counts(
        to_text_chunk(pa.array(texts))
    )
    assert prefix_counts.tolist() == [
        n for text in texts for n in count_prefix_tokens(library, text)
    ]


def test_edge_case_token_counts_match_sentencepiece(spark, model, library):
    rows = [*EDGE_CASE_ROWS, (1, "ab" * 20_000)]
    counts_df = count_tokens(documents(spark, rows), model, budget=10).select(
        "doc_id", "n_tokens"
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, len(library.encode(text or ""))) for doc_id, text in rows
    )


def test_longest_prefix_within_budget_handles_non_monotonic_counts(
    spark, model, library
):
    text = "a government of international understanding"
    counts = count_prefix_tokens(library, text)
    max_prefix_length = max(n for n, count in enumerate(counts) if count <= 4)
    assert max(counts[:max_prefix_length]) > 4
    df = with_prefix_counts(documents(spark, [(1, text), (2, None)]), model)
    df = count_tokens(df, model, budget=4)
    result_df = df.select(
        "prefix_counts", "fitting_chars", longest_prefix("prefix_counts", 4)
    )
    assert sorted(collect_rows(result_df)) == [
        ((0,), 0, 0),
        (tuple(counts), max_prefix_length, max_prefix_length),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert not collect_rows(count_tokens(documents(spark, []), model, budget=10))
