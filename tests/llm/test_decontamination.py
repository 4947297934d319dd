"""Test phrase and proximity matching against a brute-force scan of every document span."""

import random
from collections import Counter

import pytest

from postalmanac.llm import jobs
from postalmanac.llm.decontamination import BENCHMARK_OVERLAP_SQL, measure_contamination
from postalmanac.llm.phrase_index import build_index, find_matches
from postalmanac.operators.relational import create_report_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    reference_tokenize,
    with_colliding_columns,
)
from tests.support import query_duckdb, collect_row_counts, collect_rows


def small_vocab_text(seed, n_words):
    return " ".join(
        random.Random(seed).choices(["p", "Q,", "q", "é", "É", "r-", "7"], k=n_words)
    )


ROWS = [(n, small_vocab_text(n, n)) for n in range(60)]
ITEMS = [(n, small_vocab_text(100 + n, 2 + n % 6)) for n in range(12)]
ITEMS += [
    (3, "same row twice the"),
    (None, "WITHOUT an"),
    (20, None),
    (21, "?!"),
    ITEMS[0],
]
ITEMS += [(22, " ".join(LONG_TEXT.split()[-6:]))]


def make_benchmark(spark, items):
    return with_colliding_columns(
        create_report_df(spark, items, "item_id long, text string")
    )


def contains_subsequence(span, phrase):
    remaining = iter(span)
    return all(word in remaining for word in phrase)


def reference_scan(text, window, slop):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in ITEMS:
        terms = reference_tokenize(item_text)
        for offset in range(max(len(terms) - window, 0) + 1 if terms else 0):
            phrase = terms[offset : offset + window]
            for start in (n for n, word in enumerate(words) if word == phrase[0]):
                for end in range(start + len(phrase), start + len(phrase) + slop + 1):
                    spans = (
                        words[start:end],
                        words[start + 1 : end],
                        words[start : end - 1],
                    )
                    if [contains_subsequence(span, phrase) for span in spans] == [
                        True,
                        False,
                        False,
                    ]:
                        hit_positions.update(range(start, end))
                        matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), tuple(sorted(matched_ids))


@pytest.mark.parametrize("slop", [0, 2])
def test_contamination_matches_reference_scan(spark, slop):
    rows = ROWS + EDGE_CASE_ROWS
    report_df = measure_contamination(
        documents(spark, rows), make_benchmark(spark, ITEMS), window=4, slop=slop
    )
    assert collect_row_counts(report_df.drop("key")) == Counter(
        (n, *reference_scan(text, 4, slop)) for n, text in rows
    )


def test_matches_are_independent_of_segment_and_query_block_size(spark):
    def collect_matches(segment_bytes, block_bytes):
        index_df = build_index(documents(spark, ROWS), segment_bytes)
        matches_df = find_matches(
            index_df, make_benchmark(spark, ITEMS), 4, block_bytes=block_bytes
        )
        joined_df = matches_df.join(index_df, "segment")
        return collect_row_counts(
            joined_df.selectExpr(
                "documents[document].key.id", "item_id", "start", "end"
            )
        )

    assert collect_matches(100, 200) == collect_matches(2**20, 2**20) != Counter()


@pytest.mark.parametrize("rows, items", [([], ITEMS), ([(1, "p q"), (2, None)], [])])
def test_empty_tables(spark, rows, items):
    report_df = measure_contamination(
        documents(spark, rows), make_benchmark(spark, items)
    )
    assert collect_rows(report_df.select("n_hit", "item_ids")) == [(0, ())] * len(rows)


def test_benchmark_overlap_job_matches_reference_sql(spark, data_folders):
    folder = data_folders["small"]
    expected = query_duckdb(folder, BENCHMARK_OVERLAP_SQL)
    assert collect_row_counts(
        jobs.benchmark_overlap(spark, folder)
    ) == collect_row_counts(expected)
