"""Test suffix arrays against a naive sort and span removal against brute-force window counts."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postalmanac.llm import repeats
from postalmanac.llm.jobs import repeated_passages
from postalmanac.llm.prefix_free import parse_text, suffix_array
from postalmanac.llm.repeats import (
    PassageThresholds,
    annotate_repeated_spans,
    strip_repeated_spans,
)
from postalmanac.llm.runtime import store
from tests import support
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_row_counts, collect_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(min_size=1, max_size=90), min_size=1, max_size=4),
    st.lists(st.integers(0, 3), min_size=1, max_size=60),
)
def test_suffix_array_is_in_lexicographic_order(blocks, choices):
    text = b"".join(blocks[choice % len(blocks)] for choice in choices)
    actual = suffix_array(np.frombuffer(text, np.uint8), np.arange(len(text)))
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_repetitive_text_has_small_dictionary():
    text = np.frombuffer(random_text(1, 500).encode() * 50, np.uint8)
    assert len(parse_text(text).dictionary) < len(text) / 25


def count_windows(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(c[n : n + window]) for n in range(len(c) - window + 1)] for c in contents
    ]
    counts = Counter(value for hashes in window_hashes for value in hashes)
    expected = Counter()
    for (doc_id, _), content, hashes in zip(rows, contents, window_hashes, strict=True):
        removal_mask = np.zeros(len(content), bool)
        for start in (n for n, value in enumerate(hashes) if counts[value] > 1):
            removal_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(content, np.uint8)[~removal_mask].tobytes()
        expected[
            doc_id, tuple(boundaries[::2]), tuple(boundaries[1::2]), retained_bytes
        ] += 1
    return expected


@pytest.mark.parametrize(
    "window, max_snippets", [(400, 1000), (40, 2)], ids=["plain", "crowded"]
)
def test_span_removal_matches_brute_force(spark, window, max_snippets):
    rng = random.Random(window)
    passage = random_text(1, window)
    texts = []
    for n in range(60):
        start = rng.randrange(2 * window)
        excerpt = passage[start : start + rng.randrange(window // 2, 3 * window)]
        texts.append(random_text(100 + n, 20) + excerpt + random_text(200 + n, 20))
    for size in (window - 1, window):
        shared_text = random_text(size, size, "xyz")[:size]
        texts += [f"<{shared_text}>", f"[{shared_text}]"]
    text_to_split = random_text(2, window, "uvw")[: window + 10]
    texts += [text_to_split, text_to_split[: window // 2], text_to_split[window // 2 :]]
    texts += [
        "q" * window,
        "r" * (window + 1),
        "st" * 5000,
        "x" + random_text(3, window // 9) * 3,
    ]
    texts += [LONG_TEXT[-2 * window :], texts[0]]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    annotated_df = annotate_repeated_spans(
        documents(spark, rows), PassageThresholds(window), max_snippets
    )
    result_df = annotated_df.select("doc_id", "spans.start", "spans.end", "kept")
    assert collect_row_counts(result_df) == count_windows(rows, window)


def test_stripping_preserves_valid_utf8_and_spans_below_min_words(spark):
    many_word_span = "a b c d e f g h i j k l"
    few_word_span = "twenty-odd-bytes in-two"
    rows = [
        (1, f"1é{many_word_span}ä"),
        (2, f"2©{many_word_span}ö"),
        (3, many_word_span),
        (4, None),
        (5, ""),
    ]
    rows += [(6, f"6{few_word_span}"), (7, f"7{few_word_span}")]
    input_df = documents(spark, rows)
    cleaned_df = strip_repeated_spans(
        input_df, PassageThresholds(min_bytes=20, min_words=5)
    )
    assert cleaned_df.columns == input_df.columns
    assert sorted(collect_rows(cleaned_df.select("doc_id", "text"))) == [
        (1, "1"),
        (2, "2"),
        *rows[3:],
    ]


def test_job_reports_at_51_words_and_removes_at_400_bytes(spark, tmp_path):
    digits = " ".join(random_text(1, 51, "0123456789").replace(" ", "")[:51])
    fifty_words, sixty_words = (
        " ".join(f"{n}{k:03}" for k in range(n)) for n in (50, 60)
    )
    long_word = random_text(400, 200, "uvwxyz").replace(" ", "")[:400]
    expected_byte_counts = {
        digits: (0, 101),
        fifty_words: (0, 0),
        sixty_words: (0, 359),
        long_word: (400, 400),
    }
    rows, expected = [], []
    for passage, (n_removed, n_reported) in expected_byte_counts.items():
        for template in ("<{}>", "[{}]"):
            text = template.format(passage)
            retained_text = template.format(passage[n_removed:])
            removal_stats = (
                n_removed,
                int(n_removed > 0),
                sha256(retained_text.encode()).hexdigest(),
            )
            expected.append(
                (len(rows), len(text), *removal_stats, n_reported, int(n_reported > 0))
            )
            rows.append((len(rows), text))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_rows(repeated_passages(spark, str(tmp_path)))) == expected


def test_reported_spans_match_brute_force_and_do_not_affect_removal(spark):
    passage = random_text(1, 40, "xyz")
    rows = [(n, f"{n}{passage[: 30 * n]}{n}") for n in range(5)] + EDGE_CASE_ROWS
    rows += [(None, f"<{passage[:30]}>"), (None, f"[{passage[:90]}]")]
    annotated_df = annotate_repeated_spans(
        documents(spark, rows), PassageThresholds(80), reported=PassageThresholds(25)
    )
    assert collect_row_counts(
        annotated_df.select("doc_id", "spans.start", "spans.end", "kept")
    ) == count_windows(rows, 80)
    reported_df = annotated_df.select(
        "doc_id", "reported_spans.start", "reported_spans.end"
    )
    assert collect_row_counts(reported_df) == Counter(
        row[:3] for row in count_windows(rows, 25).elements()
    )


@pytest.mark.parametrize("batch_rows, reported_bytes", [(1, 25), (4, 60)])
def test_results_are_independent_of_batch_size(spark, batch_rows, reported_bytes):
    passage = random_text(1, 40, "xyz")
    duplicate_text = random_text(2, 60)
    texts = [f"{n}{passage[: 30 * n]}{n}" for n in range(6)]
    texts += [
        duplicate_text,
        duplicate_text,
        duplicate_text[:200],
        "ab" * 50,
        duplicate_text[:200],
        duplicate_text,
        passage[100:],
    ]
    rows = (
        list(enumerate(texts)) + EDGE_CASE_ROWS[:-1] + [(None, f"<{passage[:90]}>")] * 2
    )
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        annotated_df = annotate_repeated_spans(
            documents(spark, rows),
            PassageThresholds(60),
            reported=PassageThresholds(reported_bytes),
        )
    assert collect_row_counts(
        annotated_df.select("doc_id", "spans.start", "spans.end", "kept")
    ) == count_windows(rows, 60)
    reported_df = annotated_df.select(
        "doc_id", "reported_spans.start", "reported_spans.end"
    )
    expected = count_windows(rows, reported_bytes)
    assert collect_row_counts(reported_df) == Counter(
        row[:3] for row in expected.elements()
    )


def test_two_searches_each_shuffle_snippets_once_and_share_one_fetch(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = Counter()

    def store_spy(df, label, **metrics):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_keys = re.findall(r"Exchange hashpartitioning\(.*?(\w+)#", plan)
        shuffle_counts.update((label, key) for key in shuffle_keys)
        return store(df, label, **metrics)

    monkeypatch.setattr(repeats, "store", store_spy)
    rows = [(n, f"{n}{random_text(1, 100)}") for n in range(3)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repeated_passages(spark, str(tmp_path))
    assert shuffle_counts["suspects", "anchor"] == 2
    # One shuffle for the texts and one for the snippets requested from each text.
    assert shuffle_counts["snippet-bytes", "key"] == 2


def test_batch_flags_one_first_snippet_per_anchor_including_hot_anchors():
    contents = [
        f"{random_text(n, 5)} {random_text(0, 30)}".encode() for n in range(500)
    ] * 2
    batch = pa.record_batch({"key": range(len(contents)), "content": contents})
    first_snippets, later_snippets = repeats._compute_snippet_metadata(
        [batch], window=40, anchor_width=10
    )
    *_, anchors, _, is_repeated, is_first = map(
        np.hstack, zip(first_snippets, later_snippets, strict=True)
    )
    assert max(Counter(anchors).values()) >= len(contents)
    assert sorted(anchors[is_first]) == sorted(set(anchors)) and is_repeated.all()


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(annotate_repeated_spans(documents(spark, [])))
