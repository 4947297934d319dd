"""Test quality scoring with deliberately low-quality texts: all caps or one repeated word."""

from collections import Counter

import pytest

from postalmanac.llm import jobs
from postalmanac.llm.quality import get_consistent_labels, fit_ranker, score_quality
from postalmanac.operators.relational import create_report_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_rows

CLEAN_DOCS = [(n, random_text(n, 30 + 5 * n) + ".") for n in range(30)]
UPPERCASE_DOCS = [
    (n, random_text(n, 2 * n).upper().replace(" ", "!! ")) for n in range(30, 40)
]
REPETITIVE_DOCS = [(n, f"{random_text(n, 1)} " * 3 * n) for n in range(40, 50)]
ROWS = CLEAN_DOCS + UPPERCASE_DOCS + REPETITIVE_DOCS


def make_labels_df(spark, rows):
    return with_colliding_columns(
        create_report_df(spark, rows, "doc_id long, quality int")
    )


def make_even_id_labels_df(spark):
    return make_labels_df(
        spark, [(n, int(n < 30)) for n in range(0, 50, 2)] + [(777, 0)]
    )


def test_scores_unlabeled_and_edge_case_rows(spark):
    scored_df = score_quality(
        documents(spark, ROWS + EDGE_CASE_ROWS), make_even_id_labels_df(spark)
    )
    rows = collect_rows(scored_df.select("doc_id", "text", "score", "predicted"))
    assert Counter(row[:2] for row in rows) == Counter(ROWS + EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    assert all(
        predicted == (n < 30) for n, text, _, predicted in rows if (n, text) in ROWS
    )
    assert len({score for _, text, score, _ in rows if not text}) == 1


def test_rejects_requested_fraction_of_corpus(spark):
    scored_df = score_quality(
        documents(spark, ROWS), make_even_id_labels_df(spark), reject_share=0.2
    )
    assert scored_df.filter("predicted = 0").count() == 10


def test_ranker_strengths_follow_pairwise_preferences(spark):
    docs_df = documents(spark, ROWS)
    pairs_df = create_report_df(
        spark, [(30 + n, n) for n in range(5)], "winner_id long, loser_id long"
    )
    strengths = dict(
        collect_rows(
            docs_df.select("doc_id", fit_ranker(docs_df, pairs_df).strength(spark))
        )
    )
    assert min(strengths[n] for n, _ in UPPERCASE_DOCS) > max(
        strengths[n] for n, _ in CLEAN_DOCS
    )


def test_null_and_conflicting_labels_are_ignored(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 0),
        (4, 0),
        (5, 7),
    ]
    assert sorted(
        collect_rows(get_consistent_labels(make_labels_df(spark, labels)))
    ) == [(1, 1), (4, 0)]


@pytest.mark.parametrize("rows", [[], ROWS[25:35]])
def test_rejects_nothing_without_negative_labels(spark, rows):
    scored_df = score_quality(documents(spark, rows), make_labels_df(spark, [(25, 1)]))
    assert collect_rows(scored_df.select("predicted")) == [(1,)] * len(rows)


def test_holdout_accuracy(spark, data_folders):
    folder = data_folders["medium"]
    assert (
        jobs.read_training_labels(spark, folder)
        .filter("crc32(string(doc_id)) % 3 = 1")
        .isEmpty()
    )
    scored_df = jobs.quality_scores(spark, folder).filter("held_out")
    labeled_df = scored_df.join(jobs.read_table(spark, folder, "labels"), "doc_id")
    assert labeled_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.98
