"""Test language identification on synthetic languages of a few words each."""

import math
from collections import Counter

import numpy as np
import pytest

from postalmanac.llm import jobs
from postalmanac.llm.language import fit_language_model, identify_languages
from postalmanac.operators.relational import create_report_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_rows

TRAINING_ROWS = [
    ("aa", "kolomba kolomba kolombi tolomba dulu " * 5),
    ("bb", "szprich szpracht wrzé wrzé " * 5 + "kolomb"),
    ("cc", "привет мир"),
    (None, "kolomba " * 99),
    ("dd", None),
]
EXPECTED_LANGUAGES = {
    "KOLOMBA, dulu!": "aa",
    "kolomb": "bb",
    "dolombi": "aa",
    "szprx": "bb",
    "ÉÉÉ": "bb",
    "Пример": "cc",
    "日本語": "aa",
    "szprich " * 300 + "kolomba " * 90_000: "aa",
    "12 + 3 ²\u0301": "und",
    "": "und",
    None: "und",
}


def fit(spark, rows):
    return fit_language_model(
        with_colliding_columns(
            create_report_df(spark, rows, "lang string, text string")
        )
    )


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    rows = list(enumerate(EXPECTED_LANGUAGES)) + EDGE_CASE_ROWS
    predictions_df = identify_languages(
        documents(spark, rows), fit(spark, TRAINING_ROWS)
    )
    actual = collect_rows(predictions_df.select("doc_id", "text", "lang_pred", "score"))
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert {
        text: lang for _, text, lang, _ in actual if text in EXPECTED_LANGUAGES
    } == EXPECTED_LANGUAGES
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for *_, lang, score in actual
    )
    assert next(row[3] for row in actual if row[1] == "日本語") == pytest.approx(1 / 3)


@pytest.mark.parametrize("head_entries", [0, 200, 10**6])
def test_scores_match_reference_backoff_for_any_broadcast_size(spark, head_entries):
    training = {
        "aa": random_text(1, 400, "abcd"),
        "bb": random_text(2, 90, "bcdé"),
        "cc": random_text(3, 30, "adxy"),
    }
    texts = (
        [random_text(n, 1 + n % 9, "abcdéxyz") for n in range(40)]
        + [*training.values()] * 2
        + ["zz"]
    )

    def extract_features(text, order):
        if order == 0:
            return text.split()
        words = [word if order == 1 else f" {word} " for word in text.split()]
        return [
            word[n : n + order] for word in words for n in range(len(word) - order + 1)
        ]

    counts = {
        k: [Counter(extract_features(text, k)) for text in training.values()]
        for k in range(6)
    }

    def score_word(word):
        for order in (0, 5, 4, 3, 2, 1):
            if known := [
                f
                for f in extract_features(word, order)
                if any(f in c for c in counts[order])
            ]:
                return np.log(
                    [[c[f] / c.total() or 1e-8 for f in known] for c in counts[order]]
                )
        return np.full((len(training), 1), math.log(1e-8))

    rows = list(enumerate([*texts, None, "", "12"]))
    training_df = create_report_df(spark, training.items(), "lang string, text string")
    docs_df = documents(spark, rows)
    predictions_df = identify_languages(
        docs_df, fit_language_model(training_df, head_entries)
    )
    actual = collect_rows(predictions_df.select("doc_id", "text", "lang_pred", "score"))
    assert predictions_df.columns == docs_df.columns
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, text, lang, score in actual:
        if text not in texts:
            assert (lang, score) == ("und", 0)
            continue
        means = np.mean(
            [score_word(word).mean(axis=1) for word in text.split()], axis=0
        )
        assert lang == list(training)[means.argmax()]
        assert score == pytest.approx(1 / np.exp(means - means.max()).sum())


@pytest.mark.parametrize("rows", [[], [(1, "kolomba")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    predictions_df = identify_languages(
        documents(spark, rows), fit(spark, [("aa", "123")] * len(rows))
    )
    assert collect_rows(predictions_df.select("lang_pred", "score")) == [
        ("und", 0)
    ] * len(rows)


def test_holdout_accuracy(spark, data_folders):
    folder = data_folders["medium"]
    predictions_df = jobs.document_languages(spark, folder).filter("held_out")
    labeled_df = predictions_df.join(
        jobs.read_table(spark, folder, "documents"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
