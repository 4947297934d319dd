"""Test URL filtering with synthetic URLs under reserved example domains."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postalmanac.llm.jobs import URL_RULES
from postalmanac.llm.texts import to_text_chunk
from postalmanac.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_markov_models,
    with_log_likelihood_ratios,
)
from postalmanac.operators.relational import create_report_df
from tests.llm.corpora import random_text, with_colliding_columns
from tests.support import collect_row_counts, collect_rows

MATCHED_URLS = {
    "HTTP://A.Example.COM/en/X?q=/#f": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    "http://www.example.com/en/": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://É.example.net/fr/a://b\nc": (
        "É.example.net",
        "/fr/a://b\nc",
        "net/fr/",
        BLOCK,
    ),
}
UNMATCHED_URLS = {
    "http://example.com?x=/en/": ("example.com", "", None),
    "http://example.com:80/": ("example.com:80", "/", None),
    "http://example.org/" + "a" * 400_000: ("example.org", "/" + "a" * 400_000, None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages_df(spark, urls):
    rows = [(None, url) for url in urls]
    return with_colliding_columns(
        create_report_df(spark, rows, "page_id long, url string")
    )


def test_applies_longest_matching_rule_and_classifies_edge_cases(spark):
    classified_df = filter_urls(
        make_pages_df(spark, [*MATCHED_URLS, *UNMATCHED_URLS] * 2), URL_RULES
    )
    row_counts = collect_row_counts(
        classified_df.select("url", "host", "path", "rule", "verdict")
    )
    assert list(row_counts.values()) == [2] * (len(MATCHED_URLS) + len(UNMATCHED_URLS))
    assert {row[0]: row[1:] for row in row_counts if row[3]} == MATCHED_URLS
    assert {
        row[0]: row[1:4]
        for row in row_counts
        if not row[3] and row[4] in (ALLOW, BLOCK)
    } == UNMATCHED_URLS


def test_models_generalize_rules_to_unseen_hosts(spark):
    def make_urls(host, topic):
        return [
            f"https://{host}.example/{topic}/{random_text(n, 1)}" for n in range(100)
        ]

    matched_urls = make_urls("library", "science/article") + make_urls(
        "spam", "casino-bonus/win"
    )
    unmatched_urls = make_urls("other", "science/article") + make_urls(
        "other", "casino-bonus/win"
    )
    rules = [UrlRule(ALLOW, "library.example"), UrlRule(BLOCK, "spam.example")]
    classified_df = filter_urls(
        make_pages_df(spark, matched_urls + unmatched_urls), rules
    ).filter("rule IS NULL")
    verdict_counts = collect_row_counts(
        classified_df.selectExpr("contains(url, 'casino')", "verdict")
    )
    assert verdict_counts == {(False, ALLOW): 100, (True, BLOCK): 100}


def test_likelihoods_match_reference_witten_bell_smoothing_with_pruned_contexts(spark):
    training_urls = ["abab", "abc", "b", "abab"]
    query_urls = ["ab", "cab", "zz", ""]
    order = 2

    def get_transitions(url):
        padded = "^" * order + url + "$"
        return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]

    def compute_probability(context, character):
        probability = 1 / 257
        for suffix_length in range(order + 1):
            suffix = context[order - suffix_length :]
            char_counts = Counter(
                c
                for url in training_urls
                for h, c in get_transitions(url)
                if h.endswith(suffix)
            )
            if char_counts.total() >= 2:
                probability = (
                    char_counts[character] + len(char_counts) * probability
                ) / (char_counts.total() + len(char_counts))
        return probability

    training_df = create_report_df(
        spark, [(url, False) for url in training_urls], "url string, blocked boolean"
    )
    allow_model, _ = fit_markov_models(
        training_df, order, min_count=2, max_contexts=100
    )
    expected = [
        np.mean(
            [
                math.log(compute_probability(*transition))
                for transition in get_transitions(url)
            ]
        )
        for url in query_urls
    ]
    assert allow_model.mean_log_likelihood(
        to_text_chunk(pa.array(query_urls))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("max_contexts", [0, 25])
def test_scores_include_contexts_beyond_broadcast_limit(spark, max_contexts):
    urls = [
        f"https://{random_text(n, 1)}.example/{random_text(n % 7, 1)}"
        for n in range(60)
    ]
    rows = [(url, n % 7 < 3) for n, url in enumerate(urls[:40])]
    training_df = create_report_df(spark, rows, "url string, blocked boolean").coalesce(
        2
    )
    query_urls = [*urls, urls[0], "zz", "", None]
    models = fit_markov_models(training_df, 5, 2, max_contexts)
    actual = collect_rows(
        with_log_likelihood_ratios(
            make_pages_df(spark, query_urls), "ratio", models
        ).select("url", "ratio")
    )
    assert Counter(url for url, _ in actual) == Counter(query_urls)

    allow_model, block_model = fit_markov_models(training_df, 5, 2, max_contexts=10_000)
    chunk = to_text_chunk(pa.array([url for url, _ in actual]))
    expected = block_model.mean_log_likelihood(chunk) - allow_model.mean_log_likelihood(
        chunk
    )
    assert [ratio for _, ratio in actual] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("urls", [[], ["http://example.com/", "http://example.org/"]])
def test_allows_all_urls_without_blocked_examples(spark, urls):
    classified_df = filter_urls(make_pages_df(spark, urls), URL_RULES)
    assert collect_rows(classified_df.select("verdict")) == [(ALLOW,)] * len(urls)
