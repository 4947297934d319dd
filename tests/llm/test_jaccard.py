"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postalmanac.llm import lsh_forest
from postalmanac.llm.arrays import mix64, lengths_to_offsets
from postalmanac.llm.cliques import is_close
from postalmanac.llm.jaccard import (
    JoinOptions,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from postalmanac.llm.lsh_forest import depth_for_recall, compute_minhash_paths
from postalmanac.llm.texts import tokenize_column, deduplicate_shingles, hash_shingles
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    reference_tokenize,
    random_text,
)
from tests.support import collect_row_counts, collect_rows


def shingle_set(text):
    words = reference_tokenize(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def brute_force_clusters(rows):
    shingles = [shingle_set(text) for _, text in rows]
    n_links = Counter()
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        is_similar = overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )
        if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
            n_links.update([a, b])
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    min_ids = [
        min({rows[m][0] for m in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter((row[0], min_ids[n], n_links[n]) for n, row in enumerate(rows))


def make_near_duplicate_texts():
    """Generate edited copies around the threshold, a transitive chain, and extreme-length texts."""
    rng = random.Random(1)
    texts = []
    for seed, n_copies in enumerate([2, 3, 5, 120]):
        for _ in range(n_copies):
            words = random_text(seed, 150).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(150)] = str(rng.random())
            texts.append(" ".join(words))
    chain = random_text(10, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    # Similarity is exactly at the threshold for the first two, just below for the first and last.
    texts += [" ".join(random_text(11, 60).split()[:n]) for n in (44, 54, 55)]
    texts += [LONG_TEXT[:-5000], LONG_TEXT[:200_000], "Two words", "two, WORDS!", "two"]
    return list(zip(rng.sample(range(800), len(texts)), texts, strict=True))


def test_clusters_and_link_counts_match_brute_force_across_tiles(spark):
    rows = make_near_duplicate_texts() + EDGE_CASE_ROWS
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), JoinOptions(block_bytes=20_000)
    )
    assert collect_row_counts(clusters_df) == brute_force_clusters(rows)


def test_keeps_min_id_per_cluster(spark):
    rows = make_near_duplicate_texts()
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JoinOptions(block_bytes=20_000)
    )
    assert collect_row_counts(deduped_df.select("doc_id")) == {
        (min_id,): 1 for _, min_id, _ in brute_force_clusters(rows)
    }


@pytest.fixture
def n_seats(monkeypatch):
    """Record the number of document-to-tile assignments at each search depth."""
    counts = []
    original_tile_seats = lsh_forest.tile_seats

    def tile_seats_spy(*args):
        assignments_df = original_tile_seats(*args)
        counts.append(assignments_df.selectExpr("explode(partners)").count())
        return assignments_df

    monkeypatch.setattr(lsh_forest, "tile_seats", tile_seats_spy)
    return counts


def test_drops_transitive_duplicates_without_all_pairs_comparison(spark, n_seats):
    original = random_text(23, 100)
    rows = [
        (n, f"{original} {random_text(n, 1 if n % 3 == 0 else 18)}")
        for n in range(3000)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JoinOptions(block_bytes=20_000)
    )
    assert collect_rows(deduped_df.select("doc_id")) == [(0,)]
    assert max(n_seats) < 3 * len(
        rows
    ), "pairing the blocks would seat each text over 100 times"


def test_counts_large_clique_links_without_all_pairs_comparison(spark, n_seats):
    template, n_copies = random_text(20, 100), 5000
    rows = [(n, f"{template} {n}") for n in range(n_copies)]
    # Add a duplicate row, a near-duplicate outside the clique, and a text below the threshold.
    rows += [
        rows[7],
        (n_copies, f"{template} {random_text(21, 20)}"),
        (-1, f"{template} {random_text(22, 30)}"),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), JoinOptions(block_bytes=20_000)
    )
    expected = [(doc_id, 0, n_copies + 1) for doc_id, _ in rows[:-1]] + [(-1, -1, 0)]
    assert collect_row_counts(clusters_df) == Counter(expected)
    assert (
        max(n_seats) < 3 * n_copies
    ), "pairing the blocks would seat each text over 150 times"


@settings(deadline=None, database=None)
@given(
    st.integers(0, 60),
    st.lists(st.sets(st.integers(0, 80), max_size=12), min_size=1, max_size=8),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_texts_close_to_same_center_meet_jaccard_threshold(
    center_size, edits, threshold
):
    center = set(range(center_size))
    sets = [center ^ edit or {99} for edit in edits]
    hashes = mix64(np.array([value for values in sets for value in values], np.uint64))
    shingles = deduplicate_shingles(
        hashes, lengths_to_offsets(np.array([len(values) for values in sets]))
    )
    close_mask = is_close(
        *shingles, mix64(np.arange(center_size, dtype=np.uint64)), threshold
    )
    for a, b in combinations([sets[n] for n in np.flatnonzero(close_mask)], 2):
        assert len(a & b) >= threshold * len(a | b)


def test_empty_table(spark):
    assert not collect_rows(cluster_near_duplicates(documents(spark, [])))


def test_minhash_collision_rate_approximates_jaccard_similarity():
    texts = [
        " ".join(random_text(seed, 104).split()[:n])
        for seed in range(40)
        for n in (84, 104)
    ]
    labels = compute_minhash_paths(
        *hash_shingles(tokenize_column(pa.array(texts)), 5), 32
    ).view(np.uint8)
    assert (labels[::2] == labels[1::2]).mean() == pytest.approx(0.8, abs=0.02)


def test_reduces_prefix_depth_to_meet_target_recall():
    assert depth_for_recall({0.8: 1}, 8, 32, 0.99999) == 5
    assert depth_for_recall({0.8: 1, 0.95: 10}, 8, 32, 0.99999) == 6
    assert depth_for_recall({0.8: 1, 0.95: 1000}, 8, 32, 0.99999) == 8
    with pytest.raises(ValueError):
        depth_for_recall({0.1: 1}, 8, 2, 0.99)
