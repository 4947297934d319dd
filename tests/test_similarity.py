"""Test similarity joins against a brute-force all-pairs comparison of randomly generated names."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyarrow.parquet import read_metadata

from postalmanac.functions.text import fold
from postalmanac.operators.relational import create_report_df
from postalmanac.operators.similarity import (
    find_fuzzy_candidates,
    fuzzy_match_names,
    similar_candidates,
    similar_pairs,
)
from postalmanac.plans.audits.jobs import approx_similar_street_names
from postalmanac.sources.tables import read_table
from postalmanac.statements import load_statement
from tests.support import query_duckdb, collect_row_counts, write_tables


def make_similar_names(seed, alphabet, lengths):
    """Generate names in two groups, within three edits of one random base name per length."""
    rng = random.Random(seed)
    names = set()
    for length in lengths:
        base_name = "".join(rng.choices(alphabet, k=length))
        for _ in range(14):
            name = base_name
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(name) + 1)
                inserted = rng.choice(["", "", *alphabet[:3]])
                name = name[:position] + inserted + name[position + rng.randrange(2) :]
            names.add((rng.choice([1, 1, 1, 2]), name))
    return sorted(names)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("few_names", [2, 1000])
def test_fuzzy_match_finds_all_names_within_two_edits(spark, monkeypatch, few_names):
    monkeypatch.setattr("postalmanac.operators.similarity._FEW_NAMES", few_names)
    names = make_similar_names(1, "ab ç", range(24))
    expected = Counter(
        (group, query_name, known_name, distance)
        for group, query_name in names
        for other_group, known_name in names
        if group == other_group and abs(len(query_name) - len(known_name)) <= 2
        if (distance := edit_distance(query_name, known_name)) <= 2
    )
    names_df = create_report_df(
        spark, [*names, *names, (None, "ab"), (1, None)], "area int, name string"
    )
    query_df = names_df.toDF("area", "typed_name")
    known_df = names_df.toDF("area", "known_name")
    assert (
        collect_row_counts(fuzzy_match_names(query_df, known_df, ["area"])) == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    names = make_similar_names(2, "abcdefgh", [*range(3, 30), 45, 48, 68, 72, 200])
    names += make_similar_names(3, "aab", [4, 8, 9, 12])
    names += [(group, name[: len(name) * 3 // 4]) for group, name in names[::4]]
    trigrams = {
        row: {row[1][i : i + 3] for i in range(len(row[1]) - 2)}
        for row in sorted(names)
    }
    expected = Counter(
        (*a, b[1], round(len(grams_a & grams_b) / len(grams_a | grams_b), 9))
        for (a, grams_a), (b, grams_b) in combinations(trigrams.items(), 2)
        if a[0] == b[0]
        and grams_a
        and len(grams_a & grams_b) >= threshold * len(grams_a | grams_b)
    )
    names_df = create_report_df(spark, names, "area int, name string")
    assert collect_row_counts(similar_pairs(names_df, ["area"], threshold)) == expected


def test_partition_and_block_sizes_do_not_change_pairs(spark, monkeypatch):
    names = make_similar_names(4, "abcdefgh", range(10, 40))
    names_df = create_report_df(
        spark, [*names, *names, (1, None)], "area int, name string"
    )
    baseline = collect_row_counts(similar_pairs(names_df, ["area"], Fraction(7, 10)))
    monkeypatch.setattr("postalmanac.operators.similarity._NAMES_PER_PART", 16)
    monkeypatch.setattr("postalmanac.operators.similarity._NAMES_PER_BLOCK", 1)
    assert baseline.total() > 100
    assert (
        collect_row_counts(similar_pairs(names_df, ["area"], Fraction(7, 10)))
        == baseline
    )


def test_materialized_names_are_not_duplicated_per_band(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "postalmanac.sinks.scratch.new_shared_folder",
        lambda _, label: str(tmp_path / label),
    )
    names = make_similar_names(5, "abcdefgh", range(10, 40))
    names_df = create_report_df(spark, names, "area int, name string")
    assert collect_row_counts(similar_pairs(names_df, ["area"], Fraction(7, 10)))
    assert sum(
        read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ) == len(names)


def test_long_common_prefix_does_not_cause_candidate_explosion(spark):
    def count_candidates_per_query(n_names):
        rng = random.Random(6)
        suffixes = (
            "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(n_names)
        )
        names = [(1, f"avenida governador {suffix}") for suffix in suffixes]
        known_df = create_report_df(spark, names, "area int, known_name string")
        query_df = create_report_df(spark, names[::25], "area int, typed_name string")
        return (
            find_fuzzy_candidates(query_df, known_df, ["area"]).count()
            / query_df.count()
        )

    assert (
        count_candidates_per_query(12_500) <= count_candidates_per_query(50_000) <= 50
    )


def test_large_locality_has_subquadratic_candidates_and_high_recall(
    spark, data_folders, tmp_path
):
    streets = read_table(spark, data_folders["large"], "log_logradouro")
    full_df = streets.select(fold("log_no").alias("name")).filter("length(name) >= 8")
    sample_df = full_df.filter("pmod(xxhash64(name), 4) = 0")
    sample_count, full_count = (
        similar_candidates(df, [], Fraction(7, 10)).count()
        for df in (sample_df, full_df)
    )
    assert (
        full_count < 7 * sample_count
    ), "pairing all names would give 16 times as many"

    names = sorted(name for (name,) in collect_row_counts(sample_df))
    # Simulate typos by deleting the middle character, which puts many pairs near the threshold.
    names += [
        name[: len(name) // 2] + name[len(name) // 2 + 1 :] for name in names[::5]
    ]
    rows = [{"loc_nu": 1, "log_no": name} for name in names]
    folder = write_tables(tmp_path, {"log_logradouro": rows})
    expected = collect_row_counts(
        query_duckdb(folder, load_statement("approx_similar_street_names"))
    )
    actual = collect_row_counts(approx_similar_street_names(spark, folder))
    assert actual <= expected and actual.total() >= 0.95 * expected.total() > 100
