"""Test holdout metrics of the ML jobs and check that holdout labels do not leak into training."""

from statistics import mean

import pytest
from pyspark.sql.functions import expr

from postalmanac.plans.addresses import jobs, matcher, risk, short_names
from postalmanac.plans.addresses.entries import normalize_directory
from postalmanac.plans.directory.build import build_directory
from postalmanac.sources.tables import read_table, read_tables
from postalmanac.statements import load_statement
from tests.support import query_duckdb, collect_row_counts, collect_rows, table

ENTRIES_SQL = f"""
SELECT DISTINCT address_id, cep, confirmed_cep
FROM ({load_statement("folded_entries")}) JOIN address_entries USING (address_id)
"""
HELD_OUT_SQL = (
    f"FROM ({ENTRIES_SQL}) WHERE address_id % 5 = 0 AND confirmed_cep IS NOT NULL"
)


def corrupt_held_out_labels(spark, folder, table_name, id_column, label_column):
    """Return the table reordered and repartitioned, with every holdout label set to a dummy."""
    corrupted_label = expr(f"if({id_column} % 5 = 0, '0', {label_column})")
    return (
        read_table(spark, folder, table_name)
        .withColumn(label_column, corrupted_label)
        .repartition(3)
    )


def test_matcher_halves_error_rate_of_entered_codes(spark, warehouse, data_folders):
    folder = data_folders["medium"]
    result = jobs.address_code_matcher(spark, folder, warehouse.root)
    predicted = {address_id: code for address_id, _, code, _ in collect_rows(result)}
    holdout = collect_rows(query_duckdb(folder, HELD_OUT_SQL))
    accuracy = mean(
        predicted[address_id] == confirmed for address_id, _, confirmed in holdout
    )
    baseline_accuracy = mean(entered == confirmed for _, entered, confirmed in holdout)
    assert 1 - accuracy <= (1 - baseline_accuracy) / 2
    assert warehouse.current().properties["predicted_codes.quality"] == pytest.approx(
        {
            "n_held_out": len(holdout),
            "accuracy": accuracy,
            "typed_accuracy": baseline_accuracy,
        }
    )

    entries = corrupt_held_out_labels(
        spark, folder, "address_entries", "address_id", "confirmed_cep"
    )
    tables = read_tables(spark, folder, matcher.MATCHER_TABLES)
    assert collect_row_counts(
        matcher.publish_predicted_codes(entries, tables, warehouse)
    ) == collect_row_counts(result)


def test_matcher_predicts_only_known_codes_for_dirty_entries(spark, data_folders):
    folder = data_folders["dirty"]
    rows = collect_rows(jobs.address_code_matcher(spark, folder))
    codes_sql = "SELECT cep FROM log_logradouro UNION SELECT cep FROM log_localidade"
    known_codes = collect_row_counts(query_duckdb(folder, codes_sql))
    entries = collect_row_counts(query_duckdb(folder, ENTRIES_SQL))
    assert sorted(row[0] for row in rows) == sorted(row[0] for row in entries)
    for address_id, is_held_out, code, confidence in rows:
        assert is_held_out == (address_id % 5 == 0)
        assert (
            confidence is None
            if code is None
            else (code,) in known_codes and 0 <= confidence <= 1
        )


def test_matcher_uses_features_to_resolve_ambiguous_candidates(spark, warehouse):
    localities = [
        (1, "PA", "Bom Jesus", "10000000"),
        (2, "GO", "Bom Jesus", "20000000"),
    ]
    localities += [(3, "RS", "Bom Jesus", "30000000"), (4, "GO", "Serra Alta", None)]
    districts = [
        (1, "GO", 4, "Centro"),
        (2, "GO", 4, "Vila Operária"),
        (3, "GO", 4, "Jardim Sul"),
    ]
    streets = [
        (n, "GO", 4, n, None, "Direita", None, f"4{n}{n}{n}0000", "Rua")
        for n in (1, 2, 3)
    ]
    rows = {
        "log_localidade": localities,
        "log_bairro": districts,
        "log_logradouro": streets,
    }
    tables = {
        name: table(spark, name, rows.get(name, [])) for name in matcher.MATCHER_TABLES
    }
    entries = [
        (1, None, None, None, "Bom Jesus", "GO"),
        (2, None, "Rua Direita, 5", "Vila Operaia", "Serra Alta", "GO"),
        (3, "42220001", "Rua Direita, 5", None, "Serra Alta", "GO"),
    ]
    entries = table(spark, "address_entries", entries)
    predicted = sorted(
        collect_rows(matcher.publish_predicted_codes(entries, tables, warehouse))
    )
    assert [row[2] for row in predicted] == ["20000000", "42220000", "42220000"]


def make_common_street_tables(spark, n_localities):
    """Build synthetic data with a "Rua Um" and a matching entry for every locality in one state."""
    localities = [(n, "GO", f"Vila {n * 1111}") for n in range(n_localities)]
    streets = [
        (n, "GO", n, None, None, "Um", None, f"{n * 1111:08d}", "Rua")
        for n, *_ in localities
    ]
    entries = [
        (n, None, "Rua Um, 5", None, name, "GO", f"{n * 1111:08d}")
        for n, _, name in localities
    ]
    rows = {"log_localidade": localities, "log_logradouro": streets}
    tables = {
        name: table(spark, name, rows.get(name, [])) for name in matcher.MATCHER_TABLES
    }
    return table(spark, "address_entries", entries), tables


def test_common_street_candidates_are_counted_without_row_explosion(spark):
    n_localities = 300
    candidates = (
        matcher.generate_candidate_codes(
            *make_common_street_tables(spark, n_localities)
        )
        .toArrow()
        .to_pylist()
    )
    assert len(candidates) < 10 * n_localities
    assert sum(row["n_alike"] for row in candidates) == n_localities * n_localities
    positives = sorted(
        (row["address_id"], row["cep"]) for row in candidates if row["is_right"]
    )
    assert positives == [(n, f"{n * 1111:08d}") for n in range(n_localities) if n % 5]


def test_grouping_candidate_codes_does_not_change_predictions(
    spark, data_folders, monkeypatch
):
    monkeypatch.setattr("postalmanac.plans.addresses.matcher._CODES_PER_PART", 2)
    results = []
    for grouping_threshold in (1, 1_000_000):
        monkeypatch.setattr(
            "postalmanac.plans.addresses.sections._FEW_OPTIONS", grouping_threshold
        )
        results.append(
            collect_row_counts(jobs.address_code_matcher(spark, data_folders["dirty"]))
        )
    assert results[0] == results[1]


def test_wrong_codes_score_higher_and_scores_are_calibrated(
    spark, warehouse, data_folders
):
    folder = data_folders["medium"]
    result = jobs.address_wrong_code_score(spark, folder, warehouse.root)
    scores = {address_id: p_wrong for address_id, _, _, p_wrong in collect_rows(result)}
    holdout = collect_rows(
        query_duckdb(folder, f"{HELD_OUT_SQL} AND cep SIMILAR TO '[0-9]{{8}}'")
    )
    wrong_scores = [
        scores[address_id]
        for address_id, entered, confirmed in holdout
        if entered != confirmed
    ]
    correct_scores = [
        scores[address_id]
        for address_id, entered, confirmed in holdout
        if entered == confirmed
    ]
    auc = mean((w > c) + (w == c) / 2 for w in wrong_scores for c in correct_scores)
    assert auc >= 0.85
    assert mean(wrong_scores + correct_scores) == pytest.approx(
        len(wrong_scores) / len(holdout), abs=0.08
    )
    metrics = warehouse.current().properties["wrong_code_scores.quality"]
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)

    entries = corrupt_held_out_labels(
        spark, folder, "address_entries", "address_id", "confirmed_cep"
    )
    directory = normalize_directory(build_directory(read_tables(spark, folder)))
    assert collect_row_counts(
        risk.publish_wrong_code_scores(entries, directory, warehouse)
    ) == collect_row_counts(result)


def test_scores_every_dirty_entry_with_well_formed_code(spark, data_folders):
    folder = data_folders["dirty"]
    result = jobs.address_wrong_code_score(spark, folder).filter(
        "p_wrong BETWEEN 0 AND 1"
    )
    expected_sql = (
        f"SELECT address_id, cep FROM ({ENTRIES_SQL}) WHERE cep SIMILAR TO '[0-9]{{8}}'"
    )
    assert collect_row_counts(result.select("address_id", "cep")) == collect_row_counts(
        query_duckdb(folder, expected_sql)
    )


def test_short_names_match_holdout_labels(spark, warehouse, data_folders):
    folder = data_folders["medium"]
    result = jobs.street_short_name_model(spark, folder, warehouse.root)
    predicted = {
        (log_nu, name): short_name
        for log_nu, name, _, short_name in collect_rows(result)
    }
    streets_sql = f"SELECT log_nu, {load_statement('street_name')} AS name, log_no_abrev FROM log_logradouro"
    streets = collect_rows(
        query_duckdb(folder, f"{streets_sql} WHERE name IS NOT NULL")
    )
    assert (
        predicted.keys() == {row[:2] for row in streets}
        and len(predicted) == result.count()
    )
    holdout = [row for row in streets if row[0] % 5 == 0 and row[2] is not None]
    accuracy = mean(predicted[log_nu, name] == label for log_nu, name, label in holdout)
    assert accuracy >= 0.8
    metrics = warehouse.current().properties["street_short_names.quality"]
    assert metrics["accuracy"] == pytest.approx(accuracy)

    corrupted_df = corrupt_held_out_labels(
        spark, folder, "log_logradouro", "log_nu", "log_no_abrev"
    )
    assert collect_row_counts(
        short_names.publish_short_names(corrupted_df, warehouse)
    ) == collect_row_counts(result)


def test_abbreviations_are_learned_by_majority_vote(spark, warehouse):
    names = [
        (1, "Quay Admiral Oak", "Qy Adm Oak"),
        (2, "Quay Admiral Elm", "Qy Adm Elm"),
        (3, "Quay Fir", "Q. Fir"),
        (5, "Admiral Quay", None),
        (6, "", None),
        (7, "Quay " + "x" * 50, None),
    ]
    rows = [dict(zip(("log_nu", "log_no", "log_no_abrev"), row)) for row in names]
    result = short_names.publish_short_names(
        table(spark, "log_logradouro", rows), warehouse
    )
    predicted = [row[-1] for row in sorted(collect_rows(result))]
    assert predicted[2:] == ["Qy Fir", "Adm Qy", "", "Qy " + "x" * 33]
