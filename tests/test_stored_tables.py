"""Test jobs that persist tables across runs."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet
import pytest

from postalmanac.plans.changes import streets
from postalmanac.plans.changes.jobs import directory_apply_delta
from postalmanac.plans.directory import build
from postalmanac.plans.lookups.jobs import export_directory_json
from postalmanac.plans.releases import history
from postalmanac.plans.releases.jobs import directory_merge_releases
from postalmanac.sources.archive import complete_releases, read_archive
from postalmanac.sources.tables import read_tables
from postalmanac.statements import load_statement
from tests.support import (
    query_duckdb,
    collect_row_counts,
    collect_rows,
    table,
    write_tables,
)


def make_timestamp(day):
    return datetime(2026, 3, day, tzinfo=UTC)


@pytest.mark.parametrize("small_input_bytes", [0, 2**30])
def test_directory_report_counts_all_candidates(
    spark, warehouse, data_folders, monkeypatch, small_input_bytes
):
    monkeypatch.setattr(build, "_SMALL_INPUT_BYTES", small_input_bytes)
    folder = data_folders["dirty"]
    with warehouse.publishing() as draft:
        report = build.write_directory(
            draft, build.reduced_candidates(read_tables(spark, folder))
        )
    expected = query_duckdb(folder, load_statement("unified_source_counts"))
    counts = {row[0]: row for row in collect_rows(expected)}
    _, n_candidates, _, _, n_rejected = counts.pop("total")
    assert (report.n_candidates, report.n_rejected) == (n_candidates, n_rejected)
    assert report.published_by_source == {
        source: row[3] for source, row in counts.items()
    }


def test_release_merge_is_resumable_and_idempotent(spark, warehouse, data_folders):
    folder = data_folders["dirty"]
    archive = read_archive(spark, folder)
    releases = complete_releases(archive)
    history.merge_releases(archive, releases[:3], warehouse)
    expected = collect_row_counts(
        query_duckdb(folder, load_statement("directory_merge_releases"))
    )
    for _ in range(2):
        assert (
            collect_row_counts(directory_merge_releases(spark, folder, warehouse.root))
            == expected
        )
        assert warehouse.current().number == len(releases)


def test_street_changes_propagate_to_stored_directory(spark, warehouse, data_folders):
    folder = data_folders["dirty"]
    directory_apply_delta(spark, folder, warehouse.root)
    rebuild_sql = f"""
        WITH merged AS ({load_statement("street_delta_merge")})
        FROM (WITH log_logradouro AS (FROM merged) FROM ({load_statement("unified_directory")}))"""
    assert collect_row_counts(warehouse.read("cep_unificado")) == collect_row_counts(
        query_duckdb(folder, rebuild_sql)
    )


def test_deltas_are_applied_incrementally(spark, warehouse, tmp_path):
    def make_street(log_nu, name):
        return log_nu, "PA", 1, 1, None, name, None, f"0000000{log_nu}", "Rua", "N"

    def apply_delta(*changes):
        folder = tmp_path / f"delta-{changes[0][0]}"
        folder.mkdir()
        tables = {
            "log_localidade": [{"loc_nu": 1, "loc_no": "Vila", "mun_nu": 7}],
            "log_bairro": [{"bai_nu": 1, "bai_no": "Centro"}],
            "log_logradouro": [
                make_street(1, "Um"),
                make_street(2, "Dois"),
                make_street(3, "Três"),
            ],
            "delta_logradouro": [
                (change_id, make_timestamp(day), make_timestamp(9), op, *row)
                for change_id, day, op, row in changes
            ],
        }
        changed_df = directory_apply_delta(
            spark, write_tables(folder, tables), warehouse.root
        )
        return sorted(collect_rows(changed_df.select("cep", "row_action")))

    first_result = apply_delta(
        (1, 5, "UPD", make_street(1, "Nova")), (2, 5, "DEL", make_street(2, None))
    )
    assert first_result == [("00000001", "update"), ("00000002", "delete")]
    second_result = apply_delta(
        (3, 4, "UPD", make_street(1, "Atrasada")),
        (4, 6, "INS", make_street(4, "Quatro")),
    )
    assert second_result == [("00000004", "insert")]
    published_df = warehouse.read("cep_unificado").select("logradouro")
    assert sorted(collect_rows(published_df)) == [("Nova",), ("Quatro",), ("Três",)]


def test_sparse_changes_avoid_write_amplification(spark, warehouse):
    def merge_deletes(ids):
        """Delete the given streets and return the number of rows written."""
        existing_files = set(Path(warehouse.root).rglob("*.parquet"))
        changes = table(
            spark,
            "delta_logradouro",
            [(n, make_timestamp(1), make_timestamp(1), "DEL", n) for n in ids],
        )
        with warehouse.publishing() as draft:
            streets.merge_changes(draft, changes)
        new_files = set(Path(warehouse.root).rglob("*.parquet")) - existing_files
        return sum(pyarrow.parquet.read_metadata(path).num_rows for path in new_files)

    initial_df = table(spark, "log_logradouro", [(n,) for n in range(32_000)])
    streets.create_street_table(warehouse, initial_df)
    assert merge_deletes(range(0, 32_000, 200)) == 160
    assert (
        streets.current_streets(warehouse.current()).filter("is_deleted").count() == 160
    )

    assert merge_deletes(range(1, 32_000, 2)) == 16_000 + 32_000
    assert not warehouse.current().folders(streets.JOURNAL_TABLE)
    assert (
        streets.current_streets(warehouse.current()).filter("is_deleted").count()
        == 16_160
    )


def test_export_overwrites_previous_output(spark, warehouse, data_folders):
    export_directory_json(spark, data_folders["small"], warehouse.root)
    second_export = export_directory_json(spark, data_folders["dirty"], warehouse.root)
    assert collect_row_counts(second_export) == collect_row_counts(
        query_duckdb(data_folders["dirty"], load_statement("export_directory_json"))
    )
