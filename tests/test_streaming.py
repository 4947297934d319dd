"""Test that streaming jobs match batch results despite out-of-order rows, duplicates and crashes."""

import random
from datetime import date
from functools import partial

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from postalmanac.layouts import UNIFIED_COLUMNS
from postalmanac.plans.changes import streets
from postalmanac.plans.changes.jobs import street_delta_merge
from postalmanac.plans.directory.build import materialize_directory
from postalmanac.sinks.scratch import ScratchTable
from postalmanac.sinks.warehouse import Draft
from postalmanac.sources.tables import read_table
from postalmanac.statements import load_statement
from postalmanac.streaming import ingest, jobs, lookups
from postalmanac.streaming.inbox import read_inbox
from tests.support import (
    make_arrow_table,
    query_duckdb,
    collect_row_counts,
    collect_rows,
)

INVALID_CHANGES_SQL = """
SELECT DISTINCT change_id FROM delta_logradouro
WHERE changed_at IS NULL OR coalesce(operacao, '') NOT IN ('INS', 'UPD', 'DEL')
"""


def crash(*_):
    raise ConnectionError("made-up crash")


@pytest.fixture
def folder(data_folders):
    return data_folders["dirty"]


@pytest.fixture
def run_roughly(spark, folder, tmp_path, monkeypatch):
    """Run a job on two batches, crashing after it publishes the first but before Spark commits it."""

    def run_with_crash(job, table_name, overlap=0):
        rows = pyarrow.parquet.read_table(f"{folder}/{table_name}.parquet")
        rows = rows.take(random.Random(4).sample(range(len(rows)), len(rows)))
        midpoint = len(rows) // 2
        inbox = tmp_path / "inbox"
        inbox.mkdir()

        pyarrow.parquet.write_table(rows[: midpoint + overlap], inbox / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(ScratchTable, "discard", crash)
            job(read_inbox(spark, str(inbox), table_name, 1)).awaitTermination()

        pyarrow.parquet.write_table(rows[midpoint:], inbox / "second.parquet")
        job(read_inbox(spark, str(inbox), table_name, 1)).awaitTermination()

    return run_with_crash


@pytest.mark.parametrize(
    "job, table, expected",
    [
        (lookups.answer_lookups, lookups.ANSWERS_TABLE, "stream_lookup_enrich"),
        (lookups.track_hit_rate, lookups.HIT_RATE_TABLE, "stream_lookup_hit_rate"),
        (
            lookups.raise_unknown_code_alerts,
            lookups.ALERTS_TABLE,
            "stream_unknown_code_alerts",
        ),
    ],
)
def test_lookup_streams(spark, warehouse, folder, run_roughly, job, table, expected):
    directory = materialize_directory(spark, folder, *UNIFIED_COLUMNS)
    run_roughly(
        partial(job, directory=directory, warehouse=warehouse),
        "cep_lookups",
        overlap=100,
    )
    assert collect_row_counts(warehouse.read(table)) == collect_row_counts(
        query_duckdb(folder, load_statement(expected))
    )


def test_ingest_writes_typed_tables_partitioned_by_release(
    warehouse, folder, run_roughly
):
    run_roughly(
        partial(ingest.ingest_release_lines, warehouse=warehouse), "release_lines"
    )
    version = warehouse.current()
    expected = query_duckdb(folder, load_statement("stream_release_ingest"))
    assert collect_row_counts(ingest.received_counts(version)) == collect_row_counts(
        expected
    )
    districts = version.read(ingest.received_table_name("log_bairro"), ["2026-03-16"])
    assert set(collect_row_counts(districts.select("bai_nu", "bai_no"))) == {
        (20, "Ribeira"),
        (21, "Centro Velho"),
    }


def test_each_table_scans_only_its_own_lines(
    spark, warehouse, run_roughly, monkeypatch
):
    original_append = Draft.append
    scanned_row_counts = []

    def count_and_append(draft, name, df, *partition_args):
        for (file,) in df.select(input_file_name()).distinct().collect():
            scanned_row_counts.append(pyarrow.parquet.read_metadata(file).num_rows)
        original_append(draft, name, df, *partition_args)

    monkeypatch.setattr(Draft, "append", count_and_append)
    run_roughly(
        partial(ingest.ingest_release_lines, warehouse=warehouse), "release_lines"
    )
    counts = ingest.received_counts(warehouse.current())
    assert [(sum(scanned_row_counts),)] == collect_rows(counts.agg(F.sum("n_lines")))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_ingest_handles_empty_unmatched_invalid_and_duplicate_input(
    spark, warehouse, tmp_path
):
    release_date = date(2026, 3, 2)
    district_line = b"20@PA@1@Ribeira@"
    # The lines and their errors are synthetic.
    batches = [
        [],
        [
            (1, release_date, "LEIAME.TXT", b"stray"),
            (2, release_date, "LOG_CPC.TXT", None),
            (3, release_date, None, district_line),
        ],
        [
            (4, release_date, "LOG_LOCALIDADE.TXT", b""),
            (5, release_date, "LOG_BAIRRO.TXT", b"x" + district_line),
        ],
        [(6, release_date, "LOG_BAIRRO.TXT", district_line)] * 2
        + [(7, None, "LOG_BAIRRO.TXT", district_line)],
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for n, rows in enumerate(batches):
        pyarrow.parquet.write_table(
            make_arrow_table("release_lines", rows), inbox / f"{n}.parquet"
        )
    lines = read_inbox(spark, str(inbox), "release_lines", 1)
    ingest.ingest_release_lines(lines, warehouse).awaitTermination()

    version = warehouse.current()
    assert set(collect_rows(ingest.received_counts(version))) == {
        (release_date, "log_localidade", 1, 0, 1),
        (release_date, "log_bairro", 3, 2, 1),
        (None, "log_bairro", 1, 1, 0),
    }
    invalid_df = version.read(ingest.INVALID_LINES_TABLE).select("line_id", "reason")
    assert sorted(collect_rows(invalid_df)) == [(4, "required"), (5, "integer")]
    assert not collect_rows(version.read(ingest.received_table_name("log_localidade")))
    assert ingest.received_table_name("log_cpc") not in version.tables


def test_streaming_street_upsert_followed_by_batch_replay(
    spark, warehouse, folder, run_roughly
):
    initial_df = read_table(spark, folder, "log_logradouro")
    streets.create_street_table(warehouse, initial_df)
    run_roughly(
        partial(ingest.upsert_streets, warehouse=warehouse),
        "delta_logradouro",
        overlap=40,
    )
    stored_df = streets.current_streets(warehouse.current()).drop("changed_at")
    assert collect_row_counts(stored_df) == collect_row_counts(
        query_duckdb(folder, load_statement("stream_street_upsert"))
    )

    replayed_df = street_delta_merge(spark, folder, warehouse.root)
    assert collect_row_counts(replayed_df) == collect_row_counts(
        query_duckdb(folder, load_statement("street_delta_merge"))
    )
    invalid_df = warehouse.read(streets.INVALID_CHANGES_TABLE).select("change_id")
    assert collect_row_counts(invalid_df) == collect_row_counts(
        query_duckdb(folder, INVALID_CHANGES_SQL)
    )


def test_backfill_resumes_after_mid_batch_crash(spark, warehouse, folder, monkeypatch):
    original_append = Draft.append

    def append_then_crash(draft, name, df):
        original_append(draft, name, df)
        if len(draft.folders(name)) == 2:
            crash()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Draft, "append", append_then_crash)
        jobs.stream_lookup_enrich(spark, folder, warehouse.root)
    (first_batch,) = warehouse.current().folders(lookups.ANSWERS_TABLE)

    enriched_df = jobs.stream_lookup_enrich(spark, folder, warehouse.root)
    assert collect_row_counts(enriched_df) == collect_row_counts(
        query_duckdb(folder, load_statement("stream_lookup_enrich"))
    )
    assert first_batch in warehouse.current().folders(lookups.ANSWERS_TABLE)
