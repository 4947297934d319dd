"""Backfills that replay a log table from a data folder through a streaming job.

An interrupted backfill resumes from its last batch when rerun with the same ``target``. To
process live input, pass your own stream to the streaming job instead.
"""

from pyspark.sql import DataFrame, SparkSession

from postalmanac.concurrency import run_concurrently
from postalmanac.layouts import STREETS, UNIFIED_COLUMNS
from postalmanac.plans.changes.streets import create_street_table, current_streets
from postalmanac.plans.directory.build import materialize_directory
from postalmanac.sinks.scratch import tidy_scratch
from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.tables import (
    LOOKUPS,
    RELEASE_LINES,
    STREET_CHANGES,
    read_table,
)
from postalmanac.streaming import ingest, lookups
from postalmanac.streaming.inbox import replay_as_stream


def _requests_and_directory(
    warehouse: Warehouse, data_dir: str, *columns: str
) -> list[DataFrame]:
    loaders = {
        "requests": lambda: replay_as_stream(warehouse, data_dir, LOOKUPS),
        "directory": lambda: materialize_directory(warehouse.spark, data_dir, *columns),
    }
    return list(run_concurrently(warehouse.spark, loaders).values())


@tidy_scratch
def stream_lookup_enrich(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay lookups and return one row per request, enriched with its address."""
    warehouse = Warehouse.at_or_scratch(spark, target)
    requests, directory = _requests_and_directory(warehouse, data_dir, *UNIFIED_COLUMNS)
    lookups.answer_lookups(requests, directory, warehouse).awaitTermination()
    return warehouse.read(lookups.ANSWERS_TABLE)


@tidy_scratch
def stream_lookup_hit_rate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay lookups and return their hourly hit rate against the postal directory."""
    warehouse = Warehouse.at_or_scratch(spark, target)
    requests, directory = _requests_and_directory(warehouse, data_dir, "cep")
    lookups.track_hit_rate(requests, directory, warehouse).awaitTermination()
    return warehouse.read(lookups.HIT_RATE_TABLE)


@tidy_scratch
def stream_unknown_code_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return alerts for unknown postal codes requested by at least three callers in one day.

    An alert suggests that the postal directory may be stale.
    """
    warehouse = Warehouse.at_or_scratch(spark, target)
    requests, directory = _requests_and_directory(warehouse, data_dir, "cep")
    lookups.raise_unknown_code_alerts(requests, directory, warehouse).awaitTermination()
    return warehouse.read(lookups.ALERTS_TABLE)


def stream_street_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay street changes and return the updated table, with tombstones for deleted streets."""
    warehouse = Warehouse.at_or_scratch(spark, target)
    create_street_table(warehouse, read_table(spark, data_dir, STREETS))
    changes = replay_as_stream(warehouse, data_dir, STREET_CHANGES)
    ingest.upsert_streets(changes, warehouse).awaitTermination()
    return current_streets(warehouse.current()).drop("changed_at")


def stream_release_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay release lines and return the stored and quarantined counts per release and table."""
    warehouse = Warehouse.at_or_scratch(spark, target)
    lines = replay_as_stream(warehouse, data_dir, RELEASE_LINES)
    ingest.ingest_release_lines(lines, warehouse).awaitTermination()
    return ingest.received_counts(warehouse.current())
