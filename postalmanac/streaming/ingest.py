"""Streaming ingestion of release lines and street changes."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postalmanac.concurrency import run_concurrently
from postalmanac.layouts import RELEASE_TABLES
from postalmanac.operators.relational import union_all
from postalmanac.plans.changes.streets import JOURNAL_TABLE, merge_changes
from postalmanac.plans.releases.rules import with_line_violations
from postalmanac.sinks.warehouse import Draft, Version, Warehouse
from postalmanac.sources.lines import line_text, parse_table
from postalmanac.streaming.publishing import publish_batches

INVALID_LINES_TABLE = "received_faulty_lines"

_LINEAGE_COLUMNS = ("released_on", "file_name", "line_id")
_INVALID_LINES_SCHEMA = """released_on date, file_name string, line_id bigint, table_name string,
    line_text string, reason string"""


def received_table_name(table: str) -> str:
    """Return the table name for ingested rows, kept separate from a load's validated tables."""
    return f"received_{table}"


def ingest_release_lines(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to their tables as typed rows, partitioned by release.

    Invalid lines are quarantined. Only value rules are checked, since the rest of a release may
    not have arrived yet.
    """
    warehouse.create_missing(
        {INVALID_LINES_TABLE: StructType.fromDDL(_INVALID_LINES_SCHEMA)}
    )
    validated_df = with_line_violations(lines).select(
        *_LINEAGE_COLUMNS, "table_name", "line_bytes", "reason"
    )
    destination = expr(f"if(reason IS NULL, table_name, '{INVALID_LINES_TABLE}')")
    return publish_batches(
        validated_df.withColumn("destination", destination),
        warehouse,
        "received_lines",
        _store_lines,
        interval,
        split_by="destination",
        tables=collect_set("table_name"),
    )


def _store_lines(draft: Draft, lines: DataFrame, tables: Iterable[str]) -> None:
    def append_valid_rows(table: str) -> None:
        valid_df = parse_table(
            lines.filter(col("destination") == table), table, _LINEAGE_COLUMNS
        )
        draft.append(received_table_name(table), valid_df, col("released_on"))

    invalid_df = lines.filter(col("destination") == INVALID_LINES_TABLE).select(
        *_LINEAGE_COLUMNS, "table_name", line_text().alias("line_text"), "reason"
    )
    writes = {table: partial(append_valid_rows, table) for table in tables}
    writes[INVALID_LINES_TABLE] = partial(draft.append, INVALID_LINES_TABLE, invalid_df)
    run_concurrently(draft.spark, writes)


def received_counts(version: Version) -> DataFrame:
    """Count the lines stored and quarantined so far, per release and table."""
    valid_dfs = [
        version.read(received_table_name(table)).selectExpr(
            "released_on", f"'{table}' AS table_name"
        )
        for table in RELEASE_TABLES
        if received_table_name(table) in version.tables
    ]
    invalid_df = version.read(INVALID_LINES_TABLE).select(
        "released_on", "table_name", "reason"
    )
    return (
        union_all([*valid_dfs, invalid_df])
        .groupBy("released_on", "table_name")
        .agg(
            count("*").alias("n_lines"),
            expr("count_if(reason IS NULL) AS n_stored"),
            count("reason").alias("n_quarantined"),
        )
    )


def upsert_streets(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of changes into the warehouse's street table, which must exist."""
    return publish_batches(changes, warehouse, JOURNAL_TABLE, merge_changes, interval)
