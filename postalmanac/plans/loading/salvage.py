"""Permissive load: publish a release's valid rows and quarantine the invalid ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from postalmanac.concurrency import run_concurrently
from postalmanac.layouts import LAYOUTS, SOURCE_TABLES, UNIFIED, UNIFIED_COLUMNS
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.plans.audits.integrity import unloadable_ids
from postalmanac.plans.directory.build import (
    REJECTS_TABLE,
    rejected_candidates,
    write_directory,
)
from postalmanac.plans.directory.sources import build_candidates
from postalmanac.plans.loading.options import TableNames, stored_names
from postalmanac.plans.loading.strict import (
    RELEASE_PROPERTY,
    withdraw_earlier_load,
    write_table,
)
from postalmanac.plans.releases.rules import with_line_violations
from postalmanac.sinks.scratch import materialize, tidy_scratch
from postalmanac.sinks.warehouse import Version, Warehouse
from postalmanac.sources.files import ReleaseFolder
from postalmanac.sources.lines import line_text, parse_rows
from postalmanac.sources.tables import Tables

QUARANTINE_TABLE = "quarantined_lines"

_LINEAGE_COLUMNS = ("file_name", "line_text", "reason")


@tidy_scratch
def salvage_release(
    source: str, warehouse: Warehouse, table_names: TableNames | None = None
) -> Version:
    """Publish the six source tables and the unified table, excluding rows that fail validation.

    Rejected lines are written to ``quarantined_lines`` and rejected addresses to
    ``rejected_addresses``, in the same version. Only missing files still fail the load.
    """
    names = stored_names(table_names)
    folder = ReleaseFolder.complete(warehouse.spark, str(source))
    validated = _read_with_reject_reasons(folder)
    quarantined = union_all(
        df.filter("reason IS NOT NULL").select(
            lit(table).alias("table_name"), *_LINEAGE_COLUMNS
        )
        for table, df in validated.items()
    )
    with warehouse.publishing() as draft:
        withdraw_earlier_load(draft, names)
        writes = {
            table: partial(write_table, draft, table, df, names)
            for table, df in _filter_valid_rows(validated).items()
        }
        tables = run_concurrently(warehouse.spark, writes)
        candidates = build_candidates(tables)
        writes = {
            REJECTS_TABLE: lambda: draft.write(
                REJECTS_TABLE, rejected_candidates(candidates)
            ),
            UNIFIED: lambda: write_directory(
                draft, candidates, names[UNIFIED], UNIFIED_COLUMNS
            ),
            QUARANTINE_TABLE: lambda: draft.write(QUARANTINE_TABLE, quarantined),
        }
        run_concurrently(warehouse.spark, writes)
        draft.properties[RELEASE_PROPERTY] = folder.path
    return draft


def _read_with_reject_reasons(folder: ReleaseFolder) -> Tables:
    """Read typed source tables with each row's raw line and rejection ``reason`` (null if valid).

    Rows with invalid values are rejected first. All remaining rows with a duplicate key are then
    rejected as ``key``, since none takes precedence. Finally, rows that depend directly or
    transitively on a missing row or a cycle are rejected as ``reference``.
    """

    def parse_table(table: str) -> DataFrame:
        lines = with_line_violations(folder.lines(table)).withColumn(
            "line_text", line_text()
        )
        return materialize(parse_rows(lines, table, _LINEAGE_COLUMNS), table)

    tables = run_concurrently(
        folder.spark, {table: partial(parse_table, table) for table in SOURCE_TABLES}
    )
    ids = union_all(
        df.selectExpr(
            f"'{table}' AS table_name", f"{LAYOUTS[table].id_column} AS row_id"
        )
        for table, df in _filter_valid_rows(tables).items()
    )
    duplicates = _materialize_rejections(
        ids.groupBy(ids.columns).count().filter("count > 1"), "key"
    )
    orphans = _materialize_rejections(
        unloadable_ids(_filter_valid_rows(_apply_rejections(tables, duplicates))),
        "reference",
    )
    return _apply_rejections(tables, duplicates.union(orphans))


def _filter_valid_rows(tables: Tables) -> Tables:
    return {table: df.filter("reason IS NULL") for table, df in tables.items()}


def _materialize_rejections(ids: DataFrame, reason: str) -> DataFrame:
    # There are usually few rejected ids. Materializing gives Spark their size, so it can broadcast
    # them instead of shuffling the source rows.
    return materialize(
        ids.selectExpr("table_name", "row_id", f"'{reason}' AS ruling"), reason
    )


def _apply_rejections(tables: Tables, rejections: DataFrame) -> Tables:
    def flag_rejected_rows(table: str) -> DataFrame:
        key = LAYOUTS[table].id_column
        rejected_ids = rejections.filter(f"table_name = '{table}'").selectExpr(
            f"row_id AS {key}", "ruling"
        )
        joined = skew_join(tables[table], rejected_ids, key, "left")
        return joined.withColumn("reason", coalesce("reason", "ruling"))

    return {table: flag_rejected_rows(table) for table in tables}
