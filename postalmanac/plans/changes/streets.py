"""Idempotent, order-independent CDC merges into the stored street table.

For each street, the latest change by ``changed_at``, then ``change_id``, wins. The table retains
that change, as a tombstone for deletes, so a late-arriving older change cannot overwrite it.

The table consists of a snapshot and a journal. Each batch appends its latest row per street to the
journal, and :func:`current_streets` merges the two on read. The journal is compacted into a new
snapshot once it exceeds half the snapshot's row count, so the amortized write cost is proportional
to the number of changes.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, isnull, max_by, struct

from postalmanac.concurrency import run_concurrently
from postalmanac.layouts import LAYOUTS, STREETS
from postalmanac.operators.relational import skew_join
from postalmanac.sinks.warehouse import Draft, StoredTable, Version, Warehouse

SNAPSHOT_TABLE = "street_snapshot"
JOURNAL_TABLE = "street_journal"
INVALID_CHANGES_TABLE = "invalid_street_changes"

STREET_COLUMNS = LAYOUTS[STREETS].columns

_JOURNAL_ROWS_PROPERTY = f"{JOURNAL_TABLE}.n_rows"
_MAX_JOURNAL_FOLDERS = 256


def invalid_change_reason() -> Column:
    """Return the rejection reason for a change, or null if it is valid."""
    return expr(
        """CASE WHEN (operacao IN ('INS', 'UPD', 'DEL')) IS NOT TRUE THEN 'bad_operation'
                WHEN changed_at IS NULL THEN 'no_time'
           END"""
    )


def as_street_rows(changes: DataFrame) -> DataFrame:
    """Convert valid changes to the stored schema. Deletes null all street columns except the id."""
    return changes.filter(isnull(invalid_change_reason())).selectExpr(
        "log_nu",
        *(
            f"if(operacao = 'DEL', NULL, {name}) AS {name}"
            for name in STREET_COLUMNS[1:]
        ),
        "change_id",
        "operacao = 'DEL' AS is_deleted",
        "changed_at",
    )


def latest_per_street(df: DataFrame) -> DataFrame:
    """Return the latest row per street, using an aggregation to avoid skew from hot keys."""
    latest = max_by(struct(*df.columns), struct("changed_at", "change_id"))
    return df.groupBy("log_nu").agg(latest.alias("latest")).select("latest.*")


def as_unchanged_rows(streets: DataFrame) -> DataFrame:
    """Convert streets to the stored schema, with no change recorded."""
    return streets.selectExpr(
        *STREET_COLUMNS,
        "CAST(NULL AS bigint) AS change_id",
        "false AS is_deleted",
        "CAST(NULL AS timestamp_ltz) AS changed_at",
    )


def with_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert changes into the stored rows. Only changed streets are aggregated."""
    latest = latest_per_street(
        stored.filter("changed_at IS NOT NULL").unionByName(updates)
    )
    changed_ids = updates.select("log_nu").distinct()
    unchanged = skew_join(
        stored.filter("changed_at IS NULL"), changed_ids, "log_nu", "left_anti"
    )
    return unchanged.unionByName(latest)


def create_street_table(warehouse: Warehouse, streets: DataFrame) -> None:
    """Write the initial street snapshot if the table does not exist."""
    if SNAPSHOT_TABLE not in warehouse.current().tables:
        with warehouse.publishing() as draft:
            _write_snapshot(draft, as_unchanged_rows(streets))


def current_streets(version: Version) -> DataFrame:
    """Read the street table as of ``version``, including tombstones for deleted streets."""
    snapshot = version.read(SNAPSHOT_TABLE)
    if not version.properties[_JOURNAL_ROWS_PROPERTY]:
        return snapshot
    return with_changes(snapshot, version.read(JOURNAL_TABLE))


def merge_changes(draft: Draft, changes: DataFrame) -> None:
    """Merge changes into the draft's street table; deduplicate and quarantine invalid ones."""
    invalid = (
        changes.withColumn("reason", invalid_change_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )
    if INVALID_CHANGES_TABLE in draft.tables:
        invalid = invalid.join(
            draft.read(INVALID_CHANGES_TABLE), "change_id", "left_anti"
        )
    writes = {
        "valid": lambda: _add_to_journal(
            draft, latest_per_street(as_street_rows(changes))
        ),
        "invalid": lambda: draft.append(INVALID_CHANGES_TABLE, invalid),
    }
    run_concurrently(draft.spark, writes)


def _add_to_journal(draft: Draft, updates: DataFrame) -> None:
    observation = Observation()
    draft.append(
        JOURNAL_TABLE, updates.observe(observation, expr("count(*) AS n_rows"))
    )
    draft.properties[_JOURNAL_ROWS_PROPERTY] += observation.get["n_rows"]
    if (
        2 * draft.properties[_JOURNAL_ROWS_PROPERTY]
        > draft.tables[SNAPSHOT_TABLE].n_rows
    ):
        _write_snapshot(draft, current_streets(draft))
    elif len(draft.folders(JOURNAL_TABLE)) > _MAX_JOURNAL_FOLDERS:
        draft.write(JOURNAL_TABLE, latest_per_street(draft.read(JOURNAL_TABLE)))


def _write_snapshot(draft: Draft, df: DataFrame) -> None:
    draft.write(SNAPSHOT_TABLE, df)
    draft.tables[JOURNAL_TABLE] = StoredTable(df.schema.jsonValue(), {})
    draft.properties[_JOURNAL_ROWS_PROPERTY] = 0
