"""Apply street changes to the published directory incrementally, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from postalmanac.concurrency import run_concurrently
from postalmanac.layouts import ADDRESS_COLUMNS, STREETS, UNIFIED
from postalmanac.operators.relational import skew_join
from postalmanac.plans.changes import streets
from postalmanac.plans.directory.build import (
    reduced_candidates,
    trusted_rows,
    validate_codes,
)
from postalmanac.sinks.scratch import materialize
from postalmanac.sinks.warehouse import Version, Warehouse, cluster_by
from postalmanac.sources.tables import Tables

CHANGED_ROWS_TABLE = "directory_changes"
APPLIED_TABLE = "directory_street_changes"
"""The latest change for each street modified since the directory was built."""

_APPLIED_TO_PROPERTY = f"{APPLIED_TABLE}.applied_to"


def has_applied_changes(version: Version) -> bool:
    """Return whether the directory has had changes applied and has not been rebuilt since."""
    directory = version.tables.get(UNIFIED)
    return directory is not None and directory.parts == version.properties.get(
        _APPLIED_TO_PROPERTY
    )


def apply_street_changes(
    warehouse: Warehouse, tables: Tables, changes: DataFrame
) -> DataFrame:
    """Update the directory that was published from ``tables``, and return the rows that changed.

    Changes from earlier calls remain in effect. Only the old and new codes of changed streets can
    be affected. These are revalidated against their candidates from all sources, since a change
    may introduce or resolve a collision. The changed rows are published together with the
    directory, as ``directory_changes``.
    """
    incoming_changes = streets.as_street_rows(changes)
    staged = streets.as_unchanged_rows(tables[STREETS])
    with warehouse.publishing() as draft:
        prior_changes = (
            draft.read(APPLIED_TABLE)
            if has_applied_changes(draft)
            else incoming_changes.limit(0)
        )
        draft.write(
            APPLIED_TABLE,
            streets.latest_per_street(prior_changes.unionByName(incoming_changes)),
        )
        current_streets = streets.with_changes(
            staged, draft.read(APPLIED_TABLE)
        ).filter("NOT is_deleted")

        changed_ids = incoming_changes.select("log_nu").distinct()
        old_rows = skew_join(
            staged.unionByName(prior_changes), changed_ids, "log_nu", "left_semi"
        )
        affected_codes = materialize(
            old_rows.unionByName(incoming_changes).select("cep").distinct(), "codes"
        )
        candidates = reduced_candidates(tables | {STREETS: current_streets})
        candidates = skew_join(candidates, affected_codes, "cep", "left_semi")
        recomputed = materialize(trusted_rows(validate_codes(candidates)), "addresses")

        existing = draft.read(UNIFIED)
        changed_rows = _diff_rows(
            existing.join(affected_codes, "cep", "left_semi"), recomputed
        )
        merged = existing.join(affected_codes, "cep", "left_anti").unionByName(
            recomputed.select(existing.columns)
        )
        run_concurrently(
            warehouse.spark,
            {
                UNIFIED: lambda: draft.write(UNIFIED, cluster_by(merged, "cep")),
                CHANGED_ROWS_TABLE: lambda: draft.write(
                    CHANGED_ROWS_TABLE, changed_rows
                ),
            },
        )
        draft.properties[_APPLIED_TO_PROPERTY] = draft.tables[UNIFIED].parts
    return draft.read(CHANGED_ROWS_TABLE)


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select("cep", struct(*ADDRESS_COLUMNS).alias("old"))
    new = after.select("cep", struct(*ADDRESS_COLUMNS).alias("new"))
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old.join(new, "cep", "full")
        .filter("NOT old <=> new")
        .selectExpr("cep", f"{action} AS row_action", "coalesce(new, old) AS address")
        .select("cep", "row_action", "address.*")
    )
