"""Jobs that process the street changes in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from postalmanac.layouts import STREETS
from postalmanac.plans.changes import directory, journal, streets
from postalmanac.plans.directory.jobs import unified_directory
from postalmanac.sinks.scratch import tidy_scratch
from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.tables import STREET_CHANGES, read_table, read_tables


def street_delta_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Atomically merge the changes into the street table and return the non-deleted streets."""
    warehouse = Warehouse.at_or_scratch(spark, target)
    streets.create_street_table(warehouse, read_table(spark, data_dir, STREETS))
    with warehouse.publishing() as draft:
        streets.merge_changes(draft, read_table(spark, data_dir, STREET_CHANGES))
    return (
        streets.current_streets(draft)
        .filter("NOT is_deleted")
        .drop("is_deleted", "changed_at")
    )


def street_delta_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that conflict with a street's prior state, suggesting gaps in the change log."""
    tables = read_tables(spark, data_dir, (STREETS, STREET_CHANGES))
    return journal.find_conflicts(tables[STREETS], tables[STREET_CHANGES])


@tidy_scratch
def directory_apply_delta(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the directory, apply the street changes, and return the changed rows.

    If the target already has applied changes, continue from that state instead of rebuilding.
    """
    warehouse = Warehouse.at_or_scratch(spark, target)
    if not directory.has_applied_changes(warehouse.current()):
        unified_directory(spark, data_dir, warehouse.root)
    changes = read_table(spark, data_dir, STREET_CHANGES)
    return directory.apply_street_changes(
        warehouse, read_tables(spark, data_dir), changes
    )


def code_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired postal code to its current replacement."""
    return journal.resolve_successors(read_table(spark, data_dir, STREET_CHANGES))
