"""Jobs that process the release archive in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postalmanac.layouts import STREETS
from postalmanac.operators.relational import union_all
from postalmanac.plans.releases import capacity, history, inspection, names, rules
from postalmanac.sinks.scratch import tidy_scratch
from postalmanac.sinks.warehouse import Warehouse, cluster_by
from postalmanac.sources.archive import (
    RELEASE_KEY,
    complete_releases,
    filter_by_releases,
    read_archive,
    restore_releases,
)
from postalmanac.sources.files import ReleaseFolder
from postalmanac.sources.lines import parse_rows, parse_tables
from postalmanac.sources.tables import (
    ADDRESS_ENTRIES,
    RELEASE_LINES,
    read_table_parallel,
    read_table,
)

RELEASE_STREETS_TABLE = "release_streets"
NAME_INDEX_TABLE = "name_index"
HISTORY_TABLE = "directory_history"


def release_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the 16 tables have files in each release before attempting a load."""
    return inspection.check_release_files(read_archive(spark, data_dir))


def release_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each line and split it into cleaned fields without applying a schema."""
    return inspection.line_fields(read_table_parallel(spark, data_dir, RELEASE_LINES))


@tidy_scratch
def release_read_streets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore all releases and publish their street files as one table with source file names."""
    archive = read_archive(spark, data_dir)
    street_lines = [
        ReleaseFolder.at(spark, folder)
        .lines(STREETS)
        .withColumn("released_on", lit(release))
        for release, folder in restore_releases(archive).items()
    ]
    lines = union_all(street_lines) if street_lines else archive.limit(0)
    streets = parse_rows(lines, STREETS, ["released_on", "file_name"])
    return Warehouse.at_or_scratch(spark, target).publish(
        RELEASE_STREETS_TABLE, streets
    )


def release_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines that a load would silently pad or truncate due to a field count mismatch."""
    return inspection.ragged_lines(read_archive(spark, data_dir))


def release_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in integer columns that cannot be cast to an integer."""
    return inspection.cast_failures(read_table_parallel(spark, data_dir, RELEASE_LINES))


def release_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load of each release and count the rows that violate each declared rule."""
    return rules.rule_report(
        read_table_parallel(spark, data_dir, RELEASE_LINES), RELEASE_KEY
    )


def approx_release_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in every release to help detect data drift."""
    return inspection.column_profile(
        read_table_parallel(spark, data_dir, RELEASE_LINES)
    )


@tidy_scratch
def release_name_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a place and street name index per complete release, clustered by search name."""
    archive = read_archive(spark, data_dir)
    lines = filter_by_releases(archive, complete_releases(archive))
    index = names.name_index(
        parse_tables(lines, names.NAME_TABLES, RELEASE_KEY), RELEASE_KEY
    )
    clustered_index = cluster_by(index, "search_name", "entity_id")
    return Warehouse.at_or_scratch(spark, target).publish(
        NAME_INDEX_TABLE, clustered_index
    )


def release_range_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report code ranges not fully covered by their parent area's ranges, per complete release."""
    archive = read_archive(spark, data_dir)
    lines = filter_by_releases(archive, complete_releases(archive))
    tables = parse_tables(lines, capacity.NESTING_TABLES, RELEASE_KEY)
    return capacity.range_nesting_violations(tables, RELEASE_KEY)


def release_mailbox_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mailboxes at each community site and post office, per release."""
    tables = parse_tables(
        read_archive(spark, data_dir), capacity.MAILBOX_TABLES, RELEASE_KEY
    )
    return capacity.mailbox_capacity(tables, RELEASE_KEY)


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-code directory changes between consecutive complete releases."""
    archive = read_archive(spark, data_dir)
    releases = complete_releases(archive)
    directories = history.release_directories(archive, releases, used_once=True)
    return history.release_changes(directories, releases)


@tidy_scratch
def directory_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each code's address history with validity dates (SCD Type 2)."""
    archive = read_archive(spark, data_dir)
    releases = complete_releases(archive)
    versions = history.address_versions(
        history.release_directories(archive, releases), releases
    )
    sorted_versions = versions.sortWithinPartitions("cep", "valid_from")
    return Warehouse.at_or_scratch(spark, target).publish(
        HISTORY_TABLE, sorted_versions
    )


@tidy_scratch
def directory_merge_releases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a cumulative directory with soft deletes, so withdrawn codes still resolve."""
    archive = read_archive(spark, data_dir)
    warehouse = Warehouse.at_or_scratch(spark, target)
    history.merge_releases(archive, complete_releases(archive), warehouse)
    return warehouse.read(history.MERGED_TABLE)


def release_address_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address entries affected by directory changes since the oldest complete release."""
    archive = read_archive(spark, data_dir)
    releases = complete_releases(archive)
    oldest, newest = releases[:1], releases[-1:]
    directories = history.release_directories(archive, oldest + newest)
    old, new = (
        directories.filter(col("released_on").isin(dates)) for dates in (oldest, newest)
    )
    return history.address_impact(
        read_table(spark, data_dir, ADDRESS_ENTRIES), old, new
    )
