"""Jobs that build the directory from the staged source tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from postalmanac.layouts import UNIFIED
from postalmanac.plans.directory import build, reports, sources
from postalmanac.sinks.scratch import tidy_scratch
from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.tables import read_tables


def _addresses(spark: SparkSession, data_dir: str, source: sources.Source) -> DataFrame:
    return sources.addresses_from(source, read_tables(spark, data_dir, source.tables))


def source_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street addresses with the full street name, district and municipality."""
    return _addresses(spark, data_dir, sources.FROM_STREETS)


def source_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses of municipalities served by a single postal code."""
    return _addresses(spark, data_dir, sources.FROM_LOCALITIES)


def source_subordinate_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses of villages and subdivisions as districts of their parent municipality."""
    return _addresses(spark, data_dir, sources.FROM_SUBORDINATES)


def source_community_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses of community mailbox sites."""
    return _addresses(spark, data_dir, sources.FROM_COMMUNITY_BOXES)


def source_large_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses of companies and institutions with a dedicated postal code."""
    return _addresses(spark, data_dir, sources.FROM_LARGE_USERS)


def source_operational_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses of post offices and depots with a known municipality code."""
    return _addresses(spark, data_dir, sources.FROM_OPERATIONAL_UNITS)


def unified_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all six address sources into one schema, without validation or deduplication."""
    return sources.build_candidates(read_tables(spark, data_dir)).drop("copies")


@tidy_scratch
def unified_directory(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one validated address per postal code and log the number of rejected candidates."""
    warehouse = Warehouse.at_or_scratch(spark, target)
    with warehouse.publishing() as draft:
        build.write_directory(
            draft, build.reduced_candidates(read_tables(spark, data_dir))
        )
    return draft.read(UNIFIED)


@tidy_scratch
def unified_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine addresses excluded from the directory, with their rejection reasons."""
    tables = read_tables(spark, data_dir)
    reduced = build.reduced_candidates(tables)
    rejects = build.rejected_candidates(sources.build_candidates(tables), reduced)
    return Warehouse.at_or_scratch(spark, target).publish(build.REJECTS_TABLE, rejects)


def unified_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate addresses, distinct postal codes and published rows per source."""
    return reports.source_counts(read_tables(spark, data_dir))


def unified_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source rows silently dropped by a join or filter, with the reason."""
    return reports.dropped_rows(read_tables(spark, data_dir))


def audit_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate postal codes, any of which would fail a strict load."""
    return reports.code_collisions(read_tables(spark, data_dir))


def directory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report directory coverage at municipality, state and country level."""
    return reports.coverage(build.build_directory(read_tables(spark, data_dir)))
