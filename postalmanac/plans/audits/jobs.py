"""Audit jobs for the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from postalmanac.layouts import POSTAL_CODE_TABLES, LOCALITY_RANGES, SECTIONS, STREETS
from postalmanac.plans.audits import integrity, numbering, places, spellings
from postalmanac.sources.tables import STAGED_TABLES, read_table, read_tables


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys; one version means harmless exact duplicates, several mean a conflict."""
    return integrity.duplicate_keys(read_tables(spark, data_dir, STAGED_TABLES))


def audit_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of required-value, maximum-length and allowed-value constraints."""
    return integrity.value_faults(read_tables(spark, data_dir, STAGED_TABLES))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing localities, districts or streets."""
    return integrity.orphans(read_tables(spark, data_dir, STAGED_TABLES))


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that enforcing foreign keys would reject, directly or transitively."""
    return integrity.unloadable_ids(read_tables(spark, data_dir))


def audit_place_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with the wrong state for their locality, or a district from another locality."""
    return places.place_mismatches(read_tables(spark, data_dir))


def audit_codes_outside_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes outside the ranges allocated to their locality."""
    tables = read_tables(spark, data_dir, (*POSTAL_CODE_TABLES, LOCALITY_RANGES))
    return numbering.codes_outside_ranges(tables)


def audit_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal code ranges that overlap between two municipalities."""
    return numbering.range_overlaps(read_table(spark, data_dir, LOCALITY_RANGES))


def audit_section_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping street sections that assign two postal codes to one house number."""
    tables = read_tables(spark, data_dir, (STREETS, SECTIONS))
    return numbering.section_overlaps(tables[STREETS], tables[SECTIONS])


def range_free_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of unused codes and the largest gap in each municipality range."""
    return numbering.free_codes(
        read_tables(spark, data_dir, (*POSTAL_CODE_TABLES, LOCALITY_RANGES))
    )


def approx_similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names within a locality that likely refer to the same street."""
    return spellings.similar_street_names(read_table(spark, data_dir, STREETS))
