"""Job entry points for the manually entered addresses in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from postalmanac.layouts import SECTIONS, STREETS
from postalmanac.plans.addresses import matcher, matching, parsing, risk, short_names
from postalmanac.plans.addresses.entries import normalize_directory
from postalmanac.plans.directory.build import build_directory
from postalmanac.sinks.scratch import materialize, tidy_scratch
from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.tables import ADDRESS_ENTRIES, read_table, read_tables


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADDRESS_ENTRIES)


def _load_normalized_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    directory = build_directory(read_tables(spark, data_dir))
    return materialize(normalize_directory(directory), "directory")


def address_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each entry's state, town, district and street against its postal code."""
    return matching.validate_entries(
        _read_entries(spark, data_dir), _load_normalized_directory(spark, data_dir)
    )


def address_to_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entry's postal code from its address, ignoring the code that was entered."""
    sections = read_table(spark, data_dir, SECTIONS)
    return matching.find_codes(
        _read_entries(spark, data_dir),
        _load_normalized_directory(spark, data_dir),
        sections,
    )


def address_correct_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled street names to official names within one or two edits."""
    return matching.correct_streets(
        _read_entries(spark, data_dir), _load_normalized_directory(spark, data_dir)
    )


def address_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entries that refer to the same building so that mailings can be deduplicated."""
    return matching.find_duplicate_groups(_read_entries(spark, data_dir))


def address_parse_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each free-text address line into street type, street name, house number and extras."""
    return parsing.parse_lines(
        _read_entries(spark, data_dir), read_table(spark, data_dir, STREETS)
    )


@tidy_scratch
def address_code_matcher(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each entry's most likely postal code with a confidence score, tolerating typos."""
    tables = read_tables(spark, data_dir, matcher.MATCHER_TABLES)
    warehouse = Warehouse.at_or_scratch(spark, target)
    return matcher.publish_predicted_codes(
        _read_entries(spark, data_dir), tables, warehouse
    )


@tidy_scratch
def address_wrong_code_score(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the probability that each well-formed postal code is wrong, to prioritize review."""
    entries = _read_entries(spark, data_dir)
    directory = _load_normalized_directory(spark, data_dir)
    return risk.publish_wrong_code_scores(
        entries, directory, Warehouse.at_or_scratch(spark, target)
    )


def street_short_name_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Abbreviate each street name to fit a mailing label, following the directory's conventions."""
    streets = read_table(spark, data_dir, STREETS)
    return short_names.publish_short_names(
        streets, Warehouse.at_or_scratch(spark, target)
    )
