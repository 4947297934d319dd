"""Jobs that serve lookups from the directory or analyze the lookup log in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from postalmanac.layouts import LOCALITIES, LOCALITY_RANGES, UNIFIED_COLUMNS
from postalmanac.plans.directory.build import build_directory, materialize_directory
from postalmanac.plans.directory.jobs import unified_directory
from postalmanac.plans.lookups import answers, sketches, traffic
from postalmanac.plans.releases.history import release_directories
from postalmanac.sinks.scratch import tidy_scratch
from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.archive import complete_releases, read_archive
from postalmanac.sources.tables import LOOKUPS, read_table, read_tables


def lookup_one_code(
    spark: SparkSession,
    data_dir: str,
    code: str = " 00100-010 ",
    target: str | None = None,
) -> DataFrame:
    """Publish the directory and look up one raw postal code. Returns no rows if not found."""
    root = Warehouse.at_or_scratch(spark, target).root
    unified_directory(spark, data_dir, root)
    return answers.find_code(spark, root, code)


def lookup_codes_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lookup log row with its normalized code and matching address, if any."""
    requests = answers.normalize_requests(read_table(spark, data_dir, LOOKUPS))
    return answers.with_addresses(
        requests, materialize_directory(spark, data_dir, *UNIFIED_COLUMNS)
    )


@tidy_scratch
def export_directory_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the full directory as JSON Lines for cache warming."""
    directory = build_directory(read_tables(spark, data_dir))
    return answers.export_json(directory, Warehouse.at_or_scratch(spark, target))


def lookup_range_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup's municipality, falling back to code ranges for unmatched codes."""
    return answers.resolve_municipality_by_range(
        read_table(spark, data_dir, LOOKUPS),
        materialize_directory(spark, data_dir, "cep", "municipio_cod_ibge"),
        read_table(spark, data_dir, LOCALITY_RANGES),
        read_table(spark, data_dir, LOCALITIES),
    )


def lookup_as_of_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged lookup against the latest complete release as of its request date."""
    archive = read_archive(spark, data_dir)
    releases = complete_releases(archive)
    directories = release_directories(archive, releases)
    return answers.answer_as_of(
        read_table(spark, data_dir, LOOKUPS), directories, releases
    )


def lookup_demand_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly lookup volume, distinct callers and the top code per municipality."""
    directory = materialize_directory(
        spark, data_dir, "cep", "uf", "municipio_cod_ibge"
    )
    return traffic.weekly_demand(read_table(spark, data_dir, LOOKUPS), directory)


def lookup_top_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most requested missing codes and whether the source tables contain them."""
    lookups = read_table(spark, data_dir, LOOKUPS)
    return traffic.top_missing_codes(lookups, read_tables(spark, data_dir))


def lookup_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three "did you mean" suggestions for each unmatched code."""
    directory = materialize_directory(spark, data_dir, "cep")
    return traffic.code_suggestions(read_table(spark, data_dir, LOOKUPS), directory)


def approx_distinct_codes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily HyperLogLog sketches and estimate distinct code counts for cache sizing."""
    daily = sketches.daily_sketches(read_table(spark, data_dir, LOOKUPS))
    published = Warehouse.at_or_scratch(spark, target).publish(
        sketches.DAILY_SKETCHES_TABLE, daily
    )
    return sketches.distinct_code_estimates(published)


def approx_hot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that account for at least 0.1% of lookup traffic, with estimated counts."""
    return sketches.hot_codes(read_table(spark, data_dir, LOOKUPS))


@tidy_scratch
def approx_code_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a Bloom filter for clients to reject unknown codes, and probe it with logged codes."""
    codes = materialize_directory(spark, data_dir, "cep")
    published = sketches.publish_code_filter(
        codes, Warehouse.at_or_scratch(spark, target)
    )
    return sketches.screen_codes(read_table(spark, data_dir, LOOKUPS), published)
