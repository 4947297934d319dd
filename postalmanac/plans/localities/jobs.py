"""Jobs that analyze the staged locality hierarchy in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from postalmanac.layouts import POSTAL_CODE_TABLES, LOCALITIES
from postalmanac.plans.localities import hierarchy
from postalmanac.sources.tables import read_table, read_tables


def locality_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each locality's depth for parent-first loading, or the reason it is undefined."""
    return hierarchy.levels(read_table(spark, data_dir, LOCALITIES))


def locality_nearest_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each locality's nearest municipality code, searching beyond the immediate parent."""
    return hierarchy.nearest_municipality(read_table(spark, data_dir, LOCALITIES))


def locality_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the localities and postal codes in each locality's subtree."""
    return hierarchy.subtree_totals(read_tables(spark, data_dir, POSTAL_CODE_TABLES))
