"""Post-load reports computed by reading back the published tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, length, lit

from postalmanac.functions.text import to_string_array_sql
from postalmanac.layouts import LAYOUTS
from postalmanac.operators.relational import create_report_df, union_all
from postalmanac.sinks.warehouse import Version


def row_counts(version: Version) -> dict[str, int]:
    """Read each table in the version and return its row count."""
    if not version.tables:
        return {}
    df = union_all(version.read(t).select(lit(t).alias("name")) for t in version.tables)
    return dict.fromkeys(version.tables, 0) | dict(df.groupBy("name").count().collect())


def read_or_empty(version: Version, table: str) -> DataFrame:
    """Read a directory table by its original name, or return an empty DataFrame if unpublished."""
    if table in version.tables:
        return version.read(table)
    return create_report_df(version.spark, [], LAYOUTS[table].schema.toDDL())


def codes_by_state(version: Version, tables: Iterable[str]) -> DataFrame:
    """Return the row count, postal code count and postal code range per table and state."""

    def read_codes(table: str) -> DataFrame:
        columns = LAYOUTS[table].columns
        return read_or_empty(version, table).selectExpr(
            f"'{table}' AS table_name",
            "uf" if "uf" in columns else "ufe_sg AS uf",
            "cep" if "cep" in columns else "CAST(NULL AS string) AS cep",
        )

    return (
        union_all(map(read_codes, tables))
        .groupBy("table_name", "uf")
        .agg(
            count("*").alias("n_rows"),
            count("cep").alias("n_codes"),
            F.min("cep").alias("min_cep"),
            F.max("cep").alias("max_cep"),
        )
    )


def _rows_as_arrays(version: Version) -> DataFrame:
    """Union all published directory tables, with each row as a ``values`` string array."""
    empty_df = create_report_df(
        version.spark, [], "table_name string, values array<string>"
    )
    published = (
        version.read(table).selectExpr(
            f"'{table}' AS table_name",
            f"{to_string_array_sql(layout.columns)} AS values",
        )
        for table, layout in LAYOUTS.items()
        if table in version.tables
    )
    return union_all([empty_df, *published])


def column_totals(version: Version) -> DataFrame:
    """Profile value counts and total length for each published column, including empty tables."""
    schema_columns = create_report_df(
        version.spark,
        (
            (table, position, column)
            for table, layout in LAYOUTS.items()
            if table in version.tables
            for position, column in enumerate(layout.columns)
        ),
        "table_name string, position int, column_name string",
    )
    totals = (
        _rows_as_arrays(version)
        .selectExpr("table_name", "posexplode(values) AS (position, value)")
        .groupBy("table_name", "position")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_filled"),
            count_distinct("value").alias("n_distinct"),
            F.sum(length("value")).alias("n_chars"),
        )
    )
    return (
        schema_columns.join(totals, ["table_name", "position"], "left")
        .selectExpr(
            "table_name", "column_name", "position + 1 AS ordinal", *totals.columns[2:]
        )
        .fillna(0)
    )


def diff_versions(before: Version, after: Version) -> DataFrame:
    """Count rows in each version, and rows added and removed, for each of the 17 tables."""
    all_tables = create_report_df(
        after.spark, ([table] for table in LAYOUTS), "table_name string"
    )
    per_row = (
        union_all(
            [
                _rows_as_arrays(before).withColumn("is_before", lit(True)),
                _rows_as_arrays(after).withColumn("is_after", lit(True)),
                all_tables,
            ]
        )
        .groupBy("table_name", "values")
        .agg(count("is_before").alias("n_before"), count("is_after").alias("n_after"))
    )
    return per_row.groupBy("table_name").agg(
        F.sum("n_before").alias("rows_before"),
        F.sum("n_after").alias("rows_after"),
        expr("sum(if(n_after = 0, n_before, 0)) AS rows_removed"),
        expr("sum(if(n_before = 0, n_after, 0)) AS rows_added"),
    )
