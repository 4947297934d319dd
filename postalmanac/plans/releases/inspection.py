"""Inspect and profile raw archived release files before validation rules are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
)

from postalmanac.layouts import RELEASE_TABLES, LAYOUTS
from postalmanac.plans.releases.rules import CELL_VIOLATION
from postalmanac.sources.lines import (
    DECLARED_FIELDS,
    FIELD_COUNT,
    explode_cells,
    split_lines,
    table_of_file,
)

_HLL_PRECISION = 14  # 0.8% standard error.
_PERCENTILE_ACCURACY = 1000  # Relative rank error is at most 1 / accuracy.


def check_release_files(archive: DataFrame) -> DataFrame:
    """Count files and lines per release and table (zero if missing), and flag complete releases."""
    per_table = (
        archive.groupBy("released_on", "file_name")
        .agg(count("line_bytes").alias("n_lines"))
        .groupBy(
            "released_on", coalesce(table_of_file(), lit("stray")).alias("table_name")
        )
        .agg(expr("struct(count(*) AS n_files, sum(n_lines) AS n_lines) AS counts"))
    )
    per_release = per_table.groupBy("released_on").agg(
        expr("map_from_entries(collect_list(struct(table_name, counts))) AS found"),
        expr(f"count_if(table_name != 'stray') = {len(RELEASE_TABLES)} AS is_complete"),
    )
    patterns = ", ".join(
        f"'{name}', '{LAYOUTS[name].file_pattern}'" for name in RELEASE_TABLES
    )
    return per_release.selectExpr(
        "*", f"explode(map({patterns})) AS (table_name, file_pattern)"
    ).selectExpr(
        "released_on",
        "table_name",
        "file_pattern",
        "coalesce(found[table_name].n_files, 0) AS n_files",
        "coalesce(found[table_name].n_lines, 0) AS n_lines",
        "is_complete",
    )


def line_fields(archive: DataFrame) -> DataFrame:
    """Split each line of the table files into an array of cleaned fields."""
    return split_lines(archive).selectExpr(
        "line_id", "table_name", "size(fields) AS n_fields", "fields AS field_values"
    )


def ragged_lines(archive: DataFrame) -> DataFrame:
    """Find lines with too few or too many fields, and count the values a load would drop."""
    return (
        split_lines(archive)
        .selectExpr(
            "*", f"{FIELD_COUNT} AS n_fields", f"size({DECLARED_FIELDS}) AS n_columns"
        )
        .filter("n_fields != n_columns")
        .selectExpr(
            "line_id",
            "released_on",
            "file_name",
            "table_name",
            "n_fields",
            "n_columns",
            """CASE WHEN n_fields = 1 AND fields[0] IS NULL THEN 'blank'
                    WHEN n_fields < n_columns THEN 'short'
                    ELSE 'long'
               END AS problem""",
            "size(array_compact(slice(fields, n_columns + 1, n_fields))) AS n_lost",
        )
    )


def cast_failures(archive: DataFrame) -> DataFrame:
    """Find values in integer columns that cannot be cast to an integer."""
    return (
        explode_cells(split_lines(archive), ["line_id", "released_on"])
        .filter(f"{CELL_VIOLATION} = 'integer'")
        .selectExpr(
            "line_id",
            "declared.name AS column_name",
            "released_on",
            "table_name",
            "value AS raw_value",
        )
    )


def column_profile(archive: DataFrame) -> DataFrame:
    """Profile each column per release: row and null counts, lengths and approximate cardinality.

    Only fixed-size sketches are shuffled, regardless of table size.
    """
    percentiles = (
        f"percentile_approx(length(value), array(0.5, 0.95), {_PERCENTILE_ACCURACY})"
    )
    return (
        explode_cells(split_lines(archive), ["released_on"])
        .groupBy("released_on", "table_name", col("declared.name").alias("column_name"))
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(value IS NULL) AS n_null"),
            F.max(length("value")).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg("value", _HLL_PRECISION)).alias(
                "est_distinct"
            ),
            expr(f"get({percentiles}, 0) AS median_length"),
            expr(f"get({percentiles}, 1) AS p95_length"),
        )
    )
