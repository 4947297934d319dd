"""Test helpers for building input tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from postalmanac.sources.tables import SCHEMAS

Rows = Iterable[tuple | dict]


def make_arrow_table(table_name: str, rows: Rows) -> pyarrow.Table:
    """Build an Arrow table from tuples in column order or from dicts (missing keys become null)."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(records, schema)


def table(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        arrow_table = make_arrow_table(table_name, tables.get(table_name, []))
        pyarrow.parquet.write_table(arrow_table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def query_duckdb(data_dir: str, query: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pyarrow.Table) -> list[tuple]:
    """Collect a result as tuples, normalized for comparison across engines."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*(map(_normalize_value, column.to_pylist()) for column in columns)))


def collect_row_counts(result: DataFrame | pyarrow.Table) -> Counter:
    """Count the occurrences of each distinct row in a result."""
    return Counter(collect_rows(result))


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in this context, including scan paths."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    full_paths_conf = settings(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    with full_paths_conf, patch.object(
        DataFrameWriter, "parquet", capture_plan_and_write
    ):
        yield plans
