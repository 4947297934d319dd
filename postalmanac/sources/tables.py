"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from postalmanac.filesystem import FileSystem
from postalmanac.layouts import (
    LAYOUTS,
    LOCALITY_RANGES,
    SECTIONS,
    SOURCE_TABLES,
    STREETS,
)
from postalmanac.operators.relational import repartition_for_parallelism

Tables = dict[str, DataFrame]

RELEASE_LINES = "release_lines"
STREET_CHANGES = "delta_logradouro"
LOOKUPS = "cep_lookups"
ADDRESS_ENTRIES = "address_entries"

STAGED_TABLES = (*SOURCE_TABLES, LOCALITY_RANGES, SECTIONS)
"""The postal directory tables staged in a data folder: typed, but not validated."""

_MIN_SPLIT_BYTES = 4 * 2**20


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    **{name: layout.schema for name, layout in LAYOUTS.items()},
    RELEASE_LINES: _schema(
        line_id=LongType(),
        released_on=DateType(),
        file_name=StringType(),
        line_bytes=BinaryType(),
    ),
    STREET_CHANGES: _schema(
        change_id=LongType(),
        changed_at=TimestampType(),
        received_at=TimestampType(),
        operacao=StringType(),
        **{field.name: field.dataType for field in LAYOUTS[STREETS].schema},
        cep_ant=StringType(),
    ),
    LOOKUPS: _schema(
        lookup_id=LongType(),
        asked_at=TimestampType(),
        received_at=TimestampType(),
        caller_id=LongType(),
        cep_text=StringType(),
    ),
    ADDRESS_ENTRIES: _schema(
        address_id=LongType(),
        cep_text=StringType(),
        endereco=StringType(),
        bairro=StringType(),
        municipio=StringType(),
        uf=StringType(),
        confirmed_cep=StringType(),
    ),
}


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    path = _path(data_dir, name)
    return FileSystem(spark, path).size(path)


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if too small to use every core."""
    df = read_table(spark, data_dir, name)
    min_bytes = spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    return (
        repartition_for_parallelism(df)
        if table_bytes(spark, data_dir, name) < min_bytes
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SOURCE_TABLES
) -> Tables:
    """Read multiple tables, by default the six source tables of the postal directory."""
    return {name: read_table(spark, data_dir, name) for name in names}
