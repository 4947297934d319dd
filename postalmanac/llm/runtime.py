"""Helpers for running Python on executors, storing intermediate tables and joining documents."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from postalmanac.filesystem import FileSystem
from postalmanac.llm.arrays import lengths_to_offsets, iter_chunk_slices, run_offsets
from postalmanac.llm.texts import (
    CHUNK_BYTES,
    TextChunk,
    iter_text_chunks,
    to_text_chunk,
)
from postalmanac.operators.relational import skew_join
from postalmanac.sinks.scratch import ScratchTable, new_shared_folder, write_scratch

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

KEY_TYPE = "struct<id: long, hash: long>"
"""The Spark SQL type of :func:`document_key`."""

_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 * 2**20))
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
_COMBINE_THRESHOLD_ROWS = 2**19

# Keep row groups small even when individual rows are megabytes in size.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_module_files(
            resources.files("postalmanac"), "postalmanac"
        ):
            archive.writestr(name, module.read_bytes())
    path = f"{new_shared_folder(spark, 'package')}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(FileSystem(spark, path).qualified(path))
    _contexts_with_package.add(spark.sparkContext)


def _iter_module_files(
    folder: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def store(df: DataFrame, label: str, **metrics: Column) -> ScratchTable:
    """Write an intermediate result to shared storage and clean up its upstream shuffle files."""
    with _temporary_conf(df.sparkSession, *_SHUFFLE_CLEANUP_CONF):
        return write_scratch(df, label, PARQUET_OPTIONS, **metrics)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    prepare_session(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[TextChunk], pa.Array | np.ndarray | list],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which returns one value for each text in a chunk."""
    prepare_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        arrays = [
            _to_arrow_array(func(chunk), arrow_type)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return arrow_udf(process_texts, spark_type)


def _to_arrow_array(
    values: pa.Array | pa.ChunkedArray | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def count_by(
    df: DataFrame, count_func: Callable[[Batches], Iterable[Columns]], key_schema: str
) -> DataFrame:
    """Sum partial counts by key into the column ``n``.

    ``count_func`` yields the columns of ``key_schema`` followed by a column of partial counts.
    """
    partial_counts = map_batches(
        df,
        lambda batches: _combine_partial_counts(count_func(batches)),
        f"{key_schema}, n long",
    )
    return partial_counts.groupBy(partial_counts.columns[:-1]).agg(
        F.sum("n").alias("n")
    )


def _combine_partial_counts(partial_counts: Iterable[Columns]) -> Iterator[Columns]:
    """Sum the last column grouped by the others, as a bounded-memory map-side combine in Python."""
    buffer: list[pa.Table] = []

    def flush() -> Columns:
        *key_cols, count_col = buffer[0].column_names
        grouped = pa.concat_tables(buffer).group_by(key_cols, use_threads=False)
        buffer.clear()
        return (
            grouped.aggregate([(count_col, "sum")])
            .select([*key_cols, f"{count_col}_sum"])
            .columns
        )

    for columns in partial_counts:
        buffer.append(
            pa.table({f"c{index}": column for index, column in enumerate(columns)})
        )
        if sum(map(len, buffer)) >= _COMBINE_THRESHOLD_ROWS:
            yield flush()
    if buffer:
        yield flush()


def rebatch_by_group(
    batches: Batches, key_col: str, content_col: str, target_bytes: int
) -> Batches:
    """Rebatch rows sorted by ``key_col`` to about ``target_bytes``, never splitting a group."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_offsets = run_offsets(rows[key_col].to_numpy())
        byte_offsets = lengths_to_offsets(
            np.diff(to_text_chunk(rows[content_col]).offsets) + 1
        )[group_offsets]
        *complete, remainder = (
            rows[group_offsets[s.start] : group_offsets[s.stop]]
            for s in iter_chunk_slices(byte_offsets, target_bytes)
        )
        yield from complete
    if remainder is not None:
        yield remainder


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def document_key() -> Column:
    """Return an (id, text hash) key that distinguishes documents despite null or duplicate ids."""
    fields = col("doc_id").cast("long").alias("id"), xxhash64(text_or_empty()).alias(
        "hash"
    )
    return struct(*fields).alias("key")


def join_by_document_key(
    documents: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    """Join ``results`` on :func:`document_key`, nesting document columns in the ``row`` struct."""
    keyed = documents.select(struct("*").alias("row"), document_key())
    return skew_join(keyed, results, "key", how)
