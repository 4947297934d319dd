"""A streaming source for Parquet files delivered to a landing folder."""

import math

from pyspark.sql import DataFrame, SparkSession

from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.tables import SCHEMAS, read_table, table_bytes

_MIN_FILE_BYTES = 2**18
_MAX_FILE_BYTES = 2**27


def read_inbox(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the files arriving in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_as_stream(
    warehouse: Warehouse, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a log table as a stream of micro-batches, range-partitioned by arrival order.

    The batch files are written to the warehouse only once, so a restarted replay reads the same
    files.
    """
    spark = warehouse.spark
    replay_table = f"replayed_{table}"
    # Target one file per core in each batch, clamped to the file size limits.
    batch_bytes = table_bytes(spark, data_dir, table) / n_batches
    file_bytes = batch_bytes / spark.sparkContext.defaultParallelism
    file_bytes = min(max(file_bytes, _MIN_FILE_BYTES), _MAX_FILE_BYTES)
    files_per_batch = math.ceil(batch_bytes / file_bytes) or 1

    if replay_table not in warehouse.current().tables:
        df = read_table(spark, data_dir, table)
        order_cols = [
            column for column in ("received_at", df.columns[0]) if column in df.columns
        ]
        warehouse.publish(
            replay_table,
            df.repartitionByRange(n_batches * files_per_batch, *order_cols),
        )
    (folder,) = warehouse.current().folders(replay_table)
    return read_inbox(spark, folder, table, files_per_batch)
