"""Publish each micro-batch as one warehouse version with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postalmanac.sinks.scratch import write_scratch
from postalmanac.sinks.warehouse import Draft, Warehouse

# Duplicates can arrive arbitrarily late, so deduplication state never expires and must be on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In a partitioned write, each task keeps one file open per partition to avoid a sort. Small row
# groups keep the combined buffers of those writers close to that of a single default writer.
_MAX_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "32")
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[..., None],
    trigger_interval: str | None = None,
    *,
    split_by: str | None = None,
    **metrics: Column,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to a draft and publishes it.

    The query triggers every ``trigger_interval``; if unset, it processes the available data and
    stops. Its checkpoint is stored in the warehouse under ``name``. Each version records its batch
    ID, so a batch that Spark replays after a crash is not applied twice.

    ``apply_batch`` receives the draft, the batch DataFrame and the aggregated ``metrics`` as
    keyword arguments. Filters on the ``split_by`` column benefit from partition pruning.
    """
    last_batch_key = f"{name}.last_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        options = _SMALL_ROW_GROUPS if split_by else None
        if split_by:
            # The stream runs in a cloned session, so this setting does not affect other jobs.
            batch_df.sparkSession.conf.set(*_MAX_WRITERS_SETTING)
        # Materialize the batch so it can be reused without touching the state store. Reading it
        # back in the warehouse session gives its joins adaptive execution, which streams lack.
        scratch = write_scratch(batch_df, name, options, split_by=split_by, **metrics)
        if batch_id > warehouse.current().properties.get(last_batch_key, -1):
            staged_df = warehouse.spark.read.schema(batch_df.schema).parquet(
                scratch.folder
            )
            with warehouse.publishing() as draft:
                apply_batch(draft, staged_df, **scratch.metrics)
                draft.properties[last_batch_key] = batch_id
        scratch.discard()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _temporary_defaults(stream_df.sparkSession, _STATE_SETTINGS):
        return (
            stream_df.writeStream.foreachBatch(publish_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
