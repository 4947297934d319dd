"""Scratch folders on storage shared across the cluster.

Intermediate results are written there instead of being cached on executors, so they survive
executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from functools import cache, partial, wraps
from typing import Any, NamedTuple, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postalmanac.concurrency import run_concurrently
from postalmanac.errors import PostalmanacError
from postalmanac.filesystem import FileSystem

Parameters = ParamSpec("Parameters")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders_to_clean: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "folders_to_tidy"
)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="postalmanac-")


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise PostalmanacError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        root = _local_folder()
    return f"{root.rstrip('/')}/postalmanac/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new shared scratch path, registered for cleanup if inside :func:`tidy_scratch`."""
    folder = new_shared_folder(spark, label)
    _folders_to_clean.get([]).append((spark, folder))
    return folder


def tidy_scratch(job: Callable[Parameters, Result]) -> Callable[Parameters, Result]:
    """Decorate a job to delete its scratch folders when it exits.

    Use this for jobs that publish their results as tables. A lazily evaluated result still depends
    on its scratch folders, so those are left to the storage's retention policy.
    """

    @wraps(job)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> Result:
        created_folders = []
        token = _folders_to_clean.set(created_folders)
        try:
            return job(*args, **kwargs)
        finally:
            _folders_to_clean.reset(token)
            for spark, folder in created_folders:
                FileSystem(spark, folder).discard(folder)

    return wrapper


class ScratchTable(NamedTuple):
    """A DataFrame backed by a scratch folder, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: str

    def discard(self) -> None:
        FileSystem(self.rows.sparkSession, self.folder).discard(self.folder)


def write_scratch(
    rows: DataFrame,
    label: str,
    options: Mapping[str, str] | None = None,
    /,
    *,
    split_by: str | None = None,
    **metrics: Column,
) -> ScratchTable:
    """Write rows to scratch storage and read them back, aggregating ``metrics`` during the write.

    ``options`` are passed to the Parquet writer. ``split_by`` names a low-cardinality column with
    no empty values. The output is partitioned by that column to enable partition pruning.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.options(**(options or {})).parquet(folder, partitionBy=split_by)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    return ScratchTable(materialized_df, observation.get if metrics else {}, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of a reused DataFrame by writing it to scratch storage.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so Spark
    broadcasts it exactly when it is small enough.
    """
    return write_scratch(rows, label).rows


def materialize_concurrently(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, labelled by keyword, preserving order."""
    spark = next(iter(dfs.values())).sparkSession
    writes = {label: partial(materialize, df, label) for label, df in dfs.items()}
    return list(run_concurrently(spark, writes).values())
