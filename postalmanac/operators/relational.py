"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COPIES_PER_BATCH = 100_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    exploded: bool = False,
) -> DataFrame:
    """Equi-join on non-null keys in a form that lets Spark split skewed partitions.

    Spark broadcasts a side that it has measured to be small. Otherwise, adaptive query execution
    (AQE) splits a skewed partition across tasks, but only if both inputs come directly from the
    join's own shuffle and nothing downstream reuses it. A plain join with an aggregate on the same
    key does not qualify and sends the hot key to one task. Null-safe equality partitions by
    expressions other than the bare key, so this join always gets its own shuffle.

    Set ``exploded`` if either side was expanded by ``explode``. Spark's size estimate ignores the
    extra rows, so a sort-merge hint is added to prevent a broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"joined_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    non_null_right = right.dropna(subset=keys).withColumnsRenamed(key_aliases)
    if exploded:
        non_null_right = non_null_right.hint("merge")
    return left.join(non_null_right, condition, how).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to full parallelism, round-robin or by ``keys``, before an expensive step.

    AQE coalesces partitions by input size, which would leave such a step with too few tasks.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *keys)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count before coalescing, with a minimum of one per core."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times in ``count_col``, splitting large counts across tasks."""
    batch_size = _COPIES_PER_BATCH
    batches = df.where(f"{count_col} > 0").withColumn(
        "first_copy", expr(f"explode(sequence(1, {count_col}, {batch_size}))")
    )
    return (
        repartition_for_parallelism(batches)
        .withColumn(
            "last_copy", expr(f"least(first_copy + {batch_size - 1}, {count_col})")
        )
        .withColumn("copy", expr("explode(sequence(first_copy, last_copy))"))
        .drop(count_col, "first_copy", "last_copy", "copy")
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small run-report DataFrame as a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type)
