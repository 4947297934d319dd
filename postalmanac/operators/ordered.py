"""Running aggregates over ordered groups that may be too large for one task.

A window function processes a whole group in one task. Here each group is split into consecutive
*slices*: each is its own window partition, and one summary row per slice carries state forward.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from postalmanac.operators.relational import get_shuffle_parallelism, union_all
from postalmanac.sinks.scratch import materialize


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``slice`` id that is non-decreasing in sort order, using range partitioning.

    Use this when no fixed rule gives slices of bounded size. Spark picks the range boundaries by
    sampling, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *keys, *order
    )
    return materialize(partitioned.withColumn("slice", spark_partition_id()), "slices")


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the preceding rows of each row's group.

    ``df`` must have a ``slice`` column that is non-decreasing in sort order. If ``value`` is a
    struct that starts with the order columns, the result is the previous row's value, like ``lag``.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    data_rows = df.withColumns({"own_value": value, "is_row": lit(True)})
    across_slices = (
        Window.partitionBy(*keys).orderBy("slice").rowsBetween(*preceding_frame)
    )
    carry_rows = (
        data_rows.groupBy(*keys, "slice")
        .agg(F.max("own_value").alias("own_value"))
        .withColumns(
            {"own_value": F.max("own_value").over(across_slices), "is_row": lit(False)}
        )
        .filter("own_value IS NOT NULL")
    )
    within_slice = Window.partitionBy(*keys, "slice").orderBy("is_row", *order)
    return (
        union_all([data_rows, carry_rows])
        .withColumn(
            name, F.max("own_value").over(within_slice.rowsBetween(*preceding_frame))
        )
        .filter("is_row")
        .drop("own_value", "is_row", "slice")
    )
