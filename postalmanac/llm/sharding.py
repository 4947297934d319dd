"""A two-pass external shuffle into shards of equal row counts, using only Spark built-ins.

The first pass distributes the rows by a seeded hash into buckets that fit in memory. The second
permutes each bucket with Fisher-Yates. Concatenating the buckets gives a uniform permutation of all
rows, which is split into shards. The rows are sent over the network once.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from postalmanac.llm.runtime import PARQUET_OPTIONS, store
from postalmanac.operators.relational import get_shuffle_parallelism, skew_join

BUCKET_ROWS = 128
"""Mean rows per bucket. Computing a row's shuffled position takes this many swap steps."""


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id", "text"),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard row counts differ by at most one. Assignments depend on the seed and on ``key_cols``,
    which may contain nulls, but not on the order or partitioning of the input. Rows with duplicate
    keys each get their own position. With fewer rows than shards, the last shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in key_cols for expr in (col(name), col(name).isNull())
    ]
    shuffle_key = xxhash64(lit(seed), *hash_inputs).alias("draw")
    keyed = df.drop("shard", "slot").select(struct("*").alias("row"), shuffle_key)
    keyed, shuffle_keys = _disambiguate_shuffle_keys(keyed)
    n_rows = shuffle_keys.count()

    # Each partition ("lane") holds a range of buckets; only partition sizes go to the driver.
    n_buckets = max(math.ceil(n_rows / bucket_rows), 1)
    n_partitions = min(n_buckets, get_shuffle_parallelism(df.sparkSession))
    bucket = pmod("draw", lit(n_buckets))
    partition_cols = {
        "bucket": bucket,
        "lane": floor(bucket * n_partitions / n_buckets).cast("int"),
    }
    row_counts = dict(
        shuffle_keys.withColumns(partition_cols).groupBy("lane").count().collect()
    )
    partition_sizes = (
        row_counts.get(partition_id, 0) for partition_id in range(n_partitions)
    )
    partition_offsets = ",".join(map(str, accumulate(partition_sizes, initial=0)))
    partition_offset = split(lit(partition_offsets), ",").cast("array<long>")[
        col("lane")
    ]

    by_bucket = Window.partitionBy("lane").orderBy("bucket")
    partitioned = keyed.withColumns(partition_cols).repartitionById(
        n_partitions, "lane"
    )
    ranked = partitioned.withColumns(
        {
            "arrival": row_number().over(by_bucket.orderBy("bucket", "draw")) - 1,
            "first": rank().over(by_bucket) - 1,
            "size": count("*").over(by_bucket.rangeBetween(0, 0)),
        }
    )
    index_in_bucket = fisher_yates(
        col("arrival") - col("first"), col("size"), seed, col("bucket")
    )
    positioned = ranked.select(
        "row", (partition_offset + col("first") + index_in_bucket).alias("position")
    )
    return _assign_shards(positioned, n_rows, n_shards)


def _disambiguate_shuffle_keys(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate shuffle keys (``draw``), and return the rows and a DataFrame of their keys.

    Duplicates are numbered within each partition and then offset across partitions, so a hot key's
    rows are never sent to a single task, and the set of new keys is deterministic.
    """
    key_counts = store(df.groupBy("draw").count(), "draws", most=F.max("count"))
    if (key_counts.metrics["most"] or 1) == 1:
        return df, key_counts.rows
    duplicate_keys = store(
        key_counts.rows.filter("count > 1").select("draw"), "repeated-draws"
    ).rows
    duplicates = skew_join(df, duplicate_keys, "draw", "left_semi")
    duplicates = store(
        duplicates.withColumn("origin", spark_partition_id()), "repeats"
    ).rows
    by_key = Window.partitionBy("draw").orderBy("origin")
    offset = (F.sum("count").over(by_key) - col("count")).alias("before")
    offsets = (
        duplicates.groupBy("draw", "origin").count().select("draw", "origin", offset)
    )
    salt = col("before") + row_number().over(by_key.partitionBy("draw", "origin"))
    with_offsets = skew_join(duplicates, offsets, ["draw", "origin"])
    rehashed = with_offsets.select("row", xxhash64("draw", salt).alias("draw"))
    shuffle_keys = (
        key_counts.rows.filter("count = 1")
        .select("draw")
        .union(rehashed.select("draw"))
    )
    return (
        skew_join(df, duplicate_keys, "draw", "left_anti").union(rehashed),
        shuffle_keys,
    )


def fisher_yates(index: Column, size: Column, seed: int, bucket: Column) -> Column:
    """Return the position of the item at ``index`` after a Fisher-Yates shuffle of ``size`` items.

    For each ``i`` in descending order, position ``i`` is swapped with a random position up to
    ``i``. Swaps depend only on seed, bucket and ``i``, so each row can be computed independently.
    """

    def make_swap(i: Column) -> Column:
        j = pmod(xxhash64(lit(seed), bucket, i), i + 1)
        return struct(i.alias("i"), j.alias("j"))

    def apply_swap(pos: Column, swap: Column) -> Column:
        return (
            when(pos == swap["i"], swap["j"])
            .when(pos == swap["j"], swap["i"])
            .otherwise(pos)
        )

    swaps = transform(sequence(size.cast("long") - 1, lit(0)), make_swap)
    return aggregate(swaps, index.cast("long"), apply_swap)


def _assign_shards(df: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Split positions into contiguous shards; the first ``n_rows % n_shards`` get one extra row."""
    base_size, remainder = divmod(n_rows, n_shards)
    shard = F.expr(
        f"if(position < {remainder * (base_size + 1)}, position div {base_size + 1},"
        f" (position - {remainder}) div {max(base_size, 1)})"
    )
    slot = col("position") - col("shard") * base_size - least("shard", lit(remainder))
    return df.withColumn("shard", shard).select(
        "row.*", col("shard").cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Shuffle the rows, write them to a new directory partitioned by shard, and read them back.

    Each Parquet file is sorted by ``slot``. Large shards are written by multiple tasks.
    """
    sharded = shuffle_into_shards(df, n_shards, seed)
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.options(**PARQUET_OPTIONS).partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(sharded.schema).parquet(output_dir)
