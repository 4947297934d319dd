import re

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, lit

from postalmanac.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import collect_row_counts, get_final_plan, collect_rows, settings

ROWS = [(n, f"text {n % 7}") for n in range(1000)]


def assert_balanced_and_contiguous(assignments, n_rows, n_shards):
    shard_sizes = [len(range(shard, n_rows, n_shards)) for shard in range(n_shards)]
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(shard_sizes) for slot in range(n)
    ]


def test_write_shards_round_trips_all_rows(spark, tmp_path):
    input_df = documents(
        spark, ROWS + EDGE_CASE_ROWS + [(5, "a third of all rows")] * 500
    )
    sharded_df = write_shards(input_df, str(tmp_path / "shards"), 7)
    assert collect_row_counts(sharded_df.drop("shard", "slot")) == collect_row_counts(
        input_df.drop("shard", "slot")
    )
    assert_balanced_and_contiguous(
        collect_rows(sharded_df.select("shard", "slot")), input_df.count(), 7
    )
    assert (
        sharded_df.where("text = 'a third of all rows'")
        .groupBy("shard")
        .count()
        .count()
        == 7
    )
    for path in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pyarrow.parquet.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shard_assignments_depend_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        sharded_df = shuffle_into_shards(df, 4, seed, bucket_rows=4)
        return collect_row_counts(sharded_df.select("doc_id", "shard", "slot"))

    input_df = documents(spark, ROWS + ROWS[:10])
    baseline = collect_assignments(input_df, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        assert collect_assignments(input_df.repartition(5), 1) == baseline
    assert (collect_assignments(input_df, 2) & baseline).total() < 10


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_final_plan(shuffle_into_shards(documents(spark, ROWS), 4))
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


def test_bucket_permutations_are_uniformly_distributed(spark):
    shuffled_positions = [
        fisher_yates(lit(index), lit(3), 0, col("id")) for index in range(3)
    ]
    counts = collect_row_counts(spark.range(6000).select(shuffled_positions))
    assert all(sorted(permutation) == [0, 1, 2] for permutation in counts)
    assert list(counts.values()) == pytest.approx([1000] * 6, abs=100)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = write_shards(
        documents(spark, ROWS[:n_rows]), str(tmp_path / "shards"), 5
    )
    assert_balanced_and_contiguous(
        collect_rows(sharded_df.select("shard", "slot")), n_rows, 5
    )
