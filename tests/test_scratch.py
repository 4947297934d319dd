from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from postalmanac.concurrency import run_concurrently
from postalmanac.plans.localities.jobs import locality_levels
from postalmanac.sinks.scratch import materialize, tidy_scratch
from tests.support import collect_row_counts


def make_fake_cluster_session(conf):
    """Return a stub SparkSession that appears to run on a cluster with remote executors."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_iterative_result_survives_executor_loss(spark, data_folders):
    levels = locality_levels(spark, data_folders["dirty"])
    expected = collect_row_counts(levels)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_row_counts(levels) == expected


def test_cleanup_removes_only_scratch_folders_created_by_job(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path)

    @tidy_scratch
    def job():
        paths = [
            write_scratch_file(),
            *run_concurrently(
                spark, {"a": write_scratch_file, "b": write_scratch_file}
            ).values(),
        ]
        assert all(path.exists() for path in paths)
        return paths

    existing_path = write_scratch_file()
    job_paths = job()
    assert existing_path.exists() and not any(path.exists() for path in job_paths)
