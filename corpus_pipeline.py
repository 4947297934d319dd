"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage writes its output to shared storage as Parquet, and the next stage reads it back.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from postalmanac.llm import jobs
from postalmanac.llm.decontamination import decontaminate
from postalmanac.llm.jaccard import drop_near_duplicates
from postalmanac.llm.quality import filter_by_quality
from postalmanac.llm.repeats import strip_repeated_spans
from postalmanac.llm.runtime import PARQUET_OPTIONS
from postalmanac.sinks.scratch import new_shared_folder, tidy_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker.

    Null and empty texts are scored normally. All rows are kept if no usable negative label exists.
    """
    return filter_by_quality(docs, jobs.read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of more than 50 words or at least 400 bytes.

    Adjacent or overlapping repeated spans of at least 101 bytes are merged into one passage.
    Documents left empty are dropped. Texts that were already null or empty pass through.
    """
    cleaned_df = strip_repeated_spans(docs, jobs.REPEATED_PASSAGE)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; keep texts with no words."""
    return decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text yields only its end token."""
    return jobs.plan_sequences(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


@tidy_scratch
def _run_stage(stage: Stage, docs: DataFrame, sf_dir: str, folder: str) -> DataFrame:
    """Write the stage's output to Parquet, read it back, and clean up its scratch tables."""
    result_df = stage(docs.sparkSession, docs, sf_dir)
    result_df.write.options(**PARQUET_OPTIONS).parquet(folder)
    return docs.sparkSession.read.schema(result_df.schema).parquet(folder)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    staging_dir = new_shared_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = _run_stage(stage, docs, sf_dir, f"{staging_dir}/{name}")
    return docs
