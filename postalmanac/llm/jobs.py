"""Jobs that run the corpus operators on a data directory with production settings.

The directory holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as ``<name>.parquet``.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from postalmanac.llm.decontamination import measure_contamination
from postalmanac.llm.fingerprints import fingerprint_documents
from postalmanac.llm.jaccard import cluster_near_duplicates
from postalmanac.llm.language import fit_language_model, identify_languages
from postalmanac.llm.packing import pack_pieces
from postalmanac.llm.pieces import tokenize_into_pieces
from postalmanac.llm.quality import score_quality
from postalmanac.llm.repeats import PassageThresholds, annotate_repeated_spans
from postalmanac.llm.runtime import text_or_empty
from postalmanac.llm.sharding import write_shards
from postalmanac.llm.token_counts import count_tokens
from postalmanac.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from postalmanac.sinks.scratch import new_shared_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# A 51-word passage has at least 101 bytes: 51 single-byte words and 50 spaces.
REPEATED_PASSAGE = PassageThresholds(min_bytes=101, min_words=51, long_bytes=400)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of document ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the non-holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_quality(documents, read_training_labels(spark, data_dir))
    return scored_df.select("doc_id", held_out(), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, falling back to the models when no rule matches."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_chance")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document fingerprints that are robust to small edits."""
    fingerprints = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return fingerprints.select("doc_id", "fingerprint")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return measure_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed as repeated passages and a hash of the remaining text.

    Repeats of at least 400 bytes are removed. Many passages of over 50 words are shorter than that
    and are retained, so ``n_passage_bytes`` and ``n_passages`` count repeats of both kinds.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    reported_bytes = expr(
        "aggregate(reported_spans, 0L, (n, span) -> n + span.end - span.start)"
    )
    return annotate_repeated_spans(documents, reported=REPEATED_PASSAGE).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        reported_bytes.alias("n_passage_bytes"),
        size("reported_spans").cast("long").alias("n_passages"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens, flag documents over the sequence limit and report how many characters fit."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = _resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    counts_df = count_tokens(documents, tokenizer_path, SEQUENCE_TOKENS)
    return counts_df.select(
        "doc_id", _n_bytes(), "n_tokens", over_limit, "fitting_chars"
    )


def plan_sequences(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a training sequence."""
    tokenizer_path = _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, keep_ids=False
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return plan_sequences(read_table(spark, data_dir, "documents"), tokenizer_dir)


def shuffled_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write shuffled document shards, by default to scratch space, and return per-row metadata."""
    documents = read_table(spark, data_dir, "documents")
    shards = write_shards(
        documents, target or new_shared_folder(spark, "shards"), N_SHARDS
    )
    return shards.select(
        "doc_id",
        (_n_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")
