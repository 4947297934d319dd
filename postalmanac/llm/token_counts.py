"""Token counts and truncation lengths for a token budget, derived from per-prefix token counts."""

from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, when

from postalmanac.llm.prefix_bpe import PrefixTokenCounter
from postalmanac.llm.runtime import list_array, make_text_udf
from postalmanac.llm.texts import TextChunk, to_text_chunk

# Large chunks let more occurrences of a word reuse a single evaluation of the recurrence.
_CHUNK_BYTES = 2 * 2**20
_PROBE_TEXT = (
    "  The ﬁrst  unbelievable\ttokenizers,\n 12345 \U0001f9ff\U000e0041 <s> naïveté "
)


@lru_cache(2)
def _get_prefix_counter(model: bytes) -> PrefixTokenCounter:
    """Return the model's prefix counter, cached per process and validated against SentencePiece."""
    counter = PrefixTokenCounter(model)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = [
        len(tokenizer.encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)
    ]
    if (
        counter.prefix_counts(to_text_chunk(pa.array([_PROBE_TEXT])))[0].tolist()
        != expected
    ):
        raise ValueError(
            "only BPE models with byte fallback and no normalisation are supported"
        )
    return counter


def _map_prefix_counts(
    spark: SparkSession,
    model_path: str | Path,
    transform: Callable[[np.ndarray, np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def process_chunk(chunk: TextChunk) -> pa.Array:
        return transform(*_get_prefix_counter(model.value).prefix_counts(chunk))

    return make_text_udf(spark, process_chunk, return_type, _CHUNK_BYTES)("text")


def with_prefix_counts(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Add ``prefix_counts``, whose element ``n`` is the token count of the first ``n`` characters.

    Persist the column to run later queries without the tokenizer. Null text yields ``[0]``.
    """
    counts = _map_prefix_counts(
        documents.sparkSession, model_path, list_array, "array<int>"
    )
    return documents.withColumn("prefix_counts", counts)


def longest_prefix(prefix_counts: Column | str, budget: Column | int) -> Column:
    """Return the length, in characters, of the longest prefix within the token budget.

    Prefix counts are not monotonic: completing a word can reduce the token count.
    """
    return array_max(
        F.transform(prefix_counts, lambda count, n: when(count <= budget, n))
    )


def count_tokens(
    documents: DataFrame, model_path: str | Path, budget: int
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the maximum prefix length within ``budget`` tokens.

    Both are derived from the prefix counts within the task. No special tokens are added, and
    special-token strings in the input are treated as plain text. Null or empty text has no tokens.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")

    def summarize_counts(flat_counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
        within_budget = np.flatnonzero(flat_counts <= budget)
        max_chars = (
            within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
            - offsets[:-1]
        )
        return pa.StructArray.from_arrays(
            [flat_counts[offsets[1:] - 1], max_chars], ["all", "fitting"]
        )

    counts = _map_prefix_counts(
        documents.sparkSession, model_path, summarize_counts, "all long, fitting long"
    )
    return documents.withColumns(
        {"n_tokens": counts["all"], "fitting_chars": counts["fitting"]}
    )
