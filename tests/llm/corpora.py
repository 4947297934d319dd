"""Synthetic test documents: random text and edge-case rows that every operator must handle."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postalmanac.operators.relational import create_report_df

# The operators' intermediate and output column names, plus one name that needs quoting.
COLLIDING_COLUMNS = (
    "row key count score predicted shard slot draw lane bucket position spans kept cut covered"
    " content digest node paths step quality host path rule verdict blocked fingerprint n_tokens"
    " lang_pred length offset item item_id segment a.b"
).split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnoé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


LONG_TEXT = random_text(9999, 100_000)
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t ...!"),
    (None, "a text without an id"),
    (None, None),
    (903, "twice the same row " * 3),
    (903, "twice the same row " * 3),
    (903, "the same id, another text"),
    (904, "\x00 ÀB ▁ 日本語 \U0001f600 <s> <|endoftext|> \x01"),
    (2**40, LONG_TEXT),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in COLLIDING_COLUMNS if name not in df.columns]
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with all colliding columns and at most three partitions."""
    return with_colliding_columns(
        create_report_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def tokenizer_file(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], name)
