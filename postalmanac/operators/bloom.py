"""A distributed blocked Bloom filter stored as a DataFrame.

Each value sets eight bits within one 256-bit block, and each block is a row. The filter is built
with an aggregation and probed with a join, so it never has to fit in a single process's memory.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postalmanac.operators.relational import skew_join

BITS_PER_VALUE = 16
"""Gives a false positive rate of about 1 in 700."""

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def required_block_count(n_values: int) -> int:
    return max(1, math.ceil(n_values * BITS_PER_VALUE / _BLOCK_BITS))


def _block_index_sql(column: str, n_blocks: int) -> str:
    return f"CAST(pmod(xxhash64({column}), {n_blocks}) AS int)"


def _bit_mask_sql(column: str, word: str) -> str:
    """Return SQL for the mask of the two bits that a value sets in a word.

    ``shiftleft`` uses only the low six bits of the shift amount.
    """
    return " | ".join(
        f"shiftleft(1L, hash({column}, '{word}', {bit}))" for bit in range(2)
    )


def build_bloom_filter(df: DataFrame, column: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``column``, with one row per non-empty block."""
    return df.groupBy(expr(f"{_block_index_sql(column, n_blocks)} AS block")).agg(
        *(
            expr(f"bit_or({_bit_mask_sql(column, word)}) AS {word}")
            for word in _WORD_COLUMNS
        )
    )


def probe_bloom_filter(
    df: DataFrame, column: str, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Add ``may_exist``, which is true for every value that the filter was built from."""
    probes = df.withColumn("block", expr(_block_index_sql(column, n_blocks)))
    all_bits_set = " AND ".join(
        f"(({_bit_mask_sql(column, word)}) & ~{word}) = 0" for word in _WORD_COLUMNS
    )
    return skew_join(probes, blocks, "block", "left").selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS may_exist"
    )
