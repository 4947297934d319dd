"""Boolean features measuring agreement between an input address and a directory address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from postalmanac.plans.addresses.entries import is_held_out


def within_edit_distance(left: str, right: str, max_edits: int) -> str:
    """Build a SQL predicate for edit distance <= ``max_edits``. Cost is linear in string length."""
    return f"levenshtein({left}, {right}, {max_edits}) >= 0"


def agreement_features(field: str) -> dict[str, str]:
    """Build SQL features comparing the normalized columns ``<field>`` and ``listed_<field>``.

    Each feature implies the previous one. Abbreviations shorten the leading words of a name, so
    the last word is also compared separately.
    """
    input_col = field
    directory_col = f"listed_{field}"
    last_words = (
        f"substring_index({name}, ' ', -1)" for name in (input_col, directory_col)
    )
    return {
        f"{field}_compared": f"{input_col} IS NOT NULL AND {directory_col} IS NOT NULL",
        f"{field}_related": f"{within_edit_distance(input_col, directory_col, 2)} OR {within_edit_distance(*last_words, 1)}",
        f"{field}_near": within_edit_distance(input_col, directory_col, 2),
        f"{field}_equal": f"{input_col} = {directory_col}",
    }


def with_training_labels(
    df: DataFrame, entries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the ``confirmed_cep`` labels of the training split."""
    return df.join(
        _labels(entries.filter(~is_held_out("address_id"))), "address_id", how
    )


def with_held_out_labels(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Inner-join ``df`` to the ``confirmed_cep`` labels of the holdout split."""
    return df.join(_labels(entries.filter(is_held_out("address_id"))), "address_id")


def _labels(entries: DataFrame) -> DataFrame:
    labelled = entries.filter(isnotnull("confirmed_cep"))
    return labelled.select("address_id", "confirmed_cep").distinct()
