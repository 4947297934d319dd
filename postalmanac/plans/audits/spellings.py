"""Detect near-duplicate street names."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from postalmanac.functions.text import fold
from postalmanac.operators.similarity import similar_pairs


def similar_street_names(
    streets: DataFrame, threshold: Fraction = Fraction(7, 10), min_length: int = 8
) -> DataFrame:
    """Return all pairs of normalized names in a locality with trigram similarity >= ``threshold``.

    Names shorter than ``min_length`` are skipped: they have too few trigrams to compare reliably.
    """
    names = streets.filter("loc_nu IS NOT NULL").select(
        "loc_nu", fold("log_no").alias("name")
    )
    return similar_pairs(
        names.filter(length("name") >= min_length), ["loc_nu"], threshold
    )
