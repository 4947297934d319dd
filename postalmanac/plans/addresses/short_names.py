"""Learn abbreviations from the directory's short names and apply them to any street name."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split

from postalmanac.functions.addresses import street_name
from postalmanac.operators.relational import skew_join
from postalmanac.plans.addresses.entries import is_held_out
from postalmanac.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

ABBREVIATIONS_TABLE = "street_abbreviations"
SHORT_NAMES_TABLE = "street_short_names"

SHORT_NAME_LENGTH = 36


def learn_abbreviations(examples: DataFrame, min_examples: int = 2) -> DataFrame:
    """Return the most frequent ``short_word`` for each ``word``, unless it is the word itself.

    ``examples`` has a ``full_name`` and its ``label``, which are aligned word by word if their word
    counts match. The last word of a maximum-length label may be truncated and is ignored.
    """
    aligned = (
        examples.withColumn("word", split("full_name", " "))
        .withColumn("short_word", split("label", " "))
        .filter("size(word) = size(short_word)")
        .selectExpr(
            f"""inline(slice(arrays_zip(word, short_word), 1,
                             size(word) - if(length(label) < {SHORT_NAME_LENGTH}, 0, 1)))"""
        )
        .filter("left(word, 1) = left(short_word, 1)")
        .filter("word = short_word OR length(short_word) < length(word)")
    )
    return (
        aligned.groupBy("word", "short_word")
        .count()
        .groupBy("word")
        .agg(
            expr(
                "max(struct(count AS n_examples, word = short_word, short_word)) AS best"
            )
        )
        .select("word", "best.short_word", "best.n_examples")
        .filter(
            (col("word") != col("short_word")) & (col("n_examples") >= min_examples)
        )
    )


def abbreviate_names(names: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Add a ``short_name`` by abbreviating ``full_name``. Input rows must be distinct."""
    words = names.selectExpr(
        "*", "posexplode(split(full_name, ' ')) AS (position, word)"
    )
    ordered_words = "sort_array(collect_list(struct(position, coalesce(short_word, word) AS word))).word"
    return (
        skew_join(words, abbreviations, "word", "left")
        .groupBy(*names.columns)
        .agg(
            expr(
                f"rtrim(left(array_join({ordered_words}, ' '), {SHORT_NAME_LENGTH})) AS short_name"
            )
        )
    )


def publish_short_names(streets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Learn and publish the abbreviations, apply them to all streets, and log the accuracy."""
    names = streets.select(
        "log_nu",
        street_name().alias("full_name"),
        is_held_out("log_nu").alias("is_held_out"),
        col("log_no_abrev").alias("label"),
    ).filter("full_name IS NOT NULL")
    labelled = names.filter("label IS NOT NULL")
    with warehouse.publishing() as draft:
        training_set = labelled.filter("NOT is_held_out").distinct()
        draft.write(ABBREVIATIONS_TABLE, learn_abbreviations(training_set))
        short_names = abbreviate_names(
            names.drop("label").distinct(), draft.read(ABBREVIATIONS_TABLE)
        )
        draft.write(SHORT_NAMES_TABLE, short_names)

        predictions = draft.read(SHORT_NAMES_TABLE).drop("is_held_out")
        holdout_set = skew_join(
            labelled.filter("is_held_out"), predictions, ["log_nu", "full_name"]
        )
        evaluation = holdout_set.selectExpr(
            "count(*) AS n_held_out", "avg(if(short_name = label, 1, 0)) AS accuracy"
        )
        draft.properties[f"{SHORT_NAMES_TABLE}.quality"] = metrics = (
            evaluation.first().asDict()
        )
    log.info("%s: %s", SHORT_NAMES_TABLE, metrics)
    return draft.read(SHORT_NAMES_TABLE)
