"""Rule-based matching of input addresses against the directory and against each other.

``directory`` always refers to the output of :func:`normalize_directory`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, posexplode, when

from postalmanac.functions.codes import is_well_formed
from postalmanac.operators.components import connected_components
from postalmanac.operators.relational import skew_join
from postalmanac.operators.similarity import fuzzy_match_names
from postalmanac.plans.addresses.entries import composite_key, folded_entries
from postalmanac.plans.addresses.sections import count_matching_codes
from postalmanac.plans.directory.sources import FROM_LOCALITIES, FROM_STREETS
from postalmanac.sinks.scratch import materialize

COMPARED_PARTS = ("uf", "municipio", "bairro", "street")


def join_directory(addresses: DataFrame, directory: DataFrame) -> DataFrame:
    """Left-join the directory on ``cep``, adding ``src`` and the ``listed_*`` address columns."""
    directory_cols = (f"{field} AS listed_{field}" for field in COMPARED_PARTS)
    return skew_join(
        addresses, directory.selectExpr("cep", "src", *directory_cols), "cep", "left"
    )


def validate_entries(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Check each address field against its code's directory record; null if either is missing."""
    any_mismatch = " OR ".join(f"{field} != listed_{field}" for field in COMPARED_PARTS)
    return join_directory(
        folded_entries(entries, "cep", *COMPARED_PARTS), directory
    ).selectExpr(
        "address_id",
        "cep",
        f"""CASE WHEN cep IS NULL OR cep = '' THEN 'no_code'
                 WHEN src IS NULL THEN 'unknown_code'
                 WHEN {any_mismatch} THEN 'mismatch'
                 ELSE 'ok'
            END AS status""",
        *(f"{field} = listed_{field} AS {field}_ok" for field in COMPARED_PARTS),
    )


def find_codes(
    entries: DataFrame, directory: DataFrame, sections: DataFrame
) -> DataFrame:
    """Look up each entry's code by street, falling back to town; null unless the match is unique."""
    street_key = composite_key("town", "street")
    addresses = folded_entries(entries, "town", "street", "bairro", "number")
    addresses = materialize(addresses.withColumn("street_key", street_key), "entries")
    candidates = directory.filter(col("src") == FROM_STREETS.tag).withColumns(
        {"street_key": street_key, "log_nu": col("src_id")}
    )
    street_matches = count_matching_codes(
        addresses, ["address_id"], candidates, sections
    )
    town_codes = (
        directory.filter(col("src") == FROM_LOCALITIES.tag)
        .groupBy("town")
        .agg(count("*").alias("n_town_codes"), F.min("cep").alias("town_cep"))
    )
    joined = skew_join(addresses, town_codes, "town", "left").join(
        street_matches, "address_id", "left"
    )
    return joined.selectExpr(
        "address_id",
        """CASE WHEN n_options > 0 THEN 'street' WHEN n_town_codes > 0 THEN 'locality' ELSE 'none'
           END AS match_level""",
        "coalesce(n_options, n_town_codes, 0) AS n_options",
        "if(coalesce(n_options, n_town_codes) = 1, coalesce(lowest_cep, town_cep), NULL) AS cep",
    )


def nearest_names(
    typed_df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the nearest ``known_name`` within two edits of each ``typed_name`` with no exact match.

    Returns one row per known name at the minimum edit distance ``n_edits``, including ties.
    """
    join_keys = [*keys, "typed_name"]
    known_names = known_df.selectExpr(*keys, "known_name AS typed_name").distinct()
    unmatched = (
        typed_df.select(join_keys).distinct().join(known_names, join_keys, "left_anti")
    )
    rank = F.rank().over(Window.partitionBy(join_keys).orderBy("n_edits"))
    return (
        fuzzy_match_names(unmatched, known_df, keys)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )


def correct_streets(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Return entries with a misspelled street and the nearest official name in the same town."""
    addresses = folded_entries(entries, "town", "street").withColumnRenamed(
        "street", "typed_name"
    )
    addresses = materialize(addresses, "entries")
    known_streets = (
        directory.filter(col("src") == FROM_STREETS.tag)
        .groupBy("town", col("street").alias("known_name"))
        .agg(F.min("cep").alias("cep"))
    )
    known_streets = materialize(known_streets, "official")
    corrections = (
        nearest_names(addresses, known_streets, ["town"])
        .groupBy("town", "typed_name", "n_edits")
        .agg(F.min("known_name").alias("known_name"), count("*").alias("n_tied"))
    )
    corrections = skew_join(corrections, known_streets, ["town", "known_name"])
    return skew_join(addresses, corrections, ["town", "typed_name"]).selectExpr(
        "address_id",
        "typed_name",
        "known_name AS official_name",
        "n_edits",
        "n_tied",
        "cep",
    )


def find_duplicate_groups(entries: DataFrame) -> DataFrame:
    """Cluster entries for the same building, assigning each a ``group_id`` and ``group_size``.

    Entries are linked if they share the house number and any of three match keys, so a single
    error still leaves a link. Entries sharing a key are linked only to the lowest ``address_id``.
    """
    valid_code = when(is_well_formed("cep"), col("cep"))
    number = col("number").cast("string")
    match_keys = array(
        composite_key(number, "town", "street"),
        composite_key(number, valid_code, "street"),
        composite_key(number, valid_code, "bairro"),
    )
    addresses = folded_entries(entries, "town", "street", "bairro", "number", "cep")
    address_keys = addresses.select(
        "address_id", posexplode(match_keys).alias("way", "text")
    )
    address_keys = materialize(address_keys.dropna(), "descriptions")
    duplicate_keys = (
        address_keys.groupBy("way", "text")
        .agg(F.min("address_id").alias("first_id"), count("*").alias("n_entries"))
        .filter("n_entries > 1")
    )
    edges = skew_join(address_keys, duplicate_keys, ["way", "text"])
    edges = edges.selectExpr("address_id AS a", "first_id AS b")
    components = connected_components(edges).toDF("address_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    grouped = (
        entries.select("address_id")
        .distinct()
        .join(components, "address_id", "left")
        .withColumn("group_id", coalesce("group_id", "address_id"))
    )
    return skew_join(grouped, group_sizes, "group_id", "left").fillna({"group_size": 1})
