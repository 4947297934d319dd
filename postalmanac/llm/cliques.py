"""Find near-duplicate cliques in oversized candidate groups without pairwise comparisons.

A group's *centre* is the set of shingles found in most texts of its first partition. For a
threshold ``t``, a text that lacks ``m`` of the centre's ``c`` shingles and has ``e`` extra ones is
*close* if ``m + t * e < (1 - t) * c / 2``. Two close texts share at least ``c - m - m'`` of at most
``c + e + e'`` shingles, so their Jaccard similarity exceeds ``t``. The close texts therefore form a
*clique* in the similarity graph, and comparing each with the centre verifies all of its edges. The
choice of centre affects only how many texts are close, never which pairs have an edge.

When edge counts are not needed, a *star* can replace the clique and covers up to twice the radius.
It consists of the text most similar to the centre and all of its neighbours. Additional edges
between its members cannot change the connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from postalmanac.llm.arrays import HashIndex
from postalmanac.llm.runtime import prepare_session, store
from postalmanac.llm.texts import tokenize_column, deduplicate_shingles, hash_shingles
from postalmanac.operators.relational import skew_join

# Prevents floating-point rounding from admitting a borderline text to a clique.
_MARGIN = 1e-6


def find_cliques(
    texts: DataFrame,
    partitions: DataFrame,
    threshold: float,
    shingle_size: int,
    use_stars: bool,
) -> DataFrame:
    """Return the ``node``, ``rank`` and ``copies`` of close texts, with ``home`` as ``clique``.

    ``partitions`` maps each node of an oversized group to its group key (``home``) and a
    size-bounded partition (``part``). A group with no text close to its centre yields no clique.
    With ``use_stars``, members are connected, but not every pair has an edge.
    """
    prepare_session(texts.sparkSession)
    output_cols = ["node", "rank", "copies", "home"]
    partitions = store(
        partitions.select("node", "home", "part"), "crowds", n=count("*")
    )
    candidates_df = texts.join(partitions.rows, "node").select(
        *output_cols, "part", "text"
    )
    if not partitions.metrics["n"]:
        return (
            candidates_df.select(output_cols)
            .withColumnRenamed("home", "clique")
            .filter("false")
        )

    def build_shingle_sets(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return deduplicate_shingles(
            *hash_shingles(tokenize_column(partition["text"]), shingle_size)
        )

    def compute_centre(partition: pa.Table) -> pa.Table:
        centre = (_central_text_shingles if use_stars else _majority_shingles)(
            *build_shingle_sets(partition)
        )
        return pa.table({"home": partition["home"][:1], "centre": [centre.tobytes()]})

    def filter_members(partition: pa.Table, centres: pa.Table) -> pa.Table:
        centre_bytes = centres["centre"][0].as_py() if centres.num_rows else b""
        centre = np.frombuffer(centre_bytes, np.uint64)
        is_member = _is_linked if use_stars else is_close
        return partition.select(output_cols).filter(
            is_member(*build_shingle_sets(partition), centre, threshold)
        )

    first_partitions = (
        candidates_df.filter("part = 0").select("home", "text").groupBy("home")
    )
    centres = store(
        first_partitions.applyInArrow(compute_centre, "home long, centre binary"),
        "centres",
    )
    partition_centres_df = skew_join(
        partitions.rows.select("home", "part").distinct(), centres.rows, "home"
    )
    grouped_centres = partition_centres_df.toDF(
        "for_home", "for_part", "centre"
    ).groupBy("for_home", "for_part")
    cogrouped = candidates_df.groupBy("home", "part").cogroup(grouped_centres)
    cliques = store(
        cogrouped.applyInArrow(
            filter_members, candidates_df.select(output_cols).schema
        ),
        "cliques",
    )
    partitions.discard()
    centres.discard()
    return cliques.rows.withColumnRenamed("home", "clique")


def _majority_shingles(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    unique_hashes, doc_freq = np.unique(hashes, return_counts=True)
    return unique_hashes[2 * doc_freq > texts.max() + 1]


def _central_text_shingles(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return hashes[
        texts
        == _similarities(hashes, texts, _majority_shingles(hashes, texts)).argmax()
    ]


def _count_shared_shingles(
    hashes: np.ndarray, texts: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    return np.bincount(texts, HashIndex(centre).find(hashes) >= 0)


def _similarities(
    hashes: np.ndarray, texts: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    n_shared = _count_shared_shingles(hashes, texts, centre)
    return n_shared / (np.bincount(texts) + len(centre) - n_shared)


def _is_linked(
    hashes: np.ndarray, texts: np.ndarray, centre: np.ndarray, threshold: float
) -> np.ndarray:
    return _similarities(hashes, texts, centre) >= threshold


def is_close(
    hashes: np.ndarray, texts: np.ndarray, centre: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag texts close to ``centre``, given non-empty sets from :func:`deduplicate_shingles`."""
    n_shared = _count_shared_shingles(hashes, texts, centre)
    distance = len(centre) - n_shared + threshold * (np.bincount(texts) - n_shared)
    return distance < (1 - threshold) * len(centre) / 2 - _MARGIN


def summarize_clique_links(cliques: DataFrame) -> DataFrame:
    """For each ``rank``, return its clique's lowest (``hub``) and other members' document count."""
    totals_df = cliques.groupBy("clique").agg(
        F.min("rank").alias("hub"), F.sum("copies").alias("n")
    )
    members_df = skew_join(cliques, totals_df, "clique")
    return members_df.selectExpr("rank", "hub", "n - copies AS n_documents")
