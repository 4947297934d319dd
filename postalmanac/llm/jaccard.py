"""A self-join of documents on the Jaccard similarity of their word n-grams.

Exact duplicates are collapsed before the join. An LSH forest generates candidate pairs among the
distinct texts, longest matching prefixes first, and every candidate is verified on its full shingle
set. The prefixes are shortened until the recall, estimated from the edges verified so far, reaches
its target.

A large group of near duplicates is verified as a clique in linear time. Only the pairs that remain
unresolved are compared, in tiles of bounded size.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from postalmanac.llm import lsh_forest
from postalmanac.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from postalmanac.llm.cliques import summarize_clique_links, find_cliques
from postalmanac.llm.runtime import (
    KEY_TYPE,
    Batches,
    Columns,
    document_key,
    list_array,
    map_batches,
    store,
    rebatch_by_group,
    text_or_empty,
    join_by_document_key,
)
from postalmanac.llm.texts import (
    CHUNK_BYTES,
    tokenize_column,
    deduplicate_shingles,
    hash_shingles,
    iter_text_chunks,
    words,
)
from postalmanac.operators.components import connected_components
from postalmanac.operators.relational import (
    get_shuffle_parallelism,
    skew_join,
    union_all,
)

_MAX_BLOCK_TEXTS = 256
_MATRIX_COLUMNS = 8192
_SIMILARITY_LEVELS = 20

# Texts are ranked by their minimum document key, with null ids last.
_RANK_TYPE = f"struct<unnamed: boolean, key: {KEY_TYPE}>"


@dataclass(frozen=True)
class JoinOptions:
    """Similarity, recall and block size settings for the Jaccard self-join."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    n_trees: int = 32
    block_bytes: int = 2 * 2**20


def cluster_near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two documents share an edge if their texts are identical or their similarity reaches the
    threshold. ``n_links`` is a document's degree. A cluster is a connected component, and
    ``class_id`` is its lowest id, or null if all its ids are null. A text shorter than a shingle
    counts as one shingle. A text without words matches only identical texts, with null treated as
    empty. Duplicate rows match each other.
    """
    digests, clusters = _assign_clusters(documents, options, stars=False)
    return skew_join(digests, clusters, "digest").select(
        col("key.id").alias("doc_id"), col("keeper.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep one row per cluster, the one with the lowest id; see :func:`cluster_near_duplicates`."""
    digests, clusters = _assign_clusters(documents, options, stars=True)
    canonical_keys = clusters.filter("is_keeper").selectExpr(
        "keeper AS key", "true AS keep"
    )
    key_counts = digests.groupBy("key").count().join(canonical_keys, "key", "left")
    duplicates = store(
        key_counts.filter("keep IS NULL OR count > 1"),
        "duplicates",
        repeated=count("keep"),
    )
    deduplicated_df = join_by_document_key(
        documents, duplicates.rows.select("key"), "left_anti"
    )
    if duplicates.metrics["repeated"]:
        canonical_copies = join_by_document_key(
            documents, duplicates.rows.filter("keep"), "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            canonical_copies.dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def _assign_clusters(
    documents: DataFrame, options: JoinOptions, stars: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and text ``digest``, and the cluster assignment of each digest.

    An assignment includes the canonical key (``keeper``) and ``n_links``. With ``stars``, star
    graphs replace cliques: the clusters are the same, but ``n_links`` may be overestimated.
    """
    digest = unhex(md5(text_or_empty())).alias("digest")
    signatures = map_batches(
        documents.select(document_key(), digest, "text"),
        partial(_compute_signatures, options=options),
        f"key {KEY_TYPE}, digest binary, weight int, paths array<long>",
    )
    signatures = store(signatures, "signatures").rows
    rank = struct(col("key.id").isNull().alias("unnamed"), "key")
    distinct_texts = signatures.groupBy("digest", "weight", "paths").agg(
        F.min(rank).alias("rank"), count("*").alias("copies")
    )
    texts = store(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "texts"
    ).rows

    edges = _find_similarity_edges(documents, texts, options, stars)
    components = connected_components(edges.selectExpr("rank AS a", "hub AS b")).toDF(
        "rank", "low"
    )
    degrees = edges.groupBy("rank").agg(F.sum("n_documents").alias("n_linked"))
    clusters = texts.join(components, "rank", "left").join(degrees, "rank", "left")
    return signatures.select("key", "digest"), clusters.selectExpr(
        "digest",
        "coalesce(low, rank).key AS keeper",
        "low IS NULL AS is_keeper",
        "copies - 1 + coalesce(n_linked, 0) AS n_links",
    )


def _compute_signatures(batches: Batches, options: JoinOptions) -> Iterator[Columns]:
    for batch in batches:
        paths, counts, sizes = [], [], []
        for chunk in iter_text_chunks(batch["text"]):
            hashes, offsets = hash_shingles(words(chunk), options.shingle_words)
            paths.append(
                lsh_forest.compute_minhash_paths(
                    hashes, offsets, options.n_trees
                ).ravel()
            )
            counts.append((np.diff(offsets) > 0) * options.n_trees)
            sizes.append(np.diff(chunk.offsets))
        weights = np.hstack(sizes).clip(min=options.block_bytes // _MAX_BLOCK_TEXTS)
        path_lists = list_array(np.hstack(paths), lengths_to_offsets(np.hstack(counts)))
        yield batch["key"], batch["digest"], weights, path_lists


def _find_similarity_edges(
    documents: DataFrame, texts: DataFrame, options: JoinOptions, stars: bool
) -> DataFrame:
    """Verify candidates at decreasing prefix depths; see :func:`_verify_tiles` for the schema."""
    required_depth = partial(
        lsh_forest.depth_for_recall,
        n_trees=options.n_trees,
        target_recall=options.target_recall,
    )
    # A pseudocount of one edge at the threshold keeps the search going when few or none are found.
    similarity_counts = Counter({options.threshold: 1})
    forest = lsh_forest.build_forest(
        texts, required_depth(similarity_counts, lsh_forest.FULL_DEPTH)
    )
    candidate_nodes = texts.select("rank.key", "rank", "node", "copies", "paths").join(
        forest.rows.select("node").distinct(), "node", "left_semi"
    )
    texts_by_key = documents.select(document_key(), "text").dropDuplicates(["key"])
    candidates = store(
        texts_by_key.join(candidate_nodes, "key").drop("key"), "candidate-texts"
    )

    neighbourhoods = lsh_forest.find_neighbourhoods(forest.rows, lsh_forest.FULL_DEPTH)
    salted_df = lsh_forest.salt_neighbourhoods(
        neighbourhoods, options.block_bytes
    ).filter("part IS NOT NULL")
    cliques = find_cliques(
        candidates.rows, salted_df, options.threshold, options.shingle_words, stars
    )

    # Exclude cliques from the recall estimate, as their many edges would mask misses elsewhere.
    levels = np.linspace(
        options.threshold, 1, _SIMILARITY_LEVELS, endpoint=False
    ).tolist()
    degree_sums = (
        F.sum(when(col("weakest") >= level, col("n_texts"))) for level in levels
    )
    cumulative_counts = array(
        *(coalesce(degree_sum / 2, lit(0)) for degree_sum in degree_sums)
    )
    edge_dfs = [summarize_clique_links(cliques)]
    previous_depth = None
    depth = lsh_forest.FULL_DEPTH
    while depth != previous_depth:
        if previous_depth is not None:
            neighbourhoods = lsh_forest.find_neighbourhoods(forest.rows, depth)
        assignments = lsh_forest.tile_seats(
            neighbourhoods, cliques, options.block_bytes
        )
        verified = _verify_tiles(
            candidates.rows.join(assignments, "node"), depth, previous_depth, options
        )
        verified = store(verified, "links", n_from_level=cumulative_counts)
        edge_dfs.append(verified.rows)
        level_counts = -np.diff(verified.metrics["n_from_level"], append=0)
        similarity_counts.update(dict(zip(levels, level_counts, strict=True)))
        previous_depth = depth
        depth = required_depth(similarity_counts, depth)
    forest.discard()
    candidates.discard()
    return union_all(edge_dfs)


def _verify_tiles(
    candidates: DataFrame, depth: int, previous_depth: int | None, options: JoinOptions
) -> DataFrame:
    """Verify the pairs that share a prefix at ``depth`` but not at ``previous_depth``.

    Each tile emits one row per matched text rather than per edge. A row holds the text's ``rank``,
    the lowest rank in its component within the tile (``hub``), its counts of matching texts and
    documents, and its minimum edge similarity (``weakest``). Tiles are range-partitioned to avoid
    concentrating large ones in the same partition.
    """
    tiles = candidates.withColumn("partner", explode("partners")).select(
        xxhash64(least("block", "partner"), greatest("block", "partner")).alias("tile"),
        (col("block") <= col("partner")).alias("is_row"),
        (col("block") >= col("partner")).alias("is_column"),
        *("rank", "copies", "paths", "text"),
    )

    def verify_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile", "text", CHUNK_BYTES):
            if tile_edges := list(
                _compute_tile_edges(batch, depth, previous_depth, options)
            ):
                rows, roots, *stats = map(np.hstack, zip(*tile_edges, strict=True))
                yield batch["rank"].take(rows), batch["rank"].take(roots), *stats

    partitioned_df = tiles.repartitionByRange(
        get_shuffle_parallelism(candidates.sparkSession), "tile"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("tile", "rank"),
        verify_partition,
        f"rank {_RANK_TYPE}, hub {_RANK_TYPE}, n_texts long, n_documents long, weakest double",
    )


def _compute_tile_edges(
    batch: pa.RecordBatch, depth: int, previous_depth: int | None, options: JoinOptions
) -> Iterator[Columns]:
    names = "tile", "is_row", "is_column", "copies"
    tiles, is_row, is_column, copies = (batch[name].to_numpy(False) for name in names)
    paths = batch["paths"].flatten().to_numpy().reshape(-1, options.n_trees)
    hashes, offsets = hash_shingles(
        tokenize_column(batch["text"]), options.shingle_words
    )
    bounds = run_offsets(tiles).tolist()
    for tile in map(slice, bounds, bounds[1:]):
        is_candidate = lsh_forest.share_prefix(paths[tile], depth)
        if previous_depth is not None:
            is_candidate &= ~lsh_forest.share_prefix(paths[tile], previous_depth)
        tile_mask = np.outer(is_row[tile], is_column[tile])
        is_candidate &= tile_mask | tile_mask.T
        np.fill_diagonal(is_candidate, False)
        if not is_candidate.any():
            continue
        similarity = _pairwise_jaccard(hashes, offsets[tile.start : tile.stop + 1])
        adjacency = is_candidate & (similarity >= options.threshold)
        min_similarity = np.where(adjacency, similarity, 1).min(axis=1)
        rows = np.arange(tile.start, tile.stop)
        roots = tile.start + _label_components(adjacency)
        columns = (
            rows,
            roots,
            adjacency.sum(axis=1),
            adjacency @ copies[tile],
            min_similarity,
        )
        yield [column[adjacency.any(axis=1)] for column in columns]


def _pairwise_jaccard(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarities of a tile's shingle sets from their incidence matrix."""
    n_texts = len(offsets) - 1
    hashes, text_indices = deduplicate_shingles(hashes, offsets)
    sizes = np.bincount(text_indices, minlength=n_texts)

    doc_frequencies = np.diff(run_offsets(hashes))
    postings = text_indices[np.repeat(doc_frequencies > 1, doc_frequencies)]
    posting_offsets = lengths_to_offsets(doc_frequencies[doc_frequencies > 1])
    intersections = np.zeros((n_texts, n_texts))
    for start in range(0, len(posting_offsets) - 1, _MATRIX_COLUMNS):
        column_offsets = posting_offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((n_texts, len(column_offsets) - 1), np.float32)
        incidence[
            postings[column_offsets[0] : column_offsets[-1]],
            parent_indices(column_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
