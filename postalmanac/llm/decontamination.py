"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from postalmanac.llm.phrase_index import build_index, find_matches
from postalmanac.llm.runtime import store, join_by_document_key

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE kind = 'item' AND words != []
), windows AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda p: array_to_string(words[p:p + width - 1], ' '))) AS phrase
    FROM worded JOIN widths
      ON len(words) >= width AND (kind = 'document' OR width = least(len(words), 10))
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item'
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE kind = 'document'
"""
"""DuckDB SQL equivalent of the ``benchmark_overlap`` job."""


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each row.

    ``n_hit`` counts the words covered by a match with any window of a benchmark item; see
    :func:`find_matches`. Null and empty texts have zero words in both inputs. Duplicate documents
    each get an output row, while duplicate item ids are counted once.
    """
    index = build_index(documents)
    hits_df = (
        find_matches(index, benchmark, window, slop)
        .groupBy("segment", "document")
        .agg(
            _count_covered_words(sort_array(collect_set(struct("start", "end")))).alias(
                "n_hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    entries_df = index.select(
        "segment", posexplode("documents").alias("document", "entry")
    )
    return entries_df.join(hits_df, ["segment", "document"], "left").select(
        col("entry.key.id").alias("doc_id"),
        "entry.key",
        "entry.n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_accumulator(covered: Column, max_end: Column) -> Column:
        return struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return make_accumulator(acc["covered"] + newly_covered, max_end)

    return aggregate(sorted_spans, make_accumulator(lit(0), lit(0)), merge_span)[
        "covered"
    ]


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match the benchmark, keeping all columns and any null or empty texts."""
    report_df = measure_contamination(documents, benchmark, window, slop)
    contaminated_keys = store(
        report_df.filter("n_hit > 0").select("key").distinct(), "contaminated"
    ).rows
    return join_by_document_key(documents, contaminated_keys, "left_anti").select(
        "row.*"
    )
