"""I-Match fingerprints with randomised lexicons.

The *lexicon* contains the terms whose inverse document frequency (IDF) lies within a band, which
excludes uninformative common terms and noisy rare ones. A *signature* is a hash of a text's sorted
distinct terms from one subset of the lexicon, and a *fingerprint* has one signature per subset.

An edit changes only the signatures whose subsets contain an edited term. The first, large subsets
provide blocking keys for near duplicates; the progressively smaller ones measure weaker similarity.
See Kolcz et al., "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization".
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    log,
    size,
    split,
    try_divide,
    when,
    zip_with,
)

from postalmanac.llm.arrays import (
    HashIndex,
    RollingHasher,
    mix64,
    parent_indices,
    random_uint64,
    run_offsets,
)
from postalmanac.llm.runtime import Batches, Columns, count_by, store, make_text_udf
from postalmanac.llm.texts import ROW_BITS, TextChunk, iter_text_chunks, words

IDF_BAND = (math.log(5), math.log(10_000))
"""IDF bounds selecting terms that occur in 0.01% to 20% of the documents."""

SUBSET_FRACTIONS = (
    1.0,
    2 / 3,
    2 / 3,
    2 / 3,
    *(2 ** (-step / 7) / 8 for step in range(44)),
)
"""The fraction of the lexicon sampled into each subset."""

MAX_LEXICON_TERMS = 8_000_000

_SIGNATURE_DIGITS = 16


def _distinct_terms(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct term hashes, and the text index of each hash."""
    tokens = words(chunk)
    keys = (
        parent_indices(tokens.offsets).view(np.uint64) << (64 - ROW_BITS)
        | tokens.hashes >> ROW_BITS
    )
    keys.sort()
    keys = keys[run_offsets(keys)[:-1]]
    return keys << ROW_BITS, (keys >> (64 - ROW_BITS)).view(np.int64)


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        terms = np.concatenate(
            [_distinct_terms(chunk)[0] for chunk in iter_text_chunks(batch["text"])]
        )
        yield np.unique(terms.view(np.int64), return_counts=True)


def build_lexicon(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> np.ndarray:
    """Return the hashes of terms with ``ln(document count / document frequency)`` in ``idf_band``.

    Frequencies are counted over all rows, and terms that occur in only one row are excluded. The
    lexicon size is bounded regardless of corpus size: it has at most ``exp(idf_band[1])`` times as
    many terms as the average document. Raises ``ValueError`` instead of truncating if the lexicon
    exceeds ``MAX_LEXICON_TERMS``.
    """
    frequencies = count_by(
        documents.select("text"), _count_document_frequencies, "term long"
    )
    in_band = log(documents.count() / col("n")).between(*idf_band) & (col("n") > 1)
    lexicon = store(
        frequencies.filter(in_band).select("term"), "lexicon", size=count("*")
    )
    if lexicon.metrics["size"] > MAX_LEXICON_TERMS:
        raise ValueError(
            f"the band admits {lexicon.metrics['size']} terms; lower its upper end"
        )
    terms = lexicon.rows.toArrow()["term"].to_numpy().view(np.uint64)
    lexicon.discard()
    return terms


class _Fingerprinter:
    """Computes fingerprints using a subset membership bitmask for each lexicon term."""

    def __init__(
        self, lexicon: np.ndarray, fractions: Sequence[float], min_terms: int, seed: int
    ):
        if not 0 < len(fractions) <= 64:
            raise ValueError("there must be from 1 to 64 subsets")
        self._index = HashIndex(lexicon)
        self._subsets = list(
            zip(random_uint64(seed, len(fractions)), fractions, strict=True)
        )
        self._masks = np.append(self._draw_masks(self._index.keys), np.uint64(0))
        self._min_terms = min_terms

    def _draw_masks(self, terms: np.ndarray) -> np.ndarray:
        masks = np.zeros(len(terms), np.uint64)
        for bit, (salt, fraction) in enumerate(self._subsets):
            masks |= (mix64(terms ^ salt) >> 32 < fraction * 2**32).astype(
                np.uint64
            ) << bit
        return masks

    def fingerprints(self, chunk: TextChunk) -> list[str]:
        terms, text_indices = _distinct_terms(chunk)
        positions = self._index.find(terms)
        masks = self._masks[positions]
        use_fallback = (
            np.bincount(text_indices, positions >= 0, chunk.n_texts) < self._min_terms
        )[text_indices]
        if use_fallback.any():
            masks[use_fallback] = self._draw_masks(terms[use_fallback])

        offsets = np.searchsorted(text_indices, np.arange(chunk.n_texts + 1))
        mask_bytes = masks.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
        signatures = np.empty((chunk.n_texts, len(self._subsets)), ">u8")
        for bit in range(len(self._subsets)):
            term_indices = np.flatnonzero(mask_bytes[bit // 8] & (1 << bit % 8) != 0)
            bounds = np.searchsorted(term_indices, offsets)
            signatures[:, bit] = RollingHasher(terms[term_indices]).spans(
                bounds[:-1], bounds[1:]
            )
        wordless_rows = np.flatnonzero(np.diff(offsets) == 0)
        if len(wordless_rows):
            spans = chunk.offsets[wordless_rows], chunk.offsets[wordless_rows + 1]
            signatures[wordless_rows, 0] = RollingHasher(chunk.data).spans(*spans)
        empty_signature = "0" * _SIGNATURE_DIGITS
        return [
            row.tobytes().hex(":", 8).replace(empty_signature, "") for row in signatures
        ]


def fit_fingerprint(
    documents: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
    seed: int = 0,
) -> Callable[[Column | str], Column]:
    """Build a lexicon from ``documents`` and return a UDF that fingerprints a text column.

    A fingerprint is a colon-separated list of hexadecimal signatures; a signature with no terms is
    left blank. To avoid collisions between unrelated texts, a text with fewer than ``min_terms``
    lexicon terms falls back to all its terms, and a text without words to its raw bytes. Identical
    texts have identical fingerprints. All signatures of a null or empty text are blank.
    """
    spark = documents.sparkSession
    lexicon = build_lexicon(documents, idf_band)
    fingerprinter = spark.sparkContext.broadcast(
        _Fingerprinter(lexicon, subset_fractions, min_terms, seed)
    )
    return make_text_udf(
        spark,
        lambda chunk: fingerprinter.value.fingerprints(chunk),
        "string",
        2**19 - 1,
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column; see :func:`fit_fingerprint` for the format."""
    return documents.withColumn("fingerprint", fit_fingerprint(documents)("text"))


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those blank in both (1 if all are)."""
    matches = zip_with(
        split(fingerprint, ":"),
        split(other, ":"),
        lambda left, right: when((left != "") | (right != ""), left == right),
    )
    comparisons = array_compact(matches)
    similarity = try_divide(size(array_remove(comparisons, False)), size(comparisons))
    return coalesce(similarity, lit(1.0))
