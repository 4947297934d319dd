"""Language identification by word-first backoff (Jauhiainen et al., "HeLI", 2016).

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word is scored by the mean over its known character n-grams, using the
longest length that has a match. A word or n-gram missing from a language gets a fixed low frequency
there. A text's score is the mean over its words, and the highest-scoring language is predicted.

The model keeps every word and n-gram. Only the frequent features (the *head*) are broadcast; the
remaining distinct words are scored by joins against the *tail*, which stays a DataFrame.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    rint,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from postalmanac.llm.arrays import (
    HashIndex,
    RollingHasher,
    distinct,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from postalmanac.llm.runtime import (
    Batches,
    Columns,
    count_by,
    list_array,
    map_batches,
    matrix_to_list_array,
    store,
    make_text_udf,
    text_or_empty,
)
from postalmanac.llm.texts import (
    TextChunk,
    iter_text_chunks,
    space_prefixed_code_points,
)
from postalmanac.operators.relational import skew_join

UNDETERMINED = "und"
HEAD_ENTRIES = 600_000
"""Maximum number of frequency entries to broadcast: half for words, half for n-grams."""

_MAX_NGRAM_LENGTH = 5
_WORD_FEATURE_KIND = 0
_UNSEEN_FREQUENCY = 1e-8
_CHUNK_BYTES = 2**19 - 2**13
# Spark sums gains as fixed-point integers so that the result does not depend on row order.
_GAIN_SCALE = 2**28


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build case-folding and is-letter lookup tables indexed by code point.

    Letters and marks map to lower case, and all other characters map to a space.
    """
    fold_table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    is_letter = np.zeros(len(fold_table), bool)
    for character in filter(str.isprintable, map(chr, range(len(fold_table)))):
        if unicodedata.category(character)[0] in "LM":
            fold_table[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return fold_table, is_letter


class _Vocabulary(NamedTuple):
    """A chunk's distinct words, as spans of its case-folded text with a space on each side."""

    folded: np.ndarray
    hashes: RollingHasher
    starts: np.ndarray
    ends: np.ndarray
    occurrences: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, chunk: TextChunk) -> "_Vocabulary":
        code_points, text_offsets = space_prefixed_code_points(chunk)
        fold_table, is_letter = _build_character_tables()
        folded = np.append(fold_table.take(code_points), fold_table[0])
        starts, ends = find_true_runs(folded != ord(" "))
        hasher = RollingHasher(folded)
        first_indices, occurrences = distinct(hasher.spans(starts, ends))
        offsets = np.searchsorted(starts, text_offsets)
        has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), text_offsets[:-1]
        )
        spans = starts[first_indices] - 1, ends[first_indices] + 1
        return cls(folded, hasher, *spans, occurrences, offsets, has_letter)

    def spellings(self) -> pa.Array:
        code_points = self.folded[
            concat_ranges(self.starts + 1, self.ends - self.starts - 1)
        ]
        joined = pa.array([code_points.tobytes().decode("utf-32-le")])
        return pc.split_pattern(joined, " ").flatten()[:-1]

    def features(
        self, word_ids: np.ndarray, kind: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the given words or their ``kind``-grams, and each hash's word id."""
        starts = self.starts[word_ids]
        ends = self.ends[word_ids]
        if kind == _WORD_FEATURE_KIND:
            return self.hashes.spans(starts, ends), word_ids
        if kind == 1:
            starts, ends = starts + 1, ends - 1
        counts = np.maximum(ends - starts - kind + 1, 0)
        starts = concat_ranges(starts, counts)
        return self.hashes.spans(starts, starts + kind), np.repeat(word_ids, counts)


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), _CHUNK_BYTES
            ):
                vocab = _Vocabulary.of(chunk)
                counts = np.bincount(vocab.occurrences)
                yield pa.repeat(language, len(counts)), vocab.spellings(), counts


def _count_features(batches: Batches) -> Iterator[Columns]:
    """Convert word counts into counts of hashed word and character n-gram features."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            rows = batch.filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(rows["word"]):
                vocab = _Vocabulary.of(chunk)
                counts = np.bincount(
                    vocab.occurrences, rows["n"][chunk.rows].to_numpy()
                )
                for kind in range(_MAX_NGRAM_LENGTH + 1):
                    features, word_ids = vocab.features(np.arange(len(counts)), kind)
                    first_indices, inverse = distinct(features)
                    totals = np.bincount(inverse, counts[word_ids]).astype(np.int64)
                    labels = pa.repeat(language, len(first_indices)), np.full(
                        len(first_indices), kind
                    )
                    yield *labels, features[first_indices].view(np.int64), totals


class _FrequencyTable:
    """Sparse lookup table of per-language log frequencies for the features of one kind."""

    def __init__(self, features: np.ndarray, languages: np.ndarray, gains: np.ndarray):
        order = np.lexsort((languages, features))
        self.index = HashIndex(features)
        self.offsets = run_offsets(features[order])
        self.languages = languages[order]
        self.gains = gains[order]


class _HeadModel:
    """Log frequencies, stored as gains over the unseen-feature baseline to keep them sparse.

    A feature is either included with all its language entries or omitted entirely.
    """

    def __init__(self, languages: list[str], entries: pa.Table):
        self.languages = languages
        language_ids = pc.index_in(
            entries["lang"], pa.array(self.languages, pa.string())
        ).to_numpy()
        kinds, features, gains = (
            entries[name].to_numpy() for name in ("kind", "feature", "gain")
        )
        self._backoff = {
            kind: _FrequencyTable(
                features[mask].view(np.uint64), language_ids[mask], gains[mask]
            )
            for kind in (_WORD_FEATURE_KIND, *range(_MAX_NGRAM_LENGTH, 0, -1))
            for mask in [kinds == kind]
        }

    def look_up(
        self, kind: int, features: np.ndarray, word_ids: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return summed gains by language and word, hits per word, and a missing-feature mask."""
        table = self._backoff[kind]
        sums = np.zeros(len(self.languages) * n_words)
        positions = table.index.find(features)
        is_missing = positions < 0
        word_ids = word_ids[~is_missing]
        positions = positions[~is_missing]
        n_known = np.bincount(word_ids, minlength=n_words)
        n_entries = table.offsets[positions + 1] - table.offsets[positions]
        entries = concat_ranges(table.offsets[positions], n_entries)
        word_ids = np.repeat(word_ids, n_entries)
        flat_indices = table.languages[entries].astype(np.int64) * n_words + word_ids
        np.add.at(sums, flat_indices, table.gains[entries])
        return sums.reshape(len(self.languages), n_words), n_known, is_missing

    def _word_gains(self, vocab: _Vocabulary) -> np.ndarray:
        """Return a gain matrix with one row per language and one column per distinct word."""
        n_words = len(vocab.starts)
        gains = np.zeros((len(self.languages), n_words))
        unscored_ids = np.arange(n_words)
        for kind in self._backoff:
            sums, n_known, _ = self.look_up(
                kind, *vocab.features(unscored_ids, kind), n_words
            )
            gains += sums / np.maximum(n_known, 1)
            unscored_ids = unscored_ids[n_known[unscored_ids] == 0]
        return gains

    def predict(self, chunk: TextChunk) -> pa.StructArray:
        """Predict each text's language, scored by the softmax of the mean word log-likelihoods."""
        labels = np.full(chunk.n_texts, UNDETERMINED, object)
        scores = np.zeros(chunk.n_texts)
        if self.languages:
            vocab = _Vocabulary.of(chunk)
            totals = [
                segment_sums(gains.take(vocab.occurrences), vocab.offsets, np.float64)
                for gains in self._word_gains(vocab)
            ]
            means = np.array(totals) / np.maximum(np.diff(vocab.offsets), 1)
            best_languages = np.array(self.languages, object)[means.argmax(axis=0)]
            labels = np.where(vocab.has_letter, best_languages, labels)
            scores = vocab.has_letter / np.exp(means - means.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays([pa.array(labels), scores], ["lang", "score"])


class LanguageModel(NamedTuple):
    """Frequent features in memory, and any others in a DataFrame of ``kind, feature, entries``."""

    head: _HeadModel
    tail: DataFrame | None


def fit_language_model(
    examples: DataFrame, head_entries: int = HEAD_ENTRIES
) -> LanguageModel:
    """Fit word and n-gram frequencies on all rows with a non-null ``lang`` and ``text``.

    No features are pruned. ``head_entries`` only controls which are broadcast and which are joined.
    """
    labelled_df = examples.select("lang", "text").dropna()
    word_counts = count_by(labelled_df, _count_words, "lang string, word string")
    counts = count_by(
        word_counts, _count_features, "lang string, kind int, feature long"
    )
    counts = store(
        counts, "features", languages=collect_set("lang"), n_entries=count("*")
    )

    totals = counts.rows.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    gain = greatest(
        log(col("n") / col("total")) - math.log(_UNSEEN_FREQUENCY), lit(0.0)
    )
    entries = collect_list(struct("lang", gain.alias("gain"))).alias("entries")
    by_feature = counts.rows.join(broadcast(totals), ["lang", "kind"]).groupBy(
        "kind", "feature"
    )
    features = store(by_feature.agg(F.sum("n").alias("n"), entries), "language-model")
    counts.discard()

    is_frequent = _is_head_feature(features.rows, head_entries)
    head_table = (
        features.rows.filter(is_frequent)
        .select("kind", "feature", inline("entries"))
        .toArrow()
    )
    head = _HeadModel(sorted(counts.metrics["languages"]), head_table)
    if len(head_table) < counts.metrics["n_entries"]:
        return LanguageModel(head, features.rows.filter(~is_frequent).drop("n"))
    features.discard()
    return LanguageModel(head, None)


def _is_head_feature(features: DataFrame, max_entries: int) -> Column:
    """Return a predicate for features frequent enough to fit a head of at most ``max_entries``."""
    is_word = col("kind") == _WORD_FEATURE_KIND
    frequency_window = Window.partitionBy("is_word").orderBy(desc("n"))
    cutoffs = dict(
        features.groupBy(is_word.alias("is_word"), "n")
        .agg(F.sum(size("entries")).alias("size"))
        .withColumn("size", F.sum("size").over(frequency_window))
        .filter(col("size") > max_entries // 2)
        .groupBy("is_word")
        .agg(F.max("n"))
        .collect()
    )
    word_cutoff = cutoffs.get(True, 0)
    ngram_cutoff = cutoffs.get(False, 0)
    return col("n") > when(is_word, word_cutoff).otherwise(ngram_cutoff)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the ``text`` column.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties, such as for a script unseen in training, are broken alphabetically.
    """
    spark = documents.sparkSession
    head = spark.sparkContext.broadcast(model.head)
    if model.tail is None:
        predict_udf = make_text_udf(
            spark,
            lambda chunk: head.value.predict(chunk),
            "lang string, score double",
            _CHUNK_BYTES,
        )
        predictions = predict_udf("text")
        return documents.withColumns(
            {"lang_pred": predictions["lang"], "score": predictions["score"]}
        )

    key = unhex(sha2(text_or_empty(), 256)).alias("key")
    predictions = _predict_with_tail(documents.select(key, "text"), head, model.tail)
    joined_df = skew_join(
        documents.select(struct("*").alias("row"), key), predictions, "key", "left"
    )
    row = (
        col("row").withField("lang_pred", col("lang")).withField("score", col("score"))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def _predict_with_tail(texts: DataFrame, head: Broadcast, tail: DataFrame) -> DataFrame:
    """Predict ``lang`` and ``score`` per distinct ``key``, shuffling rare words, not full texts."""
    languages = head.value.languages
    texts = map_batches(
        texts,
        partial(_score_frequent_words, head=head),
        "key binary, has_letter boolean, n_words long, totals array<double>,"
        " rare array<struct<spelling: string, n: int>>",
    )
    texts = store(
        texts.withColumn("item", monotonically_increasing_id()), "rare-words"
    ).rows
    rare_words = texts.select("item", inline("rare")).withColumn(
        "word", xxhash64("spelling")
    )
    gains = _score_rare_words(rare_words.select("spelling").distinct(), head, tail)
    rare_totals = (
        skew_join(rare_words.drop("spelling"), gains, "word", exploded=True)
        .groupBy("item")
        .agg(_sum_gains(len(languages), col("n")))
    )
    texts = texts.drop("rare").join(
        store(rare_totals, "rare-totals").rows, "item", "left"
    )

    def compute_mean_gain(head_total: Column, language_id: Column) -> Column:
        rare_total = coalesce(get("steps", language_id), lit(0)) / _GAIN_SCALE
        return (head_total + rare_total) / greatest("n_words", lit(1))

    scored_df = texts.withColumn("means", transform("totals", compute_mean_gain))
    best_language = get(
        lit(languages), array_position("means", col("top")).cast("int") - 1
    )
    sum_exp = aggregate(
        "means", lit(0.0), lambda acc, mean: acc + exp(mean - col("top"))
    )
    predictions = scored_df.withColumn("top", array_max("means")).select(
        "key",
        when(col("has_letter"), best_language).otherwise(UNDETERMINED).alias("lang"),
        when(col("has_letter"), 1 / sum_exp).otherwise(0.0).alias("score"),
    )
    return predictions.dropDuplicates(["key"])


def _score_rare_words(
    rare_words: DataFrame, head: Broadcast, tail: DataFrame
) -> DataFrame:
    """Return per-language fixed-point gains (``steps``) by ``word`` hash for non-head words."""
    languages = head.value.languages
    gains = map_from_entries("entries")

    def quantize_gain(language: Column) -> Column:
        gain = coalesce(try_element_at(gains, language), lit(0.0))
        return rint(gain * _GAIN_SCALE).cast("long")

    tail_gains = transform(lit(languages), quantize_gain).alias("steps")
    words = map_batches(rare_words, _hash_words, "spelling string, feature long")
    words = words.join(
        tail.filter(col("kind") == _WORD_FEATURE_KIND), "feature", "left"
    ).select(
        xxhash64("spelling").alias("word"),
        when(col("entries").isNull(), col("spelling")).alias("unseen"),
        tail_gains,
    )
    words = store(words, "word-gains").rows

    ngrams = map_batches(
        words.filter("unseen IS NOT NULL").drop("steps"),
        partial(_back_off_to_ngrams, head=head),
        "word long, kind int, n_known long, steps array<long>, missed array<long>",
    )
    ngrams = store(ngrams, "unseen-grams")
    head_misses = ngrams.rows.select("word", "kind", explode("missed").alias("feature"))
    tail_ngrams = tail.filter(col("kind") != _WORD_FEATURE_KIND)
    tail_hits = skew_join(head_misses, tail_ngrams, ["kind", "feature"], exploded=True)
    backoff_gains = (
        ngrams.rows.filter("n_known > 0")
        .drop("missed")
        .unionByName(
            tail_hits.select("word", "kind", lit(1).alias("n_known"), tail_gains)
        )
        .groupBy("word", "kind")
        .agg(F.sum("n_known").alias("n_known"), _sum_gains(len(languages), lit(1)))
        .groupBy("word")
        .agg(
            expr("max_by(transform(steps, total -> total DIV n_known), kind) AS steps")
        )
    )
    backoff_gains = store(backoff_gains, "backoff-gains").rows
    ngrams.discard()
    return words.filter("unseen IS NULL").drop("unseen").unionByName(backoff_gains)


def _sum_gains(n_languages: int, weight: Column) -> Column:
    return array(*(F.sum(col("steps")[i] * weight) for i in range(n_languages))).alias(
        "steps"
    )


def _score_frequent_words(batches: Batches, head: Broadcast) -> Iterator[Columns]:
    """Yield each text's total gains from words in the head, and counts of its remaining words."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            vocab = _Vocabulary.of(chunk)
            n_words = len(vocab.starts)
            features = vocab.features(np.arange(n_words), _WORD_FEATURE_KIND)
            gains, _, is_missing = head.value.look_up(
                _WORD_FEATURE_KIND, *features, n_words
            )
            totals = [
                segment_sums(row[vocab.occurrences], vocab.offsets, np.float64)
                for row in gains
            ]
            pair_keys = (parent_indices(vocab.offsets) * n_words + vocab.occurrences)[
                is_missing[vocab.occurrences]
            ]
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            text_indices, word_ids = np.divmod(pair_keys, n_words)
            rare_words = pa.StructArray.from_arrays(
                [vocab.spellings().take(word_ids), counts], ["spelling", "n"]
            )
            yield (
                batch["key"][chunk.rows],
                vocab.has_letter,
                np.diff(vocab.offsets),
                matrix_to_list_array(np.column_stack(totals)),
                list_array(
                    rare_words,
                    np.searchsorted(text_indices, np.arange(chunk.n_texts + 1)),
                ),
            )


def _hash_words(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["spelling"]):
            vocab = _Vocabulary.of(chunk)
            features, _ = vocab.features(vocab.occurrences, _WORD_FEATURE_KIND)
            yield batch["spelling"][chunk.rows], features.view(np.int64)


def _back_off_to_ngrams(batches: Batches, head: Broadcast) -> Iterator[Columns]:
    """Yield the head's hit count, gains and missing n-grams for each OOV word and n-gram length.

    Backoff stops at the first length with a hit in the head, as shorter n-grams cannot affect the
    score.
    """
    for batch in batches:
        for chunk in iter_text_chunks(batch["unseen"]):
            vocab = _Vocabulary.of(chunk)
            pending_rows = np.arange(chunk.n_texts)
            for kind in range(_MAX_NGRAM_LENGTH, 0, -1):
                pending_ids = vocab.occurrences[pending_rows]
                features, word_ids = vocab.features(pending_ids, kind)
                sums, n_known, is_missing = head.value.look_up(
                    kind, features, word_ids, chunk.n_texts
                )
                n_missing = np.bincount(word_ids[is_missing], minlength=chunk.n_texts)[
                    pending_ids
                ]
                yield (
                    batch["word"][chunk.rows].take(pending_rows),
                    np.full(len(pending_rows), kind),
                    n_known[pending_ids],
                    matrix_to_list_array(
                        np.rint(sums.T[pending_ids] * _GAIN_SCALE).astype(np.int64)
                    ),
                    list_array(
                        features[is_missing].view(np.int64),
                        lengths_to_offsets(n_missing),
                    ),
                )
                pending_rows = pending_rows[n_known[pending_ids] == 0]
