"""Document quality scoring with a Bradley-Terry ranking model.

Each text has a *strength* that is linear in its features, and text A is preferred to text B with
probability ``sigmoid(strength_a - strength_b)``. The weights are learned from preference pairs.
A quantile of the corpus's strengths is then chosen as the threshold, and a document's score is its
probability of being preferred to a document at that threshold.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    tanh,
    xxhash64,
)

from postalmanac.llm.arrays import (
    parent_indices,
    segment_sums,
    random_uint64,
    run_offsets,
)
from postalmanac.llm.logistic import fit_logistic
from postalmanac.llm.runtime import matrix_to_list_array, make_text_udf
from postalmanac.llm.texts import ROW_BITS, TextChunk, hash_shingles, words
from postalmanac.operators.relational import skew_join

MAX_PAIRS = 40_000
"""Maximum number of preference pairs used to fit a ranker."""

_PAIRS_PER_DOCUMENT = 4
_RIDGE_PER_PAIR = 1e-4
_QUANTIZATION_SCALE = 1000

# ASCII character classes whose ratios are used as features. All other bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
N_FEATURES = 2 * (len(_CHARACTER_CLASSES) + 7) + 2


def extract_text_features(chunk: TextChunk) -> np.ndarray:
    """Return one row of character class, word length and repetition features per text."""
    n_bytes = np.maximum(np.diff(chunk.offsets), 1)
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_ids = np.frombuffer(chunk.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        parent_indices(chunk.offsets) * n_classes + class_ids,
        minlength=chunk.n_texts * n_classes,
    )

    tokens = words(chunk)
    n_words = np.maximum(np.diff(tokens.offsets), 1)
    runs = run_offsets(tokens.hashes, parent_indices(tokens.offsets))
    word_counts = [
        segment_sums(tokens.lengths <= 3, tokens.offsets),
        segment_sums(tokens.lengths > 20, tokens.offsets),
        np.diff(tokens.offsets) - np.diff(np.searchsorted(runs, tokens.offsets)),
        _count_repeats(tokens.hashes, tokens.offsets),
        _count_repeats(*hash_shingles(tokens, 2)),
        _count_repeats(*hash_shingles(tokens, 5)),
    ]
    ratios = np.vstack(
        [
            class_counts.reshape(-1, n_classes).T / n_bytes,
            np.array(word_counts) / n_words,
        ]
    )
    mean_word_length = segment_sums(tokens.lengths, tokens.offsets) / n_words
    return np.vstack(
        [ratios, np.sqrt(ratios), np.log(n_words), np.log1p(mean_word_length)]
    ).T


def _count_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys = np.sort(
        parent_indices(offsets).view(np.uint64) << (64 - ROW_BITS) | hashes >> ROW_BITS
    )
    return np.diff(offsets) - np.diff(np.searchsorted(run_offsets(keys), offsets))


@dataclass(frozen=True)
class Ranker:
    """Linear model that computes a text's strength from :func:`extract_text_features`.

    Features are clipped to the range seen in training to avoid extrapolating beyond it.
    """

    weights: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def strength(self, spark: SparkSession, text: Column | str = "text") -> Column:
        def compute_strength(chunk: TextChunk) -> np.ndarray:
            features = extract_text_features(chunk).clip(self.lowest, self.highest)
            # Sum in a fixed order so that identical texts get bit-identical results in any chunk.
            return sum(self.weights[:, None] * features.T)

        return make_text_udf(spark, compute_strength, "double")(text)


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``quality`` per ``doc_id``, ignoring null, invalid and conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    label_means = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    return label_means.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> DataFrame:
    """Pair good (``winner_id``) and bad (``loser_id``) documents from a seeded sample of each."""

    def sample_ids(quality: int) -> np.ndarray:
        ids = (
            get_consistent_labels(labels)
            .filter(col("quality") == quality)
            .select("doc_id")
        )
        shuffled = ids.orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        return (
            shuffled.limit(max_pairs // _PAIRS_PER_DOCUMENT)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    good_ids, bad_ids = sample_ids(1), sample_ids(0)
    n_pairs = (
        _PAIRS_PER_DOCUMENT * max(len(good_ids), len(bad_ids))
        if len(good_ids) and len(bad_ids)
        else 0
    )
    loser_ids = np.resize(bad_ids, n_pairs)[np.argsort(random_uint64(seed, n_pairs))]
    pairs = pa.table({"winner_id": np.resize(good_ids, n_pairs), "loser_id": loser_ids})
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    documents: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Minimise the logistic loss on the feature differences of at most ``max_pairs`` pairs.

    Pairs that reference a missing document are ignored; with no pairs, all texts get the same
    strength. If several texts share an id, the lexicographically smallest feature vector is used.
    """
    spark = documents.sparkSession
    id_cols = ["winner_id", "loser_id"]
    sampled_pairs = (
        pairs.select(id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols))
        .limit(max_pairs)
        .toArrow()
    )
    winner_ids, loser_ids = (sampled_pairs[name].to_numpy() for name in id_cols)
    sampled_ids = spark.createDataFrame(
        pa.table({"doc_id": np.union1d(winner_ids, loser_ids)})
    )
    features_udf = make_text_udf(
        spark,
        lambda chunk: matrix_to_list_array(extract_text_features(chunk)),
        "array<double>",
    )
    doc_features = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select("doc_id", features_udf("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = doc_features["doc_id"].to_numpy()
    is_valid_pair = np.isin(winner_ids, doc_ids) & np.isin(loser_ids, doc_ids)
    if not is_valid_pair.any():
        return Ranker(*np.zeros((3, N_FEATURES)))
    features = (
        doc_features["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    winner_features, loser_features = (
        features[np.searchsorted(doc_ids, ids[is_valid_pair])]
        for ids in (winner_ids, loser_ids)
    )
    # The lower bound keeps a feature with near-zero sample variance from getting a huge weight.
    scale = np.maximum(features.std(axis=0), 0.02)
    ones = np.ones(len(winner_features))
    weights = fit_logistic(
        (winner_features - loser_features) / scale,
        ones,
        ones,
        _RIDGE_PER_PAIR * len(winner_features),
    )
    return Ranker(weights / scale, features.min(axis=0), features.max(axis=0))


@dataclass(frozen=True)
class StrengthHistogram:
    """Counts of all documents, and of those labelled good or bad, in strength bins of 0.001."""

    steps: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls, documents: DataFrame, labels: DataFrame, ranker: Ranker
    ) -> "StrengthHistogram":
        """Build the histogram of the full corpus. Feature clipping bounds the number of bins."""
        bin_index = floor(
            ranker.strength(documents.sparkSession) * _QUANTIZATION_SCALE
        ).alias("step")
        labelled = skew_join(
            documents.select("doc_id", bin_index), labels, "doc_id", "left"
        )
        counts = labelled.groupBy("step").agg(
            count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0)
        )
        return cls(
            *(column.to_numpy() for column in counts.toArrow().sort_by("step").columns)
        )

    def _cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate strength thresholds and the fraction of documents below each."""
        centres = (self.steps + 0.5) / _QUANTIZATION_SCALE
        if not len(centres):
            return np.zeros(1), np.zeros(1)
        thresholds = np.r_[
            centres[0] - 1, (centres[1:] + centres[:-1]) / 2, centres[-1] + 1
        ]
        return thresholds, np.r_[0, np.cumsum(self.documents)] / self.documents.sum()

    def quantile(self, fraction: float) -> float:
        """Return the threshold with at most ``fraction`` of documents below it; ties stay above."""
        thresholds, fractions = self._cuts()
        return float(thresholds[np.searchsorted(fractions, fraction, "right") - 1])

    def best_share(self) -> float:
        """Return the rejection fraction that misclassifies the fewest labelled documents.

        Ties go to the threshold closest to the midpoint of the optimal range.
        """
        thresholds, fractions = self._cuts()
        if not self.bad.any():
            return 0.0
        errors = np.r_[0, np.cumsum(self.good - self.bad)]
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (thresholds[best_indices[0]] + thresholds[best_indices[-1]]) / 2
        return float(
            fractions[
                best_indices[np.abs(thresholds[best_indices] - midpoint).argmin()]
            ]
        )


def fit_quality_score(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> Column:
    """Fit a ranker and return an expression that scores the ``text`` column from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality``. The lowest-ranked ``reject_share`` of all documents
    score below 0.5; by default, this fraction minimises misclassification over all labels.
    Identical texts get the same score, as do null and empty texts. If no document is labelled bad,
    none is rejected.
    """
    valid_labels = get_consistent_labels(labels)
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    ranker = fit_ranker(
        documents, sample_preference_pairs(matched_labels, max_pairs), max_pairs
    )
    histogram = StrengthHistogram.of(documents, valid_labels, ranker)
    threshold = histogram.quantile(
        histogram.best_share() if reject_share is None else reject_share
    )
    return 0.5 + 0.5 * tanh((ranker.strength(documents.sparkSession) - threshold) / 2)


def score_quality(
    documents: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Add ``score`` from :func:`fit_quality_score` and ``predicted`` (1 if >= 0.5, else 0)."""
    scored = documents.withColumn(
        "score", fit_quality_score(documents, labels, reject_share)
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts to be good, preserving the input schema."""
    return documents.filter(fit_quality_score(documents, labels, reject_share) >= 0.5)
