"""Rule-based URL filtering with a pair of character-level language models as the fallback.

One variable-order Markov model is trained on the URLs the rules allow, another on those they block.
A URL's *ratio* is its per-character log-likelihood ratio under the two models. Platt scaling,
fitted on held-out rule-labeled URLs, converts the ratio into a block probability.

A model's most frequent contexts, its *head*, are broadcast. The rest, its *tail*, are joined.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    rint,
    shiftright,
    size,
    sort_array,
    struct,
    tanh,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from postalmanac.llm.arrays import (
    HashIndex,
    mix64,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)
from postalmanac.llm.logistic import fit_logistic
from postalmanac.llm.runtime import (
    Batches,
    Columns,
    count_by,
    list_array,
    map_batches,
    store,
    make_text_udf,
)
from postalmanac.llm.texts import TextChunk, iter_text_chunks
from postalmanac.operators.relational import (
    skew_join,
    repartition_for_parallelism,
    union_all,
)

ALLOW, BLOCK = "allow", "block"

# Symbols are URL bytes plus one; zero means no symbol. An n-gram packs up to seven symbols, with
# the most recent in the lowest bits.
_START, _END = 257, 258
_ALPHABET_SIZE = 257
_BITS_PER_SYMBOL = 9
_MAX_ORDER = 6

_CALIBRATION_FOLDS = 5
_CALIBRATION_BINS_PER_UNIT = 1000
# Log probabilities are summed in Spark as fixed-point integers so sums do not depend on row order.
_FIXED_POINT_SCALE = 2**32


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    Host and path are empty if the URL is null or has no ``://``. Ties between equally long rules
    go to the first one listed. Rule and verdict are null if no rule matches.
    """

    def extract_url_part(group: int) -> Column:
        return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)

    def matches(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        return host_matches & col("path").startswith(rule.path)

    def select_first_match(values: list[str]) -> Column:
        candidates = (
            when(matches(rule), value)
            for rule, value in zip(sorted_rules, values, strict=True)
        )
        return coalesce(*candidates, lit(None).cast("string"))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    host = translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    return pages.withColumns({"host": host, "path": extract_url_part(2)}).withColumns(
        {
            "rule": select_first_match(
                [rule.host + rule.path for rule in sorted_rules]
            ),
            "verdict": select_first_match([rule.verdict for rule in sorted_rules]),
        }
    )


def _grams(slab: TextChunk, order: int) -> Iterator[np.ndarray]:
    """Yield packed n-grams for every character and end marker, at context lengths 0..``order``."""
    lengths = np.diff(slab.offsets)
    starts = lengths_to_offsets(lengths + order + 1)[:-1] + order
    padded = np.full(len(slab.data) + slab.n_texts * (order + 1), _START, np.uint64)
    padded[concat_ranges(starts, lengths)] = slab.data.astype(np.uint64) + 1
    padded[starts + lengths] = _END
    positions = concat_ranges(starts, lengths + 1)
    grams = np.zeros(len(positions), np.uint64)
    for lag in range(order + 1):
        grams = grams | padded[positions - lag] << (_BITS_PER_SYMBOL * lag)
        yield grams


def _suffixes(grams: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-grams truncated to context lengths 0, 1, ..., ``order``."""
    return [
        grams & (2 ** (_BITS_PER_SYMBOL * (lag + 1)) - 1) for lag in range(order + 1)
    ]


class MarkovModel:
    """Next-character probabilities with Witten-Bell smoothing.

    The methods use only the head. Any remaining contexts are rows of ``tail``, each with its
    ``total`` and its ``followers`` counts. :func:`with_log_likelihood_ratios` uses head and tail.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        tail: DataFrame | None = None,
    ):
        self.order, self.tail = order, tail
        self._grams = HashIndex(mix64(grams))
        self._contexts = HashIndex(mix64(grams >> _BITS_PER_SYMBOL))
        context_idx = self._contexts.find(mix64(grams >> _BITS_PER_SYMBOL))
        # Each array ends in a sentinel slot with no observations, read by unknown keys (index -1).
        self._counts = np.bincount(
            self._grams.find(mix64(grams)), counts, len(grams) + 1
        )
        self._totals = np.bincount(context_idx, counts, len(self._contexts.keys) + 1)
        self._followers = np.bincount(context_idx, minlength=len(self._totals)).clip(
            min=1
        )

    def __getstate__(self) -> dict:
        """Exclude the tail DataFrame from pickling so only the head is sent to executors."""
        return {name: value for name, value in vars(self).items() if name != "tail"}

    def lacks_context(self, grams: np.ndarray) -> np.ndarray:
        return self._contexts.find(mix64(grams >> _BITS_PER_SYMBOL)) < 0

    def chances(self, full_grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(full_grams), 1 / _ALPHABET_SIZE)
        for grams in _suffixes(full_grams, self.order):
            context_idx = self._contexts.find(mix64(grams >> _BITS_PER_SYMBOL))
            counts = self._counts[self._grams.find(mix64(grams))]
            escape = self._followers[context_idx]
            probs = (counts + escape * probs) / (self._totals[context_idx] + escape)
        return probs

    def mean_log_likelihood(self, slab: TextChunk) -> np.ndarray:
        """Return each URL's log-likelihood divided by its length, including the end marker."""
        lengths = np.diff(slab.offsets) + 1
        *_, full_grams = _grams(slab, self.order)
        return (
            segment_sums(
                np.log(self.chances(full_grams)),
                lengths_to_offsets(lengths),
                np.float64,
            )
            / lengths
        )


def _count_ngrams(batches: Batches, order: int) -> Iterator[Columns]:
    for batch in batches:
        for blocked in (False, True):
            urls = batch["url"].filter(
                batch["blocked"].to_numpy(zero_copy_only=False) == blocked
            )
            for chunk in iter_text_chunks(urls):
                grams, counts = np.unique(
                    np.hstack(list(_grams(chunk, order))), return_counts=True
                )
                yield np.full(len(grams), blocked), grams.view(np.int64), counts


def fit_markov_models(
    examples: DataFrame, order: int, min_count: int, max_contexts: int
) -> tuple[MarkovModel, MarkovModel]:
    """Fit the allowed-URL and blocked-URL models on all ``url``, ``blocked`` rows.

    The models are variable-order: each keeps every context seen at least ``min_count`` times. The
    ``max_contexts`` most frequent contexts, with at most 257 followers each, form its head.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")
    gram_counts = count_by(
        examples, partial(_count_ngrams, order=order), "blocked boolean, gram long"
    )
    gram_table = store(gram_counts, "url-grams")

    def fit_model(blocked: bool) -> MarkovModel:
        grams = gram_table.rows.filter(col("blocked") == blocked)
        grams = grams.withColumn("context", shiftright("gram", _BITS_PER_SYMBOL))
        followers = collect_list(struct("gram", "n")).alias("followers")
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), followers)
        frequent_contexts = store(
            contexts.filter(col("total") >= min_count), "url-contexts", n=count("*")
        )
        # This sorts each context after all its suffixes, so the tail only ever extends the head.
        head = frequent_contexts.rows.orderBy(desc("total"), "context").limit(
            max_contexts
        )
        head_grams, head_counts = (
            c.to_numpy() for c in head.select(inline("followers")).toArrow().columns
        )
        tail = None
        if frequent_contexts.metrics["n"] > max_contexts:
            tail_contexts = frequent_contexts.rows.join(
                broadcast(head.select("context")), "context", "anti"
            )
            tail = store(tail_contexts, "url-tail").rows
        frequent_contexts.discard()
        return MarkovModel(head_grams.view(np.uint64), head_counts, order, tail)

    models = fit_model(False), fit_model(True)
    gram_table.discard()
    return models


def with_log_likelihood_ratios(
    pages: DataFrame, output_col: str, models: tuple[MarkovModel, MarkovModel]
) -> DataFrame:
    """Add each ``url``'s log-likelihood ratio as ``output_col``, using both heads and tails."""
    spark = pages.sparkSession
    heads = spark.sparkContext.broadcast(models)
    tails = {
        side: model.tail for side, model in enumerate(models) if model.tail is not None
    }
    if not tails:
        ratio = make_text_udf(
            spark, partial(_head_log_likelihood_ratios, heads=heads), "double"
        )
        return pages.withColumn(output_col, ratio("url"))

    url = coalesce("url", lit("")).cast("binary").alias("url")
    urls = map_batches(
        repartition_for_parallelism(pages.select(url).distinct()),
        partial(_score_by_heads, heads=heads, sides=list(tails)),
        "url binary, ratio double, rare array<long>",
    )
    urls = store(
        urls.withColumn("item", monotonically_increasing_id()), "rare-grams"
    ).rows
    rare_grams = urls.select("item", explode("rare").alias("gram"))
    gram_corrections = _compute_tail_corrections(
        rare_grams.select("gram").distinct(), heads, tails
    )
    url_corrections = skew_join(
        rare_grams, gram_corrections, "gram", exploded=True
    ).groupBy("item")
    url_corrections = store(
        url_corrections.agg(F.sum("ticks").alias("ticks")), "url-changes"
    ).rows
    correction = (
        coalesce("ticks", lit(0)) / _FIXED_POINT_SCALE / (octet_length("url") + 1)
    )
    ratio = (col("ratio") + correction).alias("ratio")
    url_ratios = urls.join(url_corrections, "item", "left").select("url", ratio)
    joined = skew_join(
        pages.select(struct("*").alias("row"), url), url_ratios, "url", "left"
    )
    return joined.select(
        col("row").withField(output_col, col("ratio")).alias("row")
    ).select("row.*")


def _head_log_likelihood_ratios(slab: TextChunk, heads: Broadcast) -> np.ndarray:
    allow_model, block_model = heads.value
    return block_model.mean_log_likelihood(slab) - allow_model.mean_log_likelihood(slab)


def _score_by_heads(
    batches: Batches, heads: Broadcast, sides: list[int]
) -> Iterator[Columns]:
    """Yield each URL with its head-only ratio and the n-grams whose context may be in a tail."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["url"]):
            *_, grams = _grams(chunk, heads.value[0].order)
            is_rare = np.any(
                [heads.value[side].lacks_context(grams) for side in sides], axis=0
            )
            offsets = lengths_to_offsets(is_rare)[
                lengths_to_offsets(np.diff(chunk.offsets) + 1)
            ]
            rare_grams = list_array(grams[is_rare].view(np.int64), offsets)
            yield batch["url"][chunk.rows], _head_log_likelihood_ratios(
                chunk, heads
            ), rare_grams


def _compute_tail_corrections(
    grams: DataFrame, heads: Broadcast, tails: dict[int, DataFrame]
) -> DataFrame:
    """Compute the tail correction to each ``gram``'s log-likelihood ratio, in fixed-point ``ticks``."""
    lookups = map_batches(
        grams,
        partial(_find_tail_suffixes, heads=heads, sides=list(tails)),
        "gram long, side int, chance double, suffix long",
    ).withColumn("context", shiftright("suffix", _BITS_PER_SYMBOL))
    contexts = union_all(
        tail.withColumn("side", lit(side)) for side, tail in tails.items()
    )
    suffix_count = coalesce(
        try_element_at(map_from_entries("followers"), col("suffix")), lit(0)
    )
    level = struct(
        "context",
        suffix_count.alias("seen"),
        size("followers").alias("escape"),
        "total",
    )
    levels = (
        skew_join(lookups, contexts, ["side", "context"], exploded=True)
        .groupBy("gram", "side")
        .agg(
            F.min("chance").alias("chance"),
            sort_array(collect_list(level)).alias("levels"),
        )
    )

    def apply_smoothing(prob: Column, level: Column) -> Column:
        return (level["seen"] + level["escape"] * prob) / (
            level["total"] + level["escape"]
        )

    correction = log(
        aggregate("levels", col("chance"), apply_smoothing) / col("chance")
    )
    scaled_correction = rint(
        correction * (2 * col("side") - 1) * _FIXED_POINT_SCALE
    ).cast("long")
    return store(
        levels.groupBy("gram").agg(F.sum(scaled_correction).alias("ticks")),
        "gram-changes",
    ).rows


def _find_tail_suffixes(
    batches: Batches, heads: Broadcast, sides: list[int]
) -> Iterator[Columns]:
    """Yield each n-gram's head probability once per suffix whose context is not in that head."""
    for batch in batches:
        grams = batch["gram"].to_numpy()
        for side in sides:
            head = heads.value[side]
            probs = head.chances(grams.view(np.uint64))
            for suffixes in _suffixes(grams, head.order):
                indices = np.flatnonzero(head.lacks_context(suffixes.view(np.uint64)))
                yield grams[indices], np.full(len(indices), side), probs[
                    indices
                ], suffixes[indices]


@dataclass(frozen=True)
class UrlClassifier:
    """The allowed-URL and blocked-URL models, with a calibration from ratio to block probability."""

    models: tuple[MarkovModel, MarkovModel]
    calibrate: Callable[[Column], Column]

    def with_block_chance(self, pages: DataFrame) -> DataFrame:
        scored = with_log_likelihood_ratios(pages, "block_chance", self.models)
        return scored.withColumn("block_chance", self.calibrate(col("block_chance")))


def fit_url_classifier(
    examples: DataFrame, order: int = 5, min_count: int = 2, max_contexts: int = 50_000
) -> UrlClassifier:
    """Train on rows of ``url`` and ``blocked``, holding out a fifth of the URLs for calibration.

    If the holdout set is missing a class, the ratio is used directly as the log-odds. If the whole
    dataset is missing a class, the models cannot be compared and the block probability is zero.
    """
    examples = examples.select("url", "blocked").dropna()
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    models = fit_markov_models(
        examples.filter(~is_holdout), order, min_count, max_contexts
    )
    scored = with_log_likelihood_ratios(examples.filter(is_holdout), "ratio", models)
    binned = scored.withColumn(
        "step", F.round(col("ratio") * _CALIBRATION_BINS_PER_UNIT)
    )
    histogram = binned.groupBy("step", "blocked").count().toArrow()
    histogram = histogram.sort_by([("step", "ascending"), ("blocked", "ascending")])
    bins, blocked, counts = (column.to_numpy() for column in histogram.columns)
    if blocked.any() and not blocked.all():
        slope, intercept = _fit_platt_scaling(
            bins / _CALIBRATION_BINS_PER_UNIT, blocked, counts
        )
    elif examples.select("blocked").distinct().count() == 2:
        slope, intercept = 1.0, 0.0
    else:
        return UrlClassifier(models, lambda ratio: lit(0.0))
    return UrlClassifier(
        models, lambda ratio: 0.5 + 0.5 * tanh((ratio * slope + intercept) / 2)
    )


def _fit_platt_scaling(
    ratios: np.ndarray, blocked: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the slope and intercept of the log-odds, with targets smoothed by class size."""
    n_blocked = counts[blocked].sum()
    n_allowed = counts[~blocked].sum()
    targets = np.where(blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2))
    features = np.column_stack([ratios, np.ones(len(ratios))])
    return fit_logistic(features, targets, counts, ridge=1e-3).tolist()


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], block_threshold: float = 0.5
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and ``block_chance``, with a ``verdict`` for all rows.

    A URL that matches no rule is blocked if its probability strictly exceeds ``block_threshold``.
    Null URLs are treated as empty. Duplicate rows get the same verdict, and each counts in training.
    """
    labeled = apply_rules(pages, rules)
    examples = labeled.select("url", (col("verdict") == BLOCK).alias("blocked"))
    scored = fit_url_classifier(examples).with_block_chance(labeled)
    model_verdict = when(col("block_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))
