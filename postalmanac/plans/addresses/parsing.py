"""Parse free-text address lines that cannot simply be split on the first comma.

Commas may be missing, street names may contain commas and numbers, and street types may be
abbreviated. All candidate parses of a line are therefore ranked against the street table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from postalmanac.functions.text import WHITE_SPACE, empty_to_null, fold, to_integer
from postalmanac.operators.relational import (
    skew_join,
    repartition_for_parallelism,
    union_all,
)
from postalmanac.sinks.scratch import materialize, write_scratch

_WORD = r"[^ .,]++[ .]++(?=[^ .,])"
_NUMBER_PREFIX = r"(?:n[º°o.]{0,2}|n[uú]mero|num\.?) ?"
_NO_NUMBER = r"(?:s/?n[º°o]?|sem n[uú]mero)(?![\p{L}\d])"
_HOUSE_NUMBER = rf"(?:(?:{_NUMBER_PREFIX})?\d|{_NO_NUMBER})"

# A street name may end before separators that contain a comma or precede a house number token.
_CANDIDATE_END = rf"(?iu)(?<![ ,-])(?=[ -]*+(?:,|(?<= ){_HOUSE_NUMBER}))"
# Maximum number of segments that the scoring patterns inspect after a split point.
_LOOKAHEAD_SEGMENTS = 6
_SIGNATURE_COUNT_THRESHOLD = 100_000
_AFTER_STREET = (
    rf"(?ius)\A[ ,-]*(?:(?:{_NUMBER_PREFIX})?(\d{{1,9}})(?!\d)|{_NO_NUMBER})?[ ,-]*(.*)"
)


def street_types(streets: DataFrame) -> DataFrame:
    """Build a lookup from each full or abbreviated ``spelling`` to its ``street_type``.

    An abbreviation used by only one street may be a coincidence and is flagged ``is_guess``.
    """
    words = split(fold("log_no_abrev"), " ")
    abbreviations = transform(
        split("full", " "), lambda _, i: array_join(F.slice(words, 1, i + 1), " ")
    )
    spelling_counts = (
        streets.withColumn("full", fold("tlo_tx"))
        .withColumn("spelling", explode(array_union(array("full"), abbreviations)))
        .groupBy("spelling", "full", "tlo_tx")
        .count()
    )
    # An abbreviation must be a subsequence of the full type that starts with the same letter.
    subsequence_pattern = concat(
        lit("^"), regexp_replace("spelling", "(?<=.).", "[^$0]*+$0")
    )
    is_full = col("spelling") == col("full")
    return (
        spelling_counts.filter(is_full | regexp_like("full", subsequence_pattern))
        .groupBy("spelling")
        .agg(
            max_by("tlo_tx", struct(is_full, "count", "tlo_tx")).alias("street_type"),
            (~F.max(is_full) & (F.max("count") == 1)).alias("is_guess"),
        )
    )


def parse_lines(entries: DataFrame, streets: DataFrame) -> DataFrame:
    """Parse each entry into ``street_type``, ``street_name``, ``house_number`` and ``extras``.

    The type is expanded to its full form; name and extras are kept as entered. ``is_known_street``
    is true if the name appears anywhere in the street table. A candidate parse scores for a known
    name, a house number right after the name, and a comma or "nº" before that number. Ties go to
    the longest type, then the shortest name. Candidates are stored as offsets into the line, so
    the cost is linear in its length.
    """
    line = trim(regexp_replace(coalesce("endereco", lit("")), f"[{WHITE_SPACE}]+", " "))
    lines = (
        repartition_for_parallelism(entries, "address_id")
        .groupBy("address_id")
        .agg(F.min(line).alias("line"))
    )
    lines = materialize(lines, "lines")
    names = streets.select(
        fold("log_no").alias("name_key"), lit(True).alias("is_known_street")
    )
    known_names = write_scratch(
        names.distinct(), "names", longest=F.max(length("name_key"))
    )
    candidates = candidate_name_ends(
        _candidate_street_types(lines, streets), known_names.metrics["longest"] or 0
    )
    ranked_parse = struct(
        *_rank(col("is_known_street")), "end", "street_type", "is_known_street"
    )
    best_parses = (
        skew_join(_prune_parses(candidates), known_names.rows, "name_key", "left")
        .fillna(False)
        .filter("is_known_street OR NOT is_guess")
        .groupBy("address_id")
        .agg(F.max(ranked_parse).alias("best"))
    )
    name = expr("btrim(substr(line, best.start + 1, best.end - best.start), ' -')")
    remainder = expr("substr(line, best.end + 1)")
    return lines.join(best_parses, "address_id").select(
        "address_id",
        "best.street_type",
        empty_to_null(name).alias("street_name"),
        to_integer(regexp_extract(remainder, _AFTER_STREET, 1)).alias("house_number"),
        empty_to_null(regexp_extract(remainder, _AFTER_STREET, 2)).alias("extras"),
        "best.is_known_street",
    )


def _candidate_street_types(lines: DataFrame, streets: DataFrame) -> DataFrame:
    """Return each candidate ``street_type`` of a line and the ``start`` offset of the name.

    Every line also gets a candidate with no type. The street table determines the maximum number
    of words in a type. Prefixes within one typo of a type add a fuzzy match, flagged ``is_guess``.
    """
    n_words = greatest(
        *(size(split(column, "[ .]+")) for column in ("spelling", "street_type"))
    )
    types, max_lengths, _ = write_scratch(
        street_types(streets),
        "types",
        words=F.max(n_words),
        letters=F.max(length("spelling")),
    )
    words = regexp_extract_all("line", lit(rf"\G{_WORD}"), 0)
    prefix_array = expr(
        "transform(words, (_, n) -> array_join(slice(words, 1, n + 1), ''))"
    )
    prefixes = (
        lines.withColumn("words", F.slice(words, 1, max_lengths["words"] or 0))
        .withColumn("opening", explode(prefix_array))
        .withColumns({"start": length("opening"), "spelling": fold("opening")})
        .drop("words", "opening")
    )
    exact_lookup = skew_join(prefixes, types, "spelling", "left")
    within_max_length = length("spelling") <= (max_lengths["letters"] or 0) + 1
    unmatched = exact_lookup.filter(isnull("street_type") & within_max_length).select(
        prefixes.columns
    )
    type_variants = _with_deletion_variants(
        types.filter(col("spelling") == fold("street_type"))
    )
    signatures = write_scratch(
        type_variants.select("outline").distinct(), "outlines", n=count("*")
    )
    # Spark broadcasts a small signature set, filtering out nearly all variants before the shuffle.
    has_many_signatures = signatures.metrics["n"] > _SIGNATURE_COUNT_THRESHOLD
    prefix_variants = skew_join(
        _with_deletion_variants(unmatched),
        signatures.rows,
        "outline",
        "left_semi",
        exploded=has_many_signatures,
    )
    join_inputs = prefix_variants.drop("outline"), type_variants.drop(
        "spelling", "outline"
    )
    fuzzy_matches = skew_join(*join_inputs, "stem", exploded=True)
    return union_all(
        [
            lines.withColumn("start", lit(0)),
            exact_lookup.filter("street_type IS NOT NULL"),
            fuzzy_matches.drop("stem").distinct().withColumn("is_guess", lit(True)),
        ]
    )


def _with_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Explode each ``spelling`` into itself and all of its single-character deletions.

    ``stem`` is the hash of a variant; words one typo apart share at least one. ``outline`` is a
    coarser signature that hashes the variant's length and first two characters.
    """
    variant_sql = "overlay(spelling, '', slip, 1)"
    return (
        spellings.withColumn("slip", expr("explode(sequence(1, length(spelling) + 1))"))
        .withColumn("stem", expr(f"xxhash64({variant_sql})"))
        .withColumn(
            "outline", expr(f"hash(length({variant_sql}), left({variant_sql}, 2))")
        )
        .drop("slip")
    )


def candidate_name_ends(lines: DataFrame, max_name_length: int) -> DataFrame:
    """Return each candidate ``end`` offset for the name that begins at ``start`` in ``line``.

    ``ahead`` holds the lookahead text. Each segment between two candidate ends is normalized once.
    The normalized ``name_key`` is built only while it is short enough to match a known name.
    """
    parse_keys = ["address_id", "start", "street_type", "is_guess"]
    segment_window = Window.partitionBy(parse_keys).orderBy("number")
    # Normalization strips the "." sentinel. It allows an empty name and keeps a leading number in it.
    segments = split(expr("'.' || substr(line, start + 1)"), _CANDIDATE_END)
    within_max_length = (
        F.sum(length("folded") + 1).over(segment_window) <= max_name_length + 1
    )
    name_segments = collect_list(when(col("may_be_listed"), col("folded"))).over(
        segment_window
    )
    lookahead = (
        lead("piece", i + 1).over(segment_window) for i in range(_LOOKAHEAD_SEGMENTS)
    )
    return (
        repartition_for_parallelism(lines, "address_id")
        .select(*parse_keys, posexplode(segments).alias("number", "piece"))
        .withColumn("folded", fold("piece"))
        .withColumn("may_be_listed", within_max_length)
        .select(
            *parse_keys,
            (col("start") + F.sum(length("piece")).over(segment_window) - 1).alias(
                "end"
            ),
            F.max(col("piece").contains(",")).over(segment_window).alias("has_comma"),
            when(col("may_be_listed"), array_join(name_segments, " ")).alias(
                "name_key"
            ),
            concat_ws("", *lookahead).alias("ahead"),
        )
    )


def _prune_parses(candidates: DataFrame) -> DataFrame:
    """Add ``points`` and drop candidates that could not rank first even with a known name."""
    rank_lower_bound = F.max(when(~col("is_guess"), struct(*_rank(lit(False)))))
    return (
        candidates.fillna(False)
        .withColumn("points", _parse_score())
        .withColumn("assured", rank_lower_bound.over(Window.partitionBy("address_id")))
        .filter(struct(*_rank(lit(True))) >= col("assured"))
        .drop("ahead", "assured")
    )


def _rank(is_known: Column) -> list[Column]:
    score = col("points") + when(is_known, 2).when(col("has_comma"), -2).otherwise(0)
    return [score.alias("score"), ~col("is_guess"), col("start"), -col("end")]


def _parse_score() -> Column:
    points_by_lookahead = {
        rf"[ ,-]*+{_HOUSE_NUMBER}": 2,
        rf"(?:[ -]*+,[ ,-]*+\d|[ ,-]*+(?:{_NUMBER_PREFIX}\d|{_NO_NUMBER}))": 1,
        r"[ ,-]*+\z": 1,
        # A bare number followed by a house number is part of the street name.
        rf"[ -]++\d++[ ,]++{_HOUSE_NUMBER}": -1,
    }
    score = lit(0)
    for pattern, points in points_by_lookahead.items():
        score += when(rlike("ahead", lit(rf"(?iu)\A{pattern}")), points).otherwise(0)
    return score
