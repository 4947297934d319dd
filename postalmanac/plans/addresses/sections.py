"""Match address queries to a street's postal codes by house number and district.

Long streets have both many codes and many queries, so the two are never joined directly. Codes
covering the same house number range are pre-aggregated, and each query scans the few aggregates
of its street. Streets with too many sections to scan (``is_crowded``) are aggregated per block
of house number positions instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from postalmanac.operators.intervals import (
    decompose_into_blocks,
    enclosing_block_ids,
    make_disjoint,
)
from postalmanac.operators.relational import (
    skew_join,
    repartition_for_parallelism,
    union_all,
)
from postalmanac.plans.ranges import (
    POSITION_DIGITS,
    house_number_to_position,
    section_position_ranges,
    valid_sections,
)
from postalmanac.sinks.scratch import materialize, write_scratch

_MOST_SECTIONS_TRIED = 64
_FEW_OPTIONS = 32
_NO_POSITION = -1
_NO_BLOCK = 0

# Both join sides emit one row for their own district and one for the empty-string wildcard.
_OWN_AND_ANY_DISTRICT = "explode(if(bairro IS NULL, array(''), array('', bairro)))"
_BUCKET_KEY = ("street_key", "district", "block")
_COVERS_POSITION = f"block != {_NO_BLOCK} OR door BETWEEN lo AND hi"


def count_matching_codes(
    queries: DataFrame,
    id_columns: Sequence[str],
    options: DataFrame,
    sections: DataFrame,
) -> DataFrame:
    """Return the number of matching codes (``n_options``) and the ``lowest_cep`` for each query.

    ``queries`` has ``street_key``, house ``number`` and ``bairro`` columns. ``options`` holds the
    candidate codes, with ``street_key``, ``bairro``, ``cep`` and ``log_nu``. Candidates whose
    sections do not cover the number are excluded. If any remaining candidates are in the query's
    district, only those are counted. Queries with no match are omitted.
    """
    probes, bucketed_options = _assign_buckets(queries, id_columns, options, sections)
    code_counts = bucketed_options.groupBy(*_BUCKET_KEY, "lo", "hi").agg(
        count("*").alias("n"), F.min("cep").alias("cep")
    )
    district_filter = "FILTER (WHERE district != '')"
    return (
        skew_join(probes, code_counts, _BUCKET_KEY, exploded=True)
        .filter(_COVERS_POSITION)
        .groupBy(*id_columns)
        .agg(
            expr(f"coalesce(sum(n) {district_filter}, sum(n)) AS n_options"),
            expr(f"coalesce(min(cep) {district_filter}, min(cep)) AS lowest_cep"),
        )
    )


def find_matching_codes(
    queries: DataFrame,
    id_columns: Sequence[str],
    options: DataFrame,
    sections: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return matches and pool members, using the rules of :func:`count_matching_codes`.

    A match is a single ``cep`` or a ``pool`` of two or more codes; duplicates are possible. The
    members table has one row per pool and ``cep``, with the pool size in ``n_codes``, regardless of
    how many queries match. ``options`` also needs the columns from :func:`with_position_ranges`.
    """
    options = options.dropna(subset="street_key")
    queries = materialize(queries.dropna(subset="street_key"), "questions")
    # Collisions are harmless: the hash only selects between two equivalent join strategies.
    street_hash = xxhash64("street_key").alias("street_hash")
    is_large = expr(f"count(*) > {_FEW_OPTIONS} OR any(has_many_doors) AS is_large")
    large_streets = options.groupBy(street_hash).agg(is_large).filter("is_large")
    large_streets, metrics, _ = write_scratch(
        large_streets, "large-streets", n=count("*")
    )
    queries, options = (
        skew_join(df.select("*", street_hash), large_streets, "street_hash", "left")
        for df in (queries, options)
    )
    matches = _match_directly(
        queries.filter("is_large IS NULL"),
        id_columns,
        options.filter("is_large IS NULL"),
    )
    pool_members = options.limit(0).selectExpr("0L AS pool", "0L AS n_codes", "cep")
    if metrics["n"]:
        queries, options = queries.filter("is_large"), options.filter("is_large")
        pooled_matches, pool_members = _match_by_pool(
            queries, id_columns, options, sections
        )
        matches = union_all([matches, pooled_matches])
    most_specific_district = F.max("district").over(Window.partitionBy(*id_columns))
    best_matches = (
        repartition_for_parallelism(matches, id_columns[0])
        .withColumn("narrowest", most_specific_district)
        .filter("district = narrowest")
    )
    return best_matches.drop("district", "narrowest"), pool_members


def with_position_ranges(streets: DataFrame, sections: DataFrame) -> DataFrame:
    """Add ``doors``, the array of position ranges for each ``log_nu`` that has sections.

    If there are too many ranges, the array is left empty and ``has_many_doors`` is set.
    """
    unnumbered = valid_sections(sections).selectExpr(
        "log_nu", f"{_NO_POSITION}L", f"{_NO_POSITION}L"
    )
    ranges = section_position_ranges(sections).union(unnumbered).distinct()
    has_many_ranges = expr(f"count(*) > {_FEW_OPTIONS} AS has_many_doors")
    ranges_by_street = (
        skew_join(ranges, ranges.groupBy("log_nu").agg(has_many_ranges), "log_nu")
        .groupBy("log_nu", "has_many_doors")
        .agg(expr("collect_list(if(has_many_doors, NULL, struct(lo, hi))) AS doors"))
    )
    return skew_join(streets, ranges_by_street, "log_nu", "left")


def _match_directly(
    queries: DataFrame, id_columns: Sequence[str], options: DataFrame
) -> DataFrame:
    """Join queries to candidates covering their house number, keeping ``district`` if it matches."""
    probes = queries.withColumn(
        "door", expr(f"coalesce({house_number_to_position('number')}, {_NO_POSITION})")
    )
    candidates = options.selectExpr("street_key", "bairro AS district", "cep", "doors")
    return (
        skew_join(probes, candidates, "street_key")
        .filter("doors IS NULL OR exists(doors, d -> door >= d.lo AND door <= d.hi)")
        .withColumn("district", expr("if(district = bairro, district, '')"))
        .selectExpr(
            *id_columns, "district", "cep", "bigint(NULL) AS pool", "1L AS n_codes"
        )
    )


def _match_by_pool(
    queries: DataFrame,
    id_columns: Sequence[str],
    options: DataFrame,
    sections: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the pools and single codes covering each query's house number, and the pool members."""
    probes, bucketed_options = _assign_buckets(queries, id_columns, options, sections)
    bucketed_options = materialize(
        bucketed_options.fillna({"lo": 0, "hi": 0}).distinct(), "served"
    )
    range_keys = [*_BUCKET_KEY, "lo", "hi"]
    pools = bucketed_options.groupBy(range_keys).agg(
        count("*").alias("n_codes"), expr("if(count(*) = 1, min(cep), NULL) AS cep")
    )
    pool_id = when(col("n_codes") > 1, monotonically_increasing_id())
    pools = materialize(pools.withColumn("pool", pool_id), "pools")
    matches = skew_join(probes, pools, _BUCKET_KEY, exploded=True).filter(
        _COVERS_POSITION
    )
    pool_members = skew_join(
        bucketed_options, pools.filter("n_codes > 1").drop("cep"), range_keys
    )
    columns = "pool", "n_codes", "cep"
    return matches.select(*id_columns, "district", *columns), pool_members.select(
        *columns
    )


def _assign_buckets(
    queries: DataFrame,
    id_columns: Sequence[str],
    options: DataFrame,
    sections: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the query probes and the candidate codes, both keyed by join bucket."""
    options = options.select("street_key", "bairro", "cep", "log_nu")
    position_ranges = make_disjoint(
        section_position_ranges(sections), ["log_nu"], POSITION_DIGITS
    )
    option_ranges = materialize(
        skew_join(options, position_ranges, "log_nu"), "sections"
    )
    dense_streets = (
        option_ranges.groupBy("street_key")
        .agg((count("*") > _MOST_SECTIONS_TRIED).alias("is_crowded"))
        .filter("is_crowded")
    )
    bucketed_options = (
        union_all(
            [
                _position_independent_options(options, sections),
                _bucket_position_ranges(option_ranges, dense_streets),
            ]
        )
        .fillna({"block": _NO_BLOCK})
        .withColumn("district", expr(_OWN_AND_ANY_DISTRICT))
        .select(*_BUCKET_KEY, "lo", "hi", "cep")
    )
    return (
        _build_probes(queries, dense_streets).select(*id_columns, *_BUCKET_KEY, "door"),
        bucketed_options,
    )


def _position_independent_options(options: DataFrame, sections: DataFrame) -> DataFrame:
    """Give every candidate a range that matches queries without a house number.

    For candidates without sections, the range also covers all house numbers.
    """
    sectioned = (
        valid_sections(sections).selectExpr("log_nu", "true AS is_sectioned").distinct()
    )
    return skew_join(options, sectioned, "log_nu", "left").selectExpr(
        *options.columns,
        f"{_NO_POSITION}L AS lo",
        f"if(is_sectioned, {_NO_POSITION}, {10**POSITION_DIGITS}) AS hi",
    )


def _bucket_position_ranges(
    option_ranges: DataFrame, dense_streets: DataFrame
) -> DataFrame:
    """Decompose ranges on dense streets into blocks; keep the rest as ``lo`` and ``hi`` bounds."""
    flagged_ranges = skew_join(option_ranges, dense_streets, "street_key", "left")
    blocks = decompose_into_blocks(
        repartition_for_parallelism(flagged_ranges.filter("is_crowded")),
        POSITION_DIGITS,
    ).drop("lo", "hi")
    return union_all([flagged_ranges.filter("is_crowded IS NULL"), blocks])


def _build_probes(queries: DataFrame, dense_streets: DataFrame) -> DataFrame:
    """Add each query's position (``door``) and explode it into one row per bucket it may match."""
    blocks = when(
        col("is_crowded"),
        enclosing_block_ids(house_number_to_position("number"), POSITION_DIGITS),
    )
    return (
        skew_join(queries, dense_streets, "street_key", "left")
        .withColumn(
            "block", explode(array_append(coalesce(blocks, array()), _NO_BLOCK))
        )
        .withColumn(
            "door",
            expr(f"coalesce({house_number_to_position('number')}, {_NO_POSITION})"),
        )
        .withColumn("district", expr(_OWN_AND_ANY_DISTRICT))
        .filter("block IS NOT NULL")
    )
