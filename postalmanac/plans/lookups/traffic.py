"""Exact lookup traffic reports. Requests are pre-aggregated by code before joining."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from postalmanac.functions.codes import CODE_DIGITS, is_well_formed
from postalmanac.functions.times import utc_day, week_start
from postalmanac.layouts import POSTAL_CODE_TABLES
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.plans.directory.build import reduced_candidates, validate_codes
from postalmanac.plans.lookups.answers import distinct_requests
from postalmanac.sources.tables import Tables


def weekly_demand(lookups: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate matched lookups by UTC week and municipality, with the share of the state total."""
    lookups_with_week = lookups.filter("asked_at IS NOT NULL").withColumn(
        "week_start", week_start(utc_day("asked_at"))
    )
    request_counts = (
        distinct_requests(lookups_with_week, "week_start", "caller_id")
        .groupBy("week_start", "cep", "caller_id")
        .count()
    )
    matched = skew_join(
        request_counts, directory.select("cep", "uf", "municipio_cod_ibge"), "cep"
    )

    state_keys = ["week_start", "uf"]
    municipality_keys = [*state_keys, "municipio_cod_ibge"]
    per_code_or_caller = matched.groupingSets(
        [[*municipality_keys, "cep"], [*municipality_keys, "caller_id"]],
        *municipality_keys,
        "cep",
        "caller_id",
    ).agg(F.sum("count").alias("n"))
    demand = per_code_or_caller.groupBy(municipality_keys).agg(
        expr("sum(n) FILTER (WHERE cep IS NOT NULL) AS n_lookups"),
        count("cep").alias("n_codes"),
        count("caller_id").alias("n_callers"),
        expr("min_by(cep, struct(-n, cep)) FILTER (WHERE cep IS NOT NULL) AS top_cep"),
    )
    state_totals = matched.groupBy(state_keys).agg(
        F.sum("count").alias("state_lookups")
    )
    return (
        skew_join(demand, state_totals, state_keys)
        .withColumn("state_share", expr("n_lookups / state_lookups"))
        .drop("state_lookups")
    )


def top_missing_codes(
    lookups: DataFrame, tables: Tables, n_codes: int = 100
) -> DataFrame:
    """Return the most requested well-formed codes missing from the directory, with a ``cause``.

    The cause is ``rejected`` (failed directory validation), ``dropped`` (present in a source table
    but filtered out before validation) or ``unknown`` (not in any source table).
    """
    validation_results = validate_codes(reduced_candidates(tables)).selectExpr(
        "cep", "coalesce(is_trusted, false) AS is_published"
    )
    code_statuses = (
        union_all(
            [
                validation_results,
                *(tables[table].select("cep") for table in POSTAL_CODE_TABLES),
            ]
        )
        .groupBy("cep")
        .agg(
            expr(
                """CASE max(is_published) WHEN true THEN 'published' WHEN false THEN 'rejected'
                        ELSE 'dropped' END AS cause"""
            )
        )
    )
    request_stats = (
        distinct_requests(lookups, "caller_id", "asked_at")
        .filter(is_well_formed("cep"))
        .groupBy("cep")
        .agg(
            count("*").alias("n_lookups"),
            count_distinct("caller_id").alias("n_callers"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )
    sort_order = [desc("n_lookups"), "cep"]
    top_codes = (
        request_stats.join(code_statuses, "cep", "left")
        .fillna({"cause": "unknown"})
        .filter("cause != 'published'")
        .orderBy(sort_order)
        .limit(n_codes)
    )
    rank = row_number().over(Window.orderBy(sort_order)).alias("place")
    return top_codes.select(
        "cep", rank, "n_lookups", "n_callers", "last_asked_at", "cause"
    )


def code_suggestions(
    lookups: DataFrame, directory: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """For each unknown code, suggest the most requested known codes that are one typo away.

    Substitutions (``digit``) are joined on a pattern with that digit masked. Adjacent
    transpositions (``swap``) are looked up directly. Each pattern matches at most ten codes.
    """
    request_counts = (
        distinct_requests(lookups).groupBy("cep").agg(count("*").alias("n_lookups"))
    )
    known_codes = (
        directory.select("cep")
        .join(request_counts, "cep", "left")
        .fillna({"n_lookups": 0})
    )
    unknown_codes = request_counts.join(directory, "cep", "left_anti")

    mask_exprs = [f"overlay(cep, '_', {pos}, 1)" for pos in range(1, CODE_DIGITS + 1)]
    swap_exprs = [
        f"overlay(cep, reverse(substr(cep, {pos}, 2)), {pos})"
        for pos in range(1, CODE_DIGITS)
    ]
    candidates = known_codes.filter(is_well_formed("cep")).selectExpr(
        "cep AS suggested_cep",
        "n_lookups",
        f"explode(array(cep, {', '.join(mask_exprs)})) AS pattern",
    )
    probes = unknown_codes.filter(is_well_formed("cep")).selectExpr(
        "cep", f"explode(array({', '.join(mask_exprs + swap_exprs)})) AS pattern"
    )
    rank_window = Window.partitionBy("cep").orderBy(desc("n_lookups"), "suggested_cep")
    return (
        skew_join(probes, candidates, "pattern", exploded=True)
        .select(
            "cep",
            "suggested_cep",
            row_number().over(rank_window).alias("place"),
            expr("if(pattern = suggested_cep, 'swap', 'digit') AS slip"),
            "n_lookups",
        )
        .filter(col("place") <= max_suggestions)
    )
