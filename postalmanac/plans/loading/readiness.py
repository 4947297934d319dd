"""Predict the load outcome of each archived release without restoring or writing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, when

from postalmanac.layouts import SOURCE_TABLES, UNIFIED
from postalmanac.operators.relational import union_all
from postalmanac.plans.directory.build import reduced_candidates, validate_codes
from postalmanac.plans.loading.options import TableSet
from postalmanac.plans.loading.strict import Outcome
from postalmanac.plans.releases.rules import rule_report
from postalmanac.sources.archive import (
    RELEASE_KEY,
    complete_releases,
    filter_by_releases,
)
from postalmanac.sources.lines import parse_tables


def load_forecast(archive: DataFrame) -> DataFrame:
    """Predict a strict load's ``outcome`` and ``n_faults`` per release and ``table_set``.

    ``n_faults`` counts rule violations in the set's source tables, plus addresses rejected from
    the unified table. It is null for releases with missing files.
    """
    complete_dates = complete_releases(archive)
    lines = filter_by_releases(archive, complete_dates)
    candidates = reduced_candidates(
        parse_tables(lines, SOURCE_TABLES, RELEASE_KEY), RELEASE_KEY
    )
    rejected = validate_codes(
        candidates, F.sum("copies").alias("n"), scope=RELEASE_KEY
    ).selectExpr(
        "released_on",
        f"'{UNIFIED}' AS table_name",
        "n - if(is_trusted, 1, 0) AS n_rows",
    )
    violations = union_all(
        [archive.select("released_on"), rule_report(lines, RELEASE_KEY), rejected]
    )

    totals = []
    for table_set in TableSet:
        in_table_set = col("table_name").isin(*table_set.sources, UNIFIED)
        totals += [
            lit(table_set.value),
            F.sum(when(in_table_set, col("n_rows")).otherwise(0)),
        ]
    is_complete = col("released_on").isin(complete_dates)
    outcome = (
        when(~is_complete, Outcome.MISSING_FILES.value)
        .when(col("n_faults") > 0, Outcome.BROKEN_RULES.value)
        .otherwise(Outcome.PUBLISHED.value)
    )
    return (
        violations.groupBy("released_on")
        .agg(create_map(*totals).alias("totals"))
        .select("released_on", explode("totals").alias("table_set", "n_faults"))
        .withColumns(
            {"outcome": outcome, "n_faults": when(is_complete, col("n_faults"))}
        )
        .select("released_on", "table_set", "outcome", "n_faults")
    )
