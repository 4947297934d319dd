"""Find rows whose state or district is inconsistent with their locality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from postalmanac.layouts import DISTRICTS, LAYOUTS, LOCALITIES, SOURCE_TABLES
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.plans.directory.sources import DISTRICT_COLUMNS
from postalmanac.sinks.scratch import materialize, materialize_concurrently
from postalmanac.sources.tables import Tables


def place_mismatches(tables: Tables) -> DataFrame:
    """Return mismatched rows, with ``problem`` set to ``state`` or ``district``.

    Missing localities and districts are not reported. Distinct combinations are validated first,
    so only the few invalid ones are joined back to the rows.
    """
    source_rows = union_all(
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"{LAYOUTS[table].id_column} AS row_id",
            "loc_nu",
            "ufe_sg",
            f"{DISTRICT_COLUMNS.get(table, 'CAST(NULL AS bigint)')} AS bai_nu",
        )
        for table in SOURCE_TABLES
        if table != LOCALITIES
    )
    localities = tables[LOCALITIES]
    districts = tables[DISTRICTS]
    # Nearly every row matches its own locality on both state and district, so few pairs remain.
    unmatched_states, unmatched_districts = materialize_concurrently(
        states=_unmatched_pairs(source_rows, localities, "ufe_sg"),
        districts=_unmatched_pairs(source_rows, districts, "bai_nu"),
    )
    mismatches = {
        "state": skew_join(
            unmatched_states,
            localities.select("loc_nu").distinct(),
            "loc_nu",
            "left_semi",
        ),
        "district": _districts_outside_parent(
            unmatched_districts, localities, districts
        ),
    }
    return union_all(
        skew_join(source_rows, pairs, pairs.columns, "left_semi").selectExpr(
            "table_name", "row_id", "loc_nu", f"'{problem}' AS problem"
        )
        for problem, pairs in mismatches.items()
    ).distinct()


def _unmatched_pairs(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Return the distinct (``loc_nu``, ``column``) pairs in ``df`` but not in ``reference``."""
    join_keys = ["loc_nu", column]
    pairs = df.select(join_keys).dropna().distinct()
    return pairs.join(reference.select(join_keys).distinct(), join_keys, "left_anti")


def _districts_outside_parent(
    pairs: DataFrame, localities: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return pairs where both ids exist but the district is not in any parent of the locality."""
    parents = localities.selectExpr("loc_nu", "loc_nu_sub AS home").distinct()
    district_localities = districts.selectExpr("bai_nu", "loc_nu AS home").distinct()
    parent_counts = localities.groupBy("loc_nu").agg(count("*").alias("n_parents"))
    locality_counts = districts.groupBy("bai_nu").agg(count("*").alias("n_homes"))
    pairs_with_counts = skew_join(
        skew_join(pairs, parent_counts, "loc_nu"), locality_counts, "bai_nu"
    )
    pairs_with_counts = materialize(pairs_with_counts, "pairs")

    # Duplicate ids can fan out either join, so each pair joins the side with fewer matches first.
    by_district = skew_join(
        pairs_with_counts.filter("n_homes <= n_parents"), district_localities, "bai_nu"
    )
    by_locality = skew_join(
        pairs_with_counts.filter("n_homes > n_parents"), parents, "loc_nu"
    )
    valid_pairs = union_all(
        [
            skew_join(by_district, parents, ["loc_nu", "home"], "left_semi"),
            skew_join(
                by_locality, district_localities, ["bai_nu", "home"], "left_semi"
            ),
        ]
    )
    return pairs_with_counts.select(pairs.columns).subtract(
        valid_pairs.select(pairs.columns).distinct()
    )
