"""Coverage and data quality reports for the directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    sort_array,
    struct,
)

from postalmanac.layouts import (
    ADDRESS_COLUMNS,
    COMMUNITY_BOXES,
    DISTRICTS,
    LARGE_USERS,
    LAYOUTS,
    LOCALITIES,
    OPERATIONAL_UNITS,
    STREETS,
)
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.plans.directory.build import reduced_candidates, validate_codes
from postalmanac.plans.directory.sources import (
    DISTRICT_COLUMNS,
    FROM_STREETS,
    SOURCE_TAGS,
    build_candidates,
    merge_equal,
    materialize_reduced_lookups,
)
from postalmanac.sinks.scratch import materialize
from postalmanac.sources.tables import Tables


def source_counts(tables: Tables) -> DataFrame:
    """Count candidates, distinct postal codes and published rows per source and in ``total``."""
    source_filters = {tag: f"src = '{tag}'" for tag in SOURCE_TAGS} | {"total": "true"}
    per_code = validate_codes(
        reduced_candidates(tables),
        *(
            F.expr(f"sum(copies) FILTER (WHERE {predicate}) AS {tag}")
            for tag, predicate in source_filters.items()
        ),
    ).withColumn("src", col("address.src"))
    structs_sql = ", ".join(
        f"""struct('{tag}' AS src,
                   coalesce(sum({tag}), 0) AS n_rows,
                   count_if({tag} > 0 AND cep IS NOT NULL) AS n_codes,
                   count_if(is_trusted AND {predicate}) AS n_published)"""
        for tag, predicate in source_filters.items()
    )
    report = per_code.selectExpr(f"array({structs_sql}) AS lines").select(
        inline("lines")
    )
    return report.withColumn("n_rejected", F.expr("n_rows - n_published"))


def code_collisions(tables: Tables) -> DataFrame:
    """Find postal codes with multiple candidates and count their distinct owners and addresses."""
    candidates = build_candidates(
        tables, materialize_reduced_lookups(tables, shrink=merge_equal)
    )
    # Count by postal code first, so full addresses are compared only for the few duplicate codes.
    code_counts = candidates.groupBy("cep").agg(F.sum("copies").alias("n_rows"))
    duplicate_codes = materialize(
        code_counts.filter("n_rows > 1").select("cep"), "codes"
    )
    return (
        skew_join(candidates, duplicate_codes, "cep", "left_semi")
        .groupBy("cep")
        .agg(
            F.sum("copies").alias("n_rows"),
            count_distinct(struct("src", "src_id")).alias("n_owners"),
            count_distinct(struct(*ADDRESS_COLUMNS)).alias("n_addresses"),
            array_join(sort_array(collect_set("src")), ",").alias("sources"),
        )
    )


def dropped_rows(tables: Tables) -> DataFrame:
    """Return source rows that produce no candidate, with the first applicable ``reason``."""
    localities = tables[LOCALITIES]
    parents = localities.groupBy("loc_nu").agg(count("mun_nu") > 0)
    with_parent = skew_join(
        localities, parents.toDF("loc_nu_sub", "parent_has_code"), "loc_nu_sub", "left"
    )
    dropped_localities = with_parent.filter("cep IS NOT NULL").selectExpr(
        f"'{LOCALITIES}' AS table_name",
        "loc_nu AS row_id",
        "cep",
        """CASE WHEN loc_nu_sub IS NOT NULL AND parent_has_code IS NULL THEN 'no_parent'
                WHEN NOT coalesce(parent_has_code, mun_nu IS NOT NULL) THEN 'no_municipality_code'
           END AS reason""",
    )

    locality_lookup = with_parent.groupBy("loc_nu").agg(
        F.expr("count_if(parent_has_code OR mun_nu IS NOT NULL) > 0 AS place_has_code")
    )
    districts = (
        tables[DISTRICTS].selectExpr("bai_nu", "true AS has_district").distinct()
    )
    addresses = union_all(
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"{LAYOUTS[table].id_column} AS row_id",
            "cep",
            "loc_nu",
            f"{DISTRICT_COLUMNS.get(table, 'NULL')} AS bai_nu",
        )
        for table in (STREETS, COMMUNITY_BOXES, LARGE_USERS, OPERATIONAL_UNITS)
    )
    joined = skew_join(
        skew_join(addresses, locality_lookup, "loc_nu", "left"),
        districts,
        "bai_nu",
        "left",
    )
    dropped_addresses = joined.selectExpr(
        "table_name",
        "row_id",
        "cep",
        f"""CASE WHEN place_has_code IS NULL THEN 'no_locality'
                 WHEN has_district IS NULL AND table_name != '{COMMUNITY_BOXES}' THEN 'no_district'
                 WHEN NOT place_has_code AND table_name = '{OPERATIONAL_UNITS}'
                     THEN 'no_municipality_code'
            END AS reason""",
    )
    return dropped_localities.unionByName(dropped_addresses).filter(
        "reason IS NOT NULL"
    )


def coverage(directory: DataFrame) -> DataFrame:
    """Count postal codes, street names and districts at municipality, state and country level."""
    is_street = f"src = '{FROM_STREETS.tag}'"
    count_exprs = {
        "n_codes": "count(*)",
        "n_street_codes": f"count_if({is_street})",
        "n_streets": f"count(DISTINCT CASE WHEN {is_street} THEN logradouro END)",
        "n_districts": "count(DISTINCT bairro)",
    }
    municipalities = directory.groupBy("uf", "municipio_cod_ibge").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        F.min("cep").alias("min_cep"),
        F.max("cep").alias("max_cep"),
    )
    all_levels = municipalities.selectExpr(
        """stack(3, 'municipality', uf, municipio_cod_ibge,
                    'state', uf, NULL,
                    'country', NULL, NULL)
           AS (area_level, uf, municipio_cod_ibge)""",
        *count_exprs,
        "min_cep",
        "max_cep",
    )
    country_placeholder = directory.sparkSession.range(1).selectExpr(
        "'country' AS area_level"
    )
    return (
        union_all([all_levels, country_placeholder])
        .groupBy("area_level", "uf", "municipio_cod_ibge")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs),
            F.min("min_cep").alias("min_cep"),
            F.max("max_cep").alias("max_cep"),
        )
    )
