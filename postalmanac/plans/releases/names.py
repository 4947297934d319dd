"""A search index over the official and alternative names of places and streets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from postalmanac.functions.addresses import street_name
from postalmanac.functions.text import fold
from postalmanac.layouts import (
    DISTRICT_NAMES,
    DISTRICTS,
    LAYOUTS,
    LOCALITIES,
    LOCALITY_NAMES,
    SOURCE_TABLES,
    STREET_NAMES,
    STREETS,
)
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.sinks.scratch import materialize
from postalmanac.sources.tables import Tables

NAME_TABLES = (
    LOCALITIES,
    DISTRICTS,
    STREETS,
    LOCALITY_NAMES,
    DISTRICT_NAMES,
    STREET_NAMES,
)


def name_index(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per entity and normalized ``search_name``, with the ``n_entities`` sharing it."""

    def select_names(kind: str, table: str, name_col: Column | str) -> DataFrame:
        return tables[table].select(
            *scope,
            lit(kind).alias("kind"),
            col(LAYOUTS[table].id_column).alias("entity_id"),
            fold(name_col).alias("search_name"),
            lit(table in SOURCE_TABLES).alias("is_official"),
        )

    street_alias = expr("if(tlo_tx IS NULL, vlo_tx, concat(tlo_tx, ' ', vlo_tx))")
    all_names = union_all(
        [
            select_names("locality", LOCALITIES, "loc_no"),
            select_names("locality", LOCALITY_NAMES, "val_tx"),
            select_names("district", DISTRICTS, "bai_no"),
            select_names("district", DISTRICT_NAMES, "vdb_tx"),
            select_names("street", STREETS, street_name()),
            select_names("street", STREET_NAMES, street_alias),
        ]
    )
    all_names = materialize(all_names, "names")
    official = all_names.filter("is_official")
    aliases = all_names.filter("NOT is_official")

    entity_keys = [*scope, "kind", "entity_id"]
    name_keys = [*scope, "kind", "search_name"]
    matched_aliases = skew_join(
        aliases, official.select(entity_keys).distinct(), entity_keys, "left_semi"
    )
    entries = (
        official.union(matched_aliases)
        .dropna()
        .groupBy(*entity_keys, "search_name")
        .agg(F.max("is_official").alias("is_official"))
    )
    entries = materialize(entries, "names")
    return skew_join(
        entries,
        entries.groupBy(name_keys).agg(count("*").alias("n_entities")),
        name_keys,
    )
