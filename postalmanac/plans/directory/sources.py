"""Join the six address sources to their lookup tables and map them to the unified schema.

Sources are unioned before joining, so localities and districts are each joined once.

Input tables may be unvalidated, so duplicate locality or district ids can fan out the joins into
one address per matching row. Jobs that do not need every combination reduce the lookup tables
first and use ``copies`` to track how many combinations each row represents.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from postalmanac.functions.addresses import STREET_NAME_SQL, address_head, address_tail
from postalmanac.functions.rules import broken_rule
from postalmanac.layouts import (
    COMMUNITY_BOXES,
    DISTRICTS,
    LARGE_USERS,
    LAYOUTS,
    LOCALITIES,
    OPERATIONAL_UNITS,
    STREETS,
    UNIFIED,
    UNIFIED_COLUMNS,
)
from postalmanac.operators.relational import skew_join
from postalmanac.sinks.scratch import materialize_concurrently
from postalmanac.sources.tables import Tables

CANDIDATE_COLUMNS = (*UNIFIED_COLUMNS, "src", "src_id")


@dataclass(frozen=True)
class Source:
    """An address source. The optional string attributes are SQL expressions over its table.

    Attributes:
        tag: The source's identifier in the ``src`` column.
        condition: The predicate that selects the source's rows from the table.
        locality: The locality id used to look up the municipality, or None if the row is itself
            a municipality.
        prefers_parent: Whether the locality's parent takes precedence. Name and code are
            coalesced independently.
        district: The district id, which must match an existing district.
        district_name: The district name to use instead of a district lookup.
        street: The street name, if stored separately.
        address: The combined street and number, split at the first comma.
        name: The name of the addressee.
        needs_code: Whether to filter out rows without a municipality code. Otherwise they become
            candidates that fail validation.
    """

    tag: str
    table: str
    condition: str = "true"
    locality: str | None = "loc_nu"
    prefers_parent: bool = False
    district: str | None = None
    district_name: str | None = None
    street: str | None = None
    address: str | None = None
    name: str | None = None
    needs_code: bool = False

    @property
    def columns(self) -> list[str]:
        """The unified columns that this source can populate."""
        optional = {
            "logradouro": self.street or self.address,
            "complemento": self.address,
            "bairro": self.district or self.district_name,
            "nome": self.name,
        }
        return [column for column in UNIFIED_COLUMNS if optional.get(column, True)]

    @property
    def tables(self) -> set[str]:
        """The input tables required by this source."""
        return {self.table, LOCALITIES, *([DISTRICTS] if self.district else [])}


FROM_STREETS = Source(
    "logradouros", STREETS, district="bai_nu_ini", street=STREET_NAME_SQL
)
FROM_LOCALITIES = Source(
    "localidades",
    LOCALITIES,
    condition="cep IS NOT NULL AND loc_nu_sub IS NULL",
    locality=None,
    needs_code=True,
)
FROM_SUBORDINATES = Source(
    "subordinadas",
    LOCALITIES,
    condition="cep IS NOT NULL AND loc_nu_sub IS NOT NULL",
    locality="loc_nu_sub",
    district_name="loc_no",
    needs_code=True,
)
FROM_COMMUNITY_BOXES = Source(
    "cpc", COMMUNITY_BOXES, prefers_parent=True, address="cpc_endereco", name="cpc_no"
)
FROM_LARGE_USERS = Source(
    "grandes_usuarios",
    LARGE_USERS,
    prefers_parent=True,
    district="bai_nu",
    address="gru_endereco",
    name="gru_no",
)
FROM_OPERATIONAL_UNITS = Source(
    "unidades_operacionais",
    OPERATIONAL_UNITS,
    prefers_parent=True,
    district="bai_nu",
    address="uop_endereco",
    name="uop_no",
    needs_code=True,
)
SOURCES = (
    FROM_STREETS,
    FROM_LOCALITIES,
    FROM_SUBORDINATES,
    FROM_COMMUNITY_BOXES,
    FROM_LARGE_USERS,
    FROM_OPERATIONAL_UNITS,
)
SOURCE_TAGS = tuple(source.tag for source in SOURCES)

DISTRICT_COLUMNS = {
    source.table: source.district for source in SOURCES if source.district
}
"""The district foreign key column for each table that has one."""

Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]
"""A function that reduces a lookup table (key, unified columns, ``copies``), given its key."""


def keep_all(lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the lookup table unchanged, with one row per combination and ``copies`` of 1."""
    return lookup


def merge_equal(lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate identical rows and sum their ``copies``, preserving every distinct address."""
    return lookup.groupBy(lookup.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )


def keep_extremes(lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the min and max row for each combination of key, null pattern and rule violations.

    This is enough to determine whether a postal code's addresses are valid and identical, and it
    bounds the number of rows per key regardless of how many duplicates there are.
    """
    fields = [
        field for field in LAYOUTS[UNIFIED].fields if field.name in lookup.columns
    ]
    struct_sql = f"struct({', '.join(field.name for field in fields)})"
    null_flags = (F.expr(f"{field.name} IS NULL") for field in fields)
    min_max_sql = f"""
        if(min({struct_sql}) = max({struct_sql}),
           array(struct(min({struct_sql}) AS kept, sum(copies) AS copies)),
           array(struct(min({struct_sql}) AS kept, sum(copies) - 1 AS copies),
                 struct(max({struct_sql}) AS kept, 1L AS copies))) AS extremes"""
    return (
        lookup.groupBy(*key, *null_flags, *map(broken_rule, fields))
        .agg(F.expr(min_max_sql))
        .selectExpr(*key, "inline_outer(extremes)")
        .selectExpr(*key, "kept.*", "copies")
    )


class LookupTables(NamedTuple):
    """Address lookup tables: municipalities keyed by ``loc_nu`` and districts by ``bai_nu``."""

    places: DataFrame | None
    districts: DataFrame | None


def lookup_tables(
    tables: Tables,
    scope: Sequence[str] = (),
    shrink: Reducer = keep_all,
    sources: Sequence[Source] = SOURCES,
) -> LookupTables:
    """Build the lookup tables required by ``sources``."""
    municipalities = districts = None
    if parent_flags := {source.prefers_parent for source in sources if source.locality}:
        municipalities = _municipality_lookup(
            tables[LOCALITIES], parent_flags, scope, shrink
        )
    if any(source.district for source in sources):
        key = [*scope, "bai_nu"]
        district_names = tables[DISTRICTS].selectExpr(
            *key, "bai_no AS bairro", "1L AS copies"
        )
        districts = shrink(district_names, key)
    return LookupTables(municipalities, districts)


def materialize_reduced_lookups(
    tables: Tables, scope: Sequence[str] = (), shrink: Reducer = keep_extremes
) -> LookupTables:
    """Materialize the reduced lookup tables so Spark can broadcast them if they are small."""
    return LookupTables(
        *materialize_concurrently(**lookup_tables(tables, scope, shrink)._asdict())
    )


def build_candidates(
    tables: Tables,
    lookups: LookupTables | None = None,
    scope: Sequence[str] = (),
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Build candidate addresses in the unified schema, with ``src``, ``src_id`` and ``copies``.

    Without reduced ``lookups``, each join combination produces a row. ``scope`` lists additional
    join key columns shared by all tables, such as the release.
    """
    municipalities, districts = lookups or lookup_tables(tables, scope, sources=sources)
    df = reduce(
        DataFrame.union, (_project_source(tables, source, scope) for source in sources)
    )
    if locality_sources := [source for source in sources if source.locality]:
        df = _look_up(
            df, municipalities, [*scope, "loc_nu", "prefers_parent"], locality_sources
        )
    if district_sources := [source for source in sources if source.district]:
        df = _look_up(df, districts, [*scope, "bai_nu"], district_sources)

    needs_code = _is_from(source for source in sources if source.needs_code)
    street_and_number = {
        "logradouro": coalesce("street", address_head("address")),
        "complemento": address_tail("address"),
    }
    return (
        df.filter(f"municipio_cod_ibge IS NOT NULL OR NOT {needs_code}")
        .withColumns(street_and_number)
        .selectExpr(*scope, *CANDIDATE_COLUMNS, "copies")
    )


def addresses_from(source: Source, tables: Tables) -> DataFrame:
    """Return one source's addresses, with ``src_id`` and the columns it populates."""
    return build_candidates(tables, sources=[source]).select("src_id", *source.columns)


def _is_from(sources: Iterable[Source]) -> str:
    tags = ", ".join(repr(source.tag) for source in sources)
    return f"src IN ({tags})" if tags else "false"


def _project_source(tables: Tables, source: Source, scope: Sequence[str]) -> DataFrame:
    """Project a source's rows onto the common schema used before the lookup joins."""
    municipality_name, municipality_code = (
        (None, None) if source.locality else ("loc_no", "mun_nu")
    )
    string_exprs = {
        "street": source.street,
        "address": source.address,
        "bairro": source.district_name,
        "municipio": municipality_name,
        "nome": source.name,
    }
    id_exprs = {
        "loc_nu": source.locality,
        "bai_nu": source.district,
        "municipio_cod_ibge": municipality_code,
    }
    return (
        tables[source.table]
        .filter(source.condition)
        .selectExpr(
            *scope,
            "cep",
            "ufe_sg AS uf",
            f"'{source.tag}' AS src",
            f"{LAYOUTS[source.table].id_column} AS src_id",
            f"{source.prefers_parent} AS prefers_parent",
            *(
                f"CAST({expr or 'NULL'} AS string) AS {name}"
                for name, expr in string_exprs.items()
            ),
            *(
                f"CAST({expr or 'NULL'} AS bigint) AS {name}"
                for name, expr in id_exprs.items()
            ),
            "1L AS copies",
        )
    )


def _municipality_lookup(
    localities: DataFrame,
    parent_flags: set[bool],
    scope: Sequence[str],
    shrink: Reducer,
) -> DataFrame:
    """Map each ``loc_nu`` to its municipality for each requested ``prefers_parent`` value.

    Only the immediate parent is used, never a higher ancestor.
    """
    key = [*scope, "loc_nu"]
    direct_lookup = localities.selectExpr(
        *key, "loc_no AS municipio", "mun_nu AS municipio_cod_ibge", "1L AS copies"
    )
    parents = shrink(direct_lookup, key).withColumnRenamed("loc_nu", "loc_nu_sub")
    parent_lookup = skew_join(
        localities, parents, [*scope, "loc_nu_sub"], "left"
    ).selectExpr(
        *key,
        "coalesce(municipio, loc_no) AS municipio",
        "coalesce(municipio_cod_ibge, mun_nu) AS municipio_cod_ibge",
        "coalesce(copies, 1) AS copies",
    )
    lookups = {False: direct_lookup, True: parent_lookup}
    variants = (
        lookups[prefers_parent].selectExpr("*", f"{prefers_parent} AS prefers_parent")
        for prefers_parent in sorted(parent_flags)
    )
    return shrink(reduce(DataFrame.union, variants), [*key, "prefers_parent"])


def _look_up(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], required_by: Sequence[Source]
) -> DataFrame:
    """Enrich rows from the lookup table, dropping unmatched rows of the ``required_by`` sources."""
    value_columns = [name for name in lookup.columns if name not in (*key, "copies")]
    prefixed = lookup.selectExpr(
        *key, *(f"{name} AS found_{name}" for name in (*value_columns, "copies"))
    )
    updates = {
        name: f"coalesce(found_{name}, {name}) AS {name}" for name in value_columns
    }
    updates["copies"] = "copies * coalesce(found_copies, 1) AS copies"
    return (
        skew_join(df, prefixed, key, "left")
        .filter(f"found_copies IS NOT NULL OR NOT {_is_from(required_by)}")
        .selectExpr(*(updates.get(name, name) for name in df.columns))
    )
