"""Single and bulk address lookups by postal code."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, expr, from_json, lit, when

from postalmanac.functions.addresses import address_json
from postalmanac.functions.codes import (
    CODE_DIGITS,
    code_to_number,
    is_well_formed,
    normal_code,
)
from postalmanac.functions.times import utc_day
from postalmanac.layouts import ADDRESS_COLUMNS, LAYOUTS, UNIFIED, UNIFIED_COLUMNS
from postalmanac.operators.intervals import (
    decompose_into_blocks,
    explode_enclosing_blocks,
)
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.plans.ranges import municipality_ranges
from postalmanac.sinks.database import Database, is_database_url
from postalmanac.sinks.warehouse import Warehouse

EXPORT_TABLE = "directory_json"


def normalize_requests(lookups: DataFrame, *columns: str) -> DataFrame:
    """Select ``lookup_id``, the given columns and the normalized postal code as ``cep``."""
    return lookups.select("lookup_id", *columns, normal_code("cep_text").alias("cep"))


def distinct_requests(lookups: DataFrame, *columns: str) -> DataFrame:
    """Normalize and deduplicate requests. Rows sharing an ID are assumed to be identical."""
    return normalize_requests(lookups, *columns).distinct()


def find_code(
    spark: SparkSession, target: str, code: str, table_name: str = UNIFIED
) -> DataFrame:
    """Return the published row for a raw code with its ``address_json``, or no rows if not found.

    ``target`` is a warehouse path or a JDBC URL. The predicate is pushed down in both cases.
    """
    store = (
        Database(spark, target) if is_database_url(target) else Warehouse(spark, target)
    )
    match = store.read(table_name).filter(col("cep") == normal_code(lit(code)))
    return match.select(*UNIFIED_COLUMNS).withColumn("address_json", address_json())


def lookup_code(
    spark: SparkSession, target: str, code: str, table_name: str = UNIFIED
) -> dict[str, object] | None:
    """Return a raw code's address, or ``None`` if not found. Raises if the target is unreadable."""
    row = find_code(spark, target, code, table_name).drop("address_json").first()
    return row.asDict() if row else None


def with_addresses(
    df: DataFrame,
    directory: DataFrame,
    on: Sequence[str] = ("cep",),
    columns: Sequence[str] = ADDRESS_COLUMNS,
) -> DataFrame:
    """Left join ``is_found`` and address columns by normalized code, preserving the row count."""
    addresses = directory.select(*on, lit(True).alias("is_found"), *columns)
    return skew_join(df, addresses, on, "left").fillna({"is_found": False})


def answer_as_of(
    lookups: DataFrame, directories: DataFrame, releases: Sequence[date]
) -> DataFrame:
    """Resolve each request against the latest of ``releases`` as of the request date.

    ``directories`` contains one directory snapshot per release, keyed by ``released_on``.
    """
    release_dates = lit(list(releases)).cast("array<date>")
    as_of_release = array_max(
        F.filter(release_dates, lambda day: day <= col("asked_on"))
    )
    requests = distinct_requests(
        lookups.withColumn("asked_on", utc_day("asked_at")), "asked_on"
    )
    return with_addresses(
        requests.select("lookup_id", as_of_release.alias("released_on"), "cep"),
        directories,
        on=("released_on", "cep"),
        columns=("logradouro", "bairro", "municipio", "municipio_cod_ibge", "uf"),
    )


def resolve_municipality_by_range(
    lookups: DataFrame,
    directory: DataFrame,
    locality_ranges: DataFrame,
    localities: DataFrame,
) -> DataFrame:
    """Resolve each request's municipality by exact code, else by the narrowest enclosing range.

    The best range is selected per block and then per distinct code, so hot keys and heavily
    overlapping ranges do not cause join fan-out.
    """
    municipality_codes = localities.groupBy("loc_nu").agg(
        F.min("mun_nu").alias("mun_nu")
    )
    ranges = skew_join(
        municipality_ranges(locality_ranges), municipality_codes, "loc_nu", "left"
    )
    best_per_block = (
        decompose_into_blocks(ranges, CODE_DIGITS)
        .groupBy("block")
        .agg(expr("min(struct(hi - lo AS width, loc_nu, mun_nu)) AS best"))
    )
    requested_codes = lookups.select(normal_code("cep_text").alias("cep")).distinct()
    unmatched = requested_codes.filter(is_well_formed("cep")).join(
        directory, "cep", "left_anti"
    )
    probes = explode_enclosing_blocks(
        unmatched.withColumn("number", code_to_number("cep")), "number", CODE_DIGITS
    )
    best_per_code = (
        skew_join(probes, best_per_block, "block", exploded=True)
        .groupBy("cep")
        .agg(F.min("best").alias("best"))
    )
    matches = union_all(
        [
            directory.selectExpr("cep", "'code' AS match_level", "municipio_cod_ibge"),
            best_per_code.selectExpr(
                "cep",
                "'range' AS match_level",
                "best.loc_nu AS range_loc_nu",
                "best.mun_nu AS municipio_cod_ibge",
            ),
        ]
    )
    default_match_level = when(is_well_formed("cep"), "none").otherwise("malformed")
    return skew_join(distinct_requests(lookups), matches, "cep", "left").select(
        "lookup_id",
        "cep",
        coalesce("match_level", default_match_level).alias("match_level"),
        "range_loc_nu",
        "municipio_cod_ibge",
    )


def export_json(directory: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the directory as JSON Lines, overwriting any previous export, and parse it back."""
    with warehouse.publishing() as draft:
        documents = directory.select(address_json().alias("address_json"))
        draft.write(EXPORT_TABLE, documents, file_format="text")
    parsed = from_json("address_json", LAYOUTS[UNIFIED].schema)
    return (
        draft.read(EXPORT_TABLE)
        .withColumn("parsed", parsed)
        .select("parsed.*", "address_json")
    )
