"""Track directory changes across releases.

Each code has at most one row per release, so windows partitioned by code are always small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from postalmanac.functions.codes import normal_code
from postalmanac.layouts import (
    ADDRESS_COLUMNS,
    LOCALITIES,
    SOURCE_TABLES,
    UNIFIED_COLUMNS,
)
from postalmanac.operators.relational import skew_join
from postalmanac.plans.directory.build import build_directory
from postalmanac.sinks.scratch import materialize
from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.archive import RELEASE_KEY, filter_by_releases
from postalmanac.sources.lines import parse_tables

MERGED_TABLE = "directory_all_codes"
_LAST_MERGED_RELEASE_PROPERTY = f"{MERGED_TABLE}.released_on"


def release_directories(
    archive: DataFrame, releases: Sequence[date], *, used_once: bool = False
) -> DataFrame:
    """Build a directory snapshot for each release in a single plan, keyed by ``released_on``.

    The result is materialized to scratch storage unless ``used_once`` is set.
    """
    tables = parse_tables(
        filter_by_releases(archive, releases), SOURCE_TABLES, RELEASE_KEY
    )
    # Materialize localities because they are read five times; other tables are read once.
    tables[LOCALITIES] = materialize(tables[LOCALITIES], "localities")
    directories = build_directory(tables, RELEASE_KEY)
    return directories if used_once else materialize(directories, "directories")


def _next_release(releases: Sequence[date]) -> Column:
    """Return the date that follows ``released_on`` in ``releases``, or null for the last one."""
    release_dates = lit(list(releases)).cast("array<date>")
    return get(
        release_dates, array_position(release_dates, col("released_on")).cast("int")
    )


def _with_address_struct(directory: DataFrame) -> DataFrame:
    """Pack the address columns into a struct for null-safe field comparison."""
    return directory.withColumn("address", struct(*ADDRESS_COLUMNS))


def release_changes(directories: DataFrame, releases: Sequence[date]) -> DataFrame:
    """Diff consecutive releases to find ``added``, ``removed`` and ``changed`` codes."""
    changes = materialize(_classify_code_changes(directories, releases), "fates")
    owner_keys = ["released_on", "src", "src_id"]
    owner_changes = changes.groupBy(owner_keys).agg(
        expr("bool_or(change_kind = 'removed') AS lost_a_code"),
        expr("min(if(change_kind = 'removed', NULL, cep)) AS new_cep"),
    )
    replacements = owner_changes.filter("lost_a_code AND new_cep IS NOT NULL")
    return skew_join(
        changes.filter("change_kind != 'kept'"), replacements, owner_keys, "left"
    ).selectExpr(
        "released_on",
        "cep",
        "change_kind",
        "changed_columns",
        "if(change_kind = 'removed', new_cep, NULL) AS moved_to",
    )


def _classify_code_changes(
    directories: DataFrame, releases: Sequence[date]
) -> DataFrame:
    """Classify code changes, including ``kept``, for all releases after the first in one pass."""
    code_window = Window.partitionBy("cep").orderBy("released_on")
    snapshots = _with_address_struct(
        directories.filter(col("released_on").isin(list(releases)))
    )
    lag_lead_cols = {
        "before": lag("address").over(code_window),
        "seen_last": lag("released_on").over(code_window),
        "seen_next": lead("released_on").over(code_window),
    }
    adjacent_releases = {
        "previous": _next_release(releases[::-1]),
        "following": _next_release(releases),
    }
    change_kind_sql = """
        CASE WHEN NOT seen_last <=> previous THEN 'added'
             WHEN before <=> address THEN 'kept'
             ELSE 'changed'
        END"""
    changed_cols_sql = ", ".join(
        f"if(before.{c} <=> address.{c}, NULL, '{c}')" for c in ADDRESS_COLUMNS
    )
    change_rows_sql = f"""
        stack(2, released_on, kind, if(kind = 'changed', concat_ws(',', {changed_cols_sql}), NULL),
                 nullif(following, seen_next), 'removed', NULL)
            AS (released_on, change_kind, changed_columns)"""
    return (
        snapshots.withColumns(lag_lead_cols)
        .withColumns(adjacent_releases)
        .withColumn("kind", expr(change_kind_sql))
        .selectExpr("cep", "src", "src_id", change_rows_sql)
        .filter(col("released_on").isin(list(releases[1:])))
    )


def address_versions(directories: DataFrame, releases: Sequence[date]) -> DataFrame:
    """Build SCD Type 2 address history. A change or gap ends a version; ``valid_to`` is exclusive."""
    code_window = Window.partitionBy("cep").orderBy("released_on")
    expected_next = struct(col("next_release").alias("released_on"), "address")
    expected_current = lag(expected_next).over(code_window)
    is_new_version = ~expected_current.eqNullSafe(struct("released_on", "address"))
    return (
        _with_address_struct(directories)
        .withColumn("next_release", _next_release(releases))
        .withColumn("begins_run", is_new_version)
        .withColumn("version_no", count_if("begins_run").over(code_window).cast("int"))
        .groupBy("cep", "version_no", *ADDRESS_COLUMNS)
        .agg(
            F.min("released_on").alias("valid_from"),
            max_by("next_release", "released_on").alias("valid_to"),
        )
        .select("cep", "valid_from", "valid_to", "version_no", *ADDRESS_COLUMNS)
    )


def upsert_release(
    existing: DataFrame, directory: DataFrame, released_on: date
) -> DataFrame:
    """Upsert a release into the table of all codes ever seen, soft-deleting withdrawn codes."""
    date_literal = f"DATE '{released_on}'"
    old = _with_address_struct(existing).selectExpr(
        "cep", "address AS old", "is_active", "first_seen", "last_changed"
    )
    new = _with_address_struct(directory).selectExpr("cep", "address AS new")
    merged = old.join(new, "cep", "full").selectExpr(
        "cep",
        "coalesce(new, old) AS address",
        "new IS NOT NULL AS is_active",
        f"coalesce(first_seen, {date_literal}) AS first_seen",
        f"if(new <=> if(is_active, old, NULL), last_changed, {date_literal}) AS last_changed",
    )
    return merged.select("cep", "address.*", "is_active", "first_seen", "last_changed")


def merge_releases(
    archive: DataFrame, releases: Sequence[date], warehouse: Warehouse
) -> None:
    """Upsert releases newer than the last merged one, publishing one version per release."""
    high_watermark = warehouse.current().properties.get(
        _LAST_MERGED_RELEASE_PROPERTY, ""
    )
    pending = [release for release in releases if release.isoformat() > high_watermark]
    directories = release_directories(archive, pending)
    empty_table = directories.limit(0).selectExpr(
        *UNIFIED_COLUMNS,
        "true AS is_active",
        "released_on AS first_seen",
        "released_on AS last_changed",
    )
    for release in pending:
        with warehouse.publishing() as draft:
            existing = (
                draft.read(MERGED_TABLE)
                if MERGED_TABLE in draft.tables
                else empty_table
            )
            directory = directories.filter(col("released_on") == release)
            draft.write(MERGED_TABLE, upsert_release(existing, directory, release))
            draft.properties[_LAST_MERGED_RELEASE_PROPERTY] = release.isoformat()
    warehouse.create_missing({MERGED_TABLE: empty_table.schema})


def address_impact(entries: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Find entries whose code was ``withdrawn``, ``moved`` or ``renamed`` between two snapshots."""
    exprs = (
        "cep",
        "struct(uf, municipio_cod_ibge)",
        "struct(logradouro, bairro, municipio)",
    )
    before = old.selectExpr(*exprs, "src", "src_id").toDF(
        "cep", "place", "names", "src", "src_id"
    )
    after = new.selectExpr(*exprs).toDF("cep", "new_place", "new_names")
    impact_sql = """
        CASE WHEN new_place IS NULL THEN 'withdrawn'
             WHEN new_place != place THEN 'moved'
             WHEN new_names != names THEN 'renamed'
        END"""
    impacts = before.join(after, "cep", "left").withColumn("impact", expr(impact_sql))
    replacements = new.groupBy("src", "src_id").agg(F.min("cep").alias("owner_cep"))
    impacts = skew_join(
        impacts.filter("impact IS NOT NULL"), replacements, ["src", "src_id"], "left"
    )
    impacts = impacts.selectExpr(
        "cep", "impact", "if(impact = 'withdrawn', owner_cep, cep) AS new_cep"
    )
    normalized_entries = entries.select(
        "address_id", normal_code("cep_text").alias("cep")
    )
    return skew_join(normalized_entries, impacts, "cep").distinct()
