"""Validate and deduplicate candidate addresses to get one address per postal code.

A candidate is *valid* if it passes the required-value and maximum-length checks. A postal code is
included in the directory if its valid candidates are identical. If they conflict, all are rejected,
because no source takes precedence over another.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lit

from postalmanac.functions.rules import first_violated_rule
from postalmanac.layouts import LAYOUTS, UNIFIED
from postalmanac.operators.relational import (
    estimate_input_bytes,
    repeat_rows,
    skew_join,
)
from postalmanac.plans.directory import sources
from postalmanac.plans.directory.sources import CANDIDATE_COLUMNS, SOURCE_TAGS
from postalmanac.sinks.scratch import materialize
from postalmanac.sinks.warehouse import Draft, cluster_by
from postalmanac.sources.tables import Tables, read_tables

log = logging.getLogger(__name__)

REJECTS_TABLE = "rejected_addresses"

_SMALL_INPUT_BYTES = 64 * 2**20


@dataclass(frozen=True)
class DirectoryReport:
    """Total candidate count and published row counts per source."""

    n_candidates: int
    published_by_source: dict[str, int]

    @property
    def n_published(self) -> int:
        return sum(self.published_by_source.values())

    @property
    def n_rejected(self) -> int:
        return self.n_candidates - self.n_published


def reduced_candidates(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Build a linear-size candidate set with the same directory and counts as the full set."""
    return sources.build_candidates(
        tables, sources.materialize_reduced_lookups(tables, scope), scope
    )


def validate_codes(
    candidates: DataFrame, *extra_aggs: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``cep`` with ``address``, ``is_trusted`` and any ``extra_aggs``.

    ``is_trusted`` is true if all valid candidates are identical, and null if there are none.
    Comparing the min and max address allows partial aggregation before the shuffle, so a heavily
    skewed postal code is not a bottleneck.
    """
    return (
        _with_valid_address(candidates)
        .groupBy(*scope, "cep")
        .agg(
            F.min("valid_address").alias("address"),
            expr("min(valid_address) = max(valid_address) AS is_trusted"),
            *extra_aggs,
        )
    )


def _with_valid_address(candidates: DataFrame) -> DataFrame:
    valid_address = expr(
        f"if(is_valid, struct({', '.join(CANDIDATE_COLUMNS[1:])}), NULL)"
    )
    flagged = candidates.withColumn(
        "is_valid", isnull(first_violated_rule(LAYOUTS[UNIFIED]))
    )
    return flagged.withColumn("valid_address", valid_address)


def trusted_rows(validated: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    return validated.filter("is_trusted").select(*extra_columns, "cep", "address.*")


def _resolve_candidates(candidates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return :func:`validate_codes` output with ``n_candidates``, comparing only duplicate codes.

    Nearly every postal code has one candidate, so the keys are counted first and full rows are
    shuffled and sorted only for duplicate keys. Small inputs skip this optimization because it
    is not worth the two extra Spark jobs.
    """
    n_candidates = F.sum("copies").alias("n_candidates")
    if estimate_input_bytes(candidates) < _SMALL_INPUT_BYTES:
        return validate_codes(candidates, n_candidates, scope=scope)
    key = [*scope, "cep"]
    candidates = materialize(candidates, "candidates")
    duplicate_keys = materialize(
        candidates.groupBy(key).count().filter("count > 1"), "repeated"
    )
    with_counts = skew_join(candidates, duplicate_keys, key, "left")
    is_unique = expr("count IS NULL AND cep IS NOT NULL")
    deduplicated = validate_codes(
        with_counts.filter(~is_unique), n_candidates, scope=scope
    )
    unique = _with_valid_address(with_counts.filter(is_unique))
    return deduplicated.union(
        unique.select(*key, "valid_address", "is_valid", "copies")
    )


def build_directory(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Build the directory (unified columns, ``src`` and ``src_id``) from the six source tables."""
    return trusted_rows(
        _resolve_candidates(reduced_candidates(tables, scope), scope), scope
    )


def materialize_directory(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Build the directory from ``data_dir`` and write ``columns`` to scratch storage for joins."""
    return materialize(
        build_directory(read_tables(spark, data_dir)).select(*columns), "directory"
    )


def write_directory(
    draft: Draft,
    candidates: DataFrame,
    name: str = UNIFIED,
    columns: Sequence[str] = CANDIDATE_COLUMNS,
) -> DirectoryReport:
    """Write the directory sorted by postal code and record the counts observed during the write."""
    # Observe in the final stage, where Spark does not double-count retried tasks.
    observation = Observation()
    observed = cluster_by(_resolve_candidates(candidates), "cep").observe(
        observation,
        expr("coalesce(sum(n_candidates), 0) AS n_candidates"),
        *(
            expr(f"count_if(is_trusted AND address.src = '{tag}') AS {tag}")
            for tag in SOURCE_TAGS
        ),
    )
    draft.write(name, trusted_rows(observed).select(*columns))
    counts = observation.get
    report = DirectoryReport(
        counts["n_candidates"], {tag: counts[tag] for tag in SOURCE_TAGS}
    )
    draft.properties[f"{name}.report"] = asdict(report) | {
        "n_rejected": report.n_rejected
    }
    log.info(
        "%s: %d codes, %d candidates rejected",
        name,
        report.n_published,
        report.n_rejected,
    )
    return report


def rejected_candidates(
    candidates: DataFrame, reduced: DataFrame | None = None
) -> DataFrame:
    """Return every candidate excluded from the directory, with its rejection ``reason``.

    ``required`` and ``length`` identify the violated rule. ``collision`` marks all valid rows of a
    postal code with conflicting candidates, and ``repeat`` marks all but one when they are
    identical. If lookup ids may be duplicated, also pass the ``reduced`` candidates so that postal
    codes are validated on the smaller set.
    """
    n_duplicates = expr("sum(CASE WHEN is_valid THEN copies END) - 1 AS n_repeats")
    validated = validate_codes(candidates if reduced is None else reduced, n_duplicates)
    validated = materialize(validated.filter("n_repeats > 0"), "repeated")
    duplicates = repeat_rows(trusted_rows(validated, ["n_repeats"]), "n_repeats")
    collisions = validated.filter("NOT is_trusted").selectExpr(
        "cep", "'collision' AS reason"
    )
    rejected = (
        skew_join(candidates, collisions, "cep", "left")
        .withColumn("reason", coalesce(first_violated_rule(LAYOUTS[UNIFIED]), "reason"))
        .filter("reason IS NOT NULL")
        .drop("copies")
    )
    return rejected.unionByName(duplicates.withColumn("reason", lit("repeat")))
