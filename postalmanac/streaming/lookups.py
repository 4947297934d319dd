"""Enrich and monitor a stream of lookups. Duplicates are dropped however late they arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postalmanac.functions.codes import is_well_formed
from postalmanac.functions.times import utc_day, utc_hour, week_start
from postalmanac.operators.relational import create_report_df, skew_join
from postalmanac.plans.lookups.answers import normalize_requests, with_addresses
from postalmanac.sinks.warehouse import Draft, Warehouse
from postalmanac.streaming.publishing import publish_batches

ANSWERS_TABLE = "lookup_answers"
HIT_RATE_TABLE = "lookup_hit_rate"
ALERTS_TABLE = "unknown_code_alerts"
CALLERS_TABLE = "unknown_code_askers"

_HIT_RATE_SCHEMA = """hour_start timestamp_ltz, n_lookups bigint, n_found bigint, n_unknown bigint,
    n_malformed bigint, hit_rate double"""
_CALLERS_SCHEMA = """cep string, asked_on date, caller_id bigint, first_at timestamp_ltz,
    n_lookups bigint"""
_ALERTS_SCHEMA = """cep string, asked_on date, alert_at timestamp_ltz, n_callers bigint,
    n_lookups bigint"""


def answer_lookups(
    lookups: DataFrame,
    directory: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich each new request with its address and append it to ``lookup_answers``."""
    requests = _deduplicate_stream(normalize_requests(lookups, "asked_at", "caller_id"))
    empty_df = create_report_df(warehouse.spark, [], requests.schema.toDDL())
    warehouse.create_missing(
        {ANSWERS_TABLE: with_addresses(empty_df, directory).schema}
    )

    def append_answers(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(ANSWERS_TABLE, with_addresses(batch_df, directory))

    return publish_batches(requests, warehouse, ANSWERS_TABLE, append_answers, interval)


def track_hit_rate(
    lookups: DataFrame,
    directory: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain lookup outcomes per UTC hour in ``lookup_hit_rate``. Late data is always counted."""
    warehouse.create_missing({HIT_RATE_TABLE: StructType.fromDDL(_HIT_RATE_SCHEMA)})

    def update_hit_rate(draft: Draft, batch_df: DataFrame) -> None:
        is_found = col("is_found")
        count_conditions = {
            "n_lookups": lit(True),
            "n_found": is_found,
            "n_unknown": ~is_found & is_well_formed("cep"),
            "n_malformed": ~is_found & ~is_well_formed("cep"),
        }
        increments_df = with_addresses(batch_df, directory, columns=()).select(
            utc_hour("asked_at").alias("hour_start"),
            *(
                condition.cast("bigint").alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        hourly_df = (
            increments_df.unionByName(draft.read(HIT_RATE_TABLE).drop("hit_rate"))
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in count_conditions))
        )
        draft.write(
            HIT_RATE_TABLE,
            hourly_df.withColumn("hit_rate", expr("n_found / n_lookups")),
        )

    requests = _deduplicate_stream(
        normalize_requests(lookups.filter("asked_at IS NOT NULL"), "asked_at")
    )
    return publish_batches(
        requests, warehouse, HIT_RATE_TABLE, update_hit_rate, interval
    )


def raise_unknown_code_alerts(
    lookups: DataFrame,
    directory: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    min_callers: int = 3,
) -> StreamingQuery:
    """Alert on unknown postal codes requested by at least ``min_callers`` callers in one day.

    ``unknown_code_alerts`` is derived from a state table with one row per code, day and caller.
    Both are partitioned by week, and a batch overwrites only the weeks that it has requests for.
    """
    warehouse.create_missing(
        {
            CALLERS_TABLE: StructType.fromDDL(_CALLERS_SCHEMA),
            ALERTS_TABLE: StructType.fromDDL(_ALERTS_SCHEMA),
        }
    )

    def update_alerts(draft: Draft, batch_df: DataFrame) -> None:
        week = week_start("asked_on")
        dated_df = batch_df.withColumn("asked_on", utc_day("asked_at"))
        affected_weeks = [
            start for (start,) in dated_df.select(week).distinct().collect()
        ]
        unmatched_df = skew_join(dated_df, directory, "cep", "left_anti").selectExpr(
            "cep", "asked_on", "caller_id", "asked_at AS first_at", "1L AS n_lookups"
        )
        callers_df = (
            unmatched_df.unionByName(draft.read(CALLERS_TABLE, affected_weeks))
            .groupBy("cep", "asked_on", "caller_id")
            .agg(
                F.min("first_at").alias("first_at"),
                F.sum("n_lookups").alias("n_lookups"),
            )
        )
        draft.replace_parts(CALLERS_TABLE, callers_df, week)
        alerts_df = _build_alerts(
            draft.read(CALLERS_TABLE, affected_weeks), min_callers
        )
        draft.replace_parts(ALERTS_TABLE, alerts_df, week)

    non_null_df = normalize_requests(lookups, "asked_at", "caller_id").dropna()
    requests = _deduplicate_stream(non_null_df.filter(is_well_formed("cep")))
    return publish_batches(requests, warehouse, ALERTS_TABLE, update_alerts, interval)


def _deduplicate_stream(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``lookup_id``, keeping the first arrival. The state store holds only IDs."""
    return requests.dropDuplicates(["lookup_id"])


def _build_alerts(callers_df: DataFrame, min_callers: int) -> DataFrame:
    alert_key = ["cep", "asked_on"]
    # Spark also applies the rank limit before the shuffle, so few rows per key are shuffled.
    rank = row_number().over(Window.partitionBy(alert_key).orderBy("first_at"))
    threshold_df = callers_df.withColumn("rank", rank).filter(
        col("rank") == min_callers
    )
    totals_df = callers_df.groupBy(alert_key).agg(
        count("*").alias("n_callers"), F.sum("n_lookups").alias("n_lookups")
    )
    return threshold_df.selectExpr(*alert_key, "first_at AS alert_at").join(
        totals_df, alert_key
    )
