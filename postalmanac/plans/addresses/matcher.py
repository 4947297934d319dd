"""Predict postal codes for noisy addresses using a model trained on confirmed deliveries.

Four strategies generate candidates: the entered code; codes for the entry's street and town (both
spell-corrected) that match its house number and district; the same lookup across the state, in
case the town is wrong; and the codes of all localities with the town's name. A model trained on
confirmed codes ranks the candidates, with ties broken by the number of true agreement features.

A common street name matches many entries and many codes. Every such pair is compared, but none is
shuffled or stored: each entry's candidates are counted by feature vector within the partition.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    isnull,
    lit,
    regexp_replace,
    regexp_substr,
    row_number,
    sort_array,
    struct,
    when,
)

from postalmanac.concurrency import run_concurrently
from postalmanac.functions.text import fold
from postalmanac.layouts import DISTRICTS, LOCALITIES, SECTIONS, STREETS
from postalmanac.operators.relational import (
    skew_join,
    repartition_for_parallelism,
    union_all,
)
from postalmanac.operators.scoring import LogisticModel
from postalmanac.plans.addresses.entries import (
    composite_key,
    folded_entries,
    is_held_out,
)
from postalmanac.plans.addresses.evidence import (
    agreement_features,
    within_edit_distance,
    with_held_out_labels,
    with_training_labels,
)
from postalmanac.plans.addresses.matching import COMPARED_PARTS, nearest_names
from postalmanac.plans.addresses.parsing import parse_lines
from postalmanac.plans.addresses.sections import (
    find_matching_codes,
    with_position_ranges,
)
from postalmanac.sinks.scratch import materialize, materialize_concurrently
from postalmanac.sinks.warehouse import Warehouse
from postalmanac.sources.tables import Tables

log = logging.getLogger(__name__)

MATCHER_TABLES = (STREETS, LOCALITIES, DISTRICTS, SECTIONS)
MODEL_TABLE = "code_matcher_model"
PREDICTIONS_TABLE = "predicted_codes"

_CODES_PER_PART = 4096

_NAME_STRATEGIES = ("town_street", "state_street", "town")
_STRATEGIES = ("typed", *_NAME_STRATEGIES)
_AGREEMENT_FEATURES = {
    "code_one_slip": within_edit_distance("digits", "cep", 1),
    "code_two_slips": within_edit_distance("digits", "cep", 2),
    "state_equal": "uf = listed_uf",
    **agreement_features("municipio"),
    **agreement_features("bairro"),
    **agreement_features("street"),
}
_FEATURES = {
    **{f"by_{strategy}": f"by_{strategy}" for strategy in _STRATEGIES},
    "alone_in_town": "by_town_street AND has_one_town_street",
    "alone_in_state": "by_state_street AND has_one_state_street",
    "is_place_code": "is_place_code",
    "typed_place_code": "is_place_code AND by_typed",
    "code_given": "length(digits) > 0",
    "state_differs": "uf != listed_uf",
    **_AGREEMENT_FEATURES,
}


def publish_predicted_codes(
    entries: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Train and publish the model, predict each entry's postal code, and log holdout accuracy."""
    candidates = materialize(generate_candidate_codes(entries, tables), "proposals")
    with warehouse.publishing() as draft:
        model = LogisticModel.fit(
            candidates, list(_FEATURES), "is_right", times="n_alike"
        )
        model.save(draft, MODEL_TABLE)

        confidence = (
            LogisticModel.load(draft, MODEL_TABLE).probability().alias("confidence")
        )
        n_agreements = F.expr(
            " + ".join(f"if({name}, 1, 0)" for name in _AGREEMENT_FEATURES)
        )
        ranking_key = struct(
            confidence, n_agreements, "by_typed", col("cep").alias("predicted_cep")
        )
        best_candidates = candidates.groupBy("address_id").agg(
            F.max(ranking_key).alias("choice")
        )
        addresses = folded_entries(entries, "cep")
        predictions = addresses.join(best_candidates, "address_id", "left").select(
            "address_id",
            is_held_out("address_id").alias("is_held_out"),
            "choice.predicted_cep",
            "choice.confidence",
            col("cep").alias("typed_cep"),
        )
        draft.write(PREDICTIONS_TABLE, predictions)

        metrics_df = with_held_out_labels(
            draft.read(PREDICTIONS_TABLE), entries
        ).selectExpr(
            "count(*) AS n_held_out",
            "avg(if(predicted_cep = confirmed_cep, 1, 0)) AS accuracy",
            "avg(if(typed_cep = confirmed_cep, 1, 0)) AS typed_accuracy",
        )
        draft.properties[f"{PREDICTIONS_TABLE}.quality"] = metrics = (
            metrics_df.first().asDict()
        )
    log.info("%s: %s", PREDICTIONS_TABLE, metrics)
    return draft.read(PREDICTIONS_TABLE).drop("typed_cep")


def generate_candidate_codes(entries: DataFrame, tables: Tables) -> DataFrame:
    """Generate candidate codes and features for each entry. Features never depend on labels.

    Each row represents ``n_alike`` candidates with identical features and holds the highest
    ``cep``, the final tie-breaker. ``is_right`` is null unless the entry has a training label.
    """
    # Sorting by location puts repeated values next to each other, which improves compression.
    prepared = run_concurrently(
        entries.sparkSession,
        {
            "listed": lambda: _materialize_sorted(
                _build_gazetteer(tables), "gazetteer", "municipio", "bairro"
            ),
            "typed": lambda: _materialize_sorted(
                _prepare_entries(entries, tables), "entries", "towns", "bairro"
            ),
        },
    )
    gazetteer = prepared["listed"]
    addresses = prepared["typed"]

    matches, pool_codes = _match_by_name(
        _explode_towns(addresses), gazetteer, tables[SECTIONS]
    )
    pool_codes = materialize(_split_pools(pool_codes), "members")
    directory_cols = (col(field).alias(f"listed_{field}") for field in COMPARED_PARTS)
    code_lookup = gazetteer.groupBy("cep").agg(
        F.max(struct(*directory_cols, "is_place_code")).alias("holder")
    )
    pools_by_code = pool_codes.groupBy("cep").agg(
        collect_set("pool").alias("listed_pools")
    )
    candidate_lists = with_training_labels(
        _with_candidate_lists(addresses, matches), entries, "left"
    )
    candidate_lists, code_lookup = materialize_concurrently(
        offers=candidate_lists.sortWithinPartitions("towns", "bairro"),
        holders=code_lookup.join(pools_by_code, "cep", "left").select(
            "cep", "holder.*", "listed_pools"
        ),
    )
    return union_all(
        [
            _single_code_candidates(candidate_lists, code_lookup),
            _pooled_code_candidates(candidate_lists, code_lookup, pool_codes),
        ]
    )


def _materialize_sorted(df: DataFrame, label: str, *order: str) -> DataFrame:
    return materialize(df.sortWithinPartitions(*order), label)


def _split_pools(pool_codes: DataFrame) -> DataFrame:
    """Hash each pool's codes into shards of bounded size and ``rank`` them within each shard."""
    shard_id = F.expr(f"pmod(xxhash64(cep), ceil(n_codes / {_CODES_PER_PART}))")
    rank = row_number().over(Window.partitionBy("pool", "part").orderBy("cep"))
    return pool_codes.withColumn("part", shard_id).select(
        "pool", "part", rank.alias("rank"), "cep"
    )


def _with_candidate_lists(addresses: DataFrame, matches: DataFrame) -> DataFrame:
    """Add arrays of the individual codes and code pools that each strategy matched to an entry."""
    list_exprs = {
        f"{strategy}_{suffix}": f"if(way = '{strategy}', {column}, NULL)"
        for strategy in _NAME_STRATEGIES
        for suffix, column in (("codes", "cep"), ("pools", "pool"))
    }
    list_exprs["pools"] = "if(pool IS NULL, NULL, struct(pool, n_codes))"
    candidate_lists = matches.groupBy("address_id").agg(
        *(F.expr(f"collect_set({expr}) AS {name}") for name, expr in list_exprs.items())
    )
    return (
        addresses.join(candidate_lists, "address_id", "left")
        .withColumns({name: coalesce(name, array()) for name in list_exprs})
        .withColumn(
            "typed_codes", collect_set("digits").over(Window.partitionBy("address_id"))
        )
    )


def _summarize_candidates(candidate_lists: DataFrame) -> DataFrame:
    """Merge individual candidates into ``codes`` and flag name strategies with a unique match."""
    return candidate_lists.selectExpr(
        "*",
        f"array_distinct(concat({', '.join(f'{strategy}_codes' for strategy in _STRATEGIES)})) AS codes",
        *(
            f"size({s}_codes) = 1 AND size({s}_pools) = 0 AS has_one_{s}"
            for s in _NAME_STRATEGIES
        ),
    )


def _single_code_candidates(
    candidate_lists: DataFrame, code_lookup: DataFrame
) -> DataFrame:
    """Return a candidate row for each code that a strategy matched individually."""
    candidates = (
        _summarize_candidates(candidate_lists)
        .withColumn("cep", explode("codes"))
        .withColumns(
            {
                f"by_{strategy}": F.expr(f"array_contains({strategy}_codes, cep)")
                for strategy in _STRATEGIES
            }
        )
    )
    features_df = _with_features(
        skew_join(candidates, code_lookup, "cep", exploded=True), "cep"
    )
    return features_df.withColumn("n_alike", lit(1))


def _pooled_code_candidates(
    candidate_lists: DataFrame, code_lookup: DataFrame, pool_codes: DataFrame
) -> DataFrame:
    """Count each entry's remaining, pooled candidates by feature vector.

    A code that appears in several of an entry's pools is counted only in the first.
    """
    shard_keys = ["pool", "part"]
    entry_shards = (
        _summarize_candidates(candidate_lists)
        .selectExpr("*", "pools.pool AS own_pools", "inline(pools)")
        .withColumn(
            "part", F.expr(f"explode(sequence(0, (n_codes - 1) div {_CODES_PER_PART}))")
        )
    )
    code_shards = repartition_for_parallelism(
        skew_join(pool_codes, code_lookup.filter("listed_pools IS NOT NULL"), "cep"),
        *shard_keys,
    )
    pairs = (
        repartition_for_parallelism(entry_shards, *shard_keys)
        .join(code_shards.hint("merge"), shard_keys)
        .filter("NOT array_contains(codes, cep)")
        .filter(
            "size(own_pools) = 1 OR pool = array_min(array_intersect(own_pools, listed_pools))"
        )
        .withColumns({f"by_{strategy}": lit(False) for strategy in _STRATEGIES})
    )
    # max() on a string would force a sort aggregate over all pairs, so use the code's rank instead.
    candidate_counts = (
        _with_features(pairs, *shard_keys, "rank")
        .groupBy("address_id", *shard_keys, "is_right", *_FEATURES)
        .agg(count("*").alias("n_alike"), F.max("rank").alias("rank"))
    )
    return skew_join(candidate_counts, pool_codes, [*shard_keys, "rank"]).drop(
        *shard_keys, "rank"
    )


def _with_features(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute features for entry-candidate pairs. Strategy flags also cover pooled codes."""
    town = "if(array_contains(towns, listed_municipio), listed_municipio, towns[0])"
    strategy_flags = {
        f"by_{strategy}": F.expr(
            f"by_{strategy} OR arrays_overlap({strategy}_pools, listed_pools) IS TRUE"
        )
        for strategy in _NAME_STRATEGIES
    }
    return pairs.withColumns({"municipio": F.expr(town), **strategy_flags}).selectExpr(
        "address_id",
        *passthrough_cols,
        "cep = confirmed_cep AS is_right",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


def _explode_towns(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn("municipio", explode("towns"))


def _without_first_word(text: Column | str) -> Column:
    return regexp_substr(text, lit("(?<= ).+"))


def _build_gazetteer(tables: Tables) -> DataFrame:
    """Build a lookup of street and locality codes with normalized names, omitting street types."""
    towns = (
        tables[LOCALITIES]
        .groupBy("loc_nu")
        .agg(F.min(fold("loc_no")).alias("municipio"))
    )
    districts = tables[DISTRICTS].groupBy(col("bai_nu").alias("bai_nu_ini"))
    districts = districts.agg(F.min(fold("bai_no")).alias("bairro"))
    streets = skew_join(
        with_position_ranges(tables[STREETS], tables[SECTIONS]), towns, "loc_nu", "left"
    )
    short_name = fold("log_no_abrev")
    has_type_prefix = col("log_sta_tlo") == "S"
    streets = skew_join(streets, districts, "bai_nu_ini", "left").select(
        "cep",
        "log_nu",
        "doors",
        "has_many_doors",
        fold("ufe_sg").alias("uf"),
        "municipio",
        "bairro",
        fold("log_no").alias("street"),
        when(has_type_prefix, _without_first_word(short_name))
        .otherwise(short_name)
        .alias("short_street"),
    )
    localities = tables[LOCALITIES].select(
        "cep", fold("ufe_sg").alias("uf"), fold("loc_no").alias("municipio")
    )
    gazetteer = union_all([streets, localities]).filter("cep IS NOT NULL")
    return gazetteer.withColumn("is_place_code", isnull("log_nu"))


def _prepare_entries(entries: DataFrame, tables: Tables) -> DataFrame:
    """Normalize entries to match the gazetteer, adding code ``digits`` and candidate ``towns``."""
    addresses = folded_entries(entries, "cep", "uf", "municipio", "bairro")
    towns = tables[LOCALITIES].select(fold("loc_no").alias("known_name"))
    corrections = nearest_names(
        addresses.selectExpr("municipio AS typed_name"), towns, []
    )
    corrections = corrections.groupBy(col("typed_name").alias("municipio")).agg(
        sort_array(collect_set("known_name")).alias("nearest")
    )
    addresses = skew_join(addresses, corrections, "municipio", "left")
    return addresses.join(parse_lines(entries, tables[STREETS]), "address_id").select(
        "address_id",
        regexp_replace("cep", "[^0-9]", "").alias("digits"),
        "uf",
        coalesce("nearest", array("municipio")).alias("towns"),
        "bairro",
        fold("street_name").alias("street"),
        col("house_number").alias("number"),
        F.expr("street_type IS NULL AND NOT is_known_street AS may_hide_type"),
    )


def _match_by_name(
    addresses: DataFrame, gazetteer: DataFrame, sections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match entries to codes by town and street, by state and street, and by town alone."""
    spellings = array_distinct(array("street", "short_street"))
    known_streets = gazetteer.filter("NOT is_place_code").withColumn(
        "known_name", explode(spellings)
    )

    # A misspelled street type is parsed as part of the name, so also try without the first word.
    name_variants = array(
        "street", when(col("may_hide_type"), _without_first_word("street"))
    )
    input_streets = addresses.withColumn("typed_name", explode(name_variants)).filter(
        "typed_name IS NOT NULL"
    )
    corrections = materialize(
        nearest_names(input_streets, known_streets, ["municipio"]), "corrections"
    )
    input_streets = skew_join(
        input_streets, corrections, ["municipio", "typed_name"], "left"
    ).withColumn("known_name", coalesce("known_name", "typed_name"))

    keys_by_strategy = create_map(
        lit("town_street"),
        composite_key("municipio", "known_name"),
        lit("state_street"),
        composite_key(lit(""), "uf", "known_name"),
    )
    exploded_keys = explode(keys_by_strategy).alias("way", "street_key")
    towns = addresses.selectExpr(
        "address_id", "'town' AS way", "municipio AS street_key"
    )
    streets = known_streets.select(
        "bairro", "cep", "log_nu", "doors", "has_many_doors", exploded_keys
    )
    localities = gazetteer.filter("is_place_code").selectExpr(
        "cep", "municipio AS street_key"
    )
    return find_matching_codes(
        union_all(
            [
                input_streets.select("address_id", "number", "bairro", exploded_keys),
                towns,
            ]
        ),
        ["address_id", "way"],
        union_all([streets, localities]),
        sections,
    )
