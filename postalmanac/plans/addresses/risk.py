"""Train a model on confirmed deliveries to predict whether an entered postal code is wrong."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postalmanac.functions.codes import is_well_formed
from postalmanac.operators.relational import skew_join
from postalmanac.operators.scoring import LogisticModel, compute_ranking_metrics
from postalmanac.plans.addresses.entries import folded_entries, is_held_out
from postalmanac.plans.addresses.evidence import (
    agreement_features,
    with_held_out_labels,
    with_training_labels,
)
from postalmanac.plans.addresses.matching import COMPARED_PARTS, join_directory
from postalmanac.plans.directory.sources import (
    FROM_LOCALITIES,
    FROM_STREETS,
    FROM_SUBORDINATES,
)
from postalmanac.sinks.scratch import materialize
from postalmanac.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "wrong_code_model"
SCORES_TABLE = "wrong_code_scores"

_FEATURES = {
    "is_listed": "src IS NOT NULL",
    "is_street_code": f"src = '{FROM_STREETS.tag}'",
    "is_place_code": f"src IN ('{FROM_LOCALITIES.tag}', '{FROM_SUBORDINATES.tag}')",
    "state_differs": "uf != listed_uf",
    **agreement_features("municipio"),
    **agreement_features("bairro"),
    **agreement_features("street"),
    "names_village_as_town": "municipio = listed_bairro",
    "code_has_siblings": "n_sibling_codes > 1",
    "code_has_many_siblings": "n_sibling_codes > 3",
    "street_has_other_code": "n_street_codes > 0 AND NOT street <=> listed_street",
}


def code_features(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute features for each entry with a well-formed code, without using labels."""
    normalized = folded_entries(entries, "cep", *COMPARED_PARTS).filter(
        is_well_formed("cep")
    )
    street_keys = ["municipio", "street"]
    directory_street_keys = ["listed_municipio", "listed_street"]
    code_counts = (
        directory.filter(col("src") == FROM_STREETS.tag).groupBy(street_keys).count()
    )
    enriched = join_directory(normalized, directory)
    enriched = skew_join(
        enriched, code_counts.toDF(*street_keys, "n_street_codes"), street_keys, "left"
    )
    enriched = skew_join(
        enriched,
        code_counts.toDF(*directory_street_keys, "n_sibling_codes"),
        directory_street_keys,
        "left",
    )
    return enriched.selectExpr(
        "address_id",
        "cep",
        *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
    )


def publish_wrong_code_scores(
    entries: DataFrame, directory: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train and publish the model, score entries with ``p_wrong``, and log holdout metrics."""
    features = materialize(code_features(entries, directory), "features")
    is_wrong = col("confirmed_cep") != col("cep")
    with warehouse.publishing() as draft:
        training_set = with_training_labels(features, entries).withColumn(
            "is_wrong", is_wrong
        )
        LogisticModel.fit(training_set, list(_FEATURES), "is_wrong").save(
            draft, MODEL_TABLE
        )

        p_wrong = LogisticModel.load(draft, MODEL_TABLE).probability().alias("p_wrong")
        is_holdout = is_held_out("address_id").alias("is_held_out")
        draft.write(
            SCORES_TABLE, features.select("address_id", "cep", is_holdout, p_wrong)
        )

        holdout_set = with_held_out_labels(draft.read(SCORES_TABLE), entries)
        metrics = compute_ranking_metrics(holdout_set, col("p_wrong"), is_wrong)
        draft.properties[f"{SCORES_TABLE}.quality"] = metrics
    log.info("%s: %s", SCORES_TABLE, metrics)
    return draft.read(SCORES_TABLE)
