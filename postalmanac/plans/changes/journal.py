"""Detect conflicts and resolve postal code successors from the ordered street change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from postalmanac.operators.chains import resolve_chains
from postalmanac.operators.ordered import assign_range_slices, with_preceding_max
from postalmanac.operators.relational import skew_join, union_all
from postalmanac.plans.changes.streets import invalid_change_reason

_ORDER_COLUMNS = ("changed_at", "change_id")


def find_conflicts(streets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes that are invalid or conflict with their street's state, with the ``problem``.

    Each valid change fully determines its street's state, so no replay is needed: a change is
    checked against the previous one, and a street's first change against the street table.
    """
    required_columns = ["log_nu", *_ORDER_COLUMNS, "operacao", "cep", "cep_ant"]
    flagged_changes = changes.select(
        *required_columns, invalid_change_reason().alias("problem")
    )
    valid_changes = (
        flagged_changes.filter("problem IS NULL").select(required_columns).distinct()
    )
    ordered_changes = with_preceding_max(
        assign_range_slices(valid_changes, ["log_nu"], _ORDER_COLUMNS),
        keys=["log_nu"],
        order=_ORDER_COLUMNS,
        value=struct(*_ORDER_COLUMNS, "operacao", "cep"),
        name="previous",
    )
    existing_ids = streets.selectExpr("log_nu", "true AS is_listed").distinct()
    existing_codes = streets.selectExpr(
        "log_nu", "cep AS cep_ant", "true AS is_listed_code"
    ).distinct()
    ordered_changes = skew_join(ordered_changes, existing_ids, "log_nu", "left")
    ordered_changes = skew_join(
        ordered_changes, existing_codes, ["log_nu", "cep_ant"], "left"
    )
    conflict_results = ordered_changes.selectExpr(
        "change_id",
        "log_nu",
        "if(previous IS NULL, is_listed, previous.operacao != 'DEL') IS TRUE AS is_there",
        "if(previous IS NULL, is_listed_code, previous.cep = cep_ant) IS TRUE AS had_code",
        """CASE WHEN operacao = 'INS' THEN if(is_there, 'insert_exists', NULL)
                WHEN NOT is_there THEN if(operacao = 'UPD', 'update_absent', 'delete_absent')
                WHEN operacao = 'UPD' AND cep_ant IS NOT NULL AND NOT had_code
                    THEN 'old_code_mismatch'
           END AS problem""",
        "previous.change_id AS previous_change_id",
    ).drop("is_there", "had_code")
    validation_results = flagged_changes.select(
        "change_id", "log_nu", "problem"
    ).distinct()
    return union_all([conflict_results, validation_results]).filter(
        "problem IS NOT NULL"
    )


def resolve_successors(changes: DataFrame) -> DataFrame:
    """Return each retired code with its immediate successor and its current replacement.

    A code is retired if the latest update involving it replaces it; reassigning it reactivates it.
    """
    code_updates = changes.filter(
        "operacao = 'UPD' AND changed_at IS NOT NULL AND cep_ant != cep"
    )
    retired_codes = (
        code_updates.selectExpr(
            *_ORDER_COLUMNS, "stack(2, cep_ant, cep, cep, NULL) AS (node, successor)"
        )
        .groupBy("node")
        .agg(F.max(struct(*_ORDER_COLUMNS, "successor")).alias("last"))
        .select("node", "last.successor", "last.changed_at")
        .filter("successor IS NOT NULL")
    )
    return retired_codes.join(resolve_chains(retired_codes).ends(), "node").selectExpr(
        "node AS old_cep",
        "successor AS next_cep",
        "changed_at AS retired_at",
        "reached AS current_cep",
        "CAST(hops AS int) AS hops",
    )
