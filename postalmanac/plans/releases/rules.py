"""Validate raw lines against the declared rules for all tables in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, lit

from postalmanac.concurrency import run_concurrently
from postalmanac.functions.rules import VALUE_RULES
from postalmanac.layouts import RELEASE_TABLES, LAYOUTS, LOCALITIES, Field
from postalmanac.operators.relational import union_all
from postalmanac.plans.audits.violations import (
    RULE_NUMBERS,
    TABLE_NUMBERS,
    claim,
    cycle_violations,
    unmet_claims,
)
from postalmanac.sinks.scratch import materialize
from postalmanac.sources.lines import (
    DECLARED_FIELDS,
    SEPARATOR,
    parse_integer_field,
    fields_by_position,
    split_lines,
    table_of_file,
    parse_table,
)

_FIELD_POSITIONS = range(max(len(LAYOUTS[table].fields) for table in RELEASE_TABLES))

CELL_VIOLATION = f"""
    CASE WHEN value IS NULL THEN if(NOT declared.nullable, 'required', NULL)
         WHEN declared.is_integer THEN if({parse_integer_field("value")} IS NULL, 'integer', NULL)
         WHEN length(value) > declared.length THEN 'length'
         WHEN NOT array_contains(declared.domain, value) THEN 'domain'
    END"""
"""SQL for the value rule a cell violates, or null. Unparseable integers do not count as missing."""


def with_line_violations(lines: DataFrame) -> DataFrame:
    """Split lines into fields and add ``reason``: the first violated value rule, or null."""
    violations = (
        f"zip_with({DECLARED_FIELDS}, fields, (declared, value) -> {CELL_VIOLATION})"
    )
    when_clauses = " ".join(
        f"WHEN array_contains(faults, '{rule}') THEN '{rule}'" for rule in VALUE_RULES
    )
    validated_df = split_lines(lines).selectExpr("*", f"{violations} AS faults")
    return validated_df.selectExpr("*", f"CASE {when_clauses} END AS reason").drop(
        "faults"
    )


def rule_report(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count violations of all declared rules as ``n_rows`` per table, column and rule."""
    audits = {
        "claims": lambda: materialize(
            unmet_claims(_line_constraint_checks(lines, scope), scope), "findings"
        ),
        "cycles": lambda: cycle_violations(
            parse_table(lines, LOCALITIES, scope), scope
        ),
    }
    return union_all(run_concurrently(lines.sparkSession, audits).values())


def _line_constraint_checks(lines: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Emit primary and foreign key checks per line, plus an always-failing check per invalid value.

    Fields are validated by position, against constants looked up by the line's table number.
    """
    table_number = (
        array_position(lit(list(TABLE_NUMBERS)), table_of_file()).cast("int") - 1
    )
    tagged_df = lines.withColumn("table", table_number).dropna(
        subset=["table", "line_bytes"]
    )
    integer_exprs = (
        f"if({_rule_number(n, 'integer')} IS NULL, NULL, {parse_integer_field(f'text{n}')}) AS integer{n}"
        for n in _FIELD_POSITIONS
    )
    violation_exprs = (f"""CASE WHEN text{n} IS NULL THEN {_rule_number(n, "required")}
                 WHEN length(text{n}) > {_field_attribute(n, lambda _, field: field.length)}
                     THEN {_rule_number(n, "length")}
                 WHEN NOT array_contains({_domain(n)}, text{n}) THEN {_rule_number(n, "domain")}
                 WHEN integer{n} IS NULL THEN {_rule_number(n, "integer")}
            END AS fault{n}""" for n in _FIELD_POSITIONS)
    row_id = f"if({_rule_number(0, 'integer')} IS NULL, 0L, integer0)"
    key_checks = [
        claim("table", "table", row_id, " || ".join(map(_key_part, _FIELD_POSITIONS)))
    ]
    for n in _FIELD_POSITIONS:
        referenced_table = _field_attribute(
            n, lambda _, field: TABLE_NUMBERS.get(field.references)
        )
        if referenced_table != "NULL":
            key_checks.append(
                claim(_rule_number(n, "reference"), referenced_table, f"integer{n}")
            )
    failing_checks = ", ".join(claim(f"fault{n}", -1, "0L") for n in _FIELD_POSITIONS)
    is_valid = " AND ".join(f"fault{n} IS NULL" for n in _FIELD_POSITIONS)
    checks = f"array({', '.join(key_checks)}) || if({is_valid}, array(), array({failing_checks}))"
    return (
        fields_by_position(tagged_df, len(_FIELD_POSITIONS), [*scope, "table"])
        .selectExpr("*", *integer_exprs)
        .selectExpr("*", *violation_exprs)
        .selectExpr(*scope, f"inline_outer({checks})")
    )


def _field_attribute(position: int, getter: Callable[[str, Field], object]) -> str:
    """Return SQL for an attribute of the field at ``position`` in a line's ``table``, or null."""
    values = [
        (
            getter(table, layout.fields[position])
            if position < len(layout.fields)
            else None
        )
        for table, layout in LAYOUTS.items()
    ]
    literals = ", ".join("NULL" if value is None else str(value) for value in values)
    return (
        "NULL"
        if all(value is None for value in values)
        else f"array({literals})[table]"
    )


def _rule_number(position: int, rule: str) -> str:
    return _field_attribute(
        position, lambda table, field: RULE_NUMBERS.get((table, rule, field.name))
    )


def _domain(position: int) -> str:
    values = _field_attribute(
        position, lambda _, field: f"array{field.domain}" if field.domain else None
    )
    return f"CAST({values} AS array<string>)"


def _key_part(position: int) -> str:
    """Return SQL for a field's part of the key string. ``007`` and ``+7`` normalize to ``7``."""

    def is_key_part(table: str, field: Field) -> bool | None:
        return (field.key and (position > 0 or not field.is_integer)) or None

    value = f"if({_rule_number(position, 'integer')} IS NULL, text{position}, string(integer{position}))"
    return f"if({_field_attribute(position, is_key_part)} IS NULL, '', {value} || '{SEPARATOR}')"
