"""Field-level validation rules as expressions over typed rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from postalmanac.layouts import Field, TableLayout

VALUE_RULES = ("integer", "required", "length", "domain")
"""Field-level rules in priority order. A row that violates several is reported under the first."""


def breaches(field: Field) -> dict[str, str]:
    """Map each rule declared by the field to the SQL predicate that detects a violation."""
    conditions = {}
    if not field.nullable:
        conditions["required"] = f"{field.name} IS NULL"
    if field.length is not None:
        conditions["length"] = f"length({field.name}) > {field.length}"
    if field.domain:
        conditions["domain"] = (
            f"{field.name} NOT IN ({', '.join(map(repr, field.domain))})"
        )
    return conditions


def broken_rule(*fields: Field) -> Column:
    """Return the name of the first rule violated by any of the given fields, or null."""
    when_clauses = [
        f"WHEN {conditions[rule]} THEN '{rule}'"
        for rule in VALUE_RULES
        for conditions in map(breaches, fields)
        if rule in conditions
    ]
    return expr(
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS string)"
    )


def first_violated_rule(layout: TableLayout) -> Column:
    """Return the name of the first field-level rule that a row of the table violates, or null."""
    return broken_rule(*layout.fields)


def build_violation_conditions(layout: TableLayout) -> dict[tuple[str, str], str]:
    """Build SQL violation predicates, keyed by (rule, column), for rows parsed from a file."""
    conditions = {}
    for field in layout.fields:
        by_rule = breaches(field)
        if field.is_integer:
            # An unparseable integer is null after casting, but must not count as missing.
            by_rule = {rule: f"NOT {field.name}_given" for rule in by_rule}
            by_rule["integer"] = f"{field.name}_given AND {field.name} IS NULL"
        conditions |= {
            (rule, field.name): condition for rule, condition in by_rule.items()
        }
    return conditions
