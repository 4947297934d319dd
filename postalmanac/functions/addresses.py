"""Column expressions for formatting and parsing addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    regexp_substr,
    split,
    struct,
    substring_index,
    to_json,
)

from postalmanac.functions.text import strip
from postalmanac.layouts import UNIFIED_COLUMNS

STREET_NAME_SQL = (
    "CASE WHEN log_sta_tlo = 'S' THEN concat(tlo_tx, ' ', log_no) ELSE log_no END"
)


def street_name() -> Column:
    """Return the full street name, or null if a required street type prefix is missing."""
    return expr(STREET_NAME_SQL)


def address_head(address: Column | str) -> Column:
    """Extract the text before the first comma, usually the street."""
    return strip(substring_index(address, ",", 1))


def address_tail(address: Column | str) -> Column:
    """Extract the text after the first comma: null without a comma, empty if nothing follows."""
    return strip(get(split(address, ",", 2), 1))


def house_number(address: Column | str) -> Column:
    """Extract the leading number (up to nine digits) after the first comma, or null."""
    return regexp_substr(address_tail(address), lit(r"\A[0-9]{1,9}(?![0-9])")).cast(
        "bigint"
    )


def address_json() -> Column:
    """Serialize a directory row as a JSON lookup response, including null fields."""
    return to_json(struct(*UNIFIED_COLUMNS), {"ignoreNullFields": "false"})
