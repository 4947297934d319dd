"""Column expressions for cleaning and comparing text."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    nullif,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)

# Whitespace code point ranges. By default, Spark's trim removes only the ASCII space.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for first, last in _WHITE_SPACE_RANGES for c in range(first, last + 1)
)

INTEGER_PATTERN = "[+-]?[0-9]+"

# Accented letters and their ASCII replacements, in matching order.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def fold(text: Column | str) -> Column:
    """Normalize a name to lowercase ASCII words for matching, or null if no words remain."""
    unaccented = translate(
        text,
        _ACCENTED + _ACCENTED.upper() + string.ascii_uppercase + _COMBINING_MARKS,
        _UNACCENTED + _UNACCENTED + string.ascii_lowercase,
    )
    return empty_to_null(trim(regexp_replace(unaccented, "[^a-z0-9]+", " ")))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, this does not ignore a final newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def to_integer(text: Column | str, pattern: str = INTEGER_PATTERN) -> Column:
    """Cast text to a 64-bit integer; null if it does not match ``pattern`` or the cast fails."""
    column = col(text) if isinstance(text, str) else text
    return when(matches_fully(column, pattern), column.try_cast("bigint"))


def to_string_array_sql(columns: Iterable[str]) -> str:
    """Build SQL that packs the columns into a string array, a common type for rows of any table."""
    return f"array({', '.join(f'CAST({name} AS string)' for name in columns)})"
