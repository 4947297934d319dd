"""Column expressions for postal codes, stored as eight-digit strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lpad, replace

from postalmanac.functions.text import matches_fully, strip, to_integer

CODE_DIGITS = 8
_CODE_PATTERN = f"[0-9]{{{CODE_DIGITS}}}"


def normal_code(typed: Column | str) -> Column:
    """Normalize a user-entered code by removing only hyphens and surrounding whitespace."""
    return strip(replace(typed, lit("-")))


def is_well_formed(code: Column | str) -> Column:
    """Check whether the code is exactly eight ASCII digits. The result is never null."""
    return coalesce(matches_fully(code, _CODE_PATTERN), lit(False))


def code_to_number(code: Column | str) -> Column:
    """Parse a postal code as an integer, or return null if it is malformed."""
    return to_integer(code, _CODE_PATTERN)


def number_to_code(number: Column) -> Column:
    """Format a number as a zero-padded postal code."""
    return lpad(number.cast("string"), CODE_DIGITS, "0")
