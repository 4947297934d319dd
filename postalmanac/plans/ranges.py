"""Convert postal code ranges and house-number sections to inputs for the interval operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from postalmanac.functions.codes import code_to_number
from postalmanac.functions.text import to_integer
from postalmanac.layouts import LAYOUTS, LOCALITY_RANGES

# A section covers even numbers, odd numbers or both. To represent it as contiguous intervals,
# house numbers are mapped to *positions*: all even numbers first, then all odd numbers.
POSITION_DIGITS = 11
_FIRST_ODD_POSITION = 10 ** (POSITION_DIGITS - 1)
_NO_LIMIT = 2 * _FIRST_ODD_POSITION - 1
_BOUND_PATTERN = "[0-9]{1,10}"


def valid_ranges(ranges: DataFrame, table: str = LOCALITY_RANGES) -> DataFrame:
    """Return code ranges with well-formed, ordered bounds, parsed into ``lo`` and ``hi``."""
    start_col, end_col = LAYOUTS[table].columns[1:3]
    return ranges.withColumns(
        {"lo": code_to_number(start_col), "hi": code_to_number(end_col)}
    ).filter("lo <= hi")


def municipality_ranges(locality_ranges: DataFrame) -> DataFrame:
    """Return distinct valid ranges that cover a whole municipality, not just its urban seat."""
    ranges = valid_ranges(locality_ranges.filter("loc_tipo_faixa = 'T'"))
    return ranges.select("loc_nu", "lo", "hi").distinct()


def house_number_to_position(number: str) -> str:
    """Return a SQL expression that maps a house number to its position."""
    return f"({number} % 2 * {_FIRST_ODD_POSITION} + {number} div 2)"


def position_to_house_number(position: str) -> str:
    """Return a SQL expression that maps a position back to its house number."""
    return f"({position} % {_FIRST_ODD_POSITION} * 2 + {position} div {_FIRST_ODD_POSITION})"


def valid_sections(sections: DataFrame) -> DataFrame:
    """Keep sections with ordered open or numeric bounds, as ``first_number`` and ``last_number``."""
    bounds = {
        name: when(isnull(bound), default).otherwise(to_integer(bound, _BOUND_PATTERN))
        for name, bound, default in (
            ("first_number", "sec_nu_ini", 0),
            ("last_number", "sec_nu_fim", _NO_LIMIT),
        )
    }
    return sections.withColumns(bounds).filter("first_number <= last_number")


def section_position_ranges(sections: DataFrame) -> DataFrame:
    """Convert the valid sections of each ``log_nu`` to position intervals from ``lo`` to ``hi``."""
    parities = "CASE sec_in_lado WHEN 'P' THEN array(0) WHEN 'I' THEN array(1) ELSE array(0, 1) END"
    return (
        valid_sections(sections)
        .withColumn("parity", expr(f"explode({parities})"))
        .selectExpr(
            "log_nu",
            "first_number + pmod(parity - first_number, 2) AS lowest",
            "last_number - pmod(last_number - parity, 2) AS highest",
        )
        .filter("lowest <= highest")
        .selectExpr(
            "log_nu",
            f"{house_number_to_position('lowest')} AS lo",
            f"{house_number_to_position('highest')} AS hi",
        )
    )
