"""Parse the raw lines of release files into fields and typed rows.

A *lines* DataFrame has one row per line, with ``file_name`` and ``line_bytes``. The format is
``@``-delimited Latin-1 text with no header, quoting, escapes or comments. Spark's CSV reader
is unsuitable: it drops blank lines, which a load must see, and does not expose the field count.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import decode, expr

from postalmanac.functions.text import INTEGER_PATTERN, WHITE_SPACE
from postalmanac.layouts import RELEASE_TABLES, LAYOUTS
from postalmanac.sources.tables import Tables

ENCODING = "ISO-8859-1"
SEPARATOR = "@"

# Latin-1 whitespace only. Spark trims much faster with a short character list than the full one.
_PADDING = WHITE_SPACE.encode(ENCODING, errors="ignore").decode(ENCODING)
_RAW_FIELDS = f"split(decode(line_bytes, '{ENCODING}'), '{SEPARATOR}')"

FIELD_COUNT = f"size({_RAW_FIELDS})"
"""SQL for the number of fields in a line, without the cost of trimming them."""

_DECLARATION_TYPE = (
    "struct<name: string, is_integer: boolean, nullable: boolean,"
    " length: int, domain: array<string>, target: string>"
)
_DECLARATIONS = json.dumps(
    {
        table: [
            {
                "name": field.name,
                "is_integer": field.is_integer,
                "nullable": field.nullable,
                "length": field.length,
                "domain": field.domain or None,
                "target": field.references,
            }
            for field in LAYOUTS[table].fields
        ]
        for table in RELEASE_TABLES
    }
)
_DECLARED_BY_TABLE = (
    f"from_json('{_DECLARATIONS}', 'map<string, array<{_DECLARATION_TYPE}>>')"
)

DECLARED_FIELDS = f"element_at({_DECLARED_BY_TABLE}, table_name)"
"""SQL for the column definitions of ``table_name``, in file order.

Embedding the layouts in the plan as a literal lets a single scan process the lines of all tables.
"""


def _is_file_of(table: str) -> str:
    """Return a SQL predicate on ``file_name`` that can be pushed down to Parquet scans."""
    prefix, wildcard, suffix = LAYOUTS[table].file_pattern.partition("*")
    if wildcard:
        return f"startswith(file_name, '{prefix}') AND endswith(file_name, '{suffix}')"
    return f"file_name = '{prefix}'"


def table_of_file() -> Column:
    """Return the table that ``file_name`` belongs to, or null for an unrecognized file."""
    when_clauses = (
        f"WHEN {_is_file_of(table)} THEN '{table}'" for table in RELEASE_TABLES
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def line_text() -> Column:
    return decode("line_bytes", ENCODING)


def parse_integer_field(field: str) -> str:
    """Return SQL that parses a trimmed field as an integer, yielding null if it is invalid."""
    return f"if({field} RLIKE '^{INTEGER_PATTERN}$', try_cast({field} AS bigint), NULL)"


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (trimmed, null if empty) and ``table_name``; drop unrecognized files."""
    if "table_name" not in lines.columns:
        lines = lines.withColumn("table_name", table_of_file())
    trimmed_fields = f"transform({_RAW_FIELDS}, raw -> btrim(raw, '{_PADDING}'))"
    return lines.filter("table_name IS NOT NULL AND line_bytes IS NOT NULL").selectExpr(
        "*", f"transform({trimmed_fields}, field -> nullif(field, '')) AS fields"
    )


def explode_cells(split_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode split lines to a row per declared column: ``table_name``, ``declared``, ``value``."""
    zipped = f"arrays_zip({DECLARED_FIELDS}, slice(fields, 1, size({DECLARED_FIELDS})))"
    return split_df.selectExpr(
        *keep_cols, "table_name", f"inline({zipped}) AS (declared, value)"
    )


def _stripped_field(position: int) -> str:
    return f"btrim(get(raw_fields, {position}), '{_PADDING}')"


def fields_by_position(
    lines: DataFrame, n_fields: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the first ``n_fields`` of any line as ``text0``, ``text1``, ..., null if empty."""
    text_exprs = (
        f"nullif({_stripped_field(n)}, '') AS text{n}" for n in range(n_fields)
    )
    return lines.selectExpr(*keep_cols, f"{_RAW_FIELDS} AS raw_fields").selectExpr(
        *keep_cols, *text_exprs
    )


def parse_rows(
    lines: DataFrame,
    table: str,
    keep_cols: Sequence[str] = (),
    add_presence_flags: bool = False,
) -> DataFrame:
    """Parse the lines of a single table into typed rows, with ``keep_cols`` first.

    Fields map to columns by position. Extra fields are dropped; missing fields and unparseable
    integers become null. To distinguish the two, ``add_presence_flags`` adds ``<column>_given``
    for each integer column, true if its field is non-empty.
    """
    exprs = []
    for position, field in enumerate(LAYOUTS[table].fields):
        text = _stripped_field(position)
        value = (
            parse_integer_field(text)
            if field.is_integer
            else f"if({text} = '', NULL, {text})"
        )
        exprs.append(f"{value} AS {field.name}")
        if add_presence_flags and field.is_integer:
            exprs.append(f"({text} != '') IS TRUE AS {field.name}_given")
    return lines.selectExpr(*keep_cols, f"{_RAW_FIELDS} AS raw_fields").selectExpr(
        *keep_cols, *exprs
    )


def parse_table(
    lines: DataFrame, table: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter lines to one table by file name and parse them into typed rows."""
    return parse_rows(
        lines.filter(f"{_is_file_of(table)} AND line_bytes IS NOT NULL"),
        table,
        keep_cols,
    )


def parse_tables(
    lines: DataFrame, tables: Iterable[str], keep_cols: Sequence[str] = ()
) -> Tables:
    return {table: parse_table(lines, table, keep_cols) for table in tables}
