"""Reference SQL queries for cross-checking job results against a second engine.

The queries are written for DuckDB, over views named after the input tables, and favour
readability over performance. Each is stored in a ``.sql`` file next to the job it describes. A
``${name}`` placeholder expands to the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), template)
