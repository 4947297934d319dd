"""Exception types that callers may want to handle separately."""

from collections.abc import Sequence
from typing import NamedTuple


class PostalmanacError(Exception):
    """Base class for all exceptions defined by this library."""


class LoadError(PostalmanacError):
    """A release was rejected; the target is unchanged."""


class MissingFilesError(LoadError):
    """The source folder is missing the file for at least one table."""

    def __init__(self, folder: str, patterns: Sequence[str]):
        super().__init__(f"{folder} has no file for: {', '.join(patterns)}")
        self.folder = folder
        self.patterns = tuple(patterns)


class Violation(NamedTuple):
    """The number of rows in a table that violate a validation rule."""

    table_name: str
    rule_name: str
    column_name: str
    n_rows: int

    def __str__(self) -> str:
        column_ref = f"{self.table_name}({self.column_name})"
        return f"{column_ref} breaks the {self.rule_name} rule in {self.n_rows} row(s)"


class BrokenRulesError(LoadError):
    """The release, or the unified table derived from it, failed validation."""

    def __init__(self, violations: Sequence[Violation]):
        self.violations = tuple(sorted(violations))
        super().__init__("; ".join(map(str, self.violations)))


class TableNotFoundError(PostalmanacError):
    """The target has no published table with the given name."""


class PublishConflictError(PostalmanacError):
    """A concurrent writer published first; the job is safe to retry."""


class DatabaseError(PostalmanacError):
    """A database was unreachable or rejected a statement."""
