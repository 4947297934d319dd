"""Load, validate and serve a national postal-code directory with Apache Spark."""

from postalmanac.errors import (
    BrokenRulesError,
    DatabaseError,
    LoadError,
    MissingFilesError,
    PostalmanacError,
    PublishConflictError,
    TableNotFoundError,
)
from postalmanac.plans.loading.salvage import salvage_release
from postalmanac.plans.lookups.answers import lookup_code
from postalmanac.session import build_session
from postalmanac.sinks.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "BrokenRulesError",
    "DatabaseError",
    "LoadError",
    "MissingFilesError",
    "PostalmanacError",
    "PublishConflictError",
    "TableNotFoundError",
    "Warehouse",
    "build_session",
    "lookup_code",
    "salvage_release",
]
