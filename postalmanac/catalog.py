"""Registry of the jobs that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postalmanac.plans.addresses import jobs as addresses
from postalmanac.plans.audits import jobs as audits
from postalmanac.plans.changes import jobs as changes
from postalmanac.plans.directory import jobs as directory
from postalmanac.plans.loading import jobs as loading
from postalmanac.plans.localities import jobs as localities
from postalmanac.plans.lookups import jobs as lookups
from postalmanac.plans.releases import jobs as releases
from postalmanac.streaming import jobs as streaming

_MODULES = (
    loading,
    directory,
    lookups,
    releases,
    audits,
    localities,
    changes,
    addresses,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
