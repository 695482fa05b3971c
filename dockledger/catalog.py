"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockledger.plans import (
    dashboard,
    deliveries,
    end_to_end,
    features,
    incremental,
    ingest,
    inventory,
    kpis,
    quality,
    risk,
    spend,
    suppliers,
    warehouse,
)
from dockledger.streaming import jobs as streams

_MODULES = (
    end_to_end,
    ingest,
    quality,
    warehouse,
    kpis,
    dashboard,
    features,
    risk,
    suppliers,
    deliveries,
    spend,
    inventory,
    incremental,
    streams,
)


def _is_job(name: str, function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if _is_job(name, function)
}
