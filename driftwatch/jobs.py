"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from driftwatch.plans import (
    alert_history,
    alert_runs,
    alert_tables,
    baselines,
    catalog,
    coverage,
    diagnosis,
    generic_runs,
    ingestion,
    labels,
    learning,
    network,
    trends,
)
from driftwatch.streaming import alerts as alert_streams
from driftwatch.streaming import generic as generic_streams
from driftwatch.streaming import ingestion as ingestion_streams
from driftwatch.streaming import series as series_streams

JOB_MODULES = (
    alert_runs,
    generic_runs,
    ingestion,
    baselines,
    alert_history,
    alert_tables,
    catalog,
    labels,
    coverage,
    diagnosis,
    trends,
    network,
    learning,
    alert_streams,
    generic_streams,
    ingestion_streams,
    series_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and list(inspect.signature(member).parameters) == ["spark", "data_dir", "settings"]
}
