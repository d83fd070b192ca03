"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from daycast.plans import (
    backfill,
    daily_update,
    data_quality,
    diagnostics,
    feature_views,
    fetched_files,
    inference,
    monitoring,
    promotion,
    publishing,
    solar_wind,
    training,
    training_sets,
)
from daycast.streaming import (
    daily_tables,
    dashboard,
    forecasts,
    live_readings,
    settlement,
)

Job = Callable[..., DataFrame]

MODULES = (
    fetched_files,
    backfill,
    daily_update,
    solar_wind,
    data_quality,
    feature_views,
    training_sets,
    training,
    promotion,
    diagnostics,
    inference,
    publishing,
    monitoring,
    daily_tables,
    live_readings,
    forecasts,
    settlement,
    dashboard,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
