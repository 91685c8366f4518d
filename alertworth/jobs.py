"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from alertworth.plans import (
    conversion,
    daily,
    history,
    intake,
    models,
    monitoring,
    precision,
    replay,
    rules,
    saved_sql,
    signals,
    tuning,
)
from alertworth.streaming import replays

Job = Callable[..., DataFrame]

_MODULES = (
    daily,
    intake,
    precision,
    replay,
    saved_sql,
    conversion,
    rules,
    tuning,
    monitoring,
    signals,
    models,
    history,
    replays,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the module's functions that take `spark` and `data_dir` first and return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
