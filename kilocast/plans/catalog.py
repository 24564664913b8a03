"""Plan lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kilocast.plans import (
    accuracy,
    cleaning,
    estimates,
    features,
    files,
    forecasting,
    incremental,
    reports,
    streams,
    training,
)

_MODULES = (
    forecasting,
    training,
    files,
    cleaning,
    features,
    accuracy,
    reports,
    incremental,
    streams,
    estimates,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
