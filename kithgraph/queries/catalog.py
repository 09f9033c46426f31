"""Registry of analyses by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithgraph.queries import (
    changes,
    connectivity,
    diffusion,
    estimates,
    interests,
    learning,
    maintenance,
    neighbourhoods,
    ranking,
    recommend,
    structure,
    validation,
)

_MODULES = (
    structure,
    ranking,
    interests,
    recommend,
    neighbourhoods,
    connectivity,
    changes,
    diffusion,
    estimates,
    learning,
    maintenance,
    validation,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
