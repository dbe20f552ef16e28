"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from reelwright import models, plans, streaming


def _is_job(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not name.startswith(("_", "read_"))


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir)` functions in the job packages by name, excluding `read_` helpers."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming, models)
        for module in iter_modules(package.__path__)
    )
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {name: function for name, function in functions if _is_job(name, function)}
