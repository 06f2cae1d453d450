"""Discovery of models that can be run by name: public functions that take ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Model = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "ingest",
    "fhir",
    "quality",
    "reports",
    "maintenance",
    "marts",
    "identity",
    "learning",
)


def find_models() -> dict[str, Model]:
    """Return all models keyed by function name, in package order."""
    packages = (importlib.import_module(f"carelake.{name}") for name in _PACKAGES)
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_model(function)
    }


def _is_model(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith(
        ("_", "read_")
    )
