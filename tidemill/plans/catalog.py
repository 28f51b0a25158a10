"""Named query discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemill import plans


def _is_named_query(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not name.startswith(("_", "read_"))


def discover_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that require only `(spark, data_dir)` by name, excluding table readers."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_named_query(name, function)
    }
