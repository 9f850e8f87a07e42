"""Predefined queries. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory containing the tables described in :mod:`fixlake.sources.lake`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def find_queries() -> dict[str, Callable]:
    """Return all query functions in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = (importlib.import_module(info.name) for info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
