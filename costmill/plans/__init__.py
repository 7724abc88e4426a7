"""Built-in queries. Each takes a Spark session and a directory of input tables.

Queries compose operators and jobs using the standard business parameters. Those that persist
data write to a new warehouse under the session's checkpoint directory. The accompanying ``.sql``
files compute the same results in DuckDB SQL as an independent check.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module


def get_builtin_queries() -> dict[str, Callable]:
    """Return all built-in queries, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    )
    modules = [import_module(f"{__name__}.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
