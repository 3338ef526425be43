"""Registry of public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postalmill.queries import (
    addresses,
    audits,
    dimension,
    directory,
    estimates,
    files,
    models,
    staging,
    streams,
    tokens,
    warehouse,
)

_MODULES = (
    dimension,
    staging,
    files,
    warehouse,
    tokens,
    audits,
    directory,
    addresses,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
