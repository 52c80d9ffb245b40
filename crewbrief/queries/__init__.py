"""Entry points that expose every job, report and step as ``query(spark, data_dir)`` over a folder of tables.

Each query also accepts ``state_dir``, in which case it reads the table state stored there, and queries that
write resume from that state. Without it, a query starts from the input alone and any writes go to
a new folder under ``spark.checkpoint.dir``. Run times and endpoints are keyword arguments; see
:mod:`crewbrief.queries.defaults`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``data_dir`` and return a DataFrame, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }
