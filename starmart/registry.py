"""Query registry: discovers public functions that take (spark, folder) and return a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import queries as analytics
from starmart.maintenance import queries as maintenance
from starmart.models import queries as models
from starmart.plans import queries as plans
from starmart.plans import steps
from starmart.quality import queries as quality
from starmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (plans, steps, quality, maintenance, analytics, streaming, models)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
