"""Query registry: discovers the public ``(spark, data_dir)`` functions in the query modules."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.weblogs.queries",
    "plans.events.queries",
    "plans.sales.queries",
    "plans.feeds.queries",
    "plans.products.queries",
    "plans.viewing.queries",
    "plans.churn.queries",
    "plans.academic.integrity_queries",
    "plans.academic.student_queries",
    "plans.academic.enrollment_queries",
    "plans.academic.grade_queries",
    "plans.orders.queries",
    "plans.staff.queries",
    "plans.samples.queries",
    "streaming.queries",
)


def get_query_registry() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    modules = (import_module(f"tallyhouse.{path}") for path in _QUERY_MODULES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(func: Callable) -> bool:
    leading_params = list(inspect.signature(func).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not func.__name__.startswith("_")
