"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    customers,
    estimates,
    maintenance,
    navigation,
    popularity,
    predictions,
    preparation,
    purchases,
    reports,
    sessions,
    streams,
    tasks,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    tasks,
    reports,
    preparation,
    maintenance,
    sessions,
    popularity,
    navigation,
    customers,
    purchases,
    streams,
    estimates,
    predictions,
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame


def discover_queries() -> dict[str, Query]:
    """Return the topic modules' public ``(spark, data_dir) -> DataFrame`` functions by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if _is_query(member) and member.__module__ == module.__name__
    }
