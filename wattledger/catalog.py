"""Discover the library's queries: functions that take `(spark, data_dir)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger import jobs, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]
QUERY_PACKAGES = (jobs, plans, streaming)


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def find_queries() -> dict[str, Query]:
    """Return the queries on the broker's tables, keyed by name."""
    return {
        name: func
        for package in QUERY_PACKAGES
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, func in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(func) and _is_query(func)
    }
