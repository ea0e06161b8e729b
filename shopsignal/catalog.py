"""Signature-based discovery of the jobs and reports in :mod:`shopsignal.plans`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopsignal import plans
from shopsignal.streaming.job import LiveJob


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the report functions, which take ``(spark, data_dir)`` and return a DataFrame."""
    return _discover_entry_points(
        lambda signature: list(signature.parameters) == ["spark", "data_dir"]
    )


def get_batch_jobs() -> dict[str, Callable[..., None]]:
    """Return the batch jobs, which take a session and paths and write their output."""
    return _discover_entry_points(lambda signature: signature.return_annotation is None)


def get_streaming_jobs() -> dict[str, Callable[..., LiveJob]]:
    """Return the functions that build a streaming job from a session and paths."""
    return _discover_entry_points(
        lambda signature: signature.return_annotation is LiveJob
    )


def _discover_entry_points(
    predicate: Callable[[inspect.Signature], bool],
) -> dict[str, Callable]:
    entry_points = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            signature = inspect.signature(function)
            is_public = function.__module__ == module.name and not name.startswith("_")
            if is_public and "spark" in signature.parameters and predicate(signature):
                entry_points[name] = function
    return dict(sorted(entry_points.items()))
