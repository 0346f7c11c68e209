"""Registry of all jobs by name, used by the command-line interface."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "extract",
    "clean",
    "load",
    "changes",
    "warehouse",
    "reports",
    "analytics",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's ``jobs`` module. Each takes a SparkSession and a data folder first."""
    module = import_module(f"vereda.{package}.jobs")
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: job
        for name, job in functions.items()
        if job.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
