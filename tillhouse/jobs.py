"""Job discovery. A job is a public function that takes ``(spark, source_dir, ...)`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = "sources staging marts plans quality incremental streaming reports sketches mining learning".split()
_READER_MODULE = "tillhouse.sources.parquet"


def all_jobs() -> dict[str, Job]:
    """Return all warehouse jobs by name. New jobs are available on the command line without registration."""
    packages = [importlib.import_module(f"tillhouse.{name}") for name in _JOB_PACKAGES]
    module_names = [
        info.name
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return discover_jobs(
        *(
            importlib.import_module(name)
            for name in module_names
            if name != _READER_MODULE
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "source_dir"]
        and signature.return_annotation is DataFrame
    )
