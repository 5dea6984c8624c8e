"""Job discovery. Jobs are identified by their function signature, so they need no manual registration."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from seatkeeper.streaming.job import StreamJob

BATCH_PACKAGES = ("jobs", "reports", "quality", "models", "trace")


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return batch jobs by name: public functions whose only required parameters are `spark` and `source`."""
    functions = (
        function
        for package in BATCH_PACKAGES
        for function in _public_functions(package)
    )
    return {
        function.__name__: function
        for function in functions
        if _required_parameters(function) == ["spark", "source"]
    }


def stream_jobs() -> dict[str, Callable[..., StreamJob]]:
    """Return streaming job builders by name. Their stream parameters are named after the input tables."""
    functions = _public_functions("streaming")
    return {
        function.__name__: function
        for function in functions
        if "output" in _required_parameters(function)
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _public_functions(package_name: str) -> Iterator[Callable]:
    package = import_module(f"seatkeeper.{package_name}")
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
            ):
                yield member
