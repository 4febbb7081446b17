"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from callrank import plans, streaming


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `plans` and `streaming` that require only `spark` and `data_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                parameters = inspect.signature(function).parameters.values()
                required_params = [
                    p.name
                    for p in parameters
                    if p.default is p.empty and p.kind != p.VAR_KEYWORD
                ]
                is_public_api = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_api and required_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
