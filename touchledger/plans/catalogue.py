"""Discovery of built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchledger import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `jobs` and `steps` module in this package, keyed by name."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [
        importlib.import_module(info.name)
        for info in module_infos
        if info.name.endswith((".jobs", ".steps"))
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
