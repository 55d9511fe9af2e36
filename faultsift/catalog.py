"""Registry of queries and jobs exported via ``__all__`` by ``plans`` and ``streaming`` modules."""

from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from faultsift import plans, streaming


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in _iter_job_modules()
    for name in getattr(module, "__all__", ())
}
