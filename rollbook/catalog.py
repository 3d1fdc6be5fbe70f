"""Discovery of runnable jobs."""

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("jobs", "streaming", "models", "workbench")


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def all_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Discover the public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package_name in packages:
        package = import_module(f"rollbook.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                is_local_func = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_local_func and not name.startswith("_") and _is_job(member):
                    if name in jobs:
                        raise ValueError(f"two jobs are called {name}")
                    jobs[name] = member
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
