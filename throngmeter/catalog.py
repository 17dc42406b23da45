"""Discover the jobs that can be run by name on a folder of tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from throngmeter import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_<name>(spark, folder, ...)`` function under :mod:`throngmeter.plans`, keyed by job name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if name.startswith("run_"):
                jobs[name.removeprefix("run_")] = function
    return dict(sorted(jobs.items()))


def get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``folder``."""
    return list(inspect.signature(job).parameters.values())[2:]
