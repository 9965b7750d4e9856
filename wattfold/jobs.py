"""Discovery of the jobs that can run on a data directory."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattfold import plans, sources, streaming

JOB_PREFIX = "run_"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all `run_NAME(spark, data_dir, ...)` grid, weather and meter jobs, keyed by NAME."""
    jobs = {}
    for package in (plans, sources, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, value in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(JOB_PREFIX):
                    jobs[name.removeprefix(JOB_PREFIX)] = value
    return dict(sorted(jobs.items()))
