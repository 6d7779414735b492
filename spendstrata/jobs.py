"""Job registry for the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Modules that define jobs, in pipeline order.
JOB_MODULES = (
    "plans.reporting.full_run",
    "plans.intake.loading",
    "plans.intake.checks",
    "plans.exploration.stages",
    "plans.exploration.statistics",
    "plans.modelling.preparation",
    "plans.modelling.sweeps",
    "plans.modelling.stability",
    "plans.modelling.decision",
    "plans.modelling.labelling",
    "plans.modelling.assignment",
    "plans.modelling.alternatives",
    "plans.profiling.profiles",
    "plans.profiling.projection",
    "plans.profiling.interpretation",
    "plans.reporting.manifest",
    "plans.reporting.saved_run",
    "plans.feeds.invoices",
    "plans.feeds.restatements",
    "plans.feeds.retraining",
    "streaming.exports",
    "streaming.invoices",
    "streaming.restatements",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions taking ``(spark, data_dir)``, or ``(spark, path)`` for CSV input."""
    return {
        name: function
        for module in (import_module(f"spendstrata.{name}") for name in JOB_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and leading_params in (
        ["spark", "data_dir"],
        ["spark", "path"],
    )
