"""Job discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapcast.plans import (
    cleaning,
    diagnostics,
    exchange,
    features,
    forecasts,
    ingest,
    learners,
    loading,
    predictions,
    preprocessing,
    profiles,
    splits,
    studies,
    study_reports,
    tuning,
)
from tapcast.streaming import progress, uploads

_JOB_MODULES = (
    *(
        loading,
        ingest,
        cleaning,
        features,
        forecasts,
        exchange,
        predictions,
        uploads,
        progress,
    ),
    *(
        splits,
        diagnostics,
        learners,
        studies,
        study_reports,
        preprocessing,
        tuning,
        profiles,
    ),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
