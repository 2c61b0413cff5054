"""The ready-made queries of all packages, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larderwatch.analysis import queries as analysis
from larderwatch.ingest import queries as ingest
from larderwatch.models import queries as models
from larderwatch.plans import queries as plans
from larderwatch.reports import queries as reports
from larderwatch.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the ``queries`` modules. Each takes a session and a data folder."""
    return {
        name: function
        for module in (ingest, plans, reports, models, analysis, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
