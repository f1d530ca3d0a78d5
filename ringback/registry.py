"""Registry of the named queries and streaming jobs exposed by the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringback import models, plans, streaming
from ringback.streaming.answers import LatestAnswers
from ringback.streaming.calls import CallDispositions, CallIngest, HourlyCalls
from ringback.streaming.sales import SaleFollowUp, SerialAlerts
from ringback.streaming.sessions import RedialSessions

Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS = {
    "call-ingest": CallIngest,
    "call-dispositions": CallDispositions,
    "hourly-calls": HourlyCalls,
    "latest-answers": LatestAnswers,
    "redial-sessions": RedialSessions,
    "sale-follow-up": SaleFollowUp,
    "serial-alerts": SerialAlerts,
}


def discover_queries() -> dict[str, Query]:
    """Find public functions in the job packages whose first parameters are ``(spark, data_dir)``."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
