"""Registry of the library's public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coldaisle.analytics import queries as analytics
from coldaisle.models import queries as models
from coldaisle.plans import queries as plans
from coldaisle.quality import queries as quality
from coldaisle.reports import queries as reports
from coldaisle.sources import queries as sources
from coldaisle.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (sources, plans, reports, streaming, quality, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
