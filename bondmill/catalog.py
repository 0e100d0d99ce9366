"""Registry of built-in queries by name. Each takes a SparkSession and a table directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bondmill.plans.audits import queries as audits
from bondmill.plans.bi import queries as bi
from bondmill.plans.branch_files import queries as branch_files
from bondmill.plans.estimates import queries as estimates
from bondmill.plans.models import queries as models
from bondmill.plans.portfolio import queries as portfolio
from bondmill.plans.rates import queries as rates
from bondmill.plans.report import queries as report
from bondmill.plans.synthetic import queries as synthetic
from bondmill.plans.warehouse import queries as warehouse
from bondmill.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    warehouse,
    bi,
    report,
    rates,
    branch_files,
    audits,
    portfolio,
    estimates,
    models,
    synthetic,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
