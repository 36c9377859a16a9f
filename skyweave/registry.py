"""Registry of the queries that run on a data directory, keyed by the name the CLI exposes."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyweave.analytics import queries as analytics
from skyweave.changes import queries as changes
from skyweave.cleaning import queries as cleaning
from skyweave.graph import queries as graph
from skyweave.inspection import airlines, airports, countries, raw_files, routes
from skyweave.learning import queries as learning
from skyweave.plans import queries as plans
from skyweave.quality import queries as quality
from skyweave.streaming import queries as streaming

# Each public function in these modules takes a SparkSession and a data directory; all other parameters have defaults.
_MODULES = (
    *(cleaning, quality, plans, analytics, graph, learning, changes, streaming),
    *(raw_files, routes, airports, airlines, countries),
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def package_of(name: str) -> str:
    """Return the package that a query belongs to, such as ``cleaning``."""
    return QUERIES[name].__module__.split(".")[1]


def get_query_summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def get_query_options(name: str) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the session and the data directory."""
    return dict(list(inspect.signature(QUERIES[name]).parameters.items())[2:])
