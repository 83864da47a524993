"""Registry of all jobs that run on a directory of marketplace tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowtide.plans.changelog import queries as changelog
from rowtide.plans.documents import queries as documents
from rowtide.plans.listings import queries as listings
from rowtide.plans.replication import queries as replication
from rowtide.plans.steps import queries as steps

# Takes a SparkSession, the data directory and any query-specific parameters.
Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules in definition order."""
    return {
        name: member
        for module in (replication, changelog, documents, listings, steps)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return the query-specific parameters and their defaults."""
    _, _, *query_params = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in query_params}
