"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skilltide.plans.api import queries as api
from skilltide.plans.demand import queries as demand
from skilltide.plans.feed import queries as feed
from skilltide.plans.learning import queries as learning
from skilltide.plans.live import queries as live
from skilltide.plans.maintenance import queries as maintenance
from skilltide.plans.postings import queries as postings

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (feed, postings, demand, api, maintenance, learning, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
