"""Registry of named queries, built from the public functions of the ``queries`` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.articles import queries as articles
from tallyard.plans.clusters import queries as clusters
from tallyard.plans.diaries import queries as diaries
from tallyard.plans.loads import queries as loads
from tallyard.plans.models import queries as models
from tallyard.plans.questions import queries as questions
from tallyard.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return query functions by name. Each takes a SparkSession and an input table directory."""
    return {
        name: function
        for module in (articles, questions, clusters, diaries, loads, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
