"""Helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested job parameter as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, which would split or scan a
    long text several times. A generator acts as a pushdown barrier for those filters.
    """
    return F.explode_outer(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
