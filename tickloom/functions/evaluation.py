"""Helpers that prevent the optimiser from duplicating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Prevent a top-level column from being inlined into downstream filters and projections.

    Wraps the expression in a single-row generator, which acts as an optimisation barrier.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``expr`` so it is evaluated once, however many times ``body`` references it."""
    return transform(array(expr), body)[0]
