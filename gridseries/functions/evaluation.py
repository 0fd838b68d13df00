"""Helpers that evaluate an expensive expression, such as a parse, only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines a derived column's expression into the filter. Passing the value
    through a generator blocks the pushdown.
    """
    return explode(array(expression))


def bind(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expression)`, evaluating the expression once even if `func` reuses it."""
    return transform(array(expression), func)[0]
