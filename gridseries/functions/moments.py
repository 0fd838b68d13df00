"""Partial aggregates that can be merged into a mean and a standard deviation.

Each partial holds the count `n`, the `mean`, the sum of squared deviations `m2`, the minimum `low`
and the maximum `high`. The parallel variance algorithm (Chan, Golub and LeVeque, 1979) avoids the
precision loss of raw sums of squares when values are large and close together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

MOMENTS = ("n", "mean", "m2", "low", "high")


def moment_aggregates(value_col: str) -> list[Column]:
    """Return the aggregate expressions that compute `MOMENTS` for `value_col`."""
    n = count(value_col)
    aggregates = (
        n,
        avg(value_col),
        var_pop(value_col) * n,
        F.min(value_col),
        F.max(value_col),
    )
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, MOMENTS)]


def merge_moments(partials: Column) -> Column:
    """Merge an array of partial aggregates into a struct of `samples`, `mean` and `std`.

    `std` is the sample standard deviation, or null with fewer than two distinct values.
    """

    def sum_partials(term: Callable[[Column], Column], finish=None) -> Column:
        return F.aggregate(partials, lit(0.0), lambda acc, p: acc + term(p), finish)

    samples = sum_partials(lambda p: p["n"])
    has_variance = array_min(partials["low"]) < array_max(partials["high"])

    def finalize_stats(value_sum: Column) -> Column:
        mean = try_divide(value_sum, samples)
        m2 = sum_partials(lambda p: p["m2"] + p["n"] * F.pow(p["mean"] - mean, 2))
        std = when(has_variance, sqrt(m2 / (samples - 1)))
        return struct(
            samples.cast("long").alias("samples"), mean.alias("mean"), std.alias("std")
        )

    return sum_partials(lambda p: p["n"] * p["mean"], finalize_stats)
