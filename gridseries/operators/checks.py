"""Column-level data quality checks. All checks on a table are evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)


@dataclass(frozen=True)
class Check:
    """A named check on one column, defined by a predicate that is true for invalid values."""

    column: str
    name: str
    offends: Callable[[Column], Column]


def not_null(*columns: str) -> list[Check]:
    """Build checks that the columns contain no nulls. Empty strings pass."""
    return [Check(column, "not_null", isnull) for column in columns]


def accepted_values(values: Sequence[object], *columns: str) -> list[Check]:
    """Build checks that the columns contain only the given values or null."""
    return [
        Check(column, "accepted_values", lambda c: ~c.isin(*values))
        for column in columns
    ]


def failure_counts(checks: Sequence[Check]) -> Column:
    """Return an aggregate expression that counts failing rows per check as the array `failures`."""
    counts = (count_if(check.offends(col(check.column))) for check in checks)
    return array(*counts).alias("failures")


def check_report(
    model: str, group_counts: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Sum the `failure_counts` of any grouping of a model's rows into one row per check."""
    results = [
        struct(
            lit(model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            zeroifnull(F.sum(col("failures")[index])).alias("failures"),
        )
        for index, check in enumerate(checks)
    ]
    report = group_counts.agg(array(*results).alias("results")).select(
        inline("results")
    )
    return report.withColumn("passed", col("failures") == 0)


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of `failures` and whether it `passed`."""
    return check_report(model, df.agg(failure_counts(checks)), checks)
