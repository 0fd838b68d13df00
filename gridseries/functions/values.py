"""Cleaning, parsing and summarising measured values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    isnan,
    lit,
    nanvl,
    stddev_samp,
    try_divide,
    when,
)

_WHITESPACE = " \t\n\r\f\v\N{NO-BREAK SPACE}"
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace from `text`."""
    return btrim(text, lit(_WHITESPACE))


def parse_decimal(text: Column) -> Column:
    """Trim a decimal string and parse it as a double, returning null for invalid input.

    The regex rejects values that a plain cast would accept, such as `1d` and `0x1p3`.
    """
    trimmed = trim_whitespace(text)
    return when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def parse_float(text: Column) -> Column:
    """Parse a string like `parse_decimal`, also accepting infinities and NaN."""
    trimmed = trim_whitespace(text)
    return (
        when(trimmed.rlike(r"(?i)^[+-]?nan\z"), math.nan)
        .when(trimmed.rlike(r"(?i)^[+-]?inf(?:inity)?\z"), trimmed.try_cast("double"))
        .otherwise(parse_decimal(text))
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def stddev_or_null(value: Column | str) -> Column:
    """Return the group's sample standard deviation, or null with fewer than two distinct values.

    Compares the minimum and maximum because floating-point error can give a constant series a
    tiny standard deviation, which would turn any change into a huge z-score.
    """
    return when(F.min(value) < F.max(value), stddev_samp(value))


def zscore(
    value_col: str = "value", mean_col: str = "mean", std_col: str = "std"
) -> Column:
    """Return the z-score, or null if the standard deviation is null or zero."""
    return try_divide(col(value_col) - col(mean_col), col(std_col))


def meets_threshold(score: Column | str, threshold: Column | float) -> Column:
    """Return whether `abs(score) >= threshold`, excluding NaN, which Spark orders highest."""
    return (F.abs(score) >= threshold) & ~isnan(score)
