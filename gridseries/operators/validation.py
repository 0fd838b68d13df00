"""Validation rules applied to readings and anomaly flags before they are stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
)

from gridseries.functions.evaluation import evaluate_once
from gridseries.functions.instants import SLOT_COLUMNS, parse_iso_timestamp
from gridseries.functions.keys import business_key
from gridseries.functions.values import nan_to_null
from gridseries.operators.skew import lookup_join

# Required fields. Empty strings are accepted, and `value` is always nullable.
READING_FIELDS = ("ts", "source", "metric", "perimetre", "nature")
FLAG_FIELDS = (
    "ts",
    "source",
    "metric",
    "zscore",
    "mean",
    "std",
    "threshold",
    *SLOT_COLUMNS,
)

_SLOT_MAXIMA = {"dow": 6, "hour": 23, "minute": 59}


class InvalidInputError(ValueError):
    """Raised on invalid input when a job is configured to fail rather than quarantine it."""


def validation_errors(fields: Sequence[str], parsed_ts: Column) -> Column:
    """Build an array of (field_name, problem) for missing, malformed or out-of-range fields."""

    def validate_field(name: str) -> Column:
        error = when(col(name).isNull(), "missing")
        if name == "ts":
            error = error.when(parsed_ts.isNull(), "malformed")
        if name in _SLOT_MAXIMA:
            error = error.when(
                ~col(name).between(0, _SLOT_MAXIMA[name]), "out_of_range"
            )
        return struct(lit(name).alias("field_name"), error.alias("problem"))

    return F.filter(
        array(*map(validate_field, fields)), lambda entry: entry["problem"].isNotNull()
    )


def accepted_readings(readings: DataFrame) -> DataFrame:
    """Return valid posted readings, cleaned and keyed, with `seq` as their `position`."""
    return _filter_accepted(readings, READING_FIELDS).select(
        "ts",
        "source",
        "metric",
        "value",
        _build_ukey("perimetre"),
        "inserted_at",
        col("seq").alias("position"),
    )


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Return invalid posted readings unchanged, with their invalid fields listed in `faults`."""
    invalid_fields = array_join("problems.field_name", ",")
    return (
        _filter_rejected(readings, READING_FIELDS)
        .withColumn("faults", invalid_fields)
        .drop("problems")
    )


def rejection_report(readings: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each rejected reading with the total and rejected row counts of its request."""
    rejected_counts = rejected.groupBy("batch_id").agg(
        count("*").alias("batch_rejected")
    )
    batch_sizes = readings.groupBy("batch_id").agg(count("*").alias("batch_rows"))
    return lookup_join(
        rejected, batch_sizes.join(rejected_counts, "batch_id"), ["batch_id"]
    ).select("seq", "batch_id", "faults", "batch_rows", "batch_rejected")


def accepted_posts(posts: DataFrame) -> DataFrame:
    """Return valid posted flags, cleaned, as rows for the anomalies table."""
    return _filter_accepted(posts, FLAG_FIELDS)


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Return invalid posted flags unchanged, with their validation errors in `problems`."""
    return _filter_rejected(posts, FLAG_FIELDS)


def validate_input(parsed: DataFrame) -> DataFrame:
    """Set `fault` on incomplete readings from parsed pages or archives, and add `ukey`.

    In pages and archives the source is also the perimeter.
    """
    no_source = col("source").isNull()
    no_nature = col("nature").isNull()
    missing_field_error = when(no_source, "no_source").when(no_nature, "no_nature")
    return parsed.withColumns(
        {"fault": coalesce("fault", missing_field_error), "ukey": _build_ukey("source")}
    )


def accepted_input(validated: DataFrame) -> DataFrame:
    """Return the valid readings from `validate_input`, with their input order as `position`."""
    order_col = "input_order" if "input_order" in validated.columns else "input_id"
    return validated.filter(col("fault").isNull()).select(
        "ts",
        "source",
        "metric",
        "value",
        "ukey",
        col("arrived_at").alias("inserted_at"),
        struct(order_col, "item_no").alias("position"),
    )


def rejected_input(validated: DataFrame) -> DataFrame:
    """Return the unparseable input and invalid readings from `validate_input`."""
    return validated.filter(col("fault").isNotNull()).drop("ukey")


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise `InvalidInputError` if any row was rejected."""
    if example := rejected.first():
        raise InvalidInputError(f"the input has invalid rows, such as {example}")


def _build_ukey(perimeter_col: str) -> Column:
    key = business_key(col("ts"), col("metric"), col("nature"), col(perimeter_col))
    return key.alias("ukey")


def _validate_posted(posted: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = posted.withColumn(
        "parsed_ts", evaluate_once(parse_iso_timestamp(col("ts")))
    )
    return parsed.withColumn("problems", validation_errors(fields, col("parsed_ts")))


def _filter_accepted(posted: DataFrame, fields: Sequence[str]) -> DataFrame:
    return (
        _validate_posted(posted, fields)
        .filter(size("problems") == 0)
        .withColumns({"ts": col("parsed_ts"), "value": nan_to_null("value")})
        .withColumnRenamed("received_at", "inserted_at")
        .drop("parsed_ts", "problems")
    )


def _filter_rejected(posted: DataFrame, fields: Sequence[str]) -> DataFrame:
    return (
        _validate_posted(posted, fields).filter(size("problems") > 0).drop("parsed_ts")
    )
