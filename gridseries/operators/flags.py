"""Deduplicate, group and reconcile anomaly flags, which overlapping detection runs duplicate."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from gridseries.functions.instants import HOUR, period_index, shift_timestamp
from gridseries.functions.values import nan_to_null
from gridseries.operators.latest import SERIES_KEYS
from gridseries.operators.skew import (
    OrderedGroups,
    hot_group_filter,
    running_max,
    running_min,
)
from gridseries.session import materialize

STORED, POSTED = "stored", "posted"

_SERIES_TIMESTAMP_KEY = ("ts", *SERIES_KEYS)
_SCORE_COLUMNS = ("zscore", "mean", "std", "threshold")
_PROVENANCE = {"post_id": "bigint", "ukey": "string", "version": "bigint"}


def with_provenance(flags: DataFrame) -> DataFrame:
    """Add missing provenance columns as nulls to match the anomalies table schema."""
    missing_columns = {
        name: dtype for name, dtype in _PROVENANCE.items() if name not in flags.columns
    }
    return flags.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )


def prepare_for_deduplication(flags: DataFrame, origin: str) -> DataFrame:
    """Project flags to the schema that `deduplicate_flags` takes and returns."""
    return flags.select(
        *_SERIES_TIMESTAMP_KEY,
        nan_to_null("value").alias("value"),
        *_SCORE_COLUMNS,
        "inserted_at",
        lit(origin).alias("origin"),
        lit(1).cast("long").alias("copies"),
        lit(origin == POSTED).cast("long").alias("posted_copies"),
    )


def deduplicate_flags(flags: DataFrame, recounting: bool = False) -> DataFrame:
    """Keep the earliest stored flag per reading, falling back to the earliest posted one.

    With `recounting`, stored counts come from snapshots of the same growing table, so their
    maximum is used instead of their sum. Posted counts are always summed.
    """
    stored_copies = (F.max if recounting else F.sum)(
        col("copies") - col("posted_copies")
    )
    is_posted = (col("origin") == POSTED).alias("is_posted")
    deduplicated = flags.groupBy(*_SERIES_TIMESTAMP_KEY, "value").agg(
        F.min(struct(is_posted, "inserted_at", *_SCORE_COLUMNS, "origin")).alias(
            "kept"
        ),
        (stored_copies + F.sum("posted_copies")).alias("copies"),
        F.sum("posted_copies").alias("posted_copies"),
    )
    flag_columns = (
        f"kept.{name}" for name in (*_SCORE_COLUMNS, "inserted_at", "origin")
    )
    return deduplicated.select(
        *_SERIES_TIMESTAMP_KEY, "value", *flag_columns, "copies", "posted_copies"
    )


def group_into_episodes(anomalies: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each series' flags into episodes, splitting at gaps longer than `max_gap`.

    Flags within one period of that length always share an episode, so they are pre-aggregated
    and the window over each series processes at most one row per period.
    """
    abs_zscore = nan_to_null(F.abs("zscore")).alias("strength")
    peak = struct(abs_zscore, (-unix_micros("ts")).alias("earliness"), "zscore", "ts")
    periods = anomalies.groupBy(
        *SERIES_KEYS, period_index("ts", max_gap).alias("period")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct("ts").alias("instants"),
        count("*").alias("stored_rows"),
        F.max(peak).alias("peak"),
        F.min("inserted_at").alias("first_flagged_at"),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("period")
    is_after_gap = col("first_ts") > shift_timestamp(
        lag("last_ts").over(series_window), max_gap
    )
    return (
        periods.withColumn("after_gap", is_after_gap)
        .withColumn("episode", count_if("after_gap").over(series_window))
        .groupBy(*SERIES_KEYS, "episode")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("instants").alias("instants"),
            F.sum("stored_rows").alias("stored_rows"),
            F.max("peak")["ts"].alias("peak_ts"),
            F.max("peak")["zscore"].alias("peak_zscore"),
            F.min("first_flagged_at").alias("first_flagged_at"),
        )
        .drop("episode")
    )


def reconcile_with_current_values(anomalies: DataFrame, latest: DataFrame) -> DataFrame:
    """Match each flagged reading to the nearest current value at its timestamp and add a `status`.

    A source that relays many perimeters has many flags and values per timestamp. To avoid a
    many-to-many join, both are sorted together and each flag takes the closer adjacent value.
    """
    keys = list(_SERIES_TIMESTAMP_KEY)
    flagged = (
        anomalies.filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"))
    )
    current = latest.join(flagged, keys, "left_semi")
    combined = materialize(
        flagged.unionByName(
            current.select(*keys, "value").distinct(), allowMissingColumns=True
        )
    )
    is_current = col("copies").isNull()
    value, below, above = map(col, ("value", "below", "above"))
    candidate = when(is_current, value)
    flags = (
        OrderedGroups.split(
            combined, keys, ["value", "copies"], hot_group_filter(combined, keys)
        )
        .with_running(below=running_max(candidate), matched=running_max(is_current))
        .with_running(above=running_min(candidate), backwards=True)
        .rows()
        .filter(~is_current)
    )
    status = (
        when(below == value, "standing")
        .when(below.isNotNull() | above.isNotNull(), "revised")
        .when(col("matched"), "withdrawn")
        .otherwise("unmatched")
    )
    above_is_nearer = below.isNull() | (
        (below != value) & (above - value < value - below)
    )
    return flags.select(
        *keys,
        value.alias("flagged_value"),
        "copies",
        status.alias("status"),
        when(above_is_nearer, above).otherwise(below).alias("current_value"),
    )
