"""Data quality checks for time series: gaps, freshness, stuck values and drift."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    lead,
    least,
    mode,
    struct,
    try_divide,
    when,
)

from gridseries.functions.instants import (
    HOUR,
    MICROSECOND,
    MINUTE,
    QUARTER_HOUR,
    WEEK,
    timestamp_literal,
    period_index,
    period_start,
    seconds_between,
    shift_timestamp,
)
from gridseries.metrics import LOAD
from gridseries.operators.latest import (
    SERIES_KEYS,
    filter_finite_values,
    filter_time_range,
)
from gridseries.operators.skew import (
    OrderedGroups,
    hot_group_filter,
    running_max,
    running_sum,
)
from gridseries.session import materialize

# Drift compares the last week with the rest of this span.
DRIFT_SPAN = 5 * WEEK


def find_reporting_gaps(
    latest_df: DataFrame, grid: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Find gaps in each series that exceed its most frequent reporting interval.

    Timestamps are floored to `grid` first, which also bounds a series' size by its time range.
    """
    ticks_df = (
        latest_df.filter(col("value").isNotNull())
        .select(*SERIES_KEYS, period_index("ts", grid).alias("tick"))
        .distinct()
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    tick, distance, step = map(col, ("tick", "distance", "step"))
    return (
        ticks_df.withColumn(
            "distance", lead(tick).over(series_window.orderBy(tick)) - tick
        )
        .withColumn("step", mode(distance, deterministic=True).over(series_window))
        .filter(distance > step)
        .select(
            *SERIES_KEYS,
            period_start(tick, grid).alias("last_before"),
            period_start(tick + distance, grid).alias("first_after"),
            (step * (grid // MINUTE)).alias("step_minutes"),
            (ceil(distance / step) - 1).alias("missing_steps"),
        )
    )


def compute_freshness(
    latest_df: DataFrame, now: datetime, stale_after: timedelta = 3 * HOUR
) -> DataFrame:
    """Compute the age at `now` of each series' newest non-null value, ignoring future rows."""
    is_valid = col("value").isNotNull() & (col("ts") <= timestamp_literal(now))
    lag = col("lag_minutes")
    return (
        latest_df.groupBy(*SERIES_KEYS)
        .agg(
            F.max("inserted_at").alias("last_inserted_at"),
            F.max(when(is_valid, col("ts"))).alias("last_ts"),
        )
        .withColumn(
            "lag_minutes",
            floor(seconds_between("last_ts", timestamp_literal(now)) / 60),
        )
        .withColumn("is_stale", lag.isNull() | (lag > stale_after // MINUTE))
    )


def find_stuck_values(
    latest_df: DataFrame,
    metric: str = LOAD,
    min_duration: timedelta = 3 * HOUR,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Find runs of at least `min_duration` in which a source reports a constant value."""
    # Averaging equal values can introduce floating-point error, which would end a run.
    mean = when(F.min("value") == F.max("value"), F.min("value")).otherwise(
        avg("value")
    )
    means_df = (
        filter_finite_values(latest_df, metric)
        .groupBy("source", "ts")
        .agg(mean.alias("value"))
    )
    points_df = materialize(means_df).withColumn("point", struct("ts", "value"))
    continues_run = (col("value") == col("before.value")) & (
        col("ts") <= shift_timestamp("before.ts", max_gap)
    )
    return (
        OrderedGroups.split(
            points_df, ["source"], ["ts"], hot_group_filter(points_df, ["source"])
        )
        .with_previous("before", "point")
        .with_running(
            first_ts=running_max(when(continues_run, None).otherwise(col("ts")))
        )
        .rows()
        .groupBy("source", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            F.min("value").alias("value"),
            count("*").alias("points"),
        )
        .filter(col("last_ts") >= shift_timestamp("first_ts", min_duration))
    )


def compute_drift(
    latest_df: DataFrame,
    now: datetime,
    recent_period: timedelta = WEEK,
    lookback: timedelta = DRIFT_SPAN,
    min_values: int = 20,
) -> DataFrame:
    """Compute each series' KS distance between `recent_period` and the rest of `lookback`."""
    keys = list(SERIES_KEYS)
    values_df = filter_time_range(
        filter_finite_values(latest_df), now - lookback, now - MICROSECOND
    )
    is_recent = col("ts") >= timestamp_literal(now - recent_period)
    values_df = materialize(
        values_df.select(*keys, "value", is_recent.alias("is_recent"))
    )
    hot_filter = hot_group_filter(values_df, keys)
    # Repartition by series so the histogram and its running totals share one shuffle.
    non_skewed_df = (
        values_df if hot_filter is None else values_df.filter(~hot_filter)
    ).repartition(*keys)
    histogram = build_two_sample_histogram(non_skewed_df, keys, col("is_recent"))
    distances_df = compute_ks_distance(histogram, keys, min_values)
    if hot_filter is None:
        return distances_df
    histogram = materialize(
        build_two_sample_histogram(values_df.filter(hot_filter), keys, col("is_recent"))
    )
    return distances_df.unionByName(
        compute_ks_distance(histogram, keys, min_values, hot_filter)
    )


def build_two_sample_histogram(
    df: DataFrame, keys: list[str], is_recent: Column
) -> DataFrame:
    """Count occurrences of each `value` per group in the `earlier` and `recent` samples."""
    return df.groupBy(*keys, "value").agg(
        count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent")
    )


def compute_ks_distance(
    histogram: DataFrame,
    keys: list[str],
    min_values: int,
    hot_filter: Column | None = None,
) -> DataFrame:
    """Compute sample sizes, means and the exact Kolmogorov-Smirnov distance for each group.

    `histogram` is the output of `build_two_sample_histogram`.
    """
    samples = ("earlier", "recent")
    earlier_cdf, recent_cdf = (try_divide(f"{s}_so_far", f"{s}_size") for s in samples)
    return (
        OrderedGroups.split(histogram, keys, ["value"], hot_filter)
        .with_running(
            **{f"{sample}_so_far": running_sum(col(sample)) for sample in samples}
        )
        .with_sums(**{f"{sample}_size": col(sample) for sample in samples})
        .rows()
        .groupBy(*keys)
        .agg(
            *(F.sum(sample).alias(f"{sample}_count") for sample in samples),
            *(_weighted_mean(sample).alias(f"{sample}_mean") for sample in samples),
            F.max(F.abs(earlier_cdf - recent_cdf)).alias("ks_distance"),
        )
        .filter(least("earlier_count", "recent_count") >= min_values)
    )


def _weighted_mean(weight_col: str) -> Column:
    return try_divide(F.sum(col("value") * col(weight_col)), F.sum(weight_col))
