"""Resample the latest values onto regular time grids.

A source can report any number of rows per timestamp. After averaging onto a grid, the size of a
series depends on its time range (8,760 hours a year) rather than on data volume, which makes
per-source windows and models safe even for the largest source.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from gridseries.functions.instants import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    floor_to,
    start_of_day,
    period_index,
    period_start,
    utc_date,
)
from gridseries.metrics import FUELS, LOAD
from gridseries.operators.latest import SERIES_KEYS, filter_finite_values


def hourly_load(latest_df: DataFrame) -> DataFrame:
    """Return each source's mean load per UTC hour, as `hour_start` and `load_mw`."""
    return (
        filter_finite_values(latest_df, LOAD)
        .groupBy("source", floor_to("ts", HOUR).alias("hour_start"))
        .agg(avg("value").alias("load_mw"))
    )


def compute_rollups(latest_df: DataFrame) -> DataFrame:
    """Compute count, mean, min, max and peak time for each series by hour, day and month.

    Daily and monthly rollups reuse the hourly aggregates, so raw values are shuffled only once.
    """
    peak = struct("value", (-unix_micros("ts")).alias("earliness"), "ts")
    hourly_df = (
        filter_finite_values(latest_df)
        .groupBy(
            *SERIES_KEYS,
            lit("hour").alias("grain"),
            floor_to("ts", HOUR).alias("period_start"),
        )
        .agg(
            count("*").alias("value_count"),
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max(peak).alias("peak"),
        )
    )

    def build_period(grain: str, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    rollup_periods = array(
        build_period("day", floor_to("period_start", DAY)),
        build_period("month", start_of_day(trunc(utc_date("period_start"), "month"))),
    )
    daily_monthly_df = (
        hourly_df.withColumn("period", explode(rollup_periods))
        .groupBy(*SERIES_KEYS, "period.grain", "period.period_start")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("total").alias("total"),
            F.min("min_value").alias("min_value"),
            F.max("peak").alias("peak"),
        )
    )
    return hourly_df.unionByName(daily_monthly_df).select(
        *SERIES_KEYS,
        "grain",
        "period_start",
        "value_count",
        (col("total") / col("value_count")).alias("mean_value"),
        "min_value",
        col("peak.value").alias("max_value"),
        col("peak.ts").alias("peak_ts"),
    )


def resample_load(
    latest_df: DataFrame, step: timedelta = QUARTER_HOUR, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Resample each source's load to a fixed `step` between its first and last observation.

    Gaps of up to `max_gap` are linearly interpolated; longer gaps are marked as missing.
    """
    observed_df = (
        filter_finite_values(latest_df, LOAD)
        .groupBy("source", period_index("ts", step).alias("start"))
        .agg(avg("value").alias("load"))
    )
    source_window = Window.partitionBy("source").orderBy("start")
    start, load, span, offset = map(col, ("start", "load", "span", "offset"))
    grid_df = observed_df.withColumns(
        {
            "span": coalesce(lead(start).over(source_window) - start, lit(1)),
            "rise": lead(load).over(source_window) - load,
        }
    ).withColumn("offset", explode(sequence(lit(0), span - 1)))
    can_fill = span <= max_gap // step
    kind = (
        when(offset == 0, "observed")
        .when(can_fill, "interpolated")
        .otherwise("missing")
    )
    return grid_df.select(
        "source",
        period_start(start + offset, step).alias("ts"),
        when(offset == 0, load)
        .when(can_fill, load + col("rise") * offset / span)
        .alias("value"),
        kind.alias("kind"),
    )


def generation_mix(latest_df: DataFrame) -> DataFrame:
    """Compute each fuel's mean output and share of total generation per source and day."""
    means_df = (
        filter_finite_values(latest_df, *FUELS)
        .groupBy(
            "source", utc_date("ts").alias("data_day"), col("metric").alias("fuel")
        )
        .agg(count("*").alias("value_count"), avg("value").alias("mean_mw"))
    )
    total_generation = F.sum("mean_mw").over(Window.partitionBy("source", "data_day"))
    return means_df.withColumn("share", try_divide("mean_mw", total_generation))
