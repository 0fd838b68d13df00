"""Approximate percentiles and distinct counts using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from gridseries.functions.instants import DAY, WEEK, seconds_between, utc_date
from gridseries.metrics import SUPPLIED_FORECASTS
from gridseries.operators.latest import filter_finite_values

# The relative rank error of a percentile is at most 1/2,000.
_PERCENTILE_ACCURACY = 2_000
# 2^14 registers give a standard error of 0.8% with an 8 KB sketch.
_HLL_PRECISION = 14


def daily_value_percentiles(latest: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each metric's latest values per day."""
    return (
        filter_finite_values(latest)
        .groupBy("metric", utc_date("ts").alias("data_day"))
        .agg(count("*").alias("value_count"), *_percentiles("value", 1, 50, 99))
    )


def arrival_delays(measurements: DataFrame) -> DataFrame:
    """Summarise the seconds from event time to first ingestion per source, excluding forecasts."""
    arrivals = (
        measurements.filter(~col("metric").isin(*SUPPLIED_FORECASTS))
        .groupBy("ukey")
        .agg(F.min(struct("inserted_at", "ts", "source")).alias("first"))
        .withColumn("delay", floor(seconds_between("first.ts", "first.inserted_at")))
    )
    return arrivals.groupBy("first.source").agg(
        count("*").alias("key_count"),
        F.max("delay").alias("max_delay"),
        *_percentiles("delay", 50, 95, 99),
    )


def estimate_distinct_keys(measurements: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct key counts for each load day.

    One scan builds a HyperLogLog sketch per day, so the window processes only one row per day.
    """
    daily_sketches = measurements.groupBy(
        utc_date("inserted_at").alias("load_day")
    ).agg(
        count("*").alias("stored_rows"),
        hll_sketch_agg(xxhash64("ukey"), _HLL_PRECISION).alias("sketch"),
    )

    def estimate_distinct_since(day_offset: int) -> Column:
        frame = Window.orderBy(unix_date("load_day")).rangeBetween(
            day_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(frame))

    return daily_sketches.select(
        "load_day",
        "stored_rows",
        hll_sketch_estimate("sketch").alias("keys_day"),
        estimate_distinct_since(1 - WEEK // DAY).alias("keys_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("keys_total"),
    )


def _percentiles(column: str, *percents: int) -> list[Column]:
    values = percentile_approx(
        column, [p / 100 for p in percents], _PERCENTILE_ACCURACY
    )
    return [values[i].alias(f"p{percent:02d}") for i, percent in enumerate(percents)]
