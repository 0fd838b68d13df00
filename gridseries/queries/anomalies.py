"""Queries for anomaly detection, detector tuning, and analysis of stored flags."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries import Inputs, Warehouse
from gridseries.metrics import DAY_AHEAD_FORECAST, LOAD
from gridseries.operators import flags, seasonal
from gridseries.operators.latest import (
    prune_keys_by_time_range,
    get_latest_for_metrics,
    get_latest_rows,
    get_latest_in_range,
)
from gridseries.operators.seasonal import DEFAULT_DETECTION, PER_SERIES_DETECTION
from gridseries.operators.supplied_forecasts import flag_residual_anomalies
from gridseries.plans import detection
from gridseries.queries.clock import NOW


def detect_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score the last day of load against its seasonal baseline, and return the stored flags."""
    warehouse = Warehouse.scratch(spark)
    detection.run_detection(Inputs(spark, data_dir).measurements, warehouse, now)
    return warehouse.anomalies.read().select(*seasonal.FLAG_COLUMNS)


def seasonal_baseline(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Publish the weekday and time-of-day baseline of every metric, and return it."""
    warehouse = Warehouse.scratch(spark)
    detection.publish_baseline(Inputs(spark, data_dir).measurements, warehouse, now)
    return warehouse.baseline.read()


def clipped_baseline(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute a load baseline without outliers, so that past anomalies do not inflate it."""
    return seasonal.baseline_without_outliers(Inputs(spark, data_dir).measurements, now)


def detect_series_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Detect the last day's anomalies, using a separate baseline per source and metric."""
    measurements = Inputs(spark, data_dir).measurements
    latest = get_latest_in_range(measurements, now - PER_SERIES_DETECTION.lookback, now)
    return seasonal.flag_each_series(latest, now)


def backfill_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Replay detection for each past day against its own baseline, and return the flags."""
    warehouse = Warehouse.scratch(spark)
    detection.run_backfill(
        Inputs(spark, data_dir).measurements, warehouse, first_day, last_day
    )
    return warehouse.backfilled_flags.read().drop("ts_month")


def anomaly_threshold_sweep(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count flagged rows for each combination of lookback, minimum sample size and threshold."""
    return seasonal.sweep_settings(Inputs(spark, data_dir).measurements, now)


def forecast_residual_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Flag the last day's loads with outlier residuals against the supplied day-ahead forecast."""
    measurements = Inputs(spark, data_dir).measurements
    pruned = prune_keys_by_time_range(
        measurements, now - DEFAULT_DETECTION.lookback, now
    )
    return flag_residual_anomalies(
        get_latest_for_metrics(pruned, LOAD, DAY_AHEAD_FORECAST), now
    )


def merge_new_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored flags, merge in newly posted ones, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    detection.run_flag_merge(warehouse, inputs.anomalies, inputs.anomaly_posts)
    return warehouse.distinct_flags.read().drop("ts_month", "posted_copies")


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored flags into episodes that an operator can act on."""
    return flags.group_into_episodes(Inputs(spark, data_dir).anomalies)


def anomalies_after_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each flagged reading is unchanged or has since been revised or withdrawn."""
    inputs = Inputs(spark, data_dir)
    return flags.reconcile_with_current_values(
        inputs.anomalies, get_latest_rows(inputs.measurements)
    )
