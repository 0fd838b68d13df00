"""Data quality and monitoring queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries import Inputs, Warehouse
from gridseries.functions.instants import DAY
from gridseries.metrics import BREAKDOWN_METRICS, LOAD
from gridseries.operators import logs, quality, records, sketches
from gridseries.operators.latest import (
    filter_as_of,
    get_latest_for_metrics,
    get_latest_rows,
    get_latest_in_range,
)
from gridseries.plans.monitoring import run_monitoring
from gridseries.queries.clock import NOW


def intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that daily coverage misses, measured in each series' reporting interval."""
    return quality.find_reporting_gaps(
        get_latest_rows(Inputs(spark, data_dir).measurements)
    )


def series_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report the age of each series' latest non-null value as of `now` and flag stale series."""
    return quality.compute_freshness(
        get_latest_rows(filter_as_of(Inputs(spark, data_dir).measurements, now)), now
    )


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three hours in which a source's load is constant."""
    return quality.find_stuck_values(
        get_latest_for_metrics(Inputs(spark, data_dir).measurements, LOAD)
    )


def breakdown_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a fuel's total differs from the sum of its components."""
    measurements = Inputs(spark, data_dir).measurements
    return records.breakdown_mismatches(
        get_latest_for_metrics(measurements, *BREAKDOWN_METRICS)
    )


def distribution_drift(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Measure each series' distribution drift between the last week and the prior four weeks."""
    measurements = Inputs(spark, data_dir).measurements
    return quality.compute_drift(
        get_latest_in_range(measurements, now - quality.DRIFT_SPAN, now), now
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles per metric, for setting plausibility thresholds."""
    return sketches.daily_value_percentiles(
        get_latest_rows(Inputs(spark, data_dir).measurements)
    )


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ingestion latency percentiles per source."""
    return sketches.arrival_delays(Inputs(spark, data_dir).measurements)


def approx_keys_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys written per ingestion day, per week and cumulatively."""
    return sketches.estimate_distinct_keys(Inputs(spark, data_dir).measurements)


def cycle_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily run statistics for the scheduled jobs from their summary log lines."""
    return logs.daily_run_health(Inputs(spark, data_dir).container_logs)


def monitoring_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW, runs: int = 3
) -> DataFrame:
    """Run monitoring daily up to `now` and return opened, repeated and resolved alert events."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = inputs.measurements, inputs.anomalies, inputs.container_logs
    for days_ago in reversed(range(runs)):
        run_monitoring(*tables, warehouse, now - days_ago * DAY)
    return warehouse.alert_events.read().drop("batch")
