"""Queries that run the streaming jobs over recorded tables.

Each query replays a table through a stream in several batches, restarting the stream from its
checkpoint for each batch, and returns the final contents of the sink table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridseries import Inputs, Warehouse
from gridseries.functions.instants import DAY
from gridseries.operators.latest import STORED_COLUMNS, filter_as_of
from gridseries.operators.logs import DETECTION_INTERVAL, count_by_level
from gridseries.operators.seasonal import FLAG_COLUMNS
from gridseries.plans.detection import publish_baseline, run_due_detections
from gridseries.plans.ingestion import import_anomalies
from gridseries.queries.clock import NOW
from gridseries.queries.ingestion import read_added_versions, create_seeded_warehouse
from gridseries.streaming import current, health, ingestion, scoring
from gridseries.streaming.runner import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a copy of the store and return the new versions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    _replay(inputs.feed_pages, "polled_at", ingestion.start_feed_ingest, warehouse)
    return read_added_versions(warehouse)


def stream_ingest_and_detect(
    spark: SparkSession, data_dir: str, start: datetime = NOW, end: datetime = NOW + DAY
) -> DataFrame:
    """Run ingestion with detection scheduled from `start` to `end`, and return all anomalies."""
    inputs = Inputs(spark, data_dir)
    first_run = start + DETECTION_INTERVAL
    warehouse = create_seeded_warehouse(inputs)
    import_anomalies(inputs.anomalies, warehouse)
    start_query = partial(ingestion.start_service, first_run=first_run, last_run=end)
    _replay(inputs.feed_pages, "polled_at", start_query, warehouse)
    run_due_detections(warehouse, first_run, end)
    return warehouse.anomalies.read().select(*FLAG_COLUMNS, "inserted_at")


def stream_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign versions to the stream of posted readings, including late-arriving corrections."""
    readings = Inputs(spark, data_dir).readings
    warehouse = Warehouse.scratch(spark)
    _replay(readings, "received_at", ingestion.start_versioning, warehouse)
    versions = warehouse.posted_versions.read()
    return versions.select("ukey", "version", "seq", "ts", "source", "metric", "value")


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous load rows against the baseline as of their insertion time."""
    measurements = Inputs(spark, data_dir).measurements
    warehouse = Warehouse.scratch(spark)
    _replay(measurements, "inserted_at", scoring.start_detection, warehouse)
    return warehouse.anomalies.read().select(
        "ts",
        "source",
        "ukey",
        "version",
        "inserted_at",
        "value",
        "zscore",
        "mean",
        "std",
    )


def stream_score_readings(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score posted load readings on arrival against the baseline published at `now`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publish_baseline(inputs.measurements, warehouse, now)
    _replay(inputs.readings, "received_at", scoring.start_reading_scores, warehouse)
    return warehouse.reading_scores.read()


def stream_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the latest row per key from the measurements stream."""
    measurements = Inputs(spark, data_dir).measurements
    warehouse = Warehouse.scratch(spark)
    start_query = partial(current.start_current_tables, with_daily_actuals=False)
    _replay(measurements, "inserted_at", start_query, warehouse)
    return warehouse.live_latest.read().select(*STORED_COLUMNS, "rows_seen")


def stream_daily_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain daily counts. Revisions are not counted as new data."""
    measurements = Inputs(spark, data_dir).measurements
    warehouse = Warehouse.scratch(spark)
    _replay(measurements, "inserted_at", current.start_current_tables, warehouse)
    return warehouse.live_actuals.read().drop("data_month")


def stream_insert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, revisions, withdrawals and late rows per five-minute window."""
    measurements = Inputs(spark, data_dir).measurements
    warehouse = Warehouse.scratch(spark)
    _replay(measurements, "inserted_at", health.start_insert_volume, warehouse)
    return health.insert_windows(warehouse)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming load rows to the day-ahead forecasts inserted within 48 hours of them."""
    measurements = Inputs(spark, data_dir).measurements
    warehouse = Warehouse.scratch(spark)
    _replay(measurements, "inserted_at", scoring.start_forecast_errors, warehouse)
    return warehouse.forecast_errors.read().drop("batch")


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return freshness alerts up to `now` for sources that sent no data for over three hours."""
    measurements = Inputs(spark, data_dir).measurements
    warehouse = Warehouse.scratch(spark)
    _replay(
        filter_as_of(measurements, now),
        "inserted_at",
        health.start_freshness_monitor,
        warehouse,
    )
    health.advance_freshness_clock(warehouse, now)
    return health.read_freshness_alerts(warehouse)


def stream_log_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the labelled logs into a daily table, and count its lines by hour and level."""
    logs = Inputs(spark, data_dir).container_logs
    warehouse = Warehouse.scratch(spark)
    _replay(logs, "ts", health.start_log_shipping, warehouse)
    return count_by_level(warehouse.shipped_lines.read())


def _replay(
    rows: DataFrame,
    time_column: str,
    start: Callable[..., StreamingQuery],
    warehouse: Warehouse,
) -> None:
    replay(rows, time_column, lambda stream: start(stream, warehouse, every=None))
