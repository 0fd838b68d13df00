"""Streaming pipeline monitoring: insert volume, source freshness and service logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from gridseries.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    timestamp_literal,
    period_index,
    shift_timestamp,
)
from gridseries.operators.logs import shipped_lines
from gridseries.plans.runs import batch_name_from_time
from gridseries.session import materialize
from gridseries.sources import schemas
from gridseries.sources.tables import create_empty_df
from gridseries.sources.warehouse import Warehouse
from gridseries.streaming.runner import (
    start,
    start_foreach_batch,
    wall_clock,
    with_heartbeat,
)

FRESHNESS_THRESHOLD = 3 * HOUR


def start_insert_volume(
    measurements: DataFrame, warehouse: Warehouse, every: timedelta | None = MINUTE
) -> StreamingQuery:
    """Count rows per five-minute window of ingestion time. Read the result with `insert_windows`.

    Each micro-batch appends partial counts, so the query is stateless and never drops late rows.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts_df = batch_df.groupBy(
            floor_to("inserted_at", 5 * MINUTE).alias("window_start")
        ).agg(
            count("*").alias("inserted_rows"),
            count_if(col("version") > 1).alias("revision_rows"),
            count_if(col("value").isNull()).alias("null_rows"),
            count_if(col("inserted_at") > shift_timestamp("ts", DAY)).alias(
                "late_rows"
            ),
        )
        warehouse.insert_windows.append(counts_df, batch_name)

    return start_foreach_batch(
        measurements, process_batch, "insert_volume", warehouse, every
    )


def insert_windows(warehouse: Warehouse) -> DataFrame:
    """Return the insert counts per window, summed across micro-batches."""
    counts_df = warehouse.insert_windows.read().drop("batch")
    sum_exprs = (
        F.sum(name).alias(name) for name in counts_df.columns if name != "window_start"
    )
    return counts_df.groupBy("window_start").agg(*sum_exprs)


def start_freshness_monitor(
    measurements: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = MINUTE,
    longest_silence: timedelta = FRESHNESS_THRESHOLD,
    clock: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Open an alert when a source becomes stale and close it when data resumes.

    Rows must arrive in ingestion order. A long-running stream checks `clock` on every trigger, so
    it alerts even when no source sends data. An `availableNow` run uses the latest ingestion time
    as the current time. Read the result with `read_freshness_alerts`.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        _update_freshness_state(
            batch_df, clock() if every else None, warehouse, batch_name, longest_silence
        )

    arrivals_df = with_heartbeat(measurements.select("source", "inserted_at"))
    return start_foreach_batch(
        arrivals_df, process_batch, "silence_watch", warehouse, every
    )


def advance_freshness_clock(
    warehouse: Warehouse,
    now: datetime,
    longest_silence: timedelta = FRESHNESS_THRESHOLD,
) -> None:
    """Open the alerts that are due at `now`. Call it between runs of the stream."""
    empty_df = create_empty_df(warehouse.spark, schemas.MEASUREMENTS)
    _update_freshness_state(
        empty_df, now, warehouse, batch_name_from_time("clock", now), longest_silence
    )


def read_freshness_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all freshness alerts. `resumed_at` is null for open alerts.

    An alert is excluded if later data shows that its source met the freshness threshold.
    """
    grouped_events = warehouse.silence_events.read().groupBy(
        "source", "silent_since", "alert_at"
    )
    alerts_df = grouped_events.agg(F.max("resumed_at").alias("resumed_at"))
    resumed_at = col("resumed_at")
    return alerts_df.filter(resumed_at.isNull() | (resumed_at > col("alert_at")))


def start_log_shipping(
    logs: DataFrame, warehouse: Warehouse, every: timedelta | None = MINUTE
) -> StreamingQuery:
    """Append log lines labelled for shipping to `shipped_lines`, including late arrivals."""
    lines_df = shipped_lines(logs).fillna({"container": ""})
    return start(
        warehouse.shipped_lines.sink(lines_df), "log_shipping", warehouse, every
    )


def _update_freshness_state(
    batch_df: DataFrame,
    now: datetime | None,
    warehouse: Warehouse,
    batch_name: str,
    threshold: timedelta,
) -> None:
    """Write this batch's alert open and close events, then each source's last arrival time."""
    if warehouse.last_deliveries.has(batch_name):
        return
    # Gaps within a period cannot exceed the threshold, so only its first and last arrivals matter.
    periods_df = batch_df.groupBy(
        "source", period_index("inserted_at", threshold).alias("period")
    ).agg(
        F.min("inserted_at").alias("first_at"),
        F.max("inserted_at").alias("last_at"),
        lit(False).alias("alerted"),
    )
    # State from earlier batches has a null period, so it sorts first.
    source_window = Window.partitionBy("source").orderBy("period")
    gaps_df = materialize(
        warehouse.last_deliveries.read()
        .unionByName(periods_df, allowMissingColumns=True)
        .withColumn("resumed_at", lead("first_at").over(source_window))
        .withColumn("alert_at", shift_timestamp("last_at", threshold))
    )
    current_time = (
        timestamp_literal(now) if now else gaps_df.agg(F.max("last_at")).scalar()
    )
    is_overdue = coalesce("resumed_at", current_time) > col("alert_at")
    is_ongoing = col("resumed_at").isNull()
    events_df = gaps_df.filter(when(col("alerted"), ~is_ongoing).otherwise(is_overdue))
    warehouse.silence_events.append(
        events_df.withColumnRenamed("last_at", "silent_since"), batch_name
    )
    state_df = gaps_df.filter(is_ongoing).withColumn(
        "alerted", col("alerted") | is_overdue
    )
    warehouse.last_deliveries.replace(state_df, batch_name)
