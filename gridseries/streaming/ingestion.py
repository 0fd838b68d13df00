"""Streaming ingestion. Input must land in arrival order.

Every timestamp adds new keys and corrections can be arbitrarily late, so per-key state could never
be evicted from a state store. The versions table holds the state instead: each micro-batch reads
only its own keys from it, using the same code as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridseries.functions.instants import MICROSECOND, as_utc
from gridseries.operators.logs import INGEST_INTERVAL
from gridseries.operators.seasonal import DEFAULT_DETECTION, DetectionSettings
from gridseries.plans.detection import run_due_detections
from gridseries.plans.ingestion import run_ingest_cycle, store_readings
from gridseries.plans.runs import track_run
from gridseries.sources.warehouse import Warehouse
from gridseries.streaming.runner import start_foreach_batch, wall_clock, with_heartbeat


def start_feed_ingest(
    pages: DataFrame, warehouse: Warehouse, every: timedelta | None = INGEST_INTERVAL
) -> StreamingQuery:
    """Append new and changed readings from a stream of overlapping feed pages to `measurements`."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        run_ingest_cycle(batch_df, warehouse, wall_clock())

    return start_foreach_batch(pages, process_batch, "feed_ingest", warehouse, every)


def start_service(
    pages: DataFrame,
    warehouse: Warehouse,
    first_run: datetime,
    last_run: datetime | None = None,
    every: timedelta | None = INGEST_INTERVAL,
    settings: DetectionSettings = DEFAULT_DETECTION,
    clock: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Ingest the feed and run anomaly detection every 15 minutes, starting at `first_run`.

    A long-running service runs the detections due according to `clock`, even without new pages.
    An `availableNow` run only covers those scheduled before the latest poll time, since more pages
    may arrive at or after that time. Call `run_due_detections` afterwards to run the rest.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        now = clock() if every else _get_cutoff_before_latest_poll(batch_df)
        if not batch_df.isEmpty():
            run_ingest_cycle(batch_df, warehouse, now)
        if now:
            run_due_detections(
                warehouse, first_run, min(now, as_utc(last_run or now)), settings
            )

    return start_foreach_batch(
        with_heartbeat(pages), process_batch, "service", warehouse, every
    )


def start_versioning(
    readings: DataFrame, warehouse: Warehouse, every: timedelta | None = INGEST_INTERVAL
) -> StreamingQuery:
    """Version posted readings and append the new versions to `posted_versions` with their `seq`."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with track_run("versioning") as report:
            store_readings(
                batch_df, warehouse.posted_versions, warehouse, batch_name, report
            )

    return start_foreach_batch(readings, process_batch, "versioning", warehouse, every)


def _get_cutoff_before_latest_poll(pages: DataFrame) -> datetime | None:
    latest_polled_at = pages.agg(F.max("polled_at")).toArrow()[0][0].as_py()
    return latest_polled_at and as_utc(latest_polled_at) - MICROSECOND
