"""Maintain latest values and daily counts from measurements that may arrive out of order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridseries.functions.instants import month_number
from gridseries.operators.coverage import daily_actuals
from gridseries.operators.logs import INGEST_INTERVAL
from gridseries.plans.maintenance import upsert_latest
from gridseries.sources.warehouse import Warehouse
from gridseries.streaming.runner import start_foreach_batch


def start_current_tables(
    measurements: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = INGEST_INTERVAL,
    with_daily_actuals: bool = True,
) -> StreamingQuery:
    """Upsert each micro-batch into `live_latest` and recompute affected days in `live_actuals`."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        upsert_latest(warehouse.live_latest, batch_df, batch_name)
        if with_daily_actuals:
            _recompute_daily_actuals(warehouse, batch_name)

    return start_foreach_batch(
        measurements, process_batch, "current_tables", warehouse, every
    )


def _recompute_daily_actuals(warehouse: Warehouse, batch_name: str) -> None:
    """Fully recompute the changed days, so superseded rows and now-empty groups are dropped."""
    days = list(
        map(date.fromisoformat, warehouse.live_latest.partitions_of(batch_name))
    )
    months = set(map(month_number, days))
    updated_df = daily_actuals(warehouse.live_latest.read(days))
    unchanged_df = warehouse.live_actuals.read(months).filter(
        ~col("data_day").isin(days)
    )
    warehouse.live_actuals.replace(
        updated_df.union(unchanged_df.select(*updated_df.columns)), batch_name, months
    )
