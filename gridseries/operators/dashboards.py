"""Queries for the ingestion monitoring dashboard panels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from gridseries.functions.instants import timestamp_literal
from gridseries.metrics import LOAD, SUPPLIED_FORECASTS
from gridseries.operators.records import metric_columns


def rows_per_load(measurements: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count rows per exact ingestion timestamp within a range, oldest first."""
    return (
        measurements.filter(
            col("inserted_at").between(timestamp_literal(start), timestamp_literal(end))
        )
        .groupBy("inserted_at")
        .agg(count("*").alias("inserted_rows"))
        .orderBy("inserted_at")
    )


def pivot_latest_metrics(
    measurements: DataFrame,
    metrics: Sequence[str] = (LOAD, *SUPPLIED_FORECASTS),
    max_timestamps: int = 1_000,
) -> DataFrame:
    """Pivot each metric's maximum across versions and sources for the latest timestamps with data."""
    return (
        measurements.filter(col("value").isNotNull())
        .groupBy("ts")
        .agg(*metric_columns(metrics))
        .orderBy(desc("ts"))
        .limit(max_timestamps)
    )
