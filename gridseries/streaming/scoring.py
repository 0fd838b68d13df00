"""Streaming anomaly scoring and forecast error calculation for grid load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from gridseries.functions.instants import HOUR, MICROSECOND, MINUTE, shift_timestamp
from gridseries.functions.values import meets_threshold
from gridseries.metrics import DAY_AHEAD_FORECAST, LOAD
from gridseries.operators.flags import with_provenance
from gridseries.operators.latest import filter_finite_values
from gridseries.operators.logs import DETECTION_INTERVAL, DETECTION_JOB
from gridseries.operators.records import RECORD, with_key_fields
from gridseries.operators.seasonal import DEFAULT_DETECTION, DetectionSettings, score
from gridseries.operators.sieve import BloomFilter
from gridseries.operators.skew import salted_join
from gridseries.operators.trailing import flag_on_arrival, value_summaries
from gridseries.operators.validation import accepted_readings
from gridseries.plans.runs import track_run
from gridseries.sources.tables import BY_MONTH
from gridseries.sources.warehouse import Warehouse
from gridseries.streaming.runner import start, start_foreach_batch


def start_detection(
    measurements: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DETECTION_INTERVAL,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> StreamingQuery:
    """Score each row once against previously ingested rows and append outliers to `anomalies`.

    Rows must arrive in ingestion order. History is kept as per-timestamp aggregates, not raw rows.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with track_run(DETECTION_JOB) as report:
            batch_start = batch_df.agg(F.min("inserted_at")).scalar()
            history_df = warehouse.value_summaries.read().filter(
                (col("batch") < batch_name)
                & (col("ts") >= shift_timestamp(batch_start, -settings.lookback))
            )
            anomalies_df = flag_on_arrival(batch_df, history_df, settings)
            report.rows_written = warehouse.anomalies.append(
                with_provenance(anomalies_df), batch_name
            )
            warehouse.value_summaries.append(value_summaries(batch_df), batch_name)

    finite_df = filter_finite_values(measurements, settings.metric)
    return start_foreach_batch(finite_df, process_batch, "detection", warehouse, every)


def start_reading_scores(
    readings: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = MINUTE,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> StreamingQuery:
    """Score valid posted readings against the current baseline and write to `reading_scores`."""
    baseline_df = (
        warehouse.baseline.read()
        .filter(col("metric") == settings.metric)
        .drop("metric")
    )
    scores_df = score(
        filter_finite_values(accepted_readings(readings), settings.metric), baseline_df
    )
    is_anomaly = coalesce(meets_threshold("zscore", settings.threshold), lit(False))
    scores_df = scores_df.withColumnRenamed("position", "seq").withColumn(
        "is_anomaly", is_anomaly
    )
    return start(
        warehouse.reading_scores.sink(scores_df), "reading_scores", warehouse, every
    )


def start_forecast_errors(
    measurements: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = MINUTE,
    longest_wait: timedelta = 48 * HOUR,
) -> StreamingQuery:
    """Join each load row to all matching day-ahead forecasts and append to `forecast_errors`.

    Ingestion times must be within `longest_wait` of each other, but rows may arrive out of order
    and arbitrarily late. Rows are buffered in a table, from which each micro-batch reads only the
    relevant ingestion-time range within its own month partitions.
    """
    buffer_table = warehouse.pairable_rows
    metric_aliases = {LOAD: "actual", DAY_AHEAD_FORECAST: "forecast"}

    def select_join_side(df: DataFrame, metric: str, batch_name: str) -> DataFrame:
        alias = metric_aliases[metric]
        return df.filter(col("metric") == metric).select(
            *RECORD,
            "row_no",
            col("value").alias(alias),
            col("version").alias(f"{alias}_version"),
            unix_micros("inserted_at").alias(f"{alias}_at"),
            (col("batch") == batch_name).alias(f"{alias}_is_new"),
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        keyed_df = with_key_fields(batch_df, "perimetre", "nature")
        buffer_table.append(
            keyed_df.withColumn("row_no", monotonically_increasing_id()), batch_name
        )
        candidates_df = _filter_join_candidates(
            buffer_table.read(), batch_name, longest_wait
        )
        gap_micros = F.abs(col("actual_at") - col("forecast_at"))
        errors_df = (
            salted_join(
                *(
                    select_join_side(candidates_df, metric, batch_name)
                    for metric in metric_aliases
                ),
                RECORD,
                salt="row_no",
            )
            .filter(col("actual_is_new") | col("forecast_is_new"))
            .filter(gap_micros <= longest_wait // MICROSECOND)
            .withColumn("forecast_error", col("forecast") - col("actual"))
        )
        warehouse.forecast_errors.append(errors_df, batch_name)

    finite_df = filter_finite_values(measurements, *metric_aliases)
    return start_foreach_batch(
        finite_df, process_batch, "forecast_errors", warehouse, every
    )


def _filter_join_candidates(
    buffered_df: DataFrame, batch_name: str, longest_wait: timedelta
) -> DataFrame:
    """Return a superset of the rows that can join with this batch, without shuffling them.

    Filter by ingestion time, then Bloom filter for join keys with both a new row and a forecast.
    """
    batch_df = buffered_df.filter(col("batch") == batch_name)
    inserted_micros = unix_micros("inserted_at")
    months, *bounds = batch_df.agg(
        collect_set(BY_MONTH.name), F.min(inserted_micros), F.max(inserted_micros)
    ).first()
    min_ts, max_ts = (timestamp_micros(lit(micros or 0)) for micros in bounds)
    in_range = col("inserted_at").between(
        shift_timestamp(min_ts, -longest_wait), shift_timestamp(max_ts, longest_wait)
    )
    candidates_df = BY_MONTH.select(buffered_df, months).filter(in_range)
    forecast_filter = BloomFilter.of(
        candidates_df.filter(col("metric") == DAY_AHEAD_FORECAST), RECORD
    )
    return BloomFilter.of(forecast_filter.passing(batch_df), RECORD).passing(
        candidates_df
    )
