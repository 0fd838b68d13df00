"""Evaluation of source-supplied load forecasts against actual load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from gridseries.functions.instants import timestamp_literal, utc_date
from gridseries.functions.values import stddev_or_null, meets_threshold, zscore
from gridseries.metrics import DAY_AHEAD_FORECAST, LOAD, SUPPLIED_FORECASTS
from gridseries.operators.latest import filter_finite_values
from gridseries.operators.seasonal import DEFAULT_DETECTION, DetectionSettings
from gridseries.operators.skew import lookup_join
from gridseries.session import materialize


def pair_forecasts_with_actuals(
    latest: DataFrame, forecast_metrics: Sequence[str]
) -> DataFrame:
    """Return the mean `actual` load and mean `forecast` per source, timestamp and forecast metric.

    The metrics are pivoted in a single aggregation to avoid a self-join.
    """
    metrics = [LOAD, *forecast_metrics]
    means = [
        avg(when(col("metric") == name, col("value"))).alias(name) for name in metrics
    ]
    return (
        filter_finite_values(latest, *metrics)
        .groupBy("source", "ts")
        .agg(*means)
        .withColumnRenamed(LOAD, "actual")
        .unpivot(
            ["source", "ts", "actual"], list(forecast_metrics), "metric", "forecast"
        )
        .dropna(subset=["actual", "forecast"])
    )


def mean_absolute_percentage_error() -> Column:
    """Build the MAPE aggregate for `pair_forecasts_with_actuals` output, skipping zero loads."""
    return 100 * avg(F.abs(try_divide(col("forecast") - col("actual"), "actual")))


def daily_accuracy(latest: DataFrame) -> DataFrame:
    """Compute the bias, MAE, RMSE and MAPE of both supplied forecasts per source and day."""
    error = col("forecast") - col("actual")
    return (
        pair_forecasts_with_actuals(latest, SUPPLIED_FORECASTS)
        .groupBy("source", utc_date("ts").alias("data_day"), "metric")
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            mean_absolute_percentage_error().alias("mape"),
        )
        .withColumnRenamed("metric", "forecast")
    )


def flag_residual_anomalies(
    latest: DataFrame, now: datetime, settings: DetectionSettings = DEFAULT_DETECTION
) -> DataFrame:
    """Flag recent loads whose day-ahead forecast residual is a z-score outlier for their source."""
    residuals = materialize(
        pair_forecasts_with_actuals(latest, [DAY_AHEAD_FORECAST]).select(
            "source",
            "ts",
            "actual",
            "forecast",
            (col("actual") - col("forecast")).alias("residual"),
        )
    )
    baseline = (
        settings.training(residuals, now)
        .groupBy("source")
        .agg(
            count("*").alias("samples"),
            avg("residual").alias("mean"),
            stddev_or_null("residual").alias("std"),
        )
        .filter(col("samples") >= settings.min_samples)
    )
    return (
        lookup_join(settings.scored(residuals, now), baseline, ["source"])
        .select(*residuals.columns, zscore("residual").alias("zscore"))
        .filter(meets_threshold("zscore", settings.threshold))
    )


def fit_linear_corrections(
    latest: DataFrame, split_at: datetime, min_pairs: int = 20
) -> DataFrame:
    """Fit a per-source linear regression of load on day-ahead forecast, on data before `split_at`.

    The remaining pairs are the test set, used to report the MAE before and after correction.
    """
    pairs = materialize(pair_forecasts_with_actuals(latest, [DAY_AHEAD_FORECAST]))
    is_training = col("ts") < timestamp_literal(split_at)
    coefficients = (
        pairs.filter(is_training)
        .groupBy("source")
        .agg(
            count("*").alias("train_pairs"),
            regr_slope("actual", "forecast").alias("slope"),
            regr_intercept("actual", "forecast").alias("intercept"),
            (F.min("forecast") < F.max("forecast")).alias("varies"),
        )
        .filter((col("train_pairs") >= min_pairs) & col("varies"))
    )
    test_actual = when(~is_training, col("actual"))
    corrected_forecast = col("intercept") + col("slope") * col("forecast")
    return (
        lookup_join(pairs, coefficients, ["source"])
        .groupBy("source")
        .agg(
            first("train_pairs").alias("train_pairs"),
            count(test_actual).alias("test_pairs"),
            first("slope").alias("slope"),
            first("intercept").alias("intercept"),
            avg(F.abs(col("forecast") - test_actual)).alias("raw_mae"),
            avg(F.abs(corrected_forecast - test_actual)).alias("corrected_mae"),
        )
    )
