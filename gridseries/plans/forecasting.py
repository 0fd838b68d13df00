"""Load model lifecycle jobs: features, training, prediction, backtesting and promotion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridseries.functions.instants import (
    HOURS_PER_DAY,
    MICROSECOND,
    WEEK,
    as_utc,
    timestamp_literal,
)
from gridseries.metrics import LOAD
from gridseries.operators import forecast, promotion
from gridseries.operators.features import lag_features
from gridseries.operators.latest import (
    prune_keys_by_time_range,
    filter_as_of,
    get_latest_for_metrics,
    filter_time_range,
)
from gridseries.operators.promotion import DEFAULT_PROMOTION, PromotionPolicy
from gridseries.operators.quality import (
    DRIFT_SPAN,
    compute_ks_distance,
    build_two_sample_histogram,
)
from gridseries.operators.resampling import hourly_load
from gridseries.plans.runs import RunReport, batch_name_from_time, track_run
from gridseries.session import materialize
from gridseries.sources.tables import BY_ORIGIN
from gridseries.sources.warehouse import Warehouse


def build_features(measurements: DataFrame, warehouse: Warehouse) -> RunReport:
    """Rebuild the hourly load feature table."""
    with track_run("build_features") as report:
        hourly = hourly_load(get_latest_for_metrics(measurements, LOAD))
        report.rows_written = warehouse.load_features.replace(lag_features(hourly))
    return report


def train_load_model(
    measurements: DataFrame, warehouse: Warehouse, origin: datetime
) -> RunReport:
    """Fit a model per eligible source on load before `origin`, and save it to that partition."""
    with track_run("train_load_model") as report:
        models = forecast.fit(forecast.build_training_set(measurements, [origin]))
        report.rows_written = warehouse.load_models.replace(
            models, partitions=_to_epoch_seconds(origin)
        )
    return report


def predict_load(warehouse: Warehouse, origin: datetime) -> RunReport:
    """Forecast the week from `origin` with its saved models, overwriting its earlier forecasts."""
    with track_run("predict_load") as report:
        predictions = forecast.predict(_read_saved_models(warehouse, origin))
        report.rows_written = warehouse.load_forecasts.replace(
            predictions, partitions=_to_epoch_seconds(origin)
        )
    return report


def run_backtest(
    measurements: DataFrame, warehouse: Warehouse, origins: Sequence[datetime]
) -> DataFrame:
    """Refit at each origin, write the MAE per lead day, and return the hourly comparison."""
    with track_run("backtest") as report:
        predictions = forecast.predict(
            forecast.fit(forecast.build_training_set(measurements, origins))
        )
        hourly = _hourly_load_between(
            measurements, min(origins) - WEEK, max(origins) + WEEK
        )
        comparison = materialize(forecast.join_actual_and_naive(predictions, hourly))
        report.rows_written = warehouse.backtest_errors.replace(
            forecast.mae_by_lead_day(comparison), partitions=_to_epoch_seconds(*origins)
        )
    return comparison


def run_residual_detection(
    measurements: DataFrame,
    warehouse: Warehouse,
    origin: datetime,
    threshold: float = 3.0,
) -> DataFrame:
    """Score the week from `origin` with its saved models, write the flags, and return all hours."""
    with track_run("residual_detection") as report:
        predictions = forecast.predict(_read_saved_models(warehouse, origin))
        hourly = _hourly_load_between(measurements, origin, origin + WEEK)
        scored = materialize(forecast.score_residuals(predictions, hourly, threshold))
        report.rows_written = warehouse.residual_flags.replace(
            scored.filter("is_anomaly"), partitions=_to_epoch_seconds(origin)
        )
    return scored


def run_retraining(
    measurements: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    policy: PromotionPolicy = DEFAULT_PROMOTION,
) -> RunReport:
    """Retrain sources with load drift or increased error, and deploy the best models.

    Only data stored as of `now` is used. Models are deployed by appending the decisions, which is
    the last step, so an interrupted run does not affect serving and is safe to retry.
    """
    now = as_utc(now).replace(minute=0, second=0, microsecond=0)
    batch = batch_name_from_time("retraining", now)
    origin = now - policy.holdout
    with track_run("retraining") as report:
        report.batch = batch
        if warehouse.model_decisions.has(batch):
            return report
        snapshot = filter_as_of(measurements, now)
        hourly = materialize(_hourly_load_between(snapshot, None, now))
        hourly = hourly.withColumn(
            "held_out", col("hour_start") >= timestamp_literal(origin)
        )
        holdout = hourly.filter("held_out")
        model_health = materialize(_assess_model_health(hourly, warehouse, now, policy))

        sources_to_retrain = model_health.filter(col("retrain_reason").isNotNull())
        training_set = forecast.build_training_set_from_hourly(
            hourly.join(sources_to_retrain, "source", "left_semi"), origin
        )
        fitted_models = forecast.fit(training_set)
        report.details["retrained"] = warehouse.candidate_models.append(
            fitted_models, batch
        )

        challengers = warehouse.candidate_models.read().filter(col("batch") == batch)
        errors = promotion.holdout_errors(
            challengers.withColumn("role", lit("challenger")),
            holdout,
            ["challenger"],
            policy,
        )
        comparison = model_health.join(
            errors.select("source", "challenger_mae"), "source", "left"
        )
        decisions = promotion.decide_promotion(
            comparison, timestamp_literal(origin), policy
        )
        report.rows_written = warehouse.model_decisions.append(
            decisions.withColumn("run_at", timestamp_literal(now)), batch
        )
    return report


def predict_with_deployed(warehouse: Warehouse, origin: datetime) -> RunReport:
    """Forecast like `predict_load`, using the model that retraining deployed for each source."""
    with track_run("predict_with_deployed") as report:
        deployments = promotion.get_current_deployments(
            warehouse.model_decisions.read()
        )
        models = promotion.get_models_by_role(
            warehouse.candidate_models.read(), deployments, "deployed"
        )
        predictions = forecast.predict(
            models.withColumn("origin", timestamp_literal(origin))
        )
        report.rows_written = warehouse.load_forecasts.replace(
            predictions, partitions=_to_epoch_seconds(origin)
        )
    return report


def _assess_model_health(
    hourly: DataFrame, warehouse: Warehouse, now: datetime, policy: PromotionPolicy
) -> DataFrame:
    """Return the drift, model errors and any retrain reason for each source with recent load."""
    prior_decisions = warehouse.model_decisions.read().filter(
        col("run_at") < timestamp_literal(now)
    )
    deployments = promotion.get_current_deployments(prior_decisions)
    models = warehouse.candidate_models.read()
    roles = ["deployed", "previous"]
    current, previous = (
        promotion.get_models_by_role(models, deployments, role) for role in roles
    )
    hour = col("hour_start")
    recent = hourly.filter(
        hour >= timestamp_literal(now - max(policy.growth_lasts, policy.holdout))
    )
    errors = promotion.holdout_errors(
        current.unionByName(previous), recent, roles, policy
    )
    values = hourly.filter(
        hour >= timestamp_literal(now - DRIFT_SPAN)
    ).withColumnRenamed("load_mw", "value")
    histogram = build_two_sample_histogram(
        values, ["source"], is_recent=hour >= timestamp_literal(now - WEEK)
    )
    drift = compute_ks_distance(histogram, ["source"], min_values=HOURS_PER_DAY)
    sources = hourly.filter("held_out").select("source").distinct()
    for source_info in (deployments, errors, drift.select("source", "ks_distance")):
        sources = sources.join(source_info, "source", "left")
    return promotion.with_retrain_reason(sources, policy)


def _hourly_load_between(
    measurements: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return the hourly load in [`start`, `end`), with no lower bound if `start` is None."""
    latest = get_latest_for_metrics(
        prune_keys_by_time_range(measurements, start, end), LOAD, in_place=True
    )
    return hourly_load(filter_time_range(latest, start, end - MICROSECOND))


def _read_saved_models(warehouse: Warehouse, origin: datetime) -> DataFrame:
    if not warehouse.load_models.has_partition(*_to_epoch_seconds(origin)):
        raise LookupError(f"no model has been trained for {origin}")
    return BY_ORIGIN.select(warehouse.load_models.read(), _to_epoch_seconds(origin))


def _to_epoch_seconds(*origins: datetime) -> list[int]:
    return [int(as_utc(origin).timestamp()) for origin in origins]
