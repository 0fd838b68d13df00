"""Per-source retraining, promotion and rollback decisions for the load model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from gridseries.functions.instants import DAY, WEEK
from gridseries.operators.forecast import predicted_load


@dataclass(frozen=True)
class PromotionPolicy:
    """Thresholds for retraining a source's model and replacing the deployed one."""

    # Models are compared on this most recent period, which is excluded from all training data.
    holdout: timedelta = 2 * DAY
    min_holdout_hours: int = 12
    # Retrain above this Kolmogorov-Smirnov distance, or this multiple of the expected error.
    max_drift: float = 0.25
    max_error_growth: float = 1.25
    # Error growth must also hold over this longer window, since two days alone are too noisy.
    growth_lasts: timedelta = WEEK
    # Minimum relative error reduction, so that noise does not trigger a model swap.
    min_gain: float = 0.05


DEFAULT_PROMOTION = PromotionPolicy()


def get_current_deployments(decisions: DataFrame) -> DataFrame:
    """Return each source's deployed and previous model origins as of its latest decision.

    `accepted_mae` is the deployed model's holdout error at the time it was selected.
    """
    latest_decision = F.max(
        struct("run_at", "deployed_origin", "previous_origin", "accepted_mae")
    )
    latest_df = decisions.groupBy("source").agg(latest_decision.alias("last"))
    return latest_df.select("source", "last.*").drop("run_at")


def get_models_by_role(
    models: DataFrame, deployments: DataFrame, role: str
) -> DataFrame:
    """Return each source's `deployed` or `previous` model."""
    origins_df = deployments.select("source", col(f"{role}_origin").alias("origin"))
    return models.join(origins_df, ["source", "origin"], "left_semi").withColumn(
        "role", lit(role)
    )


def holdout_errors(
    models: DataFrame, recent_df: DataFrame, roles: list[str], policy: PromotionPolicy
) -> DataFrame:
    """Compute `<role>_mae` per source over the `held_out` hours of `recent_df`.

    Also returns the deployed model's `usual_error` and its `lasting_mae` over all recent hours.
    """
    abs_error = F.abs(col("load_mw") - predicted_load())

    def when_role(role: str, value: Column) -> Column:
        return when(col("role") == role, value)

    def compute_mae(role: str) -> Column:
        errors = when_role(role, when(col("held_out"), abs_error))
        has_enough_hours = count(errors) >= policy.min_holdout_hours
        return when(has_enough_hours, avg(errors)).alias(f"{role}_mae")

    usual_error = F.max(when_role("deployed", col("usual_error"))).alias("usual_error")
    recent_mae = avg(when_role("deployed", abs_error)).alias("lasting_mae")
    return (
        recent_df.join(models, "source")
        .groupBy("source")
        .agg(*map(compute_mae, roles), usual_error, recent_mae)
    )


def with_retrain_reason(sources: DataFrame, policy: PromotionPolicy) -> DataFrame:
    """Add `retrain_reason`: `no_model`, `error_growth`, `drift`, or null if none applies."""
    expected_error = greatest("usual_error", "accepted_mae")
    is_degraded = (
        least("deployed_mae", "lasting_mae") > expected_error * policy.max_error_growth
    )
    reason = (
        when(col("deployed_origin").isNull(), "no_model")
        .when(is_degraded, "error_growth")
        .when(col("ks_distance") > policy.max_drift, "drift")
    )
    return sources.withColumn("retrain_reason", reason)


def decide_promotion(
    sources: DataFrame, challenger_origin: Column, policy: PromotionPolicy
) -> DataFrame:
    """Add `decision`, and update `deployed_origin` and `previous_origin` accordingly.

    A source's first model is deployed as soon as it can be evaluated; until then the decision is
    `wait`. After that, the challenger is promoted or the previous model restored if it has the
    lowest MAE and beats the deployed model by more than `policy.min_gain`.
    """
    deployed = col("deployed_origin")
    previous = col("previous_origin")
    mae_threshold = col("deployed_mae") * (1 - policy.min_gain)
    best_candidate_mae = least("challenger_mae", "previous_mae")

    def should_deploy(role: str) -> Column:
        mae = col(f"{role}_mae")
        return (mae < mae_threshold) & (mae == best_candidate_mae)

    decision = (
        when(deployed.isNull() & col("challenger_mae").isNotNull(), "deploy")
        .when(deployed.isNull(), "wait")
        .when(should_deploy("challenger"), "promote")
        .when(should_deploy("previous"), "roll_back")
        .otherwise("keep")
    )
    is_promotion = decision.isin("deploy", "promote")
    is_rollback = decision == "roll_back"
    return sources.withColumns(
        {
            "decision": decision,
            "deployed_origin": (
                when(is_promotion, challenger_origin)
                .when(is_rollback, previous)
                .otherwise(deployed)
            ),
            "previous_origin": when(is_promotion, deployed).when(
                ~is_rollback, previous
            ),
            "accepted_mae": coalesce(
                when(is_promotion | is_rollback, best_candidate_mae), "accepted_mae"
            ),
        }
    )
