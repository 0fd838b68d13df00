"""Evaluate alert rules for data quality and job health, and track alert state across runs.

A finding is a rule violation. It has a `kind`, a `subject` (a source or container), a `topic` (a
metric or job), the `observed` value and the `threshold` it exceeded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridseries.functions.instants import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    timestamp_literal,
)
from gridseries.metrics import SUPPLIED_FORECASTS
from gridseries.operators.latest import SERIES_KEYS, get_latest_rows, filter_time_range
from gridseries.operators.logs import parse_job_runs
from gridseries.operators.quality import DRIFT_SPAN, compute_drift, compute_freshness
from gridseries.operators.supplied_forecasts import (
    pair_forecasts_with_actuals,
    mean_absolute_percentage_error,
)

ALERT_KEY = ("kind", "subject", "topic")


@dataclass(frozen=True)
class AlertRules:
    """Thresholds above which a finding is reported. Rates and counts cover the last `period`."""

    period: timedelta = DAY
    stale_after: timedelta = 3 * HOUR
    max_withdrawn_share: float = 0.05
    max_drift: float = 0.5
    max_forecast_mape: float = 10.0
    max_flagged_instants: int = 3
    max_failed_share: float = 0.1


DEFAULT_RULES = AlertRules()


def select_monitored_rows(
    measurements: DataFrame, now: datetime, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Select the subset of the latest rows that `evaluate_alert_rules` needs.

    The result covers the last few weeks and does not grow with the history. Only the freshness
    check looks further back, so each series' older rows are reduced to the last usable one.
    """
    start = now - max(DRIFT_SPAN, rules.period)
    latest = get_latest_rows(measurements, in_place=True)
    last_usable = F.max(struct(col("value").isNotNull(), "ts", "value", "inserted_at"))
    older = (
        filter_time_range(latest, None, start - MICROSECOND)
        .groupBy(*SERIES_KEYS)
        .agg(last_usable.alias("row"))
        .select(*SERIES_KEYS, "row.ts", "row.value", "row.inserted_at")
    )
    return older.union(filter_time_range(latest, start, None).select(*older.columns))


def evaluate_alert_rules(
    latest: DataFrame,
    anomalies: DataFrame,
    logs: DataFrame,
    now: datetime,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all rule violations at `now`, given the latest rows as of that time."""
    start = now - rules.period + MICROSECOND
    recent = filter_time_range(latest, start, now)
    new_anomalies = anomalies.filter(
        col("inserted_at").between(timestamp_literal(start), timestamp_literal(now))
    )
    forecast_pairs = pair_forecasts_with_actuals(recent, SUPPLIED_FORECASTS)
    job_runs = filter_time_range(parse_job_runs(logs), start, now)

    def aggregate(
        df: DataFrame, agg_expr: Column, by: tuple[str, str] = SERIES_KEYS
    ) -> DataFrame:
        return df.groupBy(*by).agg(agg_expr)

    def compute_rate(condition: Column) -> Column:
        return avg(condition.cast("double"))

    checks_by_kind = {
        "withdrawn_values": (
            aggregate(recent, compute_rate(col("value").isNull())),
            rules.max_withdrawn_share,
        ),
        "drift": (
            compute_drift(latest, now).select(*SERIES_KEYS, "ks_distance"),
            rules.max_drift,
        ),
        "forecast_error": (
            aggregate(forecast_pairs, mean_absolute_percentage_error()),
            rules.max_forecast_mape,
        ),
        "anomaly_burst": (
            aggregate(new_anomalies, count_distinct("ts")),
            rules.max_flagged_instants,
        ),
        "failing_job": (
            aggregate(job_runs, compute_rate(col("failed")), by=("container", "flow")),
            rules.max_failed_share,
        ),
    }
    violations = [
        _as_findings(observations, kind, threshold).filter(col("observed") > threshold)
        for kind, (observations, threshold) in checks_by_kind.items()
    ]
    stale = compute_freshness(latest, now, rules.stale_after).filter("is_stale")
    stale_findings = _as_findings(
        stale.select(*SERIES_KEYS, "lag_minutes"), "stale", rules.stale_after / MINUTE
    )
    return reduce(DataFrame.unionByName, violations, stale_findings)


def alert_events(
    open_alerts: DataFrame, findings: DataFrame, now: datetime
) -> DataFrame:
    """Return this run's alert events, each with status `opened`, `repeated` or `resolved`.

    While its finding persists, an alert keeps its `opened_at` and increments `occurrences`.
    """
    previous_state = open_alerts.select(*ALERT_KEY, "opened_at", "occurrences")
    is_firing = col("threshold").isNotNull()
    status = (
        when(~is_firing, "resolved")
        .when(col("opened_at").isNull(), "opened")
        .otherwise("repeated")
    )
    return findings.join(previous_state, list(ALERT_KEY), "full").select(
        timestamp_literal(now).alias("run_at"),
        *ALERT_KEY,
        status.alias("status"),
        coalesce("opened_at", timestamp_literal(now)).alias("opened_at"),
        (zeroifnull("occurrences") + is_firing.cast("int")).alias("occurrences"),
        "observed",
        "threshold",
    )


def _as_findings(observations: DataFrame, kind: str, threshold: float) -> DataFrame:
    return observations.toDF("subject", "topic", "observed").withColumns(
        {
            "kind": lit(kind),
            "observed": col("observed").cast("double"),
            "threshold": lit(float(threshold)),
        }
    )
