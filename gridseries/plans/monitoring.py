"""The monitoring job, which evaluates alert rules and tracks alert state across runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridseries.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    alert_events,
    evaluate_alert_rules,
    select_monitored_rows,
)
from gridseries.operators.latest import filter_as_of
from gridseries.plans.runs import RunReport, batch_name_from_time, track_run
from gridseries.session import cached
from gridseries.sources.warehouse import Warehouse


def run_monitoring(
    measurements: DataFrame,
    anomalies: DataFrame,
    logs: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: AlertRules = DEFAULT_RULES,
) -> RunReport:
    """Evaluate the rules as of `now`, and append an event for each open or newly resolved alert.

    Each run's events are the next run's initial state, so runs must be in chronological order.
    """
    table = warehouse.alert_events
    batch = batch_name_from_time("monitoring", now)
    with track_run("monitoring") as report:
        report.batch = batch
        if table.has(batch):
            return report
        if batch < max(table.batches(), default=""):
            raise ValueError(f"monitoring has already run for a time after {now}")
        with cached(
            select_monitored_rows(filter_as_of(measurements, now), now, rules)
        ) as monitored:
            firing_alerts = evaluate_alert_rules(monitored, anomalies, logs, now, rules)
            events = alert_events(get_open_alerts(warehouse), firing_alerts, now)
            report.rows_written = table.append(events, batch)
    return report


def get_open_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts still open after the most recent run."""
    table = warehouse.alert_events
    is_last_run = col("batch") == max(table.batches(), default="")
    return (
        table.read().filter(is_last_run & (col("status") != "resolved")).drop("batch")
    )
