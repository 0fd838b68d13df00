"""Test the alert lifecycle (open, repeat, resolve) on synthetic sources, anomalies and logs."""

import pytest

from gridseries import Inputs
from gridseries.functions.instants import DAY, HOUR
from gridseries.operators import alerts, logs
from gridseries.operators.latest import filter_as_of, get_latest_rows
from gridseries.plans.monitoring import get_open_alerts, run_monitoring
from gridseries.queries import quality, quality_sql
from gridseries.queries.clock import NOW
from gridseries.sources import schemas
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.made_up import (
    NEW_YEAR,
    make_anomaly,
    make_df,
    make_measurements_df,
    make_measurement,
)

RUN_TIMES = [NEW_YEAR + days * DAY for days in (10, 11, 12)]


@pytest.fixture
def tables():
    first_run, second_run, _ = RUN_TIMES
    rows = []
    for hour in range(12 * 24 + 1):
        ts, load = NEW_YEAR + hour * HOUR, 100 + hour % 24
        is_delayed = first_run - 4 * HOUR < ts <= second_run
        rows += [
            make_measurement(ts, load, "healthy"),
            make_measurement(
                ts, load * (2 if ts > second_run else 1), "healthy", "prevision_j1"
            ),
            make_measurement(
                ts, load, "delayed", inserted_at=second_run + HOUR if is_delayed else ts
            ),
            make_measurement(
                ts,
                None if first_run < ts <= first_run + 2 * HOUR else load,
                "withdrawing",
            ),
            make_measurement(ts, load + (50 if hour >= 72 else 0), "drifting"),
        ]
    anomalies = [
        make_anomaly(first_run - n * HOUR, 1, source="spiky", inserted_at=first_run)
        for n in range(4)
    ]
    labels = {logs.SHIPPING_LABEL: logs.SHIPPING_VALUE, logs.CONTAINER_LABEL: "/worker"}
    line = "ingest_cycle rows=0 duration=1s errors=1"
    error_logs_df = make_df(
        schemas.CONTAINER_LOGS, [{"ts": RUN_TIMES[2], "labels": labels, "line": line}]
    )
    return (
        make_measurements_df(*rows),
        make_df(schemas.ANOMALIES, anomalies),
        error_logs_df,
    )


def test_alerts_open_repeat_and_resolve_across_runs(tables, warehouse):
    for now in [RUN_TIMES[0], *RUN_TIMES]:
        run_monitoring(*tables, warehouse, now)
    events = collect_tuples(
        warehouse.alert_events.read(), "kind", "run_at", "subject", "status"
    )
    assert [
        (kind, RUN_TIMES.index(run_at), *rest) for kind, run_at, *rest in events
    ] == [
        ("anomaly_burst", 0, "spiky", "opened"),
        ("anomaly_burst", 1, "spiky", "resolved"),
        ("drift", 0, "drifting", "opened"),
        ("drift", 1, "drifting", "repeated"),
        ("drift", 2, "drifting", "repeated"),
        ("failing_job", 2, "/worker", "opened"),
        ("forecast_error", 2, "healthy", "opened"),
        ("stale", 0, "delayed", "opened"),
        ("stale", 1, "delayed", "repeated"),
        ("stale", 2, "delayed", "resolved"),
        ("withdrawn_values", 1, "withdrawing", "opened"),
        ("withdrawn_values", 2, "withdrawing", "resolved"),
    ]
    assert collect_tuples(
        get_open_alerts(warehouse), "kind", "opened_at", "occurrences"
    ) == [
        ("drift", RUN_TIMES[0], 3),
        ("failing_job", RUN_TIMES[2], 1),
        ("forecast_error", RUN_TIMES[2], 1),
    ]
    with pytest.raises(ValueError, match="already run"):
        run_monitoring(*tables, warehouse, RUN_TIMES[0] + HOUR)


def test_pruning_old_rows_to_one_per_series_preserves_alerts(spark, sample_dir):
    inactive_df = make_measurements_df(
        make_measurement(NEW_YEAR, 1, "gone"),
        make_measurement(NEW_YEAR + DAY, None, "gone"),
    )
    snapshot_df = filter_as_of(
        Inputs(spark, sample_dir).measurements.union(inactive_df), NOW
    )
    latest_df = get_latest_rows(snapshot_df)
    monitored_df = alerts.select_monitored_rows(snapshot_df, NOW)
    old_df = monitored_df.filter(monitored_df["ts"] < NOW - 35 * DAY)
    assert old_df.count() == old_df.select("source", "metric").distinct().count()
    rule_args = make_df(schemas.ANOMALIES, []), make_df(schemas.CONTAINER_LOGS, []), NOW
    assert_same_rows(
        alerts.evaluate_alert_rules(monitored_df, *rule_args),
        alerts.evaluate_alert_rules(latest_df, *rule_args),
    )


def test_monitoring_query_runs_daily_and_keeps_stale_series_alerts_open(
    spark, sample_dir
):
    events_df = quality.monitoring_alerts(spark, sample_dir)
    assert collect_tuples(events_df.select("run_at").distinct(), "run_at") == [
        (NOW - days * DAY,) for days in (2, 1, 0)
    ]
    freshness_rows = run_sql(quality_sql.FRESHNESS_SQL, sample_dir).to_pylist()
    stale_series = sorted(
        (row["source"], row["metric"]) for row in freshness_rows if row["is_stale"]
    )
    last_run_df = events_df.filter(events_df["run_at"] == NOW)
    open_alerts_df = last_run_df.filter("kind = 'stale' AND status <> 'resolved'")
    assert collect_tuples(open_alerts_df, "subject", "topic") == stale_series != []
