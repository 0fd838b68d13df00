"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
import time
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from gridseries import Inputs
from gridseries.functions.instants import DAY, HOUR, QUARTER_HOUR
from gridseries.operators.latest import STORED_COLUMNS
from gridseries.operators.logs import count_by_level
from gridseries.plans.detection import publish_baseline, run_due_detections
from gridseries.plans.ingestion import import_anomalies, import_store
from gridseries.queries import streams_sql
from gridseries.queries.clock import NOW
from gridseries.queries.ingestion import read_added_versions
from gridseries.queries.ingestion_sql import FEED_VERSIONS_SQL
from gridseries.sources import schemas
from gridseries.streaming import current, health, ingestion, scoring
from gridseries.streaming.runner import read_landing_stream
from tests import brute_force, made_up
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.hostile import SCHEMAS
from tests.made_up import NEW_YEAR, make_measurement


class StreamHarness:
    """Writes landing files and runs a stream over them. Can replay the last micro-batch."""

    def __init__(self, warehouse, folder, schema, start):
        self.warehouse = warehouse
        self.folder = folder
        self.schema = schema
        self.start = start
        self.landing = folder / "landing"
        self.landing.mkdir()

    def land(self, rows):
        name = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(made_up.table(self.schema, rows), self.landing / name)
        return self.landing / name

    def stream(self):
        return read_landing_stream(self.warehouse.spark, str(self.landing), self.schema)

    def drain(self):
        query = self.start(self.stream(), self.warehouse, every=None)
        query.awaitTermination()
        return query

    def forget_last_commit(self):
        """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
        (commits_dir,) = self.folder.glob("warehouse/checkpoints/*/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def harness(warehouse, tmp_path):
    return lambda schema, start: StreamHarness(warehouse, tmp_path, schema, start)


@pytest.fixture
def check(harness, hostile_dir):
    """Stream an edge-case table in two batches, replay the first, and compare with SQL."""

    def run(table, sort_columns, start, read_result, sql):
        rows = list(brute_force.table(hostile_dir, table))
        random.Random(5).shuffle(rows)
        rows.sort(key=lambda row: [row[name] for name in sort_columns])
        stream = harness(SCHEMAS[table], start)
        split_index = len(rows) * 3 // 5
        stream.land(rows[:split_index])
        stream.drain()
        stream.forget_last_commit()
        stream.drain()
        stream.land(rows[split_index:])
        stream.drain()
        expected = run_sql(sql, hostile_dir)
        assert_same_rows(read_result().select(*expected.column_names), expected)

    return run


def test_feed_ingest(spark, check, warehouse, hostile_dir):
    import_store(Inputs(spark, hostile_dir).measurements, warehouse)
    sort_columns = ["polled_at", "page_id"]
    start = ingestion.start_feed_ingest
    check(
        "feed_pages",
        sort_columns,
        start,
        lambda: read_added_versions(warehouse),
        FEED_VERSIONS_SQL,
    )
    assert warehouse.rejected_input.read().filter("fault = 'no_body'").count() == 1


def test_versioning(check, warehouse):
    sort_columns = ["received_at", "seq"]
    read_result = warehouse.posted_versions.read
    check(
        "readings",
        sort_columns,
        ingestion.start_versioning,
        read_result,
        streams_sql.STREAMING_VERSIONS_SQL,
    )
    rejected_df = warehouse.rejected_readings.read()
    assert rejected_df.count() == rejected_df.select("seq").distinct().count() > 0


def test_detection(check, warehouse):
    start = scoring.start_detection
    read_result = warehouse.anomalies.read
    check(
        "measurements",
        ["inserted_at"],
        start,
        read_result,
        streams_sql.ARRIVAL_ANOMALIES_SQL,
    )


def test_reading_scores(spark, check, warehouse, hostile_dir):
    publish_baseline(Inputs(spark, hostile_dir).measurements, warehouse, NOW)
    start = scoring.start_reading_scores
    read_result = warehouse.reading_scores.read
    check("readings", [], start, read_result, streams_sql.READING_SCORES_SQL)


def test_current_tables_handle_out_of_order_input(check, warehouse, hostile_dir):
    start = current.start_current_tables
    read_result = warehouse.live_actuals.read
    check("measurements", [], start, read_result, streams_sql.DAILY_ACTUALS_SQL)
    latest_df = warehouse.live_latest.read().select(*STORED_COLUMNS, "rows_seen")
    assert_same_rows(
        latest_df, run_sql(streams_sql.LATEST_WITH_COUNTS_SQL, hostile_dir)
    )


def test_insert_volume(check, warehouse):
    start = health.start_insert_volume
    sql = streams_sql.INSERT_WINDOWS_SQL
    check(
        "measurements",
        ["inserted_at"],
        start,
        lambda: health.insert_windows(warehouse),
        sql,
    )


def test_forecast_errors(check, warehouse):
    start = scoring.start_forecast_errors
    read_result = warehouse.forecast_errors.read
    check(
        "measurements",
        ["inserted_at"],
        start,
        read_result,
        streams_sql.FORECAST_ERRORS_SQL,
    )


def test_log_shipping(check, warehouse):
    start = health.start_log_shipping
    sql = streams_sql.LOG_LEVEL_COUNTS_SQL
    check(
        "container_logs",
        [],
        start,
        lambda: count_by_level(warehouse.shipped_lines.read()),
        sql,
    )
    assert all(
        "/ts_day=2024-04-0" in path
        for path in warehouse.shipped_lines.read().inputFiles()
    )


def test_counts_recover_after_crash_between_table_writes(
    harness, warehouse, stopping_at
):
    stream = harness(schemas.MEASUREMENTS, current.start_current_tables)
    first_row = make_measurement(NEW_YEAR, 1)
    stream.land([first_row])
    stream.drain()
    stream.land([first_row | {"version": 2, "ts": NEW_YEAR + DAY}])
    with stopping_at("daily_actuals"):
        stream.drain()
    stream.drain()
    assert collect_tuples(warehouse.live_latest.read(), "version", "rows_seen") == [
        (2, 2)
    ]
    assert collect_tuples(warehouse.live_actuals.read(), "data_day") == [
        ((NEW_YEAR + DAY).date(),)
    ]


def test_restarted_service_runs_each_detection_exactly_once(
    spark, check, warehouse, hostile_dir
):
    inputs = Inputs(spark, hostile_dir)
    first_run = NOW + QUARTER_HOUR
    last_run = NOW + DAY
    import_store(inputs.measurements, warehouse)
    import_anomalies(inputs.anomalies, warehouse)

    def catch_up_and_read_anomalies():
        for until in (NOW + 20 * HOUR, last_run, last_run):
            run_due_detections(warehouse, first_run, until)
        return warehouse.anomalies.read()

    start = partial(ingestion.start_service, first_run=first_run, last_run=last_run)
    check(
        "feed_pages",
        ["polled_at", "page_id"],
        start,
        catch_up_and_read_anomalies,
        streams_sql.SCHEDULED_ANOMALIES_SQL,
    )


def test_drain_after_crash_includes_newly_landed_files(harness, warehouse, stopping_at):
    stream = harness(schemas.MEASUREMENTS, health.start_freshness_monitor)
    stream.land([make_measurement(NEW_YEAR, 1, "first")])
    stream.drain()
    stream.land([make_measurement(NEW_YEAR, 1, "second")])
    with stopping_at("last_deliveries"):
        stream.drain()
    stream.land([make_measurement(NEW_YEAR, 1, "third")])
    stream.drain()
    assert warehouse.last_deliveries.read().count() == 3


def test_ingests_file_ten_days_older_than_newest(harness, warehouse):
    stream = harness(schemas.READINGS, ingestion.start_versioning)
    for seq, age in enumerate([0 * DAY, 10 * DAY]):
        mtime = time.time() - age.total_seconds()
        os.utime(stream.land([made_up.make_reading(seq, seq)]), (mtime, mtime))
        stream.drain()
    assert collect_tuples(warehouse.posted_versions.read(), "seq") == [(0,), (1,)]


def test_insert_volume_counts_late_rows(harness, warehouse):
    stream = harness(schemas.MEASUREMENTS, health.start_insert_volume)
    for days in ([0, 30], [0]):
        stream.land([make_measurement(NEW_YEAR + day * DAY, 1) for day in days])
        stream.drain()
    counts = collect_tuples(
        health.insert_windows(warehouse), "window_start", "inserted_rows"
    )
    assert counts == [(NEW_YEAR, 2), (NEW_YEAR + 30 * DAY, 1)]


def test_late_forecast_is_joined_to_actual(harness, warehouse):
    stream = harness(schemas.MEASUREMENTS, scoring.start_forecast_errors)
    stream.land([make_measurement(NEW_YEAR + day * DAY, 1) for day in range(30)])
    stream.drain()
    forecast = make_measurement(NEW_YEAR, 5, metric="prevision_j1")
    stream.land(
        [forecast, forecast | {"value": 6, "inserted_at": NEW_YEAR + 49 * HOUR}]
    )
    stream.drain()
    assert collect_tuples(warehouse.forecast_errors.read(), "ts", "forecast_error") == [
        (NEW_YEAR, 4)
    ]


@pytest.mark.parametrize(
    ("schema", "start", "row"),
    [
        (schemas.READINGS, ingestion.start_versioning, made_up.make_reading(1, 1)),
        (
            schemas.CONTAINER_LOGS,
            health.start_log_shipping,
            {"ts": NEW_YEAR, "line": "made up"},
        ),
    ],
    ids=["batches", "file sink"],
)
def test_rejects_mismatched_checkpoint(
    harness, warehouse, monkeypatch, schema, start, row
):
    stream = harness(schema, start)
    stream.land([row])
    stream.drain()
    monkeypatch.setattr(
        warehouse, "checkpoint", lambda name: f"{warehouse.root}/new/{name}"
    )
    with pytest.raises(ValueError, match="not the checkpoint that wrote"):
        stream.drain()


def wait_for(query, condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline and not query.awaitTermination(1)


def test_running_stream_alerts_when_all_sources_are_stale(harness, warehouse):
    stream = harness(schemas.MEASUREMENTS, None)
    clock_times = [NEW_YEAR]
    stream.land([make_measurement(NEW_YEAR, 1)])
    query = health.start_freshness_monitor(
        stream.stream(), warehouse, timedelta(seconds=1), clock=lambda: clock_times[-1]
    )
    try:
        wait_for(query, lambda: not warehouse.last_deliveries.read().isEmpty())
        assert health.read_freshness_alerts(warehouse).isEmpty()
        clock_times.append(NEW_YEAR + 4 * HOUR)
        wait_for(query, lambda: not health.read_freshness_alerts(warehouse).isEmpty())
    finally:
        query.stop()
    alerts = collect_tuples(
        health.read_freshness_alerts(warehouse), "source", "alert_at", "resumed_at"
    )
    assert alerts == [("Nord", NEW_YEAR + 3 * HOUR, None)]


def test_running_service_detects_anomalies_without_new_pages(harness, warehouse):
    baseline_rows = [make_measurement(NEW_YEAR, n % 2, f"S{n}") for n in range(20)]
    spike = make_measurement(now := NEW_YEAR + 7 * DAY, 99)
    import_store(made_up.make_measurements_df(*baseline_rows, spike), warehouse)
    pages_df = harness(schemas.FEED_PAGES, None).stream()
    interval = timedelta(seconds=1)
    clock_time = now + HOUR / 3
    query = ingestion.start_service(
        pages_df, warehouse, now, every=interval, clock=lambda: clock_time
    )
    try:
        wait_for(query, warehouse.anomalies.batches)
    finally:
        query.stop()
    anomalies = collect_tuples(warehouse.anomalies.read(), "value", "inserted_at")
    assert anomalies == [(99, now), (99, now + QUARTER_HOUR)]


def test_freshness_alert_opens_before_source_resumes(harness, warehouse, stopping_at):
    def at_hour(offset):
        return NEW_YEAR + offset * HOUR

    def collect_alerts():
        return collect_tuples(
            health.read_freshness_alerts(warehouse), "source", "alert_at", "resumed_at"
        )

    stream = harness(schemas.MEASUREMENTS, health.start_freshness_monitor)
    stream.land(
        [
            make_measurement(at_hour(0), 1, "quiet"),
            *(make_measurement(at_hour(n), 1, "busy") for n in (0, 3, 6)),
        ]
    )
    with stopping_at("last_deliveries"):
        stream.drain()
    stream.drain()
    assert collect_alerts() == [("quiet", at_hour(3), None)]

    stream.land([make_measurement(at_hour(8), 1, "quiet")])
    stream.drain()
    stream.forget_last_commit()
    stream.drain()
    assert collect_alerts() == [("quiet", at_hour(3), at_hour(8))]

    health.advance_freshness_clock(warehouse, at_hour(11))
    assert collect_alerts() == [
        ("busy", at_hour(9), None),
        ("quiet", at_hour(3), at_hour(8)),
    ]
    assert warehouse.silence_events.read().count() == 3


def test_stream_runs_with_processing_time_trigger(harness, warehouse):
    stream = harness(schemas.READINGS, ingestion.start_versioning)
    query = ingestion.start_versioning(
        stream.stream(), warehouse, every=timedelta(seconds=0.2)
    )
    try:
        for seq in (1, 2):
            stream.land([made_up.make_reading(seq, seq)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(warehouse.posted_versions.read(), "version", "seq") == [
        (1, 1),
        (2, 2),
    ]
