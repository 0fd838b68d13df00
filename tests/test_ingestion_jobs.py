"""Test ingestion validation, quarantine, reporting and failure recovery on synthetic data."""

import logging
from pathlib import Path

import pytest

from gridseries.operators import logs
from gridseries.operators.validation import InvalidInputError
from gridseries.plans import ingestion
from gridseries.plans.refresh import run_refresh
from gridseries.sources import schemas
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up import (
    NEW_YEAR,
    make_archive,
    make_archives_df,
    utc_ts,
    make_anomaly,
    make_df,
    make_page,
    make_pages_df,
    make_reading,
    make_readings_df,
    record,
    make_sheet,
    make_measurements_df,
    make_measurement,
)

NOW = utc_ts("01-03 12:00")
STEPS = [
    "warehouse/measurements/batch=history",
    "intake/measurements/batch=feed",
    "quarantine/input/batch=feed",
    "warehouse/measurements/batch=feed",
]


@pytest.fixture
def pages():
    records = [record(gaz=1), record(gaz=2), record(gaz=1), record(gaz=5, nature=None)]
    return make_pages_df(make_page(1, records), make_page(2, "<html>"))


@pytest.fixture
def archives():
    text = make_sheet("Périmètre|Nature|Date|Heures|Gaz", "Nord|N|2024-01-01|00:00|1")
    return make_archives_df(make_archive(1, text), make_archive(2, None))


def read_version_history(warehouse):
    return collect_tuples(warehouse.measurements.read(), "version", "value")


def test_empty_store_is_backfilled_before_feed_ingestion(warehouse, pages, archives):
    report = ingestion.run_ingest_cycle(pages, warehouse, NOW, archives)
    assert read_version_history(warehouse) == [(1, 1), (2, 2), (3, 1)]
    assert report.details == {"history_rows": 1, "feed_rows": 2}
    assert (report.rows_written, report.rows_rejected, report.errors) == (2, 3, 0)
    assert report.duration > 0
    assert collect_tuples(
        warehouse.rejected_input.read(), "fault", "detail", "value"
    ) == [
        ("no_nature", None, 5),
        ("not_a_json_object", "<html>", None),
        ("unreadable", "File is not a zip file", None),
    ]


def test_non_empty_store_skips_backfill(warehouse, pages, archives):
    ingestion.import_store(
        make_measurements_df(make_measurement(NEW_YEAR, 2, metric="gaz", version=7)),
        warehouse,
    )
    report = ingestion.run_ingest_cycle(pages, warehouse, NOW, archives)
    assert report.details == {"history_rows": 0, "feed_rows": 3}
    assert read_version_history(warehouse) == [(7, 2), (8, 1), (9, 2), (10, 1)]


@pytest.mark.parametrize("step", STEPS)
def test_retried_cycle_does_not_lose_or_duplicate_rows(
    warehouse, pages, archives, stopping_at, step
):
    with stopping_at(step):
        ingestion.run_ingest_cycle(pages, warehouse, NOW, archives)
    ingestion.run_ingest_cycle(pages, warehouse, utc_ts("01-03 12:05"), archives)
    rerun_report = ingestion.run_ingest_cycle(
        pages, warehouse, utc_ts("01-03 12:10"), archives
    )
    assert rerun_report.rows_written == 0
    assert read_version_history(warehouse) == [(1, 1), (2, 2), (3, 1)]
    assert warehouse.rejected_input.read().count() == 3


@pytest.mark.parametrize("step", ["warehouse/measurements/", "/coverage/"])
def test_retry_with_extra_page_does_not_duplicate_versions(
    warehouse, stopping_at, step
):
    initial_pages = [
        make_page(1, [record(gaz=1)]),
        make_page(2, [record(gaz=2)]),
        make_page(3, "<html>"),
    ]
    with stopping_at(step):
        run_refresh(make_pages_df(*initial_pages), warehouse, NOW)
    run_refresh(
        make_pages_df(*initial_pages, make_page(4, [record(gaz=2)])), warehouse, NOW
    )
    assert read_version_history(warehouse) == [(1, 1), (2, 2)]
    assert warehouse.rejected_input.read().count() == 1


def test_pages_missing_from_retry_can_be_ingested_later(warehouse, stopping_at):
    first_page = make_page(1, [record(gaz=1)])
    second_page = make_page(2, [record(gaz=2)])
    with stopping_at("warehouse/measurements/"):
        ingestion.run_ingest_cycle(
            make_pages_df(first_page, second_page), warehouse, NOW
        )
    for batch_df in (make_pages_df(first_page), make_pages_df(first_page, second_page)):
        assert ingestion.run_ingest_cycle(batch_df, warehouse, NOW).rows_written == 1
    assert read_version_history(warehouse) == [(1, 1), (2, 2)]


def test_readings_and_posts_are_ingested_incrementally(warehouse):
    readings = [
        make_reading(1, 1),
        make_reading(2, 2),
        make_reading(3, 2),
        make_reading(4, 5),
    ]
    posts = [
        make_anomaly("2024-01-01T00:00Z", 1, post_id=post_id) for post_id in range(4)
    ]
    for size in (2, 4):
        ingestion.run_readings_ingest(make_readings_df(*readings[:size]), warehouse)
        ingestion.run_anomalies_ingest(
            make_df(schemas.ANOMALY_POSTS, posts[:size]), warehouse
        )
    assert read_version_history(warehouse) == [(1, 1), (2, 2), (3, 5)]
    assert collect_tuples(warehouse.anomalies.read(), "post_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_strict_jobs_fail_before_writing_anything(warehouse, pages, archives):
    with pytest.raises(InvalidInputError):
        ingestion.run_ingest_cycle(
            pages, warehouse, NOW, archives.filter("archive_id = 1"), True
        )
    readings_df = make_readings_df(make_reading(1, 1), make_reading(2, 2, ts=""))
    with pytest.raises(InvalidInputError, match="faults='ts'"):
        ingestion.run_readings_ingest(readings_df, warehouse, strict=True)
    assert not Path(warehouse.root).exists()


def test_readings_ingest_is_idempotent_and_quarantines_invalid_rows_unchanged(
    warehouse,
):
    invalid_row = make_reading(3, 9, ts="2024-02-30T00:00:00Z", nature=None)
    readings_df = make_readings_df(make_reading(1, 1), make_reading(2, 2), invalid_row)
    batches = [readings_df, readings_df.repartition(3), make_readings_df()]
    assert [
        ingestion.run_readings_ingest(df, warehouse).rows_written for df in batches
    ] == [2, 0, 0]
    assert read_version_history(warehouse) == [(1, 1), (2, 2)]
    quarantined_df = warehouse.rejected_readings.read().drop("batch")
    assert_same_rows(quarantined_df, [invalid_row | {"faults": "ts,nature"}])


def test_late_retry_of_no_op_batch_adds_no_versions(warehouse):
    batches = [
        make_readings_df(make_reading(seq, value))
        for seq, value in enumerate([1, 1, 2])
    ]
    for batch_df in [*batches, batches[1]]:
        ingestion.run_readings_ingest(batch_df, warehouse)
    assert read_version_history(warehouse) == [(1, 1), (2, 2)]


def test_anomalies_ingest_is_idempotent_and_quarantines_invalid_rows(warehouse):
    valid_row = make_anomaly("2024-02-01T00:30:00+01:00", float("nan"), post_id=1)
    posts_df = make_df(
        schemas.ANOMALY_POSTS, [valid_row, make_anomaly("junk", 1, post_id=2, dow=7)]
    )
    batches = [posts_df, posts_df, posts_df.limit(0)]
    reports = [ingestion.run_anomalies_ingest(df, warehouse) for df in batches]
    assert [report.rows_written for report in reports] == [1, 0, 0]
    assert collect_tuples(warehouse.anomalies.read(), "ts_month", "value") == [
        (202401, None)
    ]
    rejected_df = warehouse.rejected_posts.read().select("ts", "problems.problem")
    assert collect_tuples(rejected_df, "ts", "problem") == [
        ("junk", ["malformed", "out_of_range"])
    ]


def test_health_report_parses_ingest_cycle_logs(warehouse, pages, stopping_at, caplog):
    caplog.set_level(logging.INFO, "gridseries")
    with stopping_at("measurements"):
        ingestion.run_ingest_cycle(pages, warehouse, NOW)
    ingestion.run_ingest_cycle(pages, warehouse, NOW)
    labels = {logs.SHIPPING_LABEL: logs.SHIPPING_VALUE}
    lines = [
        {"ts": NOW, "labels": labels, "line": message} for message in caplog.messages
    ]
    health_df = logs.daily_run_health(make_df(schemas.CONTAINER_LOGS, lines))
    assert collect_tuples(health_df, "runs", "failed_runs", "rows_written") == [
        (2, 1, 3)
    ]
