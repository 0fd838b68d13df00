"""Test the views, coverage mart, data quality checks and scheduled refresh."""

import re

import pytest

from gridseries import Inputs, Warehouse
from gridseries.functions.instants import DAY, timestamp_literal
from gridseries.operators import checks, coverage
from gridseries.operators.latest import filter_as_of, get_latest_rows
from gridseries.plans import models
from gridseries.plans.ingestion import import_store
from gridseries.plans.refresh import run_refresh
from gridseries.queries.clock import NOW, TODAY
from gridseries.queries.coverage import build_and_check_models
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up import utc_ts, make_df, make_measurements_df, make_measurement


def january_date(day):
    return utc_ts(f"01-{day:02d} 00:00").date()


def rebuild_coverage(measurements_df, today):
    return coverage.fill_calendar(
        coverage.daily_actuals(get_latest_rows(measurements_df)), today
    )


@pytest.fixture
def store():
    return make_measurements_df(
        make_measurement(utc_ts("01-01 00:00"), 1, "A"),
        make_measurement(utc_ts("01-01 00:00"), 2, "A", version=2),
        make_measurement(utc_ts("01-01 23:45"), 1, "A"),
        make_measurement(utc_ts("01-03 00:00"), 1, "A"),
        make_measurement(utc_ts("01-02 00:00"), None, "B", version=2),
    )


def test_build_overwrites_mart_through_later_of_today_and_last_data_day(
    store, warehouse
):
    def build_and_get_counts(today):
        models.build_coverage(get_latest_rows(store), warehouse, today)
        rows = collect_tuples(
            warehouse.coverage.read(), "source", "data_day", "rows_ingested"
        )
        return [count for _, _, count in rows]

    assert build_and_get_counts(january_date(4)) == [2, 0, 1, 0, 0, 1, 0, 0]
    assert build_and_get_counts(january_date(2)) == [2, 0, 1, 0, 1, 0]


def test_null_latest_value_fails_build_while_other_checks_pass(spark, store, warehouse):
    build = models.build_models(store, warehouse, january_date(4))
    assert not build.passed and build.checks.count() == 18
    failed_df = build.checks.filter("NOT passed")
    assert collect_tuples(failed_df, "model", "column_name", "failures") == [
        ("latest", "value", 1)
    ]
    views = models.STAGING_VIEW, models.LATEST_VIEW, models.COVERAGE_VIEW
    assert [spark.sql(f"SELECT count(*) FROM {view}").first()[0] for view in views] == [
        5,
        4,
        8,
    ]
    assert models.build_models(
        store.filter("source = 'A'"), warehouse, january_date(4)
    ).passed


def test_null_passes_accepted_values():
    df = make_df("flag int", [{"flag": value} for value in (0, 1, 2, 2, None)])
    quality_checks = checks.not_null("flag") + checks.accepted_values((0, 1), "flag")
    report_df = checks.run_checks("flags", df, quality_checks)
    assert collect_tuples(report_df, "check_name", "failures") == [
        ("accepted_values", 2),
        ("not_null", 1),
    ]


def test_mart_refresh_matches_full_rebuild_and_is_idempotent(
    spark, hostile_dir, warehouse
):
    measurements_df = Inputs(spark, hostile_dir).measurements
    models.build_coverage(
        get_latest_rows(filter_as_of(measurements_df, NOW - DAY)),
        warehouse,
        TODAY - DAY,
    )
    new_rows_df = measurements_df.filter(
        measurements_df["inserted_at"] > timestamp_literal(NOW - DAY)
    )
    _, changes_df = models.refresh_coverage(
        measurements_df, new_rows_df, warehouse, TODAY
    )
    assert changes_df.select("outcome").distinct().count() == 3
    assert_same_rows(
        models.read_coverage(warehouse), rebuild_coverage(measurements_df, TODAY)
    )
    assert (
        models.refresh_coverage(measurements_df, new_rows_df, warehouse, TODAY)[
            1
        ].count()
        == 0
    )


def test_updates_match_full_rebuild_and_overwrite_only_affected_partitions(warehouse):
    def load_and_get_rewritten_months(today, *rows):
        table = warehouse.measurements
        existing_files = set(warehouse.coverage.read().inputFiles())
        table.append(make_measurements_df(*rows), f"load{table.position()}")
        models.update_coverage(warehouse, utc_ts(today).date())
        assert_same_rows(
            models.read_coverage(warehouse),
            rebuild_coverage(table.read(), utc_ts(today).date()),
        )
        new_files = set(warehouse.coverage.read().inputFiles()) - existing_files
        return sorted(
            {int(re.search(r"data_month=2024(\d\d)", path)[1]) for path in new_files}
        )

    first_row = make_measurement(utc_ts("01-10"), 1)
    new_source_row = make_measurement(utc_ts("03-06"), 1, "lone")
    assert load_and_get_rewritten_months(
        "03-31", first_row, make_measurement(utc_ts("03-05"), 1)
    ) == [1, 2, 3]
    # This row's load timestamp is much earlier than the last mart build.
    assert load_and_get_rewritten_months(
        "03-31", make_measurement(utc_ts("02-10"), 1)
    ) == [2]
    assert load_and_get_rewritten_months("03-31") == []
    assert load_and_get_rewritten_months(
        "04-01", first_row | {"version": 2}, make_measurement(utc_ts("04-03"), 1)
    ) == [1, 4]
    assert load_and_get_rewritten_months("04-01", new_source_row) == [1, 2, 3, 4]
    source_update = new_source_row | {"version": 2, "source": "Nord"}
    ts_update = first_row | {"version": 3, "ts": utc_ts("02-01")}
    assert load_and_get_rewritten_months("04-01", source_update, ts_update) == [2, 3, 4]


def test_refresh_interrupted_between_stages_matches_uninterrupted_run(
    spark, hostile_dir, warehouse, stopping_at
):
    inputs = Inputs(spark, hostile_dir)
    baseline = Warehouse.scratch(spark)
    for destination in (baseline, warehouse):
        import_store(inputs.measurements, destination)
    stages = run_refresh(inputs.feed_pages, baseline, NOW).stages
    assert [stage.job for stage in stages] == [
        "ingest_cycle",
        "anomaly_detection_cycle",
        "build_coverage",
    ]
    assert all(
        stage.rows_written and stage.duration and not stage.errors for stage in stages
    )
    for table in ("/anomalies/", "/coverage/"):
        with stopping_at(table):
            run_refresh(inputs.feed_pages, warehouse, NOW)
    run_refresh(inputs.feed_pages, warehouse, NOW)
    for table in ("measurements", "rejected_input", "anomalies", "coverage"):
        assert_same_rows(
            getattr(warehouse, table).read(), getattr(baseline, table).read()
        )
