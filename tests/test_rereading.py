"""Test that jobs avoid redundant scans. All test data is synthetic."""

import math
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from gridseries import Inputs
from gridseries.functions.instants import (
    DAY,
    QUARTER_HOUR,
    SECOND,
    WEEK,
    timestamp_literal,
)
from gridseries.operators import seasonal
from gridseries.operators.latest import STORED_COLUMNS, filter_as_of, get_latest_rows
from gridseries.operators.trailing import flag_on_schedule
from gridseries.plans import maintenance
from gridseries.plans.ingestion import run_ingest_cycle, store_intake
from gridseries.plans.runs import batch_name_from_content
from gridseries.session import use_microsecond_timestamps
from tests.comparison import assert_same_rows, collect_tuples
from tests.hostile import write_dataset
from tests.made_up import (
    NEW_YEAR,
    utc_ts,
    make_page,
    make_pages_df,
    record,
    make_measurements_df,
    make_measurement,
)

APRIL = utc_ts("04-01 00:00")
WINTER_MEASUREMENTS = [
    make_measurement(NEW_YEAR + n * QUARTER_HOUR, n % 11) for n in range(5000)
]
LOW_SAMPLE_SETTINGS = seasonal.DetectionSettings(threshold=1.0, min_samples=3)


@pytest.fixture
def counting(spark):
    """Return a context manager that reports Spark input records read in `rows` on exit."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stage_input_counts():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stages = stages_newest_first.iterator()
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    @contextmanager
    def track_input_rows():
        last_stage_id, _ = next(iter_stage_input_counts(), (-1, 0))
        input_metrics = SimpleNamespace()
        yield input_metrics
        input_metrics.rows = sum(
            count
            for stage_id, count in iter_stage_input_counts()
            if stage_id > last_stage_id
        )

    return track_input_rows


def test_merge_scans_store_at_most_twice_regardless_of_pending_days(
    tmp_path, warehouse, counting
):
    april_rows = [make_measurement(APRIL + n * DAY, n) for n in range(3)]
    store_df = Inputs(
        warehouse.spark,
        write_dataset(tmp_path, measurements=WINTER_MEASUREMENTS + april_rows),
    ).measurements
    maintenance.start_latest_table(store_df, warehouse, APRIL.date())
    for pending_days, max_scans in ((3, 2), (0, 1)):
        with counting() as input_metrics:
            report = maintenance.update_latest_table(store_df, warehouse, APRIL.date())
        assert report.details["days_merged"] == pending_days
        assert input_metrics.rows < (max_scans + 0.5) * len(WINTER_MEASUREMENTS)
    assert_same_rows(
        warehouse.latest.read().select(*STORED_COLUMNS), get_latest_rows(store_df)
    )


def test_upsert_looks_up_keys_in_one_scan(warehouse, counting):
    january_rows = WINTER_MEASUREMENTS[:2000]
    warehouse.latest.replace(make_measurements_df(*january_rows).coalesce(1))
    updates_df = make_measurements_df(january_rows[0] | {"version": 2})
    with counting() as input_metrics:
        assert maintenance.upsert_latest(warehouse.latest, updates_df, "revised") == 1
    assert len(january_rows) <= input_metrics.rows < 1.5 * len(january_rows)


@pytest.fixture
def daily_files(spark, tmp_path):
    path = str(tmp_path / "store")
    with use_microsecond_timestamps(spark):
        make_measurements_df(*WINTER_MEASUREMENTS).coalesce(1).write.option(
            "maxRecordsPerFile", 96
        ).parquet(path)
    return spark.read.parquet(path)


def make_load_with_spikes(now):
    """Build weekly history and spikes for the first and last minute scored at `now`."""
    window_bounds = [now - DAY, now]
    history = [
        make_measurement(bound.replace(second=second) - weeks * WEEK, weeks + second)
        for bound in window_bounds
        for weeks in range(1, 14)
        for second in (0, 59)
    ]
    spikes = [make_measurement(bound, 500) for bound in window_bounds]
    missing_value_overrides = [
        {"value": math.nan},
        *({name: None} for name in STORED_COLUMNS),
    ]
    incomplete_rows = [
        row | override
        for row in (history[0], spikes[1])
        for override in missing_value_overrides
    ]
    late_rows = [row | {"inserted_at": now + SECOND} for row in (history[-5], *spikes)]
    return make_measurements_df(
        *history, *history[:3], *spikes, *spikes, *incomplete_rows, *late_rows
    )


def test_scheduled_runs_avoid_full_scan(daily_files, counting):
    with counting() as input_metrics:
        assert flag_on_schedule(
            daily_files,
            WINTER_MEASUREMENTS[-4]["ts"],
            QUARTER_HOUR,
            4,
            LOW_SAMPLE_SETTINGS,
        ).count()
    assert input_metrics.rows < 0.5 * len(WINTER_MEASUREMENTS)


def test_scheduled_runs_match_individual_runs_on_edge_cases():
    first_run = APRIL + 30 * SECOND
    measurements_df = make_load_with_spikes(first_run)
    first_df, second_df = (
        seasonal.flag_recent(
            filter_as_of(measurements_df, now), now, LOW_SAMPLE_SETTINGS
        ).withColumn("inserted_at", timestamp_literal(now))
        for now in (first_run, first_run + QUARTER_HOUR)
    )
    expected = first_df.union(second_df).toArrow()
    assert expected.num_rows == 7 + 6
    assert_same_rows(
        flag_on_schedule(
            measurements_df, first_run, QUARTER_HOUR, 2, LOW_SAMPLE_SETTINGS
        ),
        expected,
    )
    assert flag_on_schedule(
        make_measurements_df(), first_run, QUARTER_HOUR, 2, LOW_SAMPLE_SETTINGS
    ).isEmpty()


def test_batch_is_named_and_recorded_in_one_scan(tmp_path, warehouse, counting):
    valid_pages = [make_page(n, [record(consommation=n)]) for n in range(100)]
    edge_case_pages = [
        valid_pages[0],
        make_page(1, "another body"),
        make_page(100, None),
        make_page(101, ""),
        make_page(None, None),
    ]
    pages_df = Inputs(
        warehouse.spark,
        write_dataset(tmp_path, feed_pages=valid_pages + edge_case_pages),
    ).feed_pages
    with counting() as input_metrics:
        ((batch_df, batch_name),) = store_intake(warehouse).new_batches(
            "feed", pages_df
        )
    assert batch_name == batch_name_from_content("feed", pages_df)
    assert_same_rows(batch_df, pages_df)
    assert collect_tuples(warehouse.store_intake.read(), "input_id") == collect_tuples(
        pages_df, "page_id"
    )
    assert input_metrics.rows < 1.5 * len(valid_pages + edge_case_pages)


def test_empty_batch_writes_nothing_and_reads_at_most_one_store_file(
    warehouse, counting
):
    warehouse.measurements.append(
        make_measurements_df(*WINTER_MEASUREMENTS[:2000]).repartition(4), "january"
    )
    with counting() as input_metrics:
        report = run_ingest_cycle(make_pages_df(), warehouse, APRIL)
    assert (report.batch, report.rows_written) == (None, 0)
    assert (warehouse.measurements.batches(), warehouse.store_intake.batches()) == (
        ["january"],
        [],
    )
    assert input_metrics.rows < 1000
