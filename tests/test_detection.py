"""Tests for seasonal anomaly detection and the detection, backfill and merge jobs."""

import random
import statistics
from dataclasses import replace
from pathlib import Path

import pytest

from gridseries import Inputs
from gridseries.functions.instants import DAY, MINUTE, SECOND, WEEK
from gridseries.operators.seasonal import DetectionSettings, flag_recent
from gridseries.operators.trailing import flag_on_arrival
from gridseries.operators.validation import InvalidInputError
from gridseries.plans import detection
from gridseries.queries import anomalies, clock
from gridseries.sources import schemas
from tests import brute_force
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up import (
    NEW_YEAR,
    utc_ts,
    make_anomaly,
    make_df,
    make_measurements_df,
    make_measurement,
)

NOW = utc_ts("01-23 00:00")
SETTINGS = DetectionSettings(min_samples=3)


@pytest.fixture
def mondays():
    values_by_minute = {
        0: [90, 100, 110, 130],
        15: [90, 100, 110, 129],
        30: [90, 100, 110, 60],
        45: [0.1, 0.1, 0.1, 999],
        60: [90, None, 110, 999],
        75: [90, float("inf"), 110, 999],
        7: [None, None, None, 999],
    }
    return make_measurements_df(
        *(
            make_measurement(NEW_YEAR + week * WEEK + minute * MINUTE, value)
            for minute, values in values_by_minute.items()
            for week, value in enumerate(values)
        )
    )


def test_flags_only_slots_with_min_samples_and_nonzero_variance(mondays):
    flags_df = flag_recent(mondays, NOW, SETTINGS)
    assert collect_tuples(flags_df, "minute", "zscore", "mean", "std") == [
        (0, 3, 100, 10),
        (30, -4, 100, 10),
    ]


def test_detection_is_idempotent_and_later_run_flags_again(mondays, warehouse):
    run_times = [NOW, NOW, NOW + 15 * MINUTE]
    reports = [
        detection.run_detection(mondays, warehouse, now, SETTINGS) for now in run_times
    ]
    assert [report.rows_written for report in reports] == [2, 0, 1]
    assert collect_tuples(
        warehouse.anomalies.read(), "inserted_at", "value", "ts_month"
    ) == [
        (NOW, 60, 202401),
        (NOW, 130, 202401),
        (run_times[2], 60, 202401),
    ]


def test_detection_writes_nothing_without_valid_flags(mondays, warehouse):
    assert detection.run_detection(mondays, warehouse, NOW).rows_written == 0
    with pytest.raises(InvalidInputError):
        detection.run_detection(
            mondays.replace("Nord", None, "source"), warehouse, NOW, SETTINGS
        )
    assert not Path(warehouse.root).exists()


def test_rejects_evaluation_window_longer_than_lookback():
    with pytest.raises(ValueError):
        DetectionSettings(lookback=DAY, evaluation=WEEK)


def test_backfill_overwrites_only_requested_date_range(spark, hostile_dir, warehouse):
    measurements_df = Inputs(spark, hostile_dir).measurements
    flags_table = warehouse.backfilled_flags
    date_range = utc_ts("03-31 00:00").date(), utc_ts("04-01 00:00").date()
    detection.run_backfill(measurements_df, warehouse, settings=SETTINGS)
    all_flags_df = flags_table.read()
    outside_range = "ts < TIMESTAMP '2024-03-31 00:00:00Z' OR ts >= TIMESTAMP '2024-04-02 00:00:00Z'"
    assert 0 < all_flags_df.filter(outside_range).count() < all_flags_df.count()
    detection.run_backfill(
        measurements_df, warehouse, *date_range, replace(SETTINGS, min_samples=10**6)
    )
    assert_same_rows(flags_table.read(), all_flags_df.filter(outside_range))
    detection.run_backfill(measurements_df, warehouse, *date_range, SETTINGS)
    assert_same_rows(flags_table.read(), all_flags_df)


def test_merging_posted_flags_is_idempotent(warehouse):
    stored_df = make_df(
        schemas.ANOMALIES,
        [make_anomaly(NEW_YEAR, 1)] * 2 + [make_anomaly(utc_ts("02-01 00:00"), 9)],
    )
    posted_rows = [
        make_anomaly("2024-01-01T00:00Z", value, post_id=value) for value in (1, 2)
    ]
    posts_df = make_df(
        schemas.ANOMALY_POSTS, [*posted_rows, make_anomaly(None, 3, post_id=3)]
    )
    detection.run_flag_merge(warehouse, stored=stored_df)
    for _ in range(2):
        detection.run_flag_merge(warehouse, posts=posts_df)
        assert collect_tuples(
            warehouse.distinct_flags.read(), "value", "origin", "copies"
        ) == [
            (1, "stored", 3),
            (2, "posted", 1),
            (9, "stored", 1),
        ]
    assert warehouse.rejected_posts.read().count() == 1


def test_merge_after_append_does_not_double_count_duplicates(warehouse):
    stored_rows = [
        make_anomaly(NEW_YEAR, 1),
        make_anomaly(NEW_YEAR, 2),
        make_anomaly(NEW_YEAR, 2),
    ]
    posted_rows = [
        make_anomaly("2024-01-01T00:00Z", value, post_id=value) for value in (1, 3, 4)
    ]
    for size in (2, 3):
        input_dfs = make_df(schemas.ANOMALIES, stored_rows[:size]), make_df(
            schemas.ANOMALY_POSTS, posted_rows[:size]
        )
        detection.run_flag_merge(warehouse, *input_dfs)
    copy_counts = collect_tuples(warehouse.distinct_flags.read(), "value", "copies")
    assert copy_counts == [(1, 2), (2, 2), (3, 1), (4, 1)]


def test_clipped_baseline_matches_brute_force(spark, data_dir):
    values_by_slot = brute_force.group_by_key(
        ((row["ts"].weekday(), row["ts"].hour, row["ts"].minute), row["value"])
        for row in brute_force.table(data_dir, "measurements")
        if row["metric"] == "consommation" and brute_force.is_finite(row)
        if clock.NOW - 12 * WEEK <= row["ts"] < clock.NOW - DAY
    )

    def sigma_clip(values, refits=0):
        mean = statistics.fmean(values)
        std = statistics.stdev(values) or None
        inliers = [value for value in values if not std or abs(value - mean) < 3 * std]
        if len(inliers) < len(values):
            return sigma_clip(inliers, refits + 1)
        return {"kept": len(inliers), "rounds": refits, "mean": mean, "std": std}

    expected = [
        {"dow": dow, "hour": hour, "minute": minute, "samples": len(values)}
        | sigma_clip(values)
        for (dow, hour, minute), values in values_by_slot.items()
        if len(values) >= 20
    ]
    assert_same_rows(anomalies.clipped_baseline(spark, data_dir), expected)


@pytest.mark.usefixtures("cluster_scale")
@pytest.mark.parametrize("lookback", [3 * WEEK, 2 * WEEK + 30 * SECOND])
def test_baselines_as_of_ingestion_time_match_brute_force(lookback):
    rng, rows = random.Random(2), []
    for n in range(300):
        ts = NEW_YEAR + rng.randrange(5) * WEEK + rng.randrange(0, 60, 10) * SECOND
        delay = rng.choice([0 * DAY, 0 * DAY, DAY, WEEK, lookback])
        delay += rng.randrange(-2, 3) * 10 * SECOND
        rows.append(
            make_measurement(ts, rng.randrange(100), f"S{n}", inserted_at=ts + delay)
        )
    expected = []
    for row in rows:
        now = row["inserted_at"]
        prior_rows = [other for other in rows if other["inserted_at"] < now]
        baseline = [
            other["value"]
            for other in prior_rows
            if now - lookback <= other["ts"] < now - DAY
        ]
        if now - DAY <= row["ts"] <= now and len(set(baseline)) > 1:
            expected.append(
                row
                | {
                    "mean": statistics.fmean(baseline),
                    "std": statistics.stdev(baseline),
                }
            )
    flag_all_settings = DetectionSettings(lookback=lookback, threshold=0, min_samples=2)
    flags_df = flag_on_arrival(
        make_measurements_df(*rows),
        make_df(schemas.VALUE_SUMMARIES, []),
        flag_all_settings,
    )
    assert_same_rows(flags_df.select("source", "mean", "std"), expected)
