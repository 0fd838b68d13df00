"""Tests for the load forecasting model's out-of-sample accuracy and lifecycle."""

import math
import random
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col

from gridseries import Inputs
from gridseries.functions.instants import DAY, HOUR, MINUTE, WEEK, timestamp_literal
from gridseries.operators import forecast
from gridseries.plans import forecasting as jobs
from gridseries.queries.clock import FORECAST_ORIGIN
from tests import brute_force
from tests.comparison import assert_same_rows, collect_dicts, collect_tuples
from tests.made_up import NEW_YEAR, utc_ts, make_measurements_df, make_measurement

ORIGIN_DAYS = ("03-18", "03-25", "04-01")


@pytest.fixture(params=["sample_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_actual_and_naive_loads(data_dir, origin):
    """Return actual and prior-week loads for each eligible source and hour of the forecast week."""
    return {
        (source, hour): (loads.get(hour), loads.get(hour - WEEK))
        for source, loads in brute_force.hourly_load(data_dir).items()
        if sum(origin - 4 * WEEK <= hour < origin for hour in loads) >= 336
        for hour in (origin + lead * HOUR for lead in range(168))
    }


def join_known_loads(rows, loads):
    """Return (row, actual, naive) for each row where both loads are non-null."""
    joined = ((row, *loads[row["source"], row["hour_start"]]) for row in rows)
    return [entry for entry in joined if None not in entry]


def sorted_source_hours(rows):
    return sorted((row["source"], row["hour_start"]) for row in rows)


def compute_naive_mae(joined_rows):
    return fmean(abs(actual - naive) for _, actual, naive in joined_rows)


def test_backtest_beats_seasonal_naive_and_writes_error_metrics(
    spark, data_dir, warehouse
):
    origins = [FORECAST_ORIGIN - 2 * WEEK, FORECAST_ORIGIN - WEEK, FORECAST_ORIGIN]
    rows = collect_dicts(
        jobs.run_backtest(Inputs(spark, data_dir).measurements, warehouse, origins)
    )
    for origin in origins:
        loads = get_actual_and_naive_loads(data_dir, origin)
        non_null_loads = {key: pair for key, pair in loads.items() if None not in pair}
        origin_rows = [row for row in rows if row["origin"] == origin]
        assert sorted_source_hours(origin_rows) == sorted(non_null_loads)
        for row, actual, naive in join_known_loads(origin_rows, non_null_loads):
            assert math.isclose(row["actual"], actual) and math.isclose(
                row["naive"], naive
            )
    total_errors = {
        model: sum(abs(r[model] - r["actual"]) for r in rows)
        for model in ("forecast", "naive")
    }
    assert total_errors["forecast"] < total_errors["naive"]
    error_rows = collect_dicts(warehouse.backtest_errors.read())
    assert {row["lead_day"] for row in error_rows} == set(range(7))
    for model, total in total_errors.items():
        assert sum(
            row[f"{model}_mae"] * row["hours"] for row in error_rows
        ) == pytest.approx(total)


def test_residual_zscores_are_calibrated_and_flags_are_written(
    spark, data_dir, warehouse
):
    measurements_df = Inputs(spark, data_dir).measurements
    loads = get_actual_and_naive_loads(data_dir, FORECAST_ORIGIN)
    jobs.train_load_model(measurements_df, warehouse, FORECAST_ORIGIN)
    rows = collect_dicts(
        jobs.run_residual_detection(measurements_df, warehouse, FORECAST_ORIGIN)
    )
    assert sorted_source_hours(rows) == sorted(
        key for key, (load, _) in loads.items() if load is not None
    )
    assert len({(row["source"], row["sigma"]) for row in rows}) == len(
        {r["source"] for r in rows}
    )
    assert 0.1 <= median(abs(row["zscore"]) for row in rows) <= 1.5
    joined_rows = join_known_loads(rows, loads)
    assert fmean(
        abs(row["expected"] - actual) for row, actual, _ in joined_rows
    ) < compute_naive_mae(joined_rows)
    expected_flags = [
        row for row in rows if abs(row["actual"] - row["expected"]) >= 3 * row["sigma"]
    ]
    assert sorted_source_hours(
        collect_dicts(warehouse.residual_flags.read())
    ) == sorted_source_hours(expected_flags)


def test_forecast_does_not_leak_data_at_or_after_origin(spark, hostile_dir):
    measurements_df = Inputs(spark, hostile_dir).measurements
    history_df = measurements_df.filter(col("ts") < timestamp_literal(FORECAST_ORIGIN))
    full_forecast_df, history_forecast_df = (
        forecast.predict(
            forecast.fit(forecast.build_training_set(df, [FORECAST_ORIGIN]))
        )
        for df in (measurements_df, history_df)
    )
    assert not history_forecast_df.isEmpty()
    assert_same_rows(full_forecast_df, history_forecast_df)


def test_sparse_and_constant_sources_get_finite_forecasts():
    timestamps = [FORECAST_ORIGIN - n * HOUR for n in range(1, 673) if n % 24 < 12]
    measurements_df = make_measurements_df(
        *(make_measurement(ts, 0, "half days") for ts in timestamps),
        *(make_measurement(ts, 5, "one hour short") for ts in timestamps[1:]),
    )
    forecast_df = forecast.predict(
        forecast.fit(forecast.build_training_set(measurements_df, [FORECAST_ORIGIN]))
    )
    assert set(collect_tuples(forecast_df, "source", "p10", "forecast", "p90")) == {
        ("half days", 0, 0, 0)
    }
    assert forecast_df.filter("sigma > 0").count() == 168


def test_prediction_requires_saved_model_and_overwrites_same_origin(warehouse):
    def train_and_predict(load, origin):
        measurements_df = make_measurements_df(
            *(make_measurement(origin - n * HOUR, load) for n in range(1, 400))
        )
        jobs.train_load_model(measurements_df, warehouse, origin)
        jobs.predict_load(warehouse, origin)

    with pytest.raises(LookupError):
        jobs.predict_load(warehouse, FORECAST_ORIGIN)
    with pytest.raises(ValueError, match="whole UTC hour"):
        train_and_predict(1, FORECAST_ORIGIN + MINUTE)
    for load, origin in [
        (1, FORECAST_ORIGIN),
        (2, FORECAST_ORIGIN + DAY),
        (3, FORECAST_ORIGIN),
    ]:
        train_and_predict(load, origin)
    counts_df = warehouse.load_forecasts.read().groupBy("origin", "forecast").count()
    assert collect_tuples(counts_df, *counts_df.columns) == [
        (FORECAST_ORIGIN, 3, 168),
        (FORECAST_ORIGIN + DAY, 2, 168),
    ]


def test_retraining_promotes_on_level_shift_and_rolls_back_when_it_ends(
    warehouse, stopping_at
):
    rng = random.Random(0)

    def compute_seasonal_load(hour):
        return 1000 + 100 * math.sin(hour * math.tau / 24)

    def simulate_load(hour, with_shift):
        shift = 300 if with_shift and 29 <= hour // 24 < 40 else 0
        return compute_seasonal_load(hour) + rng.gauss(5, 3) + shift

    hours = range(6 * 168)
    measurements_df = make_measurements_df(
        *(
            make_measurement(NEW_YEAR + n * HOUR, simulate_load(n, True), "shifting")
            for n in hours
        ),
        *(
            make_measurement(NEW_YEAR + n * HOUR, simulate_load(n, False), "steady")
            for n in hours
        ),
        *(
            make_measurement(
                NEW_YEAR + n * HOUR, compute_seasonal_load(n) + n % 11, "cyclic"
            )
            for n in hours
        ),
        *(make_measurement(NEW_YEAR + n * HOUR, 1, "young") for n in hours[-24:]),
    )
    run_times = [NEW_YEAR + weeks * WEEK for weeks in (4, 5, 6)]
    with stopping_at("model_decisions"):
        jobs.run_retraining(measurements_df, warehouse, run_times[0])
    for now in [*run_times, run_times[-1]]:
        jobs.run_retraining(measurements_df, warehouse, now)
    decisions = collect_dicts(warehouse.model_decisions.read(), "source", "run_at")
    assert [
        (row["source"], row["retrain_reason"], row["decision"]) for row in decisions
    ] == [
        ("cyclic", "no_model", "deploy"),
        ("cyclic", None, "keep"),
        ("cyclic", None, "keep"),
        ("shifting", "no_model", "deploy"),
        ("shifting", "error_growth", "promote"),
        ("shifting", "error_growth", "roll_back"),
        ("steady", "no_model", "deploy"),
        ("steady", None, "keep"),
        ("steady", None, "keep"),
        ("young", "no_model", "wait"),
    ]
    jobs.predict_with_deployed(warehouse, run_times[-1])
    avg_forecast_df = warehouse.load_forecasts.read().groupBy("source").avg("forecast")
    expected = dict.fromkeys(["cyclic", "shifting", "steady"], 1005)
    assert dict(avg_forecast_df.collect()) == pytest.approx(expected, abs=5)


def test_training_set_includes_all_hours_before_origin(spark, larger_dir):
    training_rows = collect_dicts(
        forecast.build_training_set(
            Inputs(spark, larger_dir).measurements, [FORECAST_ORIGIN]
        )
    )
    loads = brute_force.hourly_load(larger_dir)
    sources = {
        source for source, _ in get_actual_and_naive_loads(larger_dir, FORECAST_ORIGIN)
    }
    expected = sorted(
        (source, hour)
        for source in sources
        for hour in loads[source]
        if hour < FORECAST_ORIGIN
    )
    assert sorted_source_hours(training_rows) == expected
    assert min(hour for _, hour in expected) < FORECAST_ORIGIN - 10 * WEEK
