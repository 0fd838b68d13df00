"""Test that approximate aggregates match exact results within their stated error bounds."""

from gridseries.functions.instants import SECOND, WEEK
from gridseries.queries import quality
from tests import brute_force
from tests.comparison import collect_dicts


def assert_percentiles(row, values, percentiles):
    for percentile in percentiles:
        estimate = row[f"p{percentile:02d}"]
        assert estimate in values
        assert sum(value < estimate for value in values) <= (
            percentile / 100 + 0.005
        ) * len(values)
        assert sum(value <= estimate for value in values) >= (
            percentile / 100 - 0.005
        ) * len(values)


def test_value_percentiles(spark, data_dir):
    groups = brute_force.group_by_key(
        ((row["metric"], row["ts"].date()), row["value"])
        for row in brute_force.latest(data_dir).values()
        if brute_force.is_finite(row)
    )
    for row in collect_dicts(quality.approx_value_quantiles(spark, data_dir)):
        values = groups.pop((row["metric"], row["data_day"]))
        assert row["value_count"] == len(values)
        assert_percentiles(row, values, (1, 50, 99))
    assert not groups


def test_delay_percentiles(spark, data_dir):
    versions_by_key = brute_force.group_by_key(
        (row["ukey"], (row["inserted_at"], row["ts"], row["source"]))
        for row in brute_force.table(data_dir, "measurements")
        if row["metric"] not in ("prevision_j", "prevision_j1")
    )
    delays_by_source = brute_force.group_by_key(
        (source, (inserted_at - ts) // SECOND)
        for inserted_at, ts, source in map(min, versions_by_key.values())
    )
    for row in collect_dicts(quality.approx_ingest_delay(spark, data_dir)):
        delays = delays_by_source.pop(row["source"])
        assert (row["key_count"], row["max_delay"]) == (len(delays), max(delays))
        assert_percentiles(row, delays, (50, 95, 99))
    assert not delays_by_source


def test_distinct_key_estimates(spark, data_dir):
    keys_by_day = brute_force.group_by_key(
        (row["inserted_at"].date(), row["ukey"])
        for row in brute_force.table(data_dir, "measurements")
    )
    rows = collect_dicts(quality.approx_keys_touched(spark, data_dir), "load_day")
    assert [row["load_day"] for row in rows] == sorted(keys_by_day)
    for row in rows:
        load_day = row["load_day"]
        assert row["stored_rows"] == len(keys_by_day[load_day])
        periods = {
            "keys_day": [load_day],
            "keys_week": [
                day for day in keys_by_day if load_day - WEEK < day <= load_day
            ],
            "keys_total": [day for day in keys_by_day if day <= load_day],
        }
        for column, period in periods.items():
            exact_count = len({key for day in period for key in keys_by_day[day]})
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)
