"""Test listing queries, the dashboard overview and log search."""

import pytest
from gridseries.functions.instants import DAY, HOUR
from gridseries.operators import dashboards, listing, logs
from gridseries.sources import schemas
from tests.comparison import collect_tuples
from tests.made_up import (
    NEW_YEAR,
    make_anomaly,
    make_df,
    make_measurements_df,
    make_measurement,
)

REVISED = make_measurement(NEW_YEAR, 100)


@pytest.fixture
def store():
    return make_measurements_df(
        REVISED,
        REVISED | {"version": 2, "value": 90},
        make_measurement(NEW_YEAR + HOUR, 1, "Sud"),
        make_measurement(NEW_YEAR + 90 * DAY, 2, metric="gaz"),
    )


def values(df):
    return [value for _, value in collect_tuples(df, "row_no", "value")]


@pytest.mark.parametrize(
    "find", [listing.find_measurements, listing.find_latest, listing.find_anomalies]
)
@pytest.mark.parametrize("wrong", [{"limit": 0}, {"limit": 5001}, {"order": "up"}])
def test_rejects_invalid_limit_or_sort_order(store, find, wrong):
    with pytest.raises(ValueError):
        find(store, **wrong)


def test_filters_combine_with_inclusive_bounds_and_ignore_empty_strings(store):
    def find_values(**filters):
        return values(listing.find_measurements(store, **filters))

    assert find_values(metric="", order="ASC") == [100, 90, 1, 2]
    assert find_values(start_ts=NEW_YEAR, end_ts=NEW_YEAR + HOUR, limit=2) == [1, 100]
    assert find_values(source="Nord", metric="gaz") == [2]
    assert find_values(ukey=REVISED["ukey"]) == [100, 90]


def test_find_latest_scans_enough_history_to_fill_page(store):
    assert values(listing.find_latest(store, limit=1)) == [2]
    assert values(listing.find_latest(store, limit=2, order="asc")) == [90, 1]
    assert values(listing.find_latest(store)) == [2, 1, 90]
    assert values(listing.find_latest(store, ukey=REVISED["ukey"])) == [90]


def test_anomalies_are_filtered_by_source():
    anomalies_df = make_df(
        schemas.ANOMALIES,
        [make_anomaly(NEW_YEAR, 1), make_anomaly(NEW_YEAR, 2, source="Sud")],
    )
    assert values(listing.find_anomalies(anomalies_df, source="Sud")) == [2]


def test_overview_shows_max_value_across_versions_instead_of_latest(store):
    overview_df = dashboards.pivot_latest_metrics(store)
    assert [load for _, load in collect_tuples(overview_df, "ts", "consommation")] == [
        100,
        1,
        None,
    ]


def test_log_search_matches_literal_text():
    labels = {logs.SHIPPING_LABEL: logs.SHIPPING_VALUE, logs.CONTAINER_LABEL: "/api"}
    # Synthetic log lines.
    messages = "9% a.b", "9% A.B", "9 axb"
    lines = [
        {"ts": NEW_YEAR, "labels": labels, "line": message} for message in messages
    ]
    matches_df = logs.search(
        make_df(schemas.CONTAINER_LOGS, lines), "/api", NEW_YEAR, NEW_YEAR, "% a.b"
    )
    assert collect_tuples(matches_df, "row_no", "line") == [(1, "9% a.b")]
