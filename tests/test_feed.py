"""Tests for parsing JSON feed pages into readings. The malformed pages are synthetic."""

import math

from gridseries.operators import feed
from tests.comparison import collect_tuples
from tests.made_up import NEW_YEAR, utc_ts, make_page, make_pages_df, record


def readings(*records):
    return feed.feed_readings(make_pages_df(make_page(1, list(records))))


def test_parses_numbers_booleans_and_numeric_strings_as_readings():
    numeric = {
        "a": 5,
        "b": " 12.5 ",
        "c": True,
        "d": False,
        "e": "NaN",
        "f": "-Infinity",
    }
    numeric["g.h "] = 0
    ignored = {
        "i": None,
        "j": "ND",
        "k": "1,5",
        "l": "true",
        "m": [1],
        "n": {},
        "total_count": 9,
    }
    assert collect_tuples(
        readings(record(**numeric, **ignored)), "metric", "value"
    ) == [
        ("a", 5),
        ("b", 12.5),
        ("c", 1),
        ("d", 0),
        ("e", None),
        ("f", -math.inf),
        ("g.h ", 0),
    ]


def test_timestamp_is_inferred_only_when_missing_or_empty():
    fields = {"z": " 2024-01-02", "y": "08:30", "a": "2024-01-03", "gaz": 1}
    readings_df = readings(
        record(date_heure=..., **fields),
        record(date_heure="", **fields),
        record(date_heure="junk", **fields),
        record(date_heure=None, day="2024-01-02", gaz=1),
        record(**fields),
    )
    inferred_ts = utc_ts("01-02 08:30")
    assert collect_tuples(readings_df, "record_no", "ts") == [
        (0, inferred_ts),
        (1, inferred_ts),
        (4, NEW_YEAR),
    ]


def test_keeps_only_readings_after_poll_time_minus_one_day():
    timestamps = [
        "2023-12-31T12:00:00Z",
        "2023-12-31T12:00:00.001Z",
        "2030-01-01T00:00:00Z",
    ]
    readings_df = readings(*(record(date_heure=ts, gaz=1) for ts in timestamps))
    assert collect_tuples(readings_df, "record_no") == [(1,), (2,)]


def test_default_source_applies_to_missing_but_not_null_perimetre():
    readings_df = readings(
        record(perimetre=..., gaz=1), record(perimetre=None, nature=..., gaz=1)
    )
    assert collect_tuples(readings_df, "record_no", "source", "nature") == [
        (0, "France", "N"),
        (1, None, None),
    ]


def test_duplicate_json_key_keeps_last_value():
    fields = (
        '"nature":"A","date_heure":"2024-01-01T00:00Z","gaz":1,"nature":"B","gaz":2'
    )
    body = '{"results":[{' + fields + "}]}"
    assert collect_tuples(
        feed.feed_readings(make_pages_df(make_page(1, body))), "nature", "value"
    ) == [("B", 2)]


def test_malformed_pages_and_records_report_a_rejection_reason():
    valid_body = make_page(0, [record(gaz=1)])["body"]
    quoted_record = '{"date_heure":"2024-01-01T00:00Z","gaz":1}'
    bodies = [
        None,
        valid_body[:-3],
        valid_body + "]",
        valid_body.replace('"', "'"),
        '{"error":"quota"}',
        [],
    ]
    bodies += [[7, quoted_record, record(date_heure="junk"), record(gaz=1)]]
    parsed_df = feed.parse_feed(
        make_pages_df(*(make_page(n, body) for n, body in enumerate(bodies)))
    )
    assert collect_tuples(parsed_df, "input_id", "item_no", "fault") == [
        (0, None, "no_body"),
        (1, None, "not_a_json_object"),
        (2, None, "not_a_json_object"),
        (3, None, "not_a_json_object"),
        (4, None, "no_results"),
        (6, 0, "not_a_record"),
        (6, 1, "not_a_record"),
        (6, 2, "bad_time"),
        (6, 3, None),
    ]
