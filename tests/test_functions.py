"""Tests for timestamp, numeric and business key column expressions."""

import math
import statistics

import pytest
from pyspark.sql.functions import col, collect_list, lit, struct

from gridseries.functions import instants, keys, moments, values
from tests.comparison import collect_dicts
from tests.made_up import utc_ts, make_df, make_ukey


def evaluate(column_fn, data_type, inputs):
    df = make_df(
        f"n int, x {data_type}", ({"n": n, "x": x} for n, x in enumerate(inputs))
    )
    return [
        row["y"] for row in collect_dicts(df.withColumn("y", column_fn(col("x"))), "n")
    ]


def test_iso_timestamps_parse_to_utc_with_millisecond_precision():
    cases = {
        "2024-03-31T02:30:00": utc_ts("03-31 02:30"),
        "2024-03-31 02:30": utc_ts("03-31 02:30"),
        "2024-03-31T02:30Z": utc_ts("03-31 02:30"),
        "2024-02-01T00:15:00+01:00": utc_ts("01-31 23:15"),
        "2024-02-01T00:15-0330": utc_ts("02-01 03:45"),
        "2024-02-29T10:00:00.250900+00:00": utc_ts("02-29 10:00:00.250"),
    }
    assert evaluate(instants.parse_iso_timestamp, "string", cases) == list(
        cases.values()
    )


def test_invalid_timestamps_parse_to_null():
    texts = [
        None,
        "",
        "now",
        "2024",
        "2024-01-01",
        "10:00:00",
        "2024-1-1T1:1",
        "2023-02-29T00:00Z",
    ]
    texts += ["2024-01-01T24:00:00Z", " 2024-01-01T00:00Z", "2024-01-01T00:00Z\n"]
    texts += ["2024-01-01T00:00:00 Europe/Paris"]
    assert set(evaluate(instants.parse_iso_timestamp, "string", texts)) == {None}


def test_format_iso_includes_fractional_seconds_only_when_nonzero():
    timestamps = [utc_ts("03-31 02:30"), utc_ts("07-01 00:00:01.5")]
    assert evaluate(instants.format_iso, "timestamp", timestamps) == [
        "2024-03-31T02:30:00+00:00",
        "2024-07-01T00:00:01.500000+00:00",
    ]


def test_calendar_fields_are_utc_even_before_the_epoch():
    timestamps = [
        utc_ts("03-31 23:59:59.999"),
        utc_ts("04-01 00:07"),
        utc_ts("12-31 23:30").replace(year=1969),
    ]

    def extract_calendar_fields(ts):
        slot_cols = [
            column.alias(name) for name, column in instants.slot_columns(ts).items()
        ]
        return struct(*slot_cols, instants.utc_date(ts), instants.utc_month(ts))

    assert [
        tuple(row.values())
        for row in evaluate(extract_calendar_fields, "timestamp", timestamps)
    ] == [
        (t.weekday(), t.hour, t.minute, t.date(), t.year * 100 + t.month)
        for t in timestamps
    ]


def test_numeric_parsers_accept_only_supported_formats():
    valid = {"5": 5, " -12.5\t": -12.5, "+.5": 0.5, "3.": 3, "1E3": 1000}
    invalid = ["", "ND", "-", ".", "1,5", "1d", "1f", "0x1p3", "true", "1 000"]
    non_finite = ["Infinity", "-inf", "NaN"]
    assert evaluate(values.parse_decimal, "string", valid) == list(valid.values())
    assert set(evaluate(values.parse_decimal, "string", invalid + non_finite)) == {None}
    assert set(evaluate(values.parse_float, "string", invalid)) == {None}
    assert str(evaluate(values.parse_float, "string", non_finite)) == "[inf, -inf, nan]"


def test_nan_does_not_meet_threshold():
    scores = [3.0, -3.0, 2.999, math.inf, math.nan]
    actual = evaluate(lambda x: values.meets_threshold(x, 3.0), "double", scores)
    assert actual == [True, True, False, True, False]


def test_business_keys_match_python_json_serialization():
    names = [
        "France",
        "",
        " Île 🔌 ",
        'a"b\\c/d',
        "tab\tline\n\x00\x7f ",
        "\x0b\x1a\x1f",
        "\\u001F",
    ]
    ts = utc_ts("03-31 23:30:05.999")

    def build_key(name):
        return keys.business_key(lit(ts), lit("gaz"), name, name)

    assert evaluate(build_key, "string", names) == [
        make_ukey(ts, "gaz", name, name) for name in names
    ]


def test_merge_moments_is_numerically_stable():
    samples = [1e9 + n % 7 / 8 for n in range(50)]
    df = make_df(
        "part int, x double", ({"part": n % 4, "x": x} for n, x in enumerate(samples))
    )
    moments_df = df.groupBy("part").agg(*moments.moment_aggregates("x"))
    collected_df = moments_df.agg(collect_list(struct(*moments.MOMENTS)).alias("parts"))
    merged = collected_df.select(moments.merge_moments(col("parts"))).first()[0]
    expected = (50, statistics.mean(samples), statistics.stdev(samples))
    assert tuple(merged) == pytest.approx(expected, rel=1e-6)
