"""Build and parse business keys: JSON strings that identify a measurement across revisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from gridseries.functions.evaluation import bind
from gridseries.functions.instants import format_time_of_day, utc_date

_FIELDS = ("date", "metric", "nature", "perimetre", "time")
_KEY_DATE_PATTERN = r'^\{"date":"(\d{4}[01]\d[0-3]\d)'
_UNESCAPED_KEY_PATTERN = (
    r"^\{" + ",".join(rf'"{name}":"[^"\\\x00-\x1f]*+"' for name in _FIELDS) + r"\}\z"
)


def business_key(
    ts: Column, metric: Column, nature: Column, perimetre: Column
) -> Column:
    """Build a compact JSON key from the UTC date, metric, nature, perimeter and HH:mm:ss time.

    The key excludes the source, so any source can revise a measurement. The same measurement
    with a different `nature` has a different key.
    """
    fields = struct(
        replace(utc_date(ts).cast("string"), lit("-")).alias("date"),
        metric.alias("metric"),
        nature.alias("nature"),
        perimetre.alias("perimetre"),
        format_time_of_day(ts).alias("time"),
    )
    key = to_json(fields, {"ignoreNullFields": "false"})
    return when(key.contains(r"\u00"), _with_lower_case_escapes(key)).otherwise(key)


def key_day(key: Column | str) -> Column:
    """Extract the key's leading date as a yyyyMMdd integer, or 0 if the format does not match."""
    digits = regexp_extract(
        substring(key, 1, len('{"date":"yyyyMMdd')), _KEY_DATE_PATTERN, 1
    )
    return zeroifnull(digits.try_cast("int"))


def key_date_prefix(key: Column | str) -> Column:
    """Return the key prefix before the date's closing quote, or "" if the format does not match."""
    prefix = substring(key, 1, len('{"date":"yyyyMMdd"'))
    return coalesce(regexp_extract(prefix, f'{_KEY_DATE_PATTERN}(?=")', 0), lit(""))


def key_month(key: Column | str) -> Column:
    """Return the month of `key_day` as a yyyyMM integer."""
    return (key_day(key) / 100).cast("int")


def key_metric(key: Column) -> Column:
    """Extract the metric from a `business_key` string without JSON parsing or validation."""
    return _extract_field(key, "metric")


def key_without_time(key: Column | str) -> Column:
    """Strip the time field to get the key prefix shared within a series and day.

    Keys in other formats may be returned unchanged.
    """
    return substring_index(key, ',"time":', 1)


def key_fields(key: Column, *names: str) -> Column:
    """Extract the named key fields into a struct.

    A field is null unless the key is valid JSON and contains it as a string. Canonical keys without
    escapes use substring extraction, which costs half as much as JSON parsing.
    """

    def get_string_field(parsed: Column, name: str) -> Column:
        field = try_variant_get(parsed, f"$.{name}", "variant")
        return when(schema_of_variant(field) == "STRING", field.cast("string")).alias(
            name
        )

    substring_fields = struct(
        *(_extract_field(key, name).alias(name) for name in names)
    )
    json_fields = bind(
        try_parse_json(key), lambda k: struct(*(get_string_field(k, n) for n in names))
    )
    return when(key.rlike(_UNESCAPED_KEY_PATTERN), substring_fields).otherwise(
        json_fields
    )


def _extract_field(key: Column, name: str) -> Column:
    closing_quote = 4 * (_FIELDS.index(name) + 1)
    return substring_index(substring_index(key, '"', closing_quote), '"', -1)


def _with_lower_case_escapes(json_text: Column) -> Column:
    """Lowercase control-character hex escapes to match stored keys; Spark emits uppercase."""
    for digit in "ABCDEF":
        escape_pattern = rf"(?<!\\)((?:\\\\)*\\u00[01]){digit}"
        json_text = regexp_replace(json_text, escape_pattern, f"$1{digit.lower()}")
    return json_text
