"""Parse and audit the polled feed: JSON pages of wide records with dynamic metric fields."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    is_variant_null,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    min_by,
    posexplode_outer,
    reverse,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from gridseries.functions.evaluation import bind, evaluate_once
from gridseries.functions.instants import (
    DAY,
    build_iso_timestamp,
    parse_iso_timestamp,
    shift_timestamp,
)
from gridseries.functions.values import nan_to_null, parse_float, trim_whitespace
from gridseries.metrics import DEFAULT_SOURCE, METADATA_FIELDS
from gridseries.operators.skew import repartition_by_size, ensure_min_partitions

# Records are parsed as maps, so a new metric needs no schema change.
_RECORD_TYPE = "map<string, variant>"
_END_SENTINEL = "gridseries_end_of_page"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Pages grow when parsed, since every record field is exploded into a row with its own key.
_PAGE_EXPANSION_FACTOR = 4


def parse_feed(
    pages: DataFrame, lookback: timedelta = DAY, default_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Parse pages into `PARSED_INPUT`: a reading per numeric field, a fault per invalid input.

    Records timestamped `lookback` or more before their poll are dropped. The extra `input_order`
    column breaks ties between pages polled at the same time: `page_order` if present, else page id.
    """
    record = col("record")
    records = feed_records(pages).withColumn(
        "ts_text", evaluate_once(_extract_timestamp_text(record))
    )
    records = records.withColumn(
        "ts", evaluate_once(parse_iso_timestamp(col("ts_text")))
    )
    fault = coalesce("fault", when(col("ts").isNull(), "bad_time"))
    source = when(
        map_contains_key(record, "perimetre"), _field_as_string(record["perimetre"])
    )
    parsed = records.filter(
        fault.isNotNull() | (col("ts") > shift_timestamp("polled_at", -lookback))
    )
    parsed = parsed.select(
        col("page_id").alias("input_id"),
        col("page_order").alias("input_order"),
        col("record_no").alias("item_no"),
        col("polled_at").alias("arrived_at"),
        "ts",
        source.otherwise(default_source).alias("source"),
        _field_as_string(record["nature"]).alias("nature"),
        fault.alias("fault"),
        when(fault.isNotNull(), coalesce("body", to_json(record))).alias("detail"),
        when(fault.isNull(), record).alias("fields"),
    )
    is_metric = ~is_variant_null("field") & ~col("metric").isin(*METADATA_FIELDS)
    is_fault = col("fault").isNotNull()
    return (
        parsed.select("*", explode_outer("fields").alias("metric", "field"))
        .filter(is_fault | is_metric)
        .withColumn("number", evaluate_once(_field_as_double(col("field"))))
        .filter(is_fault | col("number").isNotNull())
        .withColumn("value", nan_to_null("number"))
        .drop("fields", "field", "number")
    )


def feed_readings(pages: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Return valid readings in long format, one row per page, record and metric."""
    readings = parse_feed(pages, lookback).filter(col("fault").isNull())
    return readings.withColumnsRenamed(
        {"input_id": "page_id", "item_no": "record_no"}
    ).select("page_id", "record_no", "metric", "ts", "source", "nature", "value")


def feed_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per `record`; an unreadable page yields a `fault` and its `body`."""
    # One non-object element fails the whole array, so fall back to parsing each element separately.
    fallback_records = zip_with(
        _parse_page_body("string")["results"],
        _parse_page_body("variant")["results"],
        lambda text, element: when(
            schema_of_variant(element).startswith("OBJECT"),
            from_json(text, _RECORD_TYPE),
        ),
    )
    page_fault = (
        when(col("body").isNull(), "no_body")
        .when(_parse_page_body("string").isNull(), "not_a_json_object")
        .otherwise("no_results")
    )
    results_missing = col("results").isNull()
    entries = col("entries")
    elements = (
        repartition_by_size(pages, "page_id", _PAGE_EXPANSION_FACTOR)
        .withColumn(
            "results",
            evaluate_once(
                coalesce(_parse_page_body(_RECORD_TYPE)["results"], fallback_records)
            ),
        )
        .select(
            "page_id",
            col("page_order" if "page_order" in pages.columns else "page_id").alias(
                "page_order"
            ),
            "polled_at",
            when(results_missing, page_fault).alias("fault"),
            when(results_missing, col("body")).alias("body"),
            "results",
        )
        .select("*", posexplode_outer("results").alias("record_no", "entries"))
    )
    return elements.filter(
        col("fault").isNotNull() | col("record_no").isNotNull()
    ).select(
        "page_id",
        "page_order",
        "polled_at",
        "record_no",
        evaluate_once(_deduplicate_entries(entries)).alias("record"),
        coalesce("fault", when(entries.isNull(), "not_a_record")).alias("fault"),
        "body",
    )


def audit_polls(pages: DataFrame) -> DataFrame:
    """Count invalid and duplicate pages per poll, and check completeness against `total_count`."""
    is_valid = col("page.results").isNotNull()
    total = col("page.total_count")
    expected_count = when(
        is_valid & (schema_of_variant(total) == "BIGINT"), total.cast("bigint")
    )
    offsets = (
        ensure_min_partitions(pages, "page_id")
        .withColumn("page", evaluate_once(_parse_page_body("string")))
        .groupBy("poll_id", "page_offset")
        .agg(
            F.min("polled_at").alias("polled_at"),
            count("*").alias("pages"),
            count_if(is_valid).alias("good_pages"),
            min_by(size("page.results"), when(is_valid, col("page_id"))).alias(
                "records"
            ),
            F.max(expected_count).alias("announced"),
        )
    )
    polls = offsets.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.sum("pages").alias("pages"),
        F.sum(col("pages") - col("good_pages")).alias("bad_pages"),
        F.sum(greatest(col("good_pages") - 1, lit(0))).alias("repeated_pages"),
        zeroifnull(F.sum("records")).alias("records"),
        F.max("announced").alias("announced"),
    )
    is_complete = coalesce(col("records") >= col("announced"), lit(False))
    return polls.withColumn("is_complete", is_complete)


def profile_fields(pages: DataFrame, measurements: DataFrame) -> DataFrame:
    """Profile each field: JSON type counts, first and last seen times, and whether it is stored."""
    fields = feed_records(pages).select(
        "polled_at", explode("record").alias("field_name", "field")
    )
    kinds = ("number", "text", "boolean", "null", "nested")
    profile = (
        fields.withColumn("kind", evaluate_once(_json_kind(col("field"))))
        .groupBy("field_name")
        .agg(
            count("*").alias("records"),
            *(count_if(col("kind") == kind).alias(f"{kind}_values") for kind in kinds),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )
    stored_metrics = measurements.select(col("metric").alias("field_name")).distinct()
    joined = profile.join(
        stored_metrics.withColumn("is_stored", lit(True)), "field_name", "left"
    )
    return joined.fillna({"is_stored": False})


def _parse_page_body(element_type: str) -> Column:
    """Parse `body`, returning null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. The body is therefore wrapped in an
    array and followed by a sentinel, which the parser only reaches if the body is well formed.
    """
    wrapped = concat(lit("["), col("body"), lit(f',{{"{_END_SENTINEL}":true}}]'))
    fields = f"total_count: variant, results: array<{element_type}>, {_END_SENTINEL}: boolean"

    def unwrap_if_valid(items: Column) -> Column:
        return when((size(items) == 2) & get(items, 1)[_END_SENTINEL], get(items, 0))

    return bind(
        from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON), unwrap_if_valid
    )


def _deduplicate_entries(entries: Column) -> Column:
    keys = map_keys(entries)
    distinct_keys = array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        reverse_position = array_position(reverse(keys), key)
        return get(map_values(entries), size(keys) - reverse_position)

    deduplicated = map_from_arrays(
        distinct_keys, transform(distinct_keys, get_last_value)
    )
    return when(size(distinct_keys) < size(keys), deduplicated).otherwise(entries)


def _extract_timestamp_text(record: Column) -> Column:
    """Return `date_heure` if non-empty, else combine the first date-like and time-like values."""
    texts = transform(
        map_values(record), lambda field: trim_whitespace(_field_as_string(field))
    )

    def find_first_match(pattern: str) -> Column:
        return get(F.filter(texts, lambda text: text.rlike(pattern)), 0)

    explicit = _field_as_string(record["date_heure"])
    inferred = build_iso_timestamp(
        find_first_match(r"(?s)^\d{4}-.{3}"), find_first_match(r"^\d\d:\d\d")
    )
    return when(explicit != "", explicit).otherwise(inferred)


def _field_as_string(field: Column) -> Column:
    return field.cast("string")


def _field_as_double(field: Column) -> Column:
    """Cast numbers, booleans and numeric strings (including NaN) to double; otherwise null."""
    is_string = schema_of_variant(field) == "STRING"
    return when(is_string, parse_float(_field_as_string(field))).otherwise(
        field.try_cast("double")
    )


def _json_kind(field: Column) -> Column:
    data_type = schema_of_variant(field)
    return (
        when(data_type == "VOID", "null")
        .when(data_type == "STRING", "text")
        .when(data_type == "BOOLEAN", "boolean")
        .when(data_type.startswith("ARRAY") | data_type.startswith("OBJECT"), "nested")
        .otherwise("number")
    )
