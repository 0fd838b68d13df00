"""Execute a table of list requests in a single job.

Joining requests directly to their matching rows would cross join every unfiltered request with the
whole store. Instead, requests with the same endpoint and string filters share a *scope*. A running
count assigns each row a position in its scope, so a request becomes a range of at most 5,000
positions. The same technique is first applied to row counts per time bucket of about a day
(`stretch`) and, within dense buckets, per timestamp and source range (`band`), so only rows near
the requested ranges are fetched and sorted. The cost scales with the store size plus the result
size, rather than their product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    lower,
    sequence,
    shiftright,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from gridseries.operators.latest import get_latest_rows, prune_to_keys
from gridseries.operators.listing import (
    DEFAULT_LIMIT,
    DEFAULT_ORDER,
    MAX_LIMIT,
    ORDERS,
    Page,
    get_latest_for_page,
)
from gridseries.operators.sieve import BloomFilter
from gridseries.operators.skew import OrderedGroups, hot_group_filter, running_sum
from gridseries.session import materialize

# Filters supported by each endpoint. Any others are ignored.
ENDPOINT_FILTERS = {
    "measurements": ("start_ts", "end_ts", "source", "metric", "ukey"),
    "latest": ("ukey",),
    "anomalies": ("start_ts", "end_ts", "source", "metric"),
}

_WILDCARD = ""
_FILTER_COLUMNS = ["endpoint", "source_filter", "metric_filter", "ukey_filter"]
_TIME_BUCKET_KEY = [*_FILTER_COLUMNS, "stretch"]
_CELL_KEY = [*_FILTER_COLUMNS, "micros", "band"]
_SCAN_KEY = ["scope", "direction"]
_TIEBREAK_COLUMNS = ["source", "metric", "value", "inserted_at"]
_MAX_TIMESTAMP_MICROS = 2**63 - 1
_POSITIONS_PER_BUCKET = 128
# A time bucket is 2**36 microseconds (about 19 hours). If a scope has few rows in a bucket, all of
# them are fetched.
_TIME_BUCKET_BITS = 36
_SMALL_ROW_COUNT = 200
# Band boundaries come from a sample of sources. It affects how much is fetched, never the results.
_SAMPLED_SOURCES = 4096


def refused_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, with the rejection reason in `refusal`."""
    return requests.withColumn("refusal", _rejection_reason()).filter(
        col("refusal").isNotNull()
    )


def execute_read_requests(
    requests: DataFrame, measurements: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return the result rows for each valid request, numbered by `row_no`."""
    valid_requests = materialize(_normalize_valid_requests(requests))
    scopes = materialize(
        valid_requests.groupBy(*_FILTER_COLUMNS).agg(
            F.min("request_id").alias("scope"),
            collect_set("direction").alias("directions"),
        )
    ).hint("merge")
    endpoint_rows = _build_endpoint_rows(valid_requests, measurements, anomalies)
    valid_requests = materialize(
        valid_requests.join(scopes.drop("directions"), _FILTER_COLUMNS)
    )
    candidates = _select_candidate_rows(
        valid_requests, scopes, endpoint_rows
    ).withColumn("size", lit(1))
    return _match_request_ranges(
        valid_requests, _join_scopes(candidates, scopes), "micros", _TIEBREAK_COLUMNS
    ).select(
        "request_id",
        (col("rows_before") + 1).cast("int").alias("row_no"),
        timestamp_micros("micros").alias("ts"),
        *_TIEBREAK_COLUMNS,
    )


def _rejection_reason() -> Column:
    return (
        when(~col("endpoint").isin(*ENDPOINT_FILTERS), "unknown_endpoint")
        .when(~col("row_limit").between(1, MAX_LIMIT), "limit_out_of_range")
        .when(~lower("sort_order").isin(*ORDERS), "unknown_order")
    )


def _normalize_valid_requests(requests: DataFrame) -> DataFrame:
    """Return valid requests with defaults applied and unsupported filters set to match all rows."""

    def get_supported_filter(name: str) -> Column:
        endpoints = [
            endpoint for endpoint, names in ENDPOINT_FILTERS.items() if name in names
        ]
        return when(col("endpoint").isin(endpoints), col(name))

    order = lower(coalesce("sort_order", lit(DEFAULT_ORDER)))
    return requests.filter(_rejection_reason().isNull()).select(
        "request_id",
        "endpoint",
        *(
            coalesce(get_supported_filter(name), lit(_WILDCARD)).alias(f"{name}_filter")
            for name in ("source", "metric", "ukey")
        ),
        coalesce(
            unix_micros(get_supported_filter("start_ts")), lit(-_MAX_TIMESTAMP_MICROS)
        ).alias("start"),
        coalesce(
            unix_micros(get_supported_filter("end_ts")), lit(_MAX_TIMESTAMP_MICROS)
        ).alias("end"),
        coalesce("row_limit", lit(DEFAULT_LIMIT)).alias("row_limit"),
        order.alias("sort_order"),
        when(order == "desc", -1).otherwise(1).alias("direction"),
    )


def _build_endpoint_rows(
    requests: DataFrame, measurements: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Union the rows of all endpoints, with an extra copy of rows whose `ukey` is requested."""
    requested_keys = requests.select(col("ukey_filter").alias("ukey")).filter(
        col("ukey") != _WILDCARD
    )
    keyed_rows = materialize(
        prune_to_keys(measurements, requested_keys).filter(col("ukey") != _WILDCARD)
    )
    endpoint_inputs = [
        ("measurements", measurements, lit(_WILDCARD)),
        ("measurements", keyed_rows, col("ukey")),
        (
            "latest",
            _select_latest_head_and_tail(requests, measurements),
            lit(_WILDCARD),
        ),
        ("latest", get_latest_rows(keyed_rows), col("ukey")),
        ("anomalies", anomalies, lit(_WILDCARD)),
    ]
    micros = unix_micros("ts").alias("micros")
    return reduce(
        DataFrame.unionByName,
        (
            df.select(
                lit(endpoint).alias("endpoint"),
                key.alias("ukey_filter"),
                micros,
                *_TIEBREAK_COLUMNS,
            )
            for endpoint, df, key in endpoint_inputs
        ),
    )


def _select_candidate_rows(
    requests: DataFrame, scopes: DataFrame, df: DataFrame
) -> DataFrame:
    """Return a superset of the requested rows, with one copy per scope that needs the row.

    Extra rows still sort into their correct position in the scope, and an undercount only widens a
    request's range. Results are therefore unaffected by Bloom filter false positives or by time
    buckets that are omitted from the second count.
    """
    df = df.withColumn("stretch", _time_bucket("micros"))
    counts = materialize(
        df.groupBy("endpoint", "ukey_filter", "source", "metric", "stretch").count()
    )
    time_buckets = materialize(_select_candidate_time_buckets(requests, scopes, counts))
    is_sparse = col("size") <= _SMALL_ROW_COUNT
    sparse_filter, dense_filter = (
        BloomFilter.of(time_buckets.filter(c), _TIME_BUCKET_KEY)
        for c in (is_sparse, ~is_sparse)
    )
    df = _explode_filter_combinations(df.withColumn("band", _source_band(counts)))
    cell_sizes = (
        dense_filter.passing(df).groupBy(*_CELL_KEY).agg(count("*").alias("size"))
    )
    cells = _match_request_ranges(
        requests, _join_scopes(cell_sizes, scopes), "micros", ["band"]
    )
    cells = (
        cells.select("scope", "micros", "band").join(scopes, "scope").select(*_CELL_KEY)
    )
    flagged_rows = BloomFilter.of(materialize(cells), _CELL_KEY).marked(
        sparse_filter.marked(df, "sparse"), "listed"
    )
    return flagged_rows.filter(col("sparse") | col("listed")).select(
        *_FILTER_COLUMNS, "micros", *_TIEBREAK_COLUMNS
    )


def _select_candidate_time_buckets(
    requests: DataFrame, scopes: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each scope's time buckets that a request may read, with their row count in `size`.

    A request can start anywhere in its first bucket, so that one does not count towards its limit.
    """
    bucket_sizes = (
        _explode_filter_combinations(counts)
        .groupBy(*_TIME_BUCKET_KEY)
        .agg(F.sum("count").alias("size"))
    )
    bucket_sizes = materialize(_join_scopes(bucket_sizes, scopes))
    ascending = col("direction") > 0
    start_bucket = _time_bucket("start")
    end_bucket = _time_bucket("end")
    first_buckets = requests.select(
        "scope", when(ascending, start_bucket).otherwise(end_bucket).alias("stretch")
    )
    remaining_ranges = requests.withColumns(
        {
            "start": start_bucket + ascending.cast("int"),
            "end": end_bucket - (~ascending).cast("int"),
        }
    )
    candidates = (
        _match_request_ranges(remaining_ranges, bucket_sizes, "stretch", [])
        .select(*first_buckets.columns)
        .union(first_buckets)
    )
    return bucket_sizes.join(
        candidates.hint("merge"), first_buckets.columns, "left_semi"
    )


def _time_bucket(micros_col: str) -> Column:
    return shiftright(micros_col, _TIME_BUCKET_BITS)


def _source_band(counts: DataFrame) -> Column:
    """Bucket sources into ordered ranges. The first ranges, where results start, are narrow."""
    sample = counts.select("source").dropna().distinct().orderBy(xxhash64("source"))
    sources = sorted(source for (source,) in sample.take(_SAMPLED_SOURCES))
    boundaries = {
        sources[len(sources) >> n] for n in range(2, len(sources).bit_length(), 2)
    }
    indicators = (
        when(col("source") >= boundary, 1).otherwise(0)
        for boundary in sorted(boundaries)
    )
    return sum(indicators, lit(0))


def _join_scopes(items: DataFrame, scopes: DataFrame) -> DataFrame:
    """Join items to scopes on the filter columns. Adaptive query execution splits skewed scopes."""
    # Spark cannot compile a runtime filter that it has pushed down to a constant `endpoint`.
    return materialize(items).join(scopes, _FILTER_COLUMNS)


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into one row per combination of source and metric filters it matches."""
    for name in ("source", "metric"):
        exact_and_wildcard = array(name, lit(_WILDCARD))
        matching_filters = when(col(name) == _WILDCARD, array(name)).otherwise(
            exact_and_wildcard
        )
        df = df.withColumn(f"{name}_filter", explode(matching_filters))
    return df


def _select_latest_head_and_tail(
    requests: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Select enough rows from each end of the latest view to serve requests without a `ukey`."""
    unkeyed_requests = requests.filter(
        (col("endpoint") == "latest") & (col("ukey_filter") == _WILDCARD)
    )
    max_limits = (
        unkeyed_requests.groupBy("sort_order").agg(F.max("row_limit")).take(len(ORDERS))
    )
    pages = [
        get_latest_for_page(measurements, Page(limit, order))
        for order, limit in max_limits
    ]
    return reduce(
        DataFrame.unionByName, pages, get_latest_rows(measurements).limit(0)
    ).distinct()


def _match_request_ranges(
    requests: DataFrame, items: DataFrame, time_col: str, tiebreak_cols: list[str]
) -> DataFrame:
    """Match each request to the items in its range, with each item's row offset in `rows_before`.

    An item represents `size` rows of a scope. Items are sorted by `time_col`, then `tiebreak_cols`.
    """
    direction, size, running_count, request_offset = map(
        col, ("direction", "size", "through", "anchor")
    )
    # Negate time for descending requests so that every request scans in ascending order.
    item_events = items.withColumn("direction", explode("directions")).select(
        *_SCAN_KEY, (col(time_col) * direction).alias("step"), *tiebreak_cols, "size"
    )
    # A request sorts just before its first item, so the running count there is its start offset.
    request_events = requests.select(
        *_SCAN_KEY,
        when(direction > 0, col("start")).otherwise(-col("end")).alias("step"),
        when(direction > 0, col("end")).otherwise(-col("start")).alias("last_step"),
        "request_id",
        "row_limit",
    )
    events = item_events.unionByName(request_events, allowMissingColumns=True)
    # Break ties by input partition ID so that large groups of duplicates can also be split.
    events = materialize(events.withColumn("origin", spark_partition_id()))
    events = events.withColumn("is_item", size.isNotNull())
    sort_cols = ["step", "is_item", *tiebreak_cols, "request_id", "origin"]
    timeline = materialize(
        OrderedGroups.split(
            events, _SCAN_KEY, sort_cols, hot_group_filter(events, _SCAN_KEY)
        )
        .with_running(through=running_sum(size))
        .rows()
    )
    item_offset = running_count - size
    item_positions = timeline.filter("is_item").select(
        *_SCAN_KEY,
        "step",
        *tiebreak_cols,
        item_offset.alias("entry"),
        _position_bucket(item_offset).alias("shelf"),
    )
    position_buckets = sequence(
        _position_bucket(request_offset),
        _position_bucket(request_offset + col("row_limit") - 1),
    )
    request_ranges = (
        timeline.filter(~col("is_item"))
        .select(
            *_SCAN_KEY,
            "request_id",
            "last_step",
            "row_limit",
            running_count.alias("anchor"),
        )
        .withColumn("shelf", explode(position_buckets))
    )
    return (
        request_ranges.join(item_positions.hint("merge"), [*_SCAN_KEY, "shelf"])
        .withColumns(
            {
                "rows_before": col("entry") - request_offset,
                time_col: col("step") * direction,
            }
        )
        .filter(col("rows_before").between(0, col("row_limit") - 1))
        .filter(col("step") <= col("last_step"))
        .select("request_id", "scope", time_col, *tiebreak_cols, "rows_before")
    )


def _position_bucket(position: Column) -> Column:
    """Bucket positions so that the range join can run as an equi-join."""
    return floor(position / _POSITIONS_PER_BUCKET)
