"""Select the latest row per business key, and prune reads to the keys needed.

Rows with the same key can differ in any other column, so filters on time, source or metric must
be applied after deduplication, or a superseded row could be returned. Filters on the key itself
are safe, and since keys are prefixed by date they skip most of a time-ordered store.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from gridseries.functions.instants import timestamp_literal, month_number, utc_month
from gridseries.functions.keys import key_date_prefix, key_day, key_metric
from gridseries.functions.values import is_finite
from gridseries.operators.sieve import BloomFilter
from gridseries.sources.tables import BY_KEY_MONTH, BY_MONTH

STORED_COLUMNS = ("ts", "source", "metric", "value", "ukey", "version", "inserted_at")
SERIES_KEYS = ("source", "metric")

# The highest version is the latest. The other columns only break ties between concurrent writes.
RECENCY_ORDER = ("version", "inserted_at", "value", "ts", "source", "metric")

# More range predicates would cost more per row than they save. Using fewer only widens the ranges.
_MAX_KEY_RANGES = 8


def recency_struct() -> Column:
    """Pack a stored row into a struct that sorts by recency."""
    return struct(*RECENCY_ORDER)


def unpack_row(struct_column: str) -> list[Column]:
    """Return the stored columns from `ukey` and a `recency_struct` column."""
    return [
        col(name if name == "ukey" else f"{struct_column}.{name}")
        for name in STORED_COLUMNS
    ]


def get_latest_rows(measurements: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the latest row for each key, even if its value has been withdrawn.

    Partial aggregation reduces each key to one row per task before the shuffle. With `in_place`, an
    initial job finds duplicate keys, and only those are shuffled. This costs two extra scans but
    preserves row order, which pays off when the result is then grouped or written by time.
    """
    return _get_latest_per_group(measurements, ["ukey"], in_place)


def deduplicate_versions(measurements: DataFrame) -> DataFrame:
    """Keep the latest row per key and version, deduplicating retried or concurrent writes."""
    return _get_latest_per_group(measurements, ["ukey", "version"], in_place=True)


def filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter `ts` to optional, inclusive bounds, pruning month partitions where available."""
    has_month_partition = BY_MONTH.name in df.columns
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            df = df.filter(compare(col("ts"), timestamp_literal(bound)))
            if has_month_partition:
                df = df.filter(
                    compare(col(BY_MONTH.name), utc_month(timestamp_literal(bound)))
                )
    return df


def prune_to_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return a superset of the rows with `ts` on the given UTC days, pruning month partitions."""
    if not days:
        return df.limit(0)
    if BY_MONTH.name in df.columns:
        df = df.filter(col(BY_MONTH.name).isin(set(map(month_number, days))))
    start = datetime.combine(min(days), time.min)
    end = datetime.combine(max(days), time.max)
    return filter_time_range(df, start, end)


def get_latest_in_range(
    measurements: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the latest rows with `ts` in a range, shuffling only the relevant key ranges."""
    return filter_time_range(
        get_latest_rows(prune_keys_by_time_range(measurements, start, end)), start, end
    )


def get_latest_for_metrics(
    measurements: DataFrame, *metrics: str, in_place: bool = False
) -> DataFrame:
    """Return the latest rows for the given metrics, shuffling only the keys that could match."""
    latest = get_latest_rows(prune_keys_by_metrics(measurements, *metrics), in_place)
    return latest.filter(col("metric").isin(*metrics))


def filter_finite_values(df: DataFrame, *metrics: str) -> DataFrame:
    """Keep rows with a finite value, optionally restricted to the given metrics."""
    finite = df.filter(is_finite("value"))
    return finite.filter(col("metric").isin(*metrics)) if metrics else finite


def filter_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows inserted at or before `as_of`."""
    return df.filter(col("inserted_at") <= timestamp_literal(as_of))


def prune_keys_by_time_range(
    stored: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return all rows for a superset of the keys that have a row with `ts` in the range."""
    return _prune_by_key_bounds(
        stored, _collect_daily_key_bounds(filter_time_range(stored, start, end))
    )


def prune_keys_by_metrics(stored: DataFrame, *metrics: str) -> DataFrame:
    """Return all rows for a superset of the keys that have a row with one of the metrics.

    Pruning uses the metric encoded in the key. An extra scan checks that this matches every row
    of these metrics; if any row would be missed, no keys are pruned.
    """
    key_matches = key_metric("ukey").isin(*metrics)
    mismatch_count = (
        stored.filter(col("metric").isin(*metrics) & ~key_matches)
        .agg(count("*"))
        .scalar()
    )
    return stored.filter(key_matches | (mismatch_count > 0))


def prune_to_keys(stored: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Return all stored rows for `target_keys` and for any false-positive keys from the same days.

    Uses a `BloomFilter` to avoid shuffling the store or collecting the keys to the driver.
    """
    daily_bounds = _collect_daily_key_bounds(target_keys)
    bloom_filter = BloomFilter.of(
        target_keys, ["ukey"], sum(bounds.rows for bounds in daily_bounds)
    )
    return bloom_filter.passing(_prune_by_key_bounds(stored, daily_bounds))


def _collect_daily_key_bounds(df: DataFrame) -> list[Row]:
    """Collect the key bounds (`first`, `last`) and row count (`rows`) per key date, in date order.

    Spark sorts whole input splits to compute a grouped string minimum. Standard keys are therefore
    only counted: they sort between their date's closing quote and the next character (`#`).
    """
    prefix = key_date_prefix("ukey")
    counts = dict(df.groupBy(prefix).count().collect())
    daily_bounds = [
        Row(
            day=int(date_prefix[-8:]),
            first=f'{date_prefix}"',
            last=f"{date_prefix}#",
            rows=row_count,
        )
        for date_prefix, row_count in counts.items()
        if date_prefix
    ]
    if "" in counts:
        nonstandard_keys = df.filter(prefix == "").groupBy(key_day("ukey").alias("day"))
        bounds = F.min("ukey").alias("first"), F.max("ukey").alias("last")
        daily_bounds += nonstandard_keys.agg(
            *bounds, count("*").alias("rows")
        ).collect()
    return sorted(daily_bounds, key=operator.attrgetter("day"))


def _prune_by_key_bounds(stored: DataFrame, daily_bounds: list[Row]) -> DataFrame:
    """Prune other months' partitions, and skip the row groups in the widest gaps between days."""
    if not daily_bounds:
        return stored.limit(0)
    if BY_KEY_MONTH.name in stored.columns:
        stored = stored.filter(
            col(BY_KEY_MONTH.name).isin({bounds.day // 100 for bounds in daily_bounds})
        )
    gaps = {
        i: daily_bounds[i].day - daily_bounds[i - 1].day
        for i in range(1, len(daily_bounds))
    }
    split_points = sorted((i for i in gaps if gaps[i] > 1), key=gaps.get)[
        1 - _MAX_KEY_RANGES :
    ]
    day_groups = (
        daily_bounds[start:stop]
        for start, stop in pairwise([0, *sorted(split_points), len(daily_bounds)])
    )
    range_predicates = (
        col("ukey").between(
            min(bounds.first for bounds in group), max(bounds.last for bounds in group)
        )
        for group in day_groups
    )
    return stored.filter(reduce(operator.or_, range_predicates))


def _get_latest_per_group(
    measurements: DataFrame, keys: Sequence[str], in_place: bool = False
) -> DataFrame:
    if in_place:
        duplicate_candidates, unique_rows = BloomFilter.of_repeated(
            measurements, keys
        ).split(measurements)
        return _get_latest_per_group(duplicate_candidates, keys).unionByName(
            unique_rows.select(*STORED_COLUMNS)
        )
    latest = measurements.groupBy(*keys).agg(F.max(recency_struct()).alias("row"))
    return latest.select(*unpack_row("row"))
