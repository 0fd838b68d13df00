"""The read API: filtered, ordered and limited listings of measurements and anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number, unix_seconds

from gridseries.functions.instants import DAY, SLOT_COLUMNS, format_iso
from gridseries.operators.latest import (
    STORED_COLUMNS,
    get_latest_rows,
    get_latest_in_range,
    filter_time_range,
)
from gridseries.session import materialize

DEFAULT_LIMIT = 100
MAX_LIMIT = 5_000
DEFAULT_ORDER = "desc"
ORDERS = ("asc", "desc")

_FLAG_STAT_COLUMNS = ("zscore", "mean", "std", "threshold", *SLOT_COLUMNS)
_PAGE_SCAN_SPANS = (2 * DAY, 32 * DAY)


@dataclass(frozen=True)
class Page:
    """Row limit and timestamp sort order for a listing."""

    limit: int = DEFAULT_LIMIT
    order: str = DEFAULT_ORDER

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_LIMIT:
            raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {self.limit}")
        if self.order.lower() not in ORDERS:
            raise ValueError(f"order must be 'asc' or 'desc', not {self.order!r}")

    @property
    def descending(self) -> bool:
        """Whether the newest rows come first."""
        return self.order.lower() == "desc"

    def of(self, df: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
        """Return the top rows by `ts` and `tiebreakers`, with row numbers and ISO timestamps."""
        sort_cols = [desc("ts") if self.descending else asc("ts"), *tiebreakers]
        # Each task keeps only its top N rows, so the global window sees at most `limit` rows.
        top_df = df.orderBy(*sort_cols).limit(self.limit)
        ranked_df = top_df.select(
            row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
        )
        return ranked_df.withColumns(
            {name: format_iso(name) for name in ("ts", "inserted_at")}
        )


def row_count(measurements: DataFrame) -> DataFrame:
    """Return a single row with the row count across all versions and an `is_empty` flag."""
    return measurements.agg(
        count("*").alias("total_rows"), (count("*") == 0).alias("is_empty")
    )


def find_measurements(
    measurements: DataFrame,
    *,
    start_ts: datetime | None = None,
    end_ts: datetime | None = None,
    source: str | None = None,
    metric: str | None = None,
    ukey: str | None = None,
    limit: int = DEFAULT_LIMIT,
    order: str = DEFAULT_ORDER,
) -> DataFrame:
    """List stored rows of all versions. Time bounds are inclusive; empty filters are ignored."""
    page = Page(limit, order)
    in_range_df = filter_time_range(measurements, start_ts, end_ts)
    filtered_df = _apply_filters(in_range_df, source=source, metric=metric, ukey=ukey)
    tiebreakers = ("ukey", "version", "inserted_at", "value", "source", "metric")
    return page.of(filtered_df.select(*STORED_COLUMNS), tiebreakers)


def find_latest(
    measurements: DataFrame,
    *,
    ukey: str | None = None,
    limit: int = DEFAULT_LIMIT,
    order: str = DEFAULT_ORDER,
) -> DataFrame:
    """List the latest row for each key."""
    page = Page(limit, order)
    if ukey:
        return page.of(
            get_latest_rows(_apply_filters(measurements, ukey=ukey)), ["ukey"]
        )
    return page.of(get_latest_for_page(measurements, page), ["ukey"])


def find_anomalies(
    anomalies: DataFrame,
    *,
    start_ts: datetime | None = None,
    end_ts: datetime | None = None,
    source: str | None = None,
    metric: str | None = None,
    limit: int = DEFAULT_LIMIT,
    order: str = DEFAULT_ORDER,
) -> DataFrame:
    """List stored anomalies. Time bounds are inclusive; empty filters are ignored."""
    page = Page(limit, order)
    df = _apply_filters(
        filter_time_range(anomalies, start_ts, end_ts), source=source, metric=metric
    )
    flags_df = df.select(
        "ts", "source", "metric", "value", *_FLAG_STAT_COLUMNS, "inserted_at"
    )
    return page.of(
        flags_df, ("source", "metric", "value", "inserted_at", *_FLAG_STAT_COLUMNS)
    )


def get_latest_for_page(measurements: DataFrame, page: Page) -> DataFrame:
    """Return the latest row per key, widening the time range until there are enough for the page.

    The first few days in sort order usually suffice, which avoids shuffling the whole table.
    """
    boundary_agg = F.max if page.descending else F.min
    epoch_seconds = measurements.agg(unix_seconds(boundary_agg("ts"))).first()[0]
    boundary_ts = datetime.fromtimestamp(epoch_seconds or 0, timezone.utc)
    for span in _PAGE_SCAN_SPANS:
        bounds = (
            (boundary_ts - span, None)
            if page.descending
            else (None, boundary_ts + span)
        )
        latest_df = materialize(get_latest_in_range(measurements, *bounds))
        if latest_df.count() >= page.limit:
            return latest_df
    return get_latest_rows(measurements)


def _apply_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    for column, value in filters.items():
        if value:
            df = df.filter(col(column) == value)
    return df
