"""Daily data coverage per series.

Missing days are generated by expanding each day with data up to the next one, which avoids a
join between series and calendar. A cell is one (day, series) pair and has at most one row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from gridseries.functions.instants import utc_date
from gridseries.operators.latest import (
    SERIES_KEYS,
    get_latest_rows,
    prune_to_days,
    prune_to_keys,
)
from gridseries.operators.skew import broadcast_if_small
from gridseries.session import materialize

CELL_KEY = ("data_day", *SERIES_KEYS)
MEASURE_COLUMNS = ("rows_ingested", "first_ingested_at", "last_ingested_at")


def daily_actuals(latest: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the latest rows into a row count and ingestion time range per day and series.

    Any `extra_aggs` are computed in the same pass.
    """
    return latest.groupBy(utc_date("ts").alias("data_day"), *SERIES_KEYS).agg(
        count("*").alias("rows_ingested"),
        F.min("inserted_at").alias("first_ingested_at"),
        F.max("inserted_at").alias("last_ingested_at"),
        *extra_aggs,
    )


def get_calendar_bounds(actuals: DataFrame, today: date) -> tuple[date, date]:
    """Return the first day with data, and the later of the last day with data and `today`."""
    first_day, last_day = actuals.agg(F.min("data_day"), F.max("data_day")).first()
    return first_day or today, max(last_day or today, today)


def fill_calendar(actuals: DataFrame, today: date) -> DataFrame:
    """Build the coverage mart by gap-filling `daily_actuals` to one row per series and day."""
    actuals = materialize(actuals)
    return fill_days(actuals, *get_calendar_bounds(actuals, today))


def fill_days(actuals: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Build the coverage mart like `fill_calendar`, using explicit calendar bounds."""
    fill_day = explode(sequence("reach_from", "reach_to"))
    days = _with_fill_range(actuals, first_day, last_day).withColumn("day", fill_day)
    has_data = col("day") == col("data_day")
    measures = {name: when(has_data, col(name)) for name in MEASURE_COLUMNS}
    return _as_mart(days.withColumns(measures | {"data_day": col("day")}))


def find_outages(actuals: DataFrame, today: date) -> DataFrame:
    """Find runs of missing days per series, labeled `before`, `inside` or `after` its data."""

    def build_gap(first_day: Column, last_day: Column, kind: Column) -> Column:
        return struct(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            (datediff(last_day, first_day) + 1).alias("missing_days"),
            kind.alias("kind"),
        )

    leading = build_gap(col("reach_from"), date_sub("data_day", 1), lit("before"))
    kind = when(col("is_last"), "after").otherwise("inside")
    trailing = build_gap(date_add("data_day", 1), col("reach_to"), kind)
    actuals = materialize(actuals)
    cells = _with_fill_range(actuals, *get_calendar_bounds(actuals, today))
    gaps = cells.select(*SERIES_KEYS, inline(array(leading, trailing)))
    return gaps.filter(col("missing_days") > 0)


def recompute_affected_cells(measurements: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Recompute only the mart cells that the already stored `new_rows` may have changed.

    A new row can move its key from one cell to another, so every cell containing any row of an
    affected key is recomputed. Only the month partitions of those cells and keys are read.
    """
    cell_key = list(CELL_KEY)
    stored = measurements.withColumn("data_day", utc_date("ts"))
    # Match keys exactly, since each false positive would force a whole cell to be recomputed.
    affected_rows = prune_to_keys(stored, new_rows).join(
        new_rows.select("ukey").hint("merge"), "ukey", "left_semi"
    )
    affected_cells = broadcast_if_small(affected_rows.select(*cell_key).distinct())
    days = affected_cells.agg(collect_set("data_day")).first()[0]
    cell_rows = prune_to_days(stored, days).join(affected_cells, cell_key, "left_semi")
    actuals = daily_actuals(
        get_latest_rows(prune_to_keys(measurements, cell_rows), in_place=True)
    )
    actuals = actuals.join(affected_cells, cell_key, "left_semi")
    combined = actuals.unionByName(affected_cells, allowMissingColumns=True)
    return _as_mart(
        combined.groupBy(*cell_key).agg(
            *(F.max(name).alias(name) for name in MEASURE_COLUMNS)
        )
    )


def build_missing_day_rows(
    series: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build mart rows that mark every day in a range as missing for the given series."""
    days = series.withColumn(
        "data_day", explode(sequence(lit(first_day), lit(last_day)))
    )
    null_ts = lit(None).cast("timestamp")
    return _as_mart(
        days.withColumns(
            dict(zip(MEASURE_COLUMNS, (lit(0).cast("long"), null_ts, null_ts)))
        )
    )


def diff_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells that were inserted, deleted or updated between two marts."""
    before = old.select(*CELL_KEY, struct(*MEASURE_COLUMNS).alias("old"))
    after = new.select(*CELL_KEY, struct(*MEASURE_COLUMNS).alias("new"))
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before.join(after, list(CELL_KEY), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *CELL_KEY,
            change_type.alias("outcome"),
            col("old.rows_ingested").alias("old_rows_ingested"),
            "new.*",
        )
    )


def _as_mart(cells: DataFrame) -> DataFrame:
    has_data = col("rows_ingested") > 0
    return cells.fillna({"rows_ingested": 0}).select(
        *CELL_KEY,
        *MEASURE_COLUMNS,
        has_data.cast("int").alias("has_data"),
        (~has_data).cast("int").alias("is_missing_day"),
    )


def _with_fill_range(actuals: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Add the range of calendar days that each cell expands to, `reach_from` to `reach_to`."""
    start, end = lit(first_day), lit(last_day)
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("data_day")
    prev_day = lag("data_day").over(series_window)
    next_day = lead("data_day").over(series_window)
    return actuals.withColumns(
        {
            "reach_from": when(prev_day.isNull(), start).otherwise(col("data_day")),
            "reach_to": coalesce(date_sub(next_day, 1), end),
            "is_last": next_day.isNull(),
        }
    )
