"""Derived models (staging view, latest view, coverage mart) and their data quality checks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, collect_set, lit

from gridseries.functions.instants import DAY, month_number
from gridseries.operators import coverage
from gridseries.operators.checks import (
    accepted_values,
    check_report,
    failure_counts,
    not_null,
    run_checks,
)
from gridseries.operators.latest import SERIES_KEYS, STORED_COLUMNS, get_latest_rows
from gridseries.plans.runs import RunReport, track_run
from gridseries.session import materialize
from gridseries.sources.tables import BY_DATA_MONTH
from gridseries.sources.warehouse import Warehouse

STAGING_VIEW = "measurements_staging"
LATEST_VIEW = "measurements_latest"
COVERAGE_VIEW = "daily_coverage"

MODEL_CHECKS = {
    "staging": not_null("ts", "source", "metric", "ukey", "version"),
    "latest": not_null(*STORED_COLUMNS),
    "coverage": [
        *not_null(*coverage.CELL_KEY, "rows_ingested"),
        *accepted_values((0, 1), "has_data", "is_missing_day"),
    ],
}


@dataclass(frozen=True)
class BuildResult:
    """One row per data quality check, and whether all passed. Only serve a passing build."""

    checks: DataFrame
    passed: bool


def publish_views(measurements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register the staging and latest views for `spark.sql`, and return them."""
    staging = measurements.select(*STORED_COLUMNS)
    latest = get_latest_rows(staging)
    staging.createOrReplaceTempView(STAGING_VIEW)
    latest.createOrReplaceTempView(LATEST_VIEW)
    return staging, latest


def read_coverage(
    warehouse: Warehouse, months: Iterable[object] | None = None
) -> DataFrame:
    """Read the coverage mart, optionally limited to `months` given as yyyyMM numbers."""
    return warehouse.coverage.read(months).drop(BY_DATA_MONTH.name)


def build_coverage(
    latest: DataFrame, warehouse: Warehouse, today: date, offset: int | None = None
) -> RunReport:
    """Rebuild the coverage mart from the latest rows.

    If the rows come from the warehouse's own store, pass its `position()` from before the read as
    `offset`, so that `update_coverage` can continue incrementally from there.
    """
    with track_run("build_coverage") as report:
        actuals = materialize(coverage.daily_actuals(latest))
        report.rows_written = _replace_mart(actuals, warehouse, today, offset)
    return report


def update_coverage(warehouse: Warehouse, today: date) -> RunReport:
    """Incrementally update the mart from the warehouse's store, with a full build on first run.

    New rows are identified by batch offset rather than load time, so late-arriving pages (polled
    long ago but only just ingested) are included.
    """
    store = warehouse.measurements
    last_offset = warehouse.coverage.notes().get("absorbed")
    offset = store.position()
    if last_offset is None:
        return build_coverage(
            get_latest_rows(store.read(), in_place=True), warehouse, today, offset
        )
    return refresh_coverage(
        store.read(), store.read(last_offset), warehouse, today, offset
    )[0]


def refresh_coverage(
    measurements: DataFrame,
    incoming: DataFrame,
    warehouse: Warehouse,
    today: date,
    offset: int | None = None,
) -> tuple[RunReport, DataFrame]:
    """Merge the store's `incoming` rows into the mart. Return the report and the changed cells.

    Cells are recomputed rather than incremented, so merging the same rows again is safe. Only the
    affected month partitions are read and overwritten. If the set of series or the calendar bounds
    may have changed, the calendar is rebuilt from the mart rather than from the store.
    """
    with track_run("refresh_coverage") as report:
        updates = materialize(coverage.recompute_affected_cells(measurements, incoming))
        calendar = _CoverageCalendar.of(warehouse)
        if calendar and calendar.survives(updates, warehouse, today):
            old, report.rows_written = _update_mart_partitions(
                updates, warehouse, calendar, today, offset
            )
        else:
            old = read_coverage(warehouse)
            actuals = materialize(
                _upsert_cells(old, updates).filter(col("has_data") == 1)
            )
            report.rows_written = _replace_mart(actuals, warehouse, today, offset)
    new = read_coverage(warehouse, warehouse.coverage.notes()["months"])
    return report, coverage.diff_marts(old, new)


def build_models(
    measurements: DataFrame,
    warehouse: Warehouse,
    today: date,
    offset: int | None = None,
) -> BuildResult:
    """Build the three models in order and run all their checks, shuffling by key only once."""
    staging, latest = publish_views(measurements)
    with track_run("build_models") as report:
        failure_aggs = failure_counts(MODEL_CHECKS["latest"])
        actuals = materialize(coverage.daily_actuals(latest, failure_aggs))
        report.rows_written = _replace_mart(actuals, warehouse, today, offset)
    mart = read_coverage(warehouse)
    mart.createOrReplaceTempView(COVERAGE_VIEW)
    checks = materialize(
        run_checks("staging", staging, MODEL_CHECKS["staging"])
        .unionByName(check_report("latest", actuals, MODEL_CHECKS["latest"]))
        .unionByName(run_checks("coverage", mart, MODEL_CHECKS["coverage"]))
    )
    return BuildResult(checks, passed=checks.agg(bool_and("passed")).first()[0])


class _CoverageCalendar(NamedTuple):
    """The date range that a mart covers, and the date on which it was written."""

    first: date
    last: date
    today: date

    @classmethod
    def of(cls, warehouse: Warehouse) -> _CoverageCalendar | None:
        """Load the calendar from the mart's metadata, or return None if there is none."""
        iso_dates = warehouse.coverage.notes().get("calendar")
        return cls(*map(date.fromisoformat, iso_dates)) if iso_dates else None

    def survives(self, updates: DataFrame, warehouse: Warehouse, today: date) -> bool:
        """Return whether the updates preserve the mart's series and at most extend its end date."""
        known_series = self.series(warehouse).withColumn("known", lit(True))
        invalidating_cells = updates.join(
            known_series, list(SERIES_KEYS), "left"
        ).filter(
            col("known").isNull()
            | (col("has_data") == 0)
            | (col("data_day") < self.first)
        )
        return today >= self.today and invalidating_cells.isEmpty()

    def series(self, warehouse: Warehouse) -> DataFrame:
        """Return all series in the mart. Each has a row on the last day, so only that is read."""
        last_month = read_coverage(warehouse, [month_number(self.last)])
        return last_month.filter(col("data_day") == self.last).select(*SERIES_KEYS)

    def notes(self, months: list[int] | None, offset: int | None) -> dict:
        """Build the metadata recorded with a write of `months` (None means all months)."""
        return {"calendar": list(map(str, self)), "months": months, "absorbed": offset}


def _replace_mart(
    actuals: DataFrame, warehouse: Warehouse, today: date, offset: int | None
) -> int:
    table = warehouse.coverage
    calendar = _CoverageCalendar(*coverage.get_calendar_bounds(actuals, today), today)
    mart = coverage.fill_days(actuals, calendar.first, calendar.last)
    return table.replace(
        mart, "", table.partitions_in_parts(), calendar.notes(None, offset)
    )


def _update_mart_partitions(
    updates: DataFrame,
    warehouse: Warehouse,
    calendar: _CoverageCalendar,
    today: date,
    offset: int | None,
) -> tuple[DataFrame, int]:
    """Overwrite the month partitions that have updated cells or new days.

    Return their previous rows and the number of rows written.
    """
    updated_days = updates.agg(collect_set("data_day")).first()[0]
    last_day = max(calendar.last, today, *updated_days)
    new_days = [
        calendar.last + n * DAY for n in range(1, (last_day - calendar.last).days + 1)
    ]
    months = sorted(set(map(month_number, updated_days + new_days)))
    extended = old = read_coverage(warehouse, months)
    if new_days:
        series = calendar.series(warehouse)
        extended = old.unionByName(
            coverage.build_missing_day_rows(series, new_days[0], last_day)
        )
    metadata = _CoverageCalendar(calendar.first, last_day, today).notes(months, offset)
    return old, warehouse.coverage.replace(
        _upsert_cells(extended, updates), notes=metadata
    )


def _upsert_cells(mart: DataFrame, updates: DataFrame) -> DataFrame:
    return mart.join(updates, list(coverage.CELL_KEY), "left_anti").unionByName(updates)
