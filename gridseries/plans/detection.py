"""Jobs that detect anomalies and maintain the flag tables."""

from __future__ import annotations

import zlib
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size

from gridseries.functions.instants import as_utc, timestamp_literal, utc_date
from gridseries.operators import flags, seasonal, validation
from gridseries.operators.logs import DETECTION_INTERVAL, DETECTION_JOB
from gridseries.operators.seasonal import DEFAULT_DETECTION, DetectionSettings
from gridseries.operators.trailing import flag_on_schedule
from gridseries.plans.intake import IngestionLedger
from gridseries.plans.runs import (
    RunReport,
    batch_name_from_time,
    track_run,
    parse_batch_time,
)
from gridseries.session import cached
from gridseries.sources.tables import BY_MONTH, SnapshotTable
from gridseries.sources.warehouse import Warehouse


def run_detection(
    measurements: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> RunReport:
    """Score the recent values of one metric, and append the flags with `now` as their load time.

    Successive runs overlap and flag the same reading again; repeating the same run is idempotent.
    """
    with track_run(DETECTION_JOB) as report:
        anomalies = seasonal.flag_recent(measurements, now, settings)
        anomalies = anomalies.withColumn("inserted_at", timestamp_literal(now))
        with cached(flags.with_provenance(anomalies)) as enriched:
            if _count_valid(enriched):
                report.batch = f"{batch_name_from_time('detection', now)}-{_settings_hash(settings)}"
                report.rows_written = warehouse.anomalies.append(enriched, report.batch)
    return report


def run_due_detections(
    warehouse: Warehouse,
    first_run: datetime,
    until: datetime,
    settings: DetectionSettings = DEFAULT_DETECTION,
    interval: timedelta = DETECTION_INTERVAL,
) -> RunReport | None:
    """Execute the pending scheduled runs due by `until`, or return None if there are none.

    Each run reads the store as of its scheduled time. All runs are computed together and
    appended as one batch, whose name records the time of the last completed run.
    """
    table = warehouse.anomalies
    batch_prefix = f"scheduled-{_settings_hash(settings)}"
    completed_runs = (
        parse_batch_time(batch)
        for batch in table.batches()
        if batch.startswith(batch_prefix)
    )
    next_run = max(
        [as_utc(first_run), *(run_time + interval for run_time in completed_runs)]
    )
    num_runs = (as_utc(until) - next_run) // interval + 1
    if num_runs < 1:
        return None
    with track_run(DETECTION_JOB) as report:
        report.batch = batch_name_from_time(
            batch_prefix, next_run + (num_runs - 1) * interval
        )
        report.details["runs"] = num_runs
        anomalies = flag_on_schedule(
            warehouse.measurements.read(), next_run, interval, num_runs, settings
        )
        with cached(flags.with_provenance(anomalies)) as enriched:
            _count_valid(enriched)
            report.rows_written = table.append(enriched, report.batch)
    return report


def publish_baseline(
    measurements: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> RunReport:
    """Overwrite the baseline table with the seasonal baseline of every metric."""
    with track_run("publish_baseline") as report:
        baselines = seasonal.metric_baselines(measurements, now, settings)
        report.rows_written = warehouse.baseline.replace(baselines)
    return report


def run_backfill(
    measurements: DataFrame,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> RunReport:
    """Rerun detection for a date range (all days by default), overwriting the flags in that range."""
    table = warehouse.backfilled_flags
    day = utc_date("ts")
    in_range = day.between(coalesce(lit(first_day), day), coalesce(lit(last_day), day))
    with track_run("backfill") as report:
        with cached(
            seasonal.flag_each_day(measurements, first_day, last_day, settings)
        ) as anomalies:
            existing = table.read()
            months = BY_MONTH.values_in(
                anomalies.select("ts").union(existing.filter(in_range).select("ts"))
            )
            retained = BY_MONTH.select(existing, months).filter(~in_range)
            report.rows_written = table.replace(
                anomalies.unionByName(retained), partitions=months
            )
    return report


def run_flag_merge(
    warehouse: Warehouse,
    stored: DataFrame | None = None,
    posts: DataFrame | None = None,
) -> RunReport:
    """Merge stored flags, posted flags or both into the table with one row per flagged reading.

    Only the affected month partitions are rewritten. `stored` is the anomalies table, or a time
    range of it, and may be passed again after rows are appended. Each post is merged only once.
    """
    table = warehouse.distinct_flags
    with track_run("flag_merge") as report:
        if stored is not None:
            deduplicated = flags.deduplicate_flags(
                flags.prepare_for_deduplication(stored, flags.STORED)
            )
            report.rows_written += _merge_flags(
                table, deduplicated, BY_MONTH.values_in(stored)
            )
        if posts is not None:
            ledger = IngestionLedger(table, warehouse.flags_intake)
            for new_posts, batch in ledger.new_batches("posts", posts):
                rejected = validation.rejected_posts(new_posts)
                report.rows_rejected += warehouse.rejected_posts.append(rejected, batch)
                posted = flags.prepare_for_deduplication(
                    validation.accepted_posts(new_posts), flags.POSTED
                )
                months = BY_MONTH.values_in(posted)
                report.rows_written += _merge_flags(table, posted, months, batch)
    return report


def _merge_flags(
    table: SnapshotTable, incoming: DataFrame, months: list, batch: str = ""
) -> int:
    combined = table.read(months).drop(BY_MONTH.name).unionByName(incoming)
    return table.replace(flags.deduplicate_flags(combined, recounting=True), batch)


def _count_valid(anomalies: DataFrame) -> int:
    errors = validation.validation_errors(validation.FLAG_FIELDS, col("ts"))
    total_count, invalid_count = anomalies.agg(
        count("*"), count_if(size(errors) > 0)
    ).first()
    if invalid_count:
        raise validation.InvalidInputError(
            f"{invalid_count} of {total_count} flags are incomplete"
        )
    return total_count


def _settings_hash(settings: DetectionSettings) -> str:
    return f"{zlib.crc32(repr(settings).encode()):08x}"
