"""Ingestion jobs for feed pages, history archives, posted readings and posted anomaly flags.

New input rows are validated, invalid rows are quarantined, and the rest are appended as one batch.
Batches are atomic and their input rows are tracked in a ledger, so a run can be retried after any
interruption, even if the input has grown, without losing or duplicating rows. With `strict`, a job
instead fails on any invalid row before writing anything.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridseries.functions.instants import as_utc
from gridseries.operators import validation
from gridseries.operators.feed import parse_feed
from gridseries.operators.flags import with_provenance
from gridseries.operators.history import parse_history, extract_sheet_lines
from gridseries.operators.logs import INGEST_JOB
from gridseries.operators.skew import repartition_by_size
from gridseries.operators.versioning import build_new_versions
from gridseries.plans.intake import IngestionLedger
from gridseries.plans.runs import RunReport, batch_name_from_content, log, track_run
from gridseries.session import cached
from gridseries.sources.tables import AppendTable
from gridseries.sources.warehouse import Warehouse

IMPORT_BATCH = "import"


def import_store(measurements: DataFrame, warehouse: Warehouse) -> RunReport:
    """Import an existing store into the warehouse once, preserving its keys and versions."""
    with track_run("import_store") as report:
        report.batch = IMPORT_BATCH
        report.rows_written = warehouse.measurements.append(measurements, report.batch)
    return report


def import_anomalies(anomalies: DataFrame, warehouse: Warehouse) -> RunReport:
    """Import an existing anomalies table into the warehouse once."""
    with track_run("import_anomalies") as report:
        report.batch = IMPORT_BATCH
        report.rows_written = warehouse.anomalies.append(
            with_provenance(anomalies), report.batch
        )
    return report


def run_ingest_cycle(
    pages: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    archives: DataFrame | None = None,
    strict: bool = False,
) -> RunReport:
    """Ingest changes from the landed `pages`, first bootstrapping an empty store from `archives`.

    `rows_written` counts feed rows only; archive rows are counted in `details["history_rows"]`.
    """
    with track_run(INGEST_JOB, rows_label="rows") as report:
        # `first` stops at the first non-empty split, whereas `isEmpty` opens all of them.
        history, is_empty = (
            None,
            warehouse.measurements.read().select("version").first() is None,
        )
        log.info("store_is_empty=%s", is_empty)
        if is_empty and archives is not None:
            history = parse_history(extract_sheet_lines(archives, now))
        if strict:
            for parsed in (history, parse_feed(pages)):
                if parsed is not None:
                    validated = validation.validate_input(parsed)
                    validation.raise_if_rejected(validation.rejected_input(validated))
        if history is not None:
            _store_parsed(
                history, warehouse, batch_name_from_content("history", archives), report
            )
        history_rows, report.rows_written, report.batch = report.rows_written, 0, None
        for new_pages, batch in store_intake(warehouse).new_batches("feed", pages):
            _store_parsed(parse_feed(new_pages), warehouse, batch, report)
        report.details = {
            "history_rows": history_rows,
            "feed_rows": report.rows_written,
        }
    return report


def run_history_extraction(
    archives: DataFrame, warehouse: Warehouse, now: datetime
) -> RunReport:
    """Write the archives' readings up to the day before `now`, without modifying the store."""
    with track_run("history_extraction") as report, cached(
        extract_sheet_lines(archives, now)
    ) as lines:
        report.batch = batch = batch_name_from_content(
            f"history-{as_utc(now):%Y%m%d}", archives
        )
        parsed = parse_history(lines)
        is_invalid = col("fault").isNotNull()
        report.details["lines_kept"] = lines.filter(col("verdict") == "kept").count()
        report.rows_rejected = warehouse.rejected_input.append(
            parsed.filter(is_invalid), batch
        )
        report.rows_written = warehouse.history_readings.append(
            parsed.filter(~is_invalid), batch
        )
    return report


def run_readings_ingest(
    readings: DataFrame, warehouse: Warehouse, strict: bool = False
) -> RunReport:
    """Store the posted readings that change their key's value, however late they arrive."""
    with track_run("readings_ingest") as report:
        if strict:
            validation.raise_if_rejected(validation.rejected_readings(readings))
        for new_readings, batch in store_intake(warehouse).new_batches(
            "readings", readings
        ):
            store_readings(
                new_readings, warehouse.measurements, warehouse, batch, report
            )
    return report


def run_anomalies_ingest(
    posts: DataFrame, warehouse: Warehouse, strict: bool = False
) -> RunReport:
    """Append the valid posted flags to the anomalies table."""
    with track_run("anomalies_ingest") as report:
        if strict:
            validation.raise_if_rejected(validation.rejected_posts(posts))
        ledger = IngestionLedger(warehouse.anomalies, warehouse.anomalies_intake)
        for new_posts, batch in ledger.new_batches("posts", posts):
            rejected = validation.rejected_posts(new_posts)
            accepted = with_provenance(validation.accepted_posts(new_posts))
            report.batch = batch
            report.rows_rejected += warehouse.rejected_posts.append(rejected, batch)
            report.rows_written += warehouse.anomalies.append(accepted, batch)
    return report


def quarantine(
    rejected: DataFrame, table: AppendTable, batch: str, strict: bool = False
) -> int:
    """Write rejected rows to a quarantine table or, if `strict`, fail without writing them."""
    if strict:
        validation.raise_if_rejected(rejected)
    return table.append(rejected, batch)


def store_intake(warehouse: Warehouse) -> IngestionLedger:
    """Return the ledger of pages and posted readings ingested into the store."""
    return IngestionLedger(warehouse.measurements, warehouse.store_intake)


def store_readings(
    readings: DataFrame,
    store: AppendTable,
    warehouse: Warehouse,
    batch: str,
    report: RunReport,
) -> None:
    """Append new versions of posted readings to `store`, and count rows written and rejected."""
    report.batch = batch
    if store.has(batch):
        return
    rejected = validation.rejected_readings(readings)
    report.rows_rejected += warehouse.rejected_readings.append(rejected, batch)
    with cached(
        validation.accepted_readings(repartition_by_size(readings, "seq", growth=2))
    ) as accepted:
        versions = build_new_versions(accepted, store.read()).withColumnRenamed(
            "position", "seq"
        )
        report.rows_written += store.append(versions, batch)


def _store_parsed(
    parsed: DataFrame, warehouse: Warehouse, batch: str, report: RunReport
) -> None:
    store, report.batch = warehouse.measurements, batch
    with cached(validation.validate_input(parsed)) as validated:
        rejected = validation.rejected_input(validated)
        report.rows_rejected += warehouse.rejected_input.append(rejected, batch)
        versions = build_new_versions(
            validation.accepted_input(validated), store.read()
        )
        report.rows_written += store.append(versions, batch)
