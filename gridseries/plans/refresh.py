"""The scheduled refresh pipeline: ingestion, anomaly detection, and coverage update."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from gridseries.functions.instants import as_utc, utc_date
from gridseries.operators.coverage import CELL_KEY
from gridseries.operators.latest import SERIES_KEYS
from gridseries.operators.seasonal import DEFAULT_DETECTION, DetectionSettings
from gridseries.plans.detection import run_detection
from gridseries.plans.ingestion import run_ingest_cycle
from gridseries.plans.models import read_coverage, update_coverage
from gridseries.plans.runs import RunReport
from gridseries.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """One report per stage, and counts of new versions and anomalies per coverage cell."""

    stages: list[RunReport]
    summary: DataFrame


def run_refresh(
    pages: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    archives: DataFrame | None = None,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> RefreshResult:
    """Run ingestion, then detection and the coverage update on the updated store.

    Every stage is idempotent, so an interrupted refresh can be rerun from the start.
    """
    store = warehouse.measurements
    flags = warehouse.anomalies
    start_offset = store.position()
    ingestion = run_ingest_cycle(pages, warehouse, now, archives)
    detection = run_detection(store.read(), warehouse, now, settings)
    coverage_update = update_coverage(warehouse, as_utc(now).date())
    version_counts = _count_per_cell(store.read(after=start_offset), "versions_added")
    flag_counts = _count_per_cell(
        flags.read().filter(col("batch") == detection.batch), "anomalies_found"
    )
    summary = (
        read_coverage(warehouse)
        .select(*CELL_KEY, "rows_ingested", "is_missing_day")
        .join(version_counts, list(CELL_KEY), "left")
        .join(flag_counts, list(CELL_KEY), "left")
        .fillna(0, subset=["versions_added", "anomalies_found"])
    )
    return RefreshResult([ingestion, detection, coverage_update], summary)


def _count_per_cell(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy(utc_date("ts").alias("data_day"), *SERIES_KEYS).agg(
        count("*").alias(alias)
    )
