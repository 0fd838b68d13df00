"""Output table definitions under a single warehouse root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridseries.session import apply_defaults, new_scratch_path
from gridseries.sources import schemas
from gridseries.sources.tables import (
    BY_ARRIVAL_MONTH,
    BY_DATA_MONTH,
    BY_DAY,
    BY_KEY_MONTH,
    BY_MONTH,
    BY_ORIGIN,
    AppendTable,
    SnapshotTable,
    StreamTable,
    UpsertTable,
)


class Warehouse:
    """Catalog of table paths, schemas and partitioning. Tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = apply_defaults(spark)
        self.root = root

        def append_table(name: str, *table_args) -> AppendTable:
            return AppendTable(spark, f"{root}/{name}", *table_args)

        def snapshot_table(name: str, *table_args) -> SnapshotTable:
            return SnapshotTable(spark, f"{root}/{name}", *table_args)

        def upsert_table(name: str, *table_args) -> UpsertTable:
            return UpsertTable(spark, f"{root}/{name}", *table_args, BY_KEY_MONTH)

        def stream_table(name: str, *table_args) -> StreamTable:
            return StreamTable(spark, f"{root}/{name}", *table_args)

        # Ingested data and quarantined records.
        self.measurements = append_table(
            "measurements", schemas.MEASUREMENTS, BY_MONTH, BY_KEY_MONTH
        )
        self.anomalies = append_table("anomalies", schemas.STORED_ANOMALIES, BY_MONTH)
        self.history_readings = append_table("history_readings", schemas.PARSED_INPUT)
        self.rejected_input = append_table("quarantine/input", schemas.PARSED_INPUT)
        self.rejected_readings = append_table(
            "quarantine/readings", schemas.REJECTED_READINGS
        )
        self.rejected_posts = append_table(
            "quarantine/anomaly_posts", schemas.REJECTED_POSTS
        )
        self.refused_requests = append_table(
            "quarantine/read_requests", schemas.REJECTED_REQUESTS
        )
        self.removed_rows = append_table(
            "quarantine/removed_rows", schemas.REMOVED_ROWS
        )

        # Ingestion logs: track the input rows consumed by each batch of a table.
        self.store_intake = append_table(
            "intake/measurements", schemas.INGESTION_LOG, BY_ARRIVAL_MONTH
        )
        self.anomalies_intake = append_table(
            "intake/anomalies", schemas.INGESTION_LOG, BY_ARRIVAL_MONTH
        )
        self.flags_intake = append_table(
            "intake/distinct_flags", schemas.INGESTION_LOG, BY_ARRIVAL_MONTH
        )

        # Derived tables written by batch jobs.
        self.latest = upsert_table("latest", schemas.MEASUREMENTS, BY_MONTH)
        self.coverage = snapshot_table("coverage", schemas.COVERAGE, BY_DATA_MONTH)
        self.baseline = snapshot_table("baseline", schemas.BASELINE)
        self.distinct_flags = snapshot_table(
            "distinct_flags", schemas.DISTINCT_ANOMALIES, BY_MONTH
        )
        self.backfilled_flags = snapshot_table(
            "backfilled_flags", schemas.BACKFILLED_ANOMALIES, BY_MONTH
        )
        self.alert_events = append_table("alert_events", schemas.ALERT_EVENTS)

        # Forecasting.
        self.load_features = snapshot_table("load_features", schemas.LOAD_FEATURES)
        self.load_models = snapshot_table("load_models", schemas.LOAD_MODELS, BY_ORIGIN)
        self.load_forecasts = snapshot_table(
            "load_forecasts", schemas.LOAD_FORECASTS, BY_ORIGIN
        )
        self.backtest_errors = snapshot_table(
            "backtest_errors", schemas.BACKTEST_ERRORS, BY_ORIGIN
        )
        self.residual_flags = snapshot_table(
            "residual_flags", schemas.RESIDUAL_ANOMALIES, BY_ORIGIN
        )
        self.candidate_models = append_table("candidate_models", schemas.LOAD_MODELS)
        self.model_decisions = append_table("model_decisions", schemas.MODEL_DECISIONS)

        # Tables maintained by streaming jobs.
        self.posted_versions = append_table(
            "live/versions", schemas.POSTED_VERSIONS, BY_MONTH, BY_KEY_MONTH
        )
        self.live_latest = upsert_table(
            "live/latest", schemas.LATEST_WITH_COUNTS, BY_DAY
        )
        self.live_actuals = snapshot_table(
            "live/daily_actuals", schemas.DAILY_ACTUALS, BY_DATA_MONTH
        )
        self.value_summaries = append_table(
            "live/value_summaries", schemas.VALUE_SUMMARIES
        )
        self.insert_windows = append_table(
            "live/insert_windows", schemas.INSERT_WINDOWS
        )
        self.last_deliveries = snapshot_table(
            "live/last_deliveries", schemas.LAST_ARRIVALS
        )
        self.silence_events = append_table(
            "live/silence_events", schemas.FRESHNESS_ALERTS
        )
        self.reading_scores = stream_table(
            "live/reading_scores", schemas.READING_SCORES
        )
        self.pairable_rows = append_table(
            "live/pairable_rows", schemas.FORECAST_JOIN_CANDIDATES, BY_MONTH
        )
        self.forecast_errors = append_table(
            "live/forecast_errors", schemas.FORECAST_ERRORS
        )
        self.shipped_lines = stream_table(
            "live/shipped_lines", schemas.SHIPPED_LINES, BY_DAY
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory for a trial run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def append_tables(self) -> dict[str, AppendTable]:
        """Return the append tables, which add a directory per write, keyed by name."""
        return {name: t for name, t in vars(self).items() if isinstance(t, AppendTable)}

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, located alongside the tables it writes."""
        return f"{self.root}/checkpoints/{stream_name}"

    def stream_identity(self, stream_name: str) -> str:
        """Return the path that records which checkpoint was used to write a stream's tables."""
        return f"{self.root}/streams/{stream_name}"
