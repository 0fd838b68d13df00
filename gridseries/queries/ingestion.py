"""Ingestion and audit queries for the feed, history archives and posted rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, substring_index

from gridseries import Inputs, Warehouse
from gridseries.operators import feed, history, validation, versioning
from gridseries.operators.latest import STORED_COLUMNS
from gridseries.operators.seasonal import FLAG_COLUMNS
from gridseries.operators.skew import ensure_min_partitions
from gridseries.plans import ingestion
from gridseries.queries.clock import NOW
from gridseries.session import materialize


def ingest_cycle(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Ingest the landed feed into a copy of the store and return the new versions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    ingestion.run_ingest_cycle(inputs.feed_pages, warehouse, now)
    return read_added_versions(warehouse)


def ingest_cold_start(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Load history and then the feed into an empty store, and return each row with its origin."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingestion.run_ingest_cycle(
        inputs.feed_pages, warehouse, now, inputs.history_archives
    )
    origin = substring_index("batch", "-", 1).alias("origin")
    return warehouse.measurements.read().select(*STORED_COLUMNS, origin)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the posted readings into a copy of the store and return the new versions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    ingestion.run_readings_ingest(inputs.readings, warehouse)
    return read_added_versions(warehouse)


def ingest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid anomaly posts to a new anomalies table and return its rows."""
    warehouse = Warehouse.scratch(spark)
    ingestion.run_anomalies_ingest(Inputs(spark, data_dir).anomaly_posts, warehouse)
    return warehouse.anomalies.read().select("post_id", *FLAG_COLUMNS, "inserted_at")


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot feed records into long-format readings, from one day before each poll onwards."""
    return feed.feed_readings(Inputs(spark, data_dir).feed_pages)


def bootstrap_history(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Extract long-format readings from the history sheets, up to the day before `now`."""
    warehouse = Warehouse.scratch(spark)
    ingestion.run_history_extraction(
        Inputs(spark, data_dir).history_archives, warehouse, now
    )
    return (
        warehouse.history_readings.read()
        .withColumnsRenamed({"input_id": "archive_id", "item_no": "line_no"})
        .select("archive_id", "line_no", "metric", "ts", "source", "nature", "value")
    )


def history_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header in the history sheets to its normalized column name."""
    return history.summarize_headers(Inputs(spark, data_dir).history_archives)


def archive_audit(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report whether each history archive is readable and why any of its lines are dropped."""
    return history.audit_lines(
        history.extract_sheet_lines(Inputs(spark, data_dir).history_archives, now)
    )


def feed_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each feed poll for malformed, duplicate and missing pages."""
    return feed.audit_polls(Inputs(spark, data_dir).feed_pages)


def feed_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, records or readings that ingestion would quarantine, by page and reason."""
    validated = validation.validate_input(
        feed.parse_feed(Inputs(spark, data_dir).feed_pages)
    )
    rejected = validation.rejected_input(validated).withColumnRenamed(
        "input_id", "page_id"
    )
    return rejected.groupBy("page_id", "fault").agg(count("*").alias("rejected"))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's fields to detect schema drift, such as new metrics or type changes."""
    inputs = Inputs(spark, data_dir)
    return feed.profile_fields(inputs.feed_pages, inputs.measurements)


def rejected_readings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid posted readings and report each with the row count of its request."""
    readings = Inputs(spark, data_dir).readings
    table = Warehouse.scratch(spark).rejected_readings
    ingestion.quarantine(
        validation.rejected_readings(readings), table, "report", strict
    )
    return validation.rejection_report(readings, table.read())


def rejected_anomaly_posts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid anomaly posts and report their field-level validation errors."""
    posts = Inputs(spark, data_dir).anomaly_posts
    table = Warehouse.scratch(spark).rejected_posts
    ingestion.quarantine(validation.rejected_posts(posts), table, "report", strict)
    return table.read().select("post_id", inline("problems"))


def reading_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid posted reading with its key's stored state, as an ingestion dry run."""
    inputs = Inputs(spark, data_dir)
    readings = materialize(
        validation.accepted_readings(
            ensure_min_partitions(inputs.readings, "seq")
        ).select(col("position").alias("seq"), "ukey", "value")
    )
    compared = versioning.compare_with_store(readings, inputs.measurements)
    return compared.select(
        *readings.columns, "stored_value", "stored_version", "outcome"
    )


def history_store_reconcile(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return history readings that are missing from the store or differ from the stored value."""
    inputs = Inputs(spark, data_dir)
    parsed = history.parse_history(
        history.extract_sheet_lines(inputs.history_archives, now)
    )
    readings = validation.accepted_input(validation.validate_input(parsed))
    latest_readings = materialize(versioning.get_latest_readings(readings))
    return versioning.find_store_mismatches(latest_readings, inputs.measurements)


def create_seeded_warehouse(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the input store."""
    warehouse = Warehouse.scratch(inputs.spark)
    ingestion.import_store(inputs.measurements_so_far, warehouse)
    return warehouse


def read_added_versions(warehouse: Warehouse) -> DataFrame:
    """Read the rows appended since `create_seeded_warehouse`."""
    is_added = col("batch") != ingestion.IMPORT_BATCH
    return warehouse.measurements.read().filter(is_added).select(*STORED_COLUMNS)
