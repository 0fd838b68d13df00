"""Readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridseries.session import apply_defaults, tune_shuffle_partitions
from gridseries.sources import folders, schemas
from gridseries.sources.tables import create_empty_df


class Inputs:
    """Reads `<folder>/<table>.parquet` (a file or a directory) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_defaults(spark)
        self.folder = folder

    @property
    def measurements(self) -> DataFrame:
        """The full version history of every measurement."""
        return self._read("measurements", schemas.MEASUREMENTS)

    @property
    def measurements_so_far(self) -> DataFrame:
        """Measurements for counts and ingestion; empty if the table does not exist yet."""
        if not folders.exists(self.spark, f"{self.folder}/measurements.parquet"):
            return create_empty_df(self.spark, schemas.MEASUREMENTS)
        return self.measurements

    @property
    def anomalies(self) -> DataFrame:
        """Anomalies stored by previous detection runs."""
        return self._read("anomalies", schemas.ANOMALIES)

    @property
    def feed_pages(self) -> DataFrame:
        """Raw responses from the polled feed."""
        return self._read("feed_pages", schemas.FEED_PAGES)

    @property
    def history_archives(self) -> DataFrame:
        """Downloaded ZIP files of historical readings."""
        return self._read("history_archives", schemas.HISTORY_ARCHIVES)

    @property
    def readings(self) -> DataFrame:
        """Readings posted for insertion, not yet validated."""
        return self._read("readings", schemas.READINGS)

    @property
    def anomaly_posts(self) -> DataFrame:
        """Anomalies posted for insertion, not yet validated."""
        return self._read("anomaly_posts", schemas.ANOMALY_POSTS)

    @property
    def container_logs(self) -> DataFrame:
        """Service log lines with their container labels."""
        return self._read("container_logs", schemas.CONTAINER_LOGS)

    @property
    def read_requests(self) -> DataFrame:
        """Requests to the three list endpoints."""
        return self._read("read_requests", schemas.READ_REQUESTS)

    def _read(self, table: str, schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return tune_shuffle_partitions(reader.parquet(f"{self.folder}/{table}.parquet"))
