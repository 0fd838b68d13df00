"""Spark session setup, configuration, and checkpointing and caching of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    # Keys and JSON pages compress by 20x or more, so even a small input split justifies a task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, splits and partitions of Spark's default size spill when sorted.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Zstandard stores keys in half the space that Snappy needs.
    "spark.sql.parquet.compression.codec": "zstd",
    # Daily partitions soon exceed the default of 32, and a listing job costs more than it saves.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A duplicate key in a nested feed value must not invalidate the whole record.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TUNED_PARTITIONS_KEY = "spark.gridseries.fittedPartitions"
# Lower bound on the ratio of a row's shuffle size to its size in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = (
        SparkSession.builder.appName("gridseries").config("spark.ui.enabled", "false")
        # Long-running streams rely on Spark cleaning up unreferenced checkpoints.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding any that are already set."""
    for name, value in SESSION_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def tune_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Raise the initial shuffle partition count to suit the size of `df`, unless set by the user.

    Adaptive query execution coalesces small partitions, but never splits them for an aggregation.
    """
    spark = df.sparkSession
    conf = df.sparkSession.conf
    current = conf.get(_INITIAL_PARTITIONS_KEY, None)
    if current in (None, conf.get(_TUNED_PARTITIONS_KEY, None)):
        file_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        target = _SHUFFLE_EXPANSION_FACTOR * file_bytes // split_bytes
        if target > max(
            int(current or 0), int(conf.get("spark.sql.shuffle.partitions"))
        ):
            for setting in (_INITIAL_PARTITIONS_KEY, _TUNED_PARTITIONS_KEY):
                conf.set(setting, str(target))
    return df


@contextmanager
def temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Set `setting` to `value` within a `with` block, unless it is already set."""
    original_value = spark.conf.get(setting, None)
    spark.conf.set(setting, original_value or value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(setting)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to writing Parquet timestamps as INT64 microseconds within a `with` block.

    Spark's default, INT96, has no statistics, which prevents time filters from skipping row groups.
    """
    return temporary_conf_default(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="gridseries-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute an aggregate in the same pass. A null metric becomes 0."""
    observation = Observation()
    rows = materialize(rows.observe(observation, metric.alias("total")))
    return rows, observation.get["total"] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
