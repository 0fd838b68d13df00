"""Cluster runtime helpers for shipping code to workers and writing durable checkpoints."""

from __future__ import annotations

import io
import weakref
import zipfile
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridseries.session import new_scratch_path
from gridseries.sources import folders

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONTEXTS_WITH_LIBRARY: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and ship this library to the Python workers."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        # Several copies of a batch are in memory at once, and Spark's default allows 64 MiB each.
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    _ship_library(spark)


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint `df` as Parquet in the shared scratch directory so it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable by the Python workers, once per application.

    Skipped when running from an archive, since `--py-files` has already distributed it.
    """
    package = resources.files("gridseries")
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not isinstance(package, Path):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    folders.write_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
