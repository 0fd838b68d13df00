"""Helpers to read landing directories, start streaming queries and replay historical data.

Every stream takes `every`: a processing-time trigger interval, or None to process the available
data and stop (`availableNow`). In both modes it resumes from its checkpoint in the warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gridseries.session import new_scratch_path, use_microsecond_timestamps
from gridseries.sources import folders
from gridseries.sources.landed import NO_AGE_LIMIT
from gridseries.sources.warehouse import Warehouse


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files recursively from `path`, with no limit on file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **NO_AGE_LIMIT
    )
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, name: str, warehouse: Warehouse, every: timedelta | None
) -> StreamingQuery:
    """Validate the checkpoint, configure the trigger and start the streaming query."""
    _validate_checkpoint(warehouse, name)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    with use_microsecond_timestamps(warehouse.spark):
        return writer.option("checkpointLocation", warehouse.checkpoint(name)).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    name: str,
    warehouse: Warehouse,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a stream that calls `process_batch(batch_df, batch_name)` for each micro-batch.

    Spark may replay the last micro-batch after a restart. The batch name stays the same,
    which lets the tables detect duplicate writes.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"{name}-{batch_id:010d}")
    )
    return start(writer, name, warehouse, every)


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even without new input. No rows are added."""
    # With the plain `rate` source, `availableNow` would stop after one batch, possibly a replay.
    reader = stream_df.sparkSession.readStream
    heartbeat_df = reader.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    empty_df = heartbeat_df.filter(col("value") < 0).select()
    return stream_df.unionByName(empty_df, allowMissingColumns=True)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def replay(
    df: DataFrame,
    time_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay historical rows through a streaming query for backfills or testing.

    Rows are published unchanged, in time order, in chunks of roughly equal size. `start_query` is
    called once per chunk, like a scheduled run, and must return a query that stops once caught up.
    """
    spark = df.sparkSession
    root = new_scratch_path(spark, "replay")
    micros = unix_micros(time_column)
    quantiles = [n / num_chunks for n in range(1, num_chunks + 1)]
    upper_bounds = df.agg(percentile_approx(micros, quantiles, 100)).first()[0] or []
    chunk_id_col = sum(
        ((micros > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    chunked_df = df.withColumn("delivery", chunk_id_col)
    with use_microsecond_timestamps(spark):
        chunked_df.write.partitionBy("delivery").parquet(f"{root}/waiting")
    for chunk_id in range(num_chunks):
        staging_path = f"{root}/waiting/delivery={chunk_id}"
        if folders.exists(spark, staging_path):
            folders.publish(spark, staging_path, f"{root}/landed/{chunk_id}")
            start_query(
                read_landing_stream(spark, f"{root}/landed", df.schema)
            ).awaitTermination()


def _validate_checkpoint(warehouse: Warehouse, name: str) -> None:
    """Register the checkpoint ID on first use and raise if it differs on a later run.

    Micro-batches are identified by batch ID. A new checkpoint would restart from 0, so its
    input would be treated as already processed and dropped.
    """
    spark = warehouse.spark
    checkpoint = warehouse.checkpoint(name)
    id_paths = f"{checkpoint}/identity", warehouse.stream_identity(name)
    checkpoint_ids, registered_ids = (
        folders.children(spark, path) for path in id_paths
    )
    if not registered_ids and not folders.children(spark, f"{checkpoint}/offsets"):
        checkpoint_id = checkpoint_ids[0] if checkpoint_ids else uuid.uuid4().hex
        for path in id_paths:
            folders.create(spark, f"{path}/{checkpoint_id}")
    elif not checkpoint_ids or checkpoint_ids != registered_ids:
        raise ValueError(
            f"{checkpoint} is not the checkpoint that wrote this warehouse's tables"
        )
