"""Parquet tables with atomic, idempotent writes.

Each change is written to a hidden staging directory and committed with a single rename. A job that
fails mid-write leaves the table unchanged, and a rerun skips batches that are already committed.
Files are never overwritten or deleted, so a query can read the table it is about to write to.
Each table requires a single writer at a time and a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    lit,
    row_number,
    substring_index,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridseries.functions.instants import start_of_day, utc_date, utc_month
from gridseries.functions.keys import key_month
from gridseries.operators.sieve import BloomFilter
from gridseries.session import tune_shuffle_partitions, use_microsecond_timestamps
from gridseries.sources import folders


@dataclass(frozen=True)
class Partitioning:
    """A partition column that is derived from one of the table's columns."""

    name: str
    data_type: str
    column: str
    derive: Callable[[Column | str], Column]

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the partition column to `df`."""
        return df.withColumn(self.name, self.derive(self.column))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Large partitions are split."""
        return self.added_to(df).hint("rebalance", self.name)

    def values_in(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        return df.agg(collect_set(self.derive(self.column))).first()[0]

    def select(self, df: DataFrame, values: list) -> DataFrame:
        """Filter `df` to the given partition values and drop the partition column."""
        return df.filter(col(self.name).isin(values)).drop(self.name)


BY_MONTH = Partitioning("ts_month", "int", "ts", utc_month)
BY_DAY = Partitioning("ts_day", "date", "ts", utc_date)
BY_LOAD_DAY = Partitioning("load_day", "date", "inserted_at", utc_date)
BY_ORIGIN = Partitioning("origin_second", "bigint", "origin", unix_seconds)
BY_DATA_MONTH = Partitioning(
    "data_month", "int", "data_day", lambda day: utc_month(start_of_day(day))
)
BY_ARRIVAL_MONTH = Partitioning("arrival_month", "int", "arrived_at", utc_month)
# Subpartition of the time partition. It adds a directory only for the rare rows whose key month
# differs from their `ts` month, so key lookups can prune partitions without missing those rows.
BY_KEY_MONTH = Partitioning("key_month", "int", "ukey", key_month)


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning | None = None
    inner_partitioning: Partitioning | None = None

    @property
    def _levels(self) -> list[Partitioning]:
        return [
            level for level in (self.partitioning, self.inner_partitioning) if level
        ]

    def _published(self, prefix: str) -> Iterator[str]:
        for name in folders.children(self.spark, self.path):
            if not name.startswith(prefix):
                raise ValueError(
                    f"{self.path} holds {name}, which is no part of this table"
                )
            yield name.removeprefix(prefix)

    def _scan(self, paths: list[str], *path_columns: str) -> DataFrame:
        partition_columns = (
            f"{level.name} {level.data_type}" for level in self._levels
        )
        schema = ", ".join([self.schema, *path_columns, *partition_columns])
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return tune_shuffle_partitions(reader.parquet(*paths))

    def _conformed(self, df: DataFrame) -> DataFrame:
        target_schema = StructType.fromDDL(self.schema)
        return df.select(*target_schema.names).to(target_schema)

    def _stage(self, df: DataFrame) -> tuple[str, int]:
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        df = self._conformed(df)
        partition_by = [level.name for level in self._levels]
        if partition_by:
            df = df.withColumns(
                {level.name: level.derive(level.column) for level in self._levels}
            )
            # Sort by time so both time filters and key range filters can skip row groups.
            df = df.sortWithinPartitions(*partition_by, self.partitioning.column)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        with use_microsecond_timestamps(df.sparkSession):
            observed_df.write.parquet(staging_dir, partitionBy=partition_by)
        return staging_dir, observation.get["rows"]


class AppendTable(_Table):
    """An append-only table, laid out as `batch=<name>~<number>/<partition>/`.

    `fold` compacts the small batches from frequent writes into a few large files, which `read` then
    uses instead. The original batch directories remain intact for other Parquet readers.
    """

    # A partition of the compacted copy is rewritten as one directory once it has this many.
    MAX_FOLDS = 32

    def batches(self) -> list[str]:
        """Return the sorted names of all committed batches."""
        return sorted(self._numbers())

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return batch in self._numbers()

    def position(self) -> int:
        """Return the latest batch number, for incremental reads with `read(after=...)`."""
        return max(self._numbers().values(), default=0)

    def read(self, after: int = 0) -> DataFrame:
        """Read rows appended after a `position` (default: all), with `batch` and partition columns.

        Return an empty DataFrame if the table does not exist yet.
        """
        last_compacted = self._folded.notes().get("through", 0)
        df = self._read_batches(max(after, last_compacted))
        if after < last_compacted:
            in_compacted_range = col("batch_no").between(after + 1, last_compacted)
            df = df.unionByName(self._folded.read().filter(in_compacted_range))
        return df.drop("batch_no")

    def append(self, df: DataFrame, batch: str) -> int:
        """Append `df` unless `batch` is already committed, and return the number of rows added."""
        if self.has(_validate_batch_name(batch)):
            return 0
        staging_dir, row_count = self._stage(df)
        folders.publish(
            self.spark, staging_dir, f"{self.path}/batch={batch}~{self.position() + 1}"
        )
        return row_count

    def fold(self) -> int:
        """Compact the batches appended since the last compaction, and return the batch count.

        Compaction does not change any rows and can run concurrently with the table's writer.
        """
        compacted_table = self._folded
        position = self.position()
        last_compacted = compacted_table.notes().get("through", 0)
        if position > last_compacted:
            fragmented_partitions = compacted_table.partitions_in_parts(self.MAX_FOLDS)
            df = self._read_batches(last_compacted).filter(col("batch_no") <= position)
            df = df.unionByName(compacted_table.read(fragmented_partitions))
            day = utc_date(self.partitioning.column) if self.partitioning else lit(0)
            rebalanced_df = df.withColumn("day", day).hint("rebalance", "day")
            compacted_table.extend(
                rebalanced_df, "", fragmented_partitions, {"through": position}
            )
        return position - last_compacted

    @property
    def _folded(self) -> SnapshotTable:
        schema = f"{self.schema}, batch string, batch_no bigint"
        return SnapshotTable(self.spark, f"{self.path}/_folded", schema, *self._levels)

    def _numbers(self) -> dict[str, int]:
        parsed_names = (
            dir_name.rpartition("~") for dir_name in self._published("batch=")
        )
        return {name: int(batch_no) for name, _, batch_no in parsed_names}

    def _read_batches(self, after: int) -> DataFrame:
        batches = self._numbers().items()
        batch_paths = [
            f"{self.path}/batch={name}~{n}" for name, n in batches if n > after
        ]
        df = self._scan(
            [self.path] if batch_paths and not after else batch_paths, "batch string"
        )
        name, batch_no = (substring_index("batch", "~", side) for side in (1, -1))
        return df.withColumns({"batch": name, "batch_no": batch_no.cast("bigint")})


class _Manifest(NamedTuple):
    """The data directories for each partition value (oldest first) and the commit metadata."""

    parts: dict[str, list[str]]
    notes: dict


class SnapshotTable(_Table):
    """A table that is overwritten in full or by partition, laid out as `snapshot=<n>-<batch>/`.

    Each snapshot holds the data from one commit and a manifest of all current directories, so reads
    need only the latest manifest. Older directories are retained for in-flight readers;
    `superseded` lists them for a retention policy to expire.
    """

    def batches(self) -> list[str]:
        """Return the batch names of all commits."""
        return [snapshot.partition("-")[2] for snapshot in self._published("snapshot=")]

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return batch in self.batches()

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit."""
        return self._manifest().notes

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of all or the given partitions. A missing table reads as empty."""
        current_dirs = [
            directory for parts in self._parts(partitions) for directory in parts
        ]
        return self._scan_parts(current_dirs).drop("snapshot")

    def superseded(self) -> list[str]:
        """Return the data directories that the latest manifest no longer references."""
        current_dirs = {directory for parts in self._parts() for directory in parts}
        return [
            f"{self.path}/{directory}"
            for snapshot in self._published("snapshot=")
            for value in self._values_in(f"{self.path}/snapshot={snapshot}")
            if (directory := self._folder(snapshot, value)) not in current_dirs
        ]

    def has_partition(self, value: object) -> bool:
        """Return whether a partition has been written, even if it is empty."""
        return str(value) in self._manifest().parts

    def partitions_in_parts(self, min_parts: int = 1) -> list[str]:
        """Return the values of the partitions that span at least `min_parts` directories."""
        return [
            value
            for value, parts in self._manifest().parts.items()
            if len(parts) >= min_parts
        ]

    def partitions_of(self, batch: str) -> list[str]:
        """Return the values of the partitions modified by `batch`."""
        (snapshot,) = (
            s for s in self._published("snapshot=") if s.partition("-")[2] == batch
        )
        return self._values_in(f"{self.path}/snapshot={snapshot}")

    def replace(
        self,
        df: DataFrame,
        batch: str = "",
        partitions: Iterable[object] = (),
        notes: Mapping | None = None,
    ) -> int:
        """Overwrite the table with `df`, and return the number of rows written.

        In a partitioned table, only the partitions present in `df` or listed in `partitions` are
        overwritten. Listed partitions with no rows in `df` are emptied. A named batch is committed
        at most once.
        """
        return self._commit(df, batch, partitions, notes, extending=False)

    def extend(
        self,
        df: DataFrame,
        batch: str = "",
        overwrite_partitions: Iterable[object] = (),
        notes: Mapping | None = None,
    ) -> int:
        """Like `replace`, but overwrite only `overwrite_partitions` and append to the others."""
        return self._commit(df, batch, overwrite_partitions, notes, extending=True)

    def _commit(
        self,
        df: DataFrame,
        batch: str,
        overwrite_partitions: Iterable[object],
        notes: Mapping | None,
        extending: bool,
    ) -> int:
        if batch and self.has(_validate_batch_name(batch)):
            return 0
        staging_dir, row_count = self._stage(df)
        overwrite_partitions = set(map(str, overwrite_partitions))
        for value in filter(None, overwrite_partitions):
            folders.create(
                self.spark, f"{staging_dir}/{self.partitioning.name}={value}"
            )
        snapshot_no = (
            int(max(self._published("snapshot="), default="0").partition("-")[0]) + 1
        )
        snapshot = f"{snapshot_no:010d}-{batch}"
        parts = self._manifest().parts
        for value in self._values_in(staging_dir):
            retained = (
                parts.get(value, [])
                if extending and value not in overwrite_partitions
                else []
            )
            parts[value] = [*retained, self._folder(snapshot, value)]
        manifest = json.dumps(_Manifest(parts, dict(notes or {}))._asdict())
        folders.write_file(
            self.spark, f"{staging_dir}/_manifest.json", manifest.encode()
        )
        folders.publish(self.spark, staging_dir, f"{self.path}/snapshot={snapshot}")
        return row_count

    def _manifest(self) -> _Manifest:
        latest = max(self._published("snapshot="), default=None)
        if latest is None:
            return _Manifest({}, {})
        content = folders.read_file(
            self.spark, f"{self.path}/snapshot={latest}/_manifest.json"
        )
        return _Manifest(**json.loads(content))

    def _parts(self, partitions: Iterable[object] | None = None) -> list[list[str]]:
        parts = self._manifest().parts
        selected_partitions = parts if partitions is None else set(map(str, partitions))
        return [dirs for value, dirs in parts.items() if value in selected_partitions]

    def _scan_parts(self, parts: list[str]) -> DataFrame:
        return self._scan(
            [f"{self.path}/{directory}" for directory in parts], "snapshot string"
        )

    def _values_in(self, path: str) -> list[str]:
        """List the partition values under `path`, or one empty string if unpartitioned."""
        if not self.partitioning:
            return [""]
        return [name.partition("=")[2] for name in folders.children(self.spark, path)]

    def _folder(self, snapshot: str, value: str) -> str:
        return f"snapshot={snapshot}" + (
            f"/{self.partitioning.name}={value}" if value else ""
        )


class UpsertTable(SnapshotTable):
    """A partitioned merge-on-read table with one row per `ukey`. Changes are written as deltas."""

    # A partition with this many directories is compacted into one by the next upsert to it.
    MAX_PARTS = 12

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest row for each key from all or the given partitions.

        If there are deltas, a Spark job first finds the updated keys. Only those are deduplicated.
        """
        parts = self._parts(partitions)
        df = self._scan_parts([base for base, *deltas in parts if not deltas])
        if dirs_to_merge := [
            directory for dirs in parts if len(dirs) > 1 for directory in dirs
        ]:
            versions_df = self._scan_parts(dirs_to_merge)
            updated_df, unique_df = BloomFilter.of_repeated(
                versions_df, ["ukey"]
            ).split(versions_df)
            key_columns = ["ukey", *(level.name for level in self._levels)]
            rank = row_number().over(
                Window.partitionBy(*key_columns).orderBy(desc("snapshot"))
            )
            latest_df = (
                updated_df.withColumn("age", rank).filter(col("age") == 1).drop("age")
            )
            df = df.unionByName(unique_df).unionByName(latest_df)
        return df.drop("snapshot")

    def read_unmerged(self) -> DataFrame:
        """Read the table without merging deltas, so the result may include superseded rows."""
        return super().read()

    def upsert(self, df: DataFrame, batch: str, stale_partitions: list) -> int:
        """Upsert `df` by `ukey`, and return the number of rows written.

        `stale_partitions` lists the partitions that upserted keys move out of. They are rewritten.
        """
        fragmented_partitions = set(self.partitions_in_parts(self.MAX_PARTS))
        if fragmented_partitions:
            fragmented_partitions &= set(map(str, self.partitioning.values_in(df)))
        overwrite_partitions = fragmented_partitions | set(map(str, stale_partitions))
        output_df = self._conformed(df)
        if overwrite_partitions:
            unchanged_df = self.read(overwrite_partitions).join(
                df.hint("merge"), "ukey", "left_anti"
            )
            output_df = output_df.unionByName(self._conformed(unchanged_df))
        return self.extend(output_df, batch, overwrite_partitions)


class StreamTable(_Table):
    """A table written by Spark's streaming file sink, which maintains its own commit log."""

    def read(self) -> DataFrame:
        """Read all committed rows. A missing table reads as empty."""
        return self._scan([self.path] if folders.exists(self.spark, self.path) else [])

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends `stream_df` to this table."""
        df = self._conformed(stream_df)
        if partitioning := self.partitioning:
            writer = partitioning.added_to(df).writeStream.partitionBy(
                partitioning.name
            )
        else:
            writer = df.writeStream
        return writer.format("parquet").option("path", self.path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _validate_batch_name(batch: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
        raise ValueError(
            f"a batch name takes letters, digits, '_', '.' and '-', not {batch!r}"
        )
    return batch
