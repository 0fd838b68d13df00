"""Store maintenance: batch compaction, full compaction, repair, and latest-table upserts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when, zeroifnull

from gridseries.functions.instants import start_of_day, utc_date
from gridseries.operators.latest import (
    STORED_COLUMNS,
    deduplicate_versions,
    get_latest_rows,
    recency_struct,
    prune_to_keys,
    unpack_row,
)
from gridseries.operators.repair import (
    find_changed_key_rows,
    diff_latest_values,
    removed_rows,
    repaired_chains,
)
from gridseries.operators.sieve import BloomFilter
from gridseries.plans.ingestion import store_intake
from gridseries.plans.runs import RunReport, track_run
from gridseries.session import (
    cached,
    materialize,
    new_scratch_path,
    use_microsecond_timestamps,
)
from gridseries.sources.tables import BY_DAY, BY_LOAD_DAY, AppendTable, SnapshotTable
from gridseries.sources.warehouse import Warehouse

_COMPACTED = "compacted"
_REPAIRED = "repaired"
_START = "start"


def run_batch_compaction(warehouse: Warehouse) -> RunReport:
    """Compact each append table's small batches in place. `details` has the count per table."""
    with track_run("folding") as report:
        batch_counts = {
            name: table.fold() for name, table in warehouse.append_tables().items()
        }
        report.details = {name: count for name, count in batch_counts.items() if count}
    return report


def run_compaction(measurements: DataFrame, target: AppendTable) -> RunReport:
    """Deduplicate the store by key and version, and write it to a new table in a few large files.

    The source store is never modified, so a failed run cannot corrupt it.
    """
    _require_unused(target, _COMPACTED)
    with track_run("compaction") as report:
        deduplicated = deduplicate_versions(measurements)
        report.rows_written = target.append(BY_DAY.gathered(deduplicated), _COMPACTED)
        report.details = {
            "rows_before": measurements.count(),
            "rows_after": target.read().count(),
        }
    return report


def compact_warehouse(source: Warehouse, target: Warehouse) -> RunReport:
    """Compact the store into a new warehouse, copying the ingestion ledger to prevent reingestion.

    Stop the writers first, and point readers and writers at the new warehouse afterwards.
    """
    _copy_ingestion_ledger(source, target, _COMPACTED)
    return run_compaction(source.measurements.read(), target.measurements)


def run_repair(
    measurements: DataFrame, target: Warehouse
) -> tuple[RunReport, DataFrame]:
    """Write repaired version chains to a new warehouse, and return the report and the chains.

    Dropped rows are saved to `removed_rows`. Raises before writing if a latest value would change.
    """
    _require_unused(target.measurements, _REPAIRED)
    with track_run("repair") as report:
        chains = materialize(repaired_chains(measurements))
        before, after = find_changed_key_rows(measurements, chains)
        if mismatch := diff_latest_values(before, after).first():
            raise RuntimeError(f"the repair would change a latest value: {mismatch}")
        target.removed_rows.append(removed_rows(before, after), _REPAIRED)
        report.batch = _REPAIRED
        report.rows_written = target.measurements.append(
            BY_DAY.gathered(chains), _REPAIRED
        )
        totals = chains.agg(
            zeroifnull(F.sum(col("stored_rows") - 1)).alias("rows_removed"),
            count_if(col("version") != col("old_version")).alias("rows_renumbered"),
        )
        report.details = totals.first().asDict()
    return report, chains


def repair_warehouse(source: Warehouse, target: Warehouse) -> RunReport:
    """Like `compact_warehouse`, but rewrite the store with `run_repair`."""
    _copy_ingestion_ledger(source, target, _REPAIRED)
    return run_repair(source.measurements.read(), target)[0]


def start_latest_table(
    measurements: DataFrame, warehouse: Warehouse, first_day: date
) -> RunReport:
    """Initialize the latest table from rows loaded before `first_day`. No-op if already done."""
    with track_run("start_latest_table") as report:
        history = measurements.filter(col("inserted_at") < start_of_day(lit(first_day)))
        if not warehouse.latest.has(_START):
            latest = get_latest_rows(history, in_place=True)
            report.rows_written = warehouse.latest.replace(latest, _START)
    return report


def update_latest_table(
    measurements: DataFrame, warehouse: Warehouse, first_day: date
) -> RunReport:
    """Upsert rows loaded on or after `first_day` into the latest table, one load day at a time.

    Days that are already merged are skipped, so an interrupted run resumes where it stopped. A day
    that has since received more rows, such as the current day, is merged again.
    """
    inserted_at = col("inserted_at")
    with track_run("update_latest_table") as report:
        recent = measurements.filter(inserted_at >= start_of_day(lit(first_day)))
        report.details["days_merged"] = 0
        daily_counts = recent.groupBy(utc_date(inserted_at)).count().collect()
        batches = {day: f"{day}-{row_count}" for day, row_count in daily_counts}
        pending = sorted(
            day for day, batch in batches.items() if not warehouse.latest.has(batch)
        )
        for day, incoming in _iter_load_days(recent, pending):
            report.rows_written += upsert_latest(
                warehouse.latest, incoming, batches[day]
            )
            report.details["days_merged"] += 1
    return report


def upsert_latest(table: SnapshotTable, incoming: DataFrame, batch: str) -> int:
    """Upsert stored rows into a latest table, once per batch. Return the number of rows written.

    Only incoming keys are read, only keys with multiple rows are shuffled, and only changed rows
    are written. If the table has a `rows_seen` column, it counts the rows received per key.
    """
    if table.has(batch):
        return 0
    # Recency and `rows_seen` never decrease for a key, so max() ignores superseded rows.
    with cached(prune_to_keys(table.read_unmerged(), incoming)) as existing:
        return _upsert_newer(table, existing, incoming, batch)


def _iter_load_days(
    measurements: DataFrame, days: list[date]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each day with the rows loaded on it, staged in the shared folder by a single scan.

    The store is not partitioned by load time, so filtering on one day could trigger a full scan
    on every action.
    """
    if not days:
        return
    spark = measurements.sparkSession
    staging_path = new_scratch_path(spark, "load-days")
    recent = measurements.filter(col("inserted_at") >= start_of_day(lit(min(days))))
    with_load_day = BY_LOAD_DAY.added_to(recent.select(*STORED_COLUMNS))
    with_load_day = with_load_day.filter(col(BY_LOAD_DAY.name).isin(days))
    with use_microsecond_timestamps(spark):
        with_load_day.write.parquet(staging_path, partitionBy=BY_LOAD_DAY.name)
    staged = spark.read.schema(with_load_day.schema).parquet(staging_path)
    for day in days:
        yield day, BY_LOAD_DAY.select(staged, [day])


def _upsert_newer(
    table: SnapshotTable, existing: DataFrame, incoming: DataFrame, batch: str
) -> int:
    """Implement `upsert_latest`. `existing` must include the table's rows for all incoming keys."""
    is_existing = col("held")
    has_rows_seen = "rows_seen" in existing.columns
    rows = existing.withColumn("held", lit(True))
    rows = rows.unionByName(
        incoming.withColumn("rows_seen", lit(0)), allowMissingColumns=True
    )
    duplicate_key_filter = BloomFilter.of_repeated(rows, ["ukey"])
    incoming_count = count_if(is_existing.isNull())
    per_key = (
        duplicate_key_filter.passing(rows)
        .groupBy("ukey")
        .agg(
            F.max(recency_struct()).alias("new"),
            F.max(when(is_existing, recency_struct())).alias("old"),
            (F.max("rows_seen") + incoming_count).alias("rows_seen"),
            (lit(has_rows_seen) & (incoming_count > 0)).alias("recounted"),
        )
    )
    changed = per_key.filter(col("recounted") | ~col("new").eqNullSafe(col("old")))
    _, unique_key_rows = duplicate_key_filter.split(incoming.select(*STORED_COLUMNS))
    partitioning = table.partitioning
    inserts = unique_key_rows.withColumn("rows_seen", lit(1))
    # A revision can change `ts`, which moves the key out of its old partition.
    new_partition, old_partition = (
        partitioning.derive(f"{name}.ts") for name in ("new", "old")
    )
    moved_from = when(old_partition != new_partition, old_partition).alias("vacated")
    with cached(changed.select(*unpack_row("new"), "rows_seen", moved_from)) as merged:
        stale_partitions = merged.agg(collect_set("vacated")).first()[0]
        upserts = partitioning.gathered(merged).unionByName(
            inserts, allowMissingColumns=True
        )
        return table.upsert(upserts, batch, stale_partitions)


def _require_unused(target: AppendTable, batch: str) -> None:
    if set(target.batches()) - {batch}:
        raise ValueError(f"{target.path} already holds a store")


def _copy_ingestion_ledger(source: Warehouse, target: Warehouse, batch: str) -> None:
    """Record all input ingested by the source in the target's ledger, under `batch`."""
    _require_unused(target.measurements, batch)
    target.store_intake.append(store_intake(source).taken(), batch)
