"""Repair version chains corrupted by retries and concurrent writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit, struct, when, xxhash64

from gridseries.operators.latest import (
    STORED_COLUMNS,
    get_latest_rows,
    recency_struct,
    unpack_row,
)
from gridseries.operators.revisions import hot_key_filter
from gridseries.operators.sieve import BloomFilter
from gridseries.operators.skew import OrderedGroups, running_sum
from gridseries.session import materialize


def repaired_chains(measurements: DataFrame) -> DataFrame:
    """Deduplicate each key's versions and renumber them consecutively from 1.

    Keeps the latest row per version, then drops versions that repeat the previous value.
    `old_version` is a retained row's original version, and `stored_rows` counts the input rows
    collapsed into it, including itself. Single-row keys only need renumbering, so they skip the
    shuffle.
    """
    multi_row_df, single_row_df = BloomFilter.of_repeated(measurements, ["ukey"]).split(
        measurements
    )
    one = lit(1).cast("long")
    passthrough_df = single_row_df.withColumns(
        {"old_version": col("version"), "stored_rows": one}
    )
    rebuilt_df = _rebuild_version_chains(multi_row_df, hot_key_filter(measurements))
    return rebuilt_df.unionByName(
        passthrough_df.withColumn("version", one).select(*rebuilt_df.columns)
    )


def find_changed_key_rows(
    measurements: DataFrame, chains: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the original and `repaired_chains` rows for a superset of the changed keys.

    Changed keys are identified from the metadata in `chains`. It is trusted only if the remaining
    rows have the same count and checksum on both sides; otherwise every key is returned.
    """
    changed_df = chains.filter(
        (col("stored_rows") > 1) | ~equal_null("version", "old_version")
    )
    bloom = BloomFilter.of(changed_df, ["ukey"])
    (before_df, rest_before_df), (after_df, rest_after_df) = bloom.split(
        measurements
    ), bloom.split(chains)
    if _checksum(rest_before_df) == _checksum(rest_after_df):
        return materialize(before_df), materialize(after_df)
    return measurements, chains


def removed_rows(measurements: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the distinct rows removed by `repaired_chains`, with the number of removed `copies`.

    `reason` is `copy` for a duplicate of a retained row, `lost_race` for a row superseded within
    its version, or `unchanged` for a version that was dropped entirely.
    """
    original_versions_df = chains.withColumn("version", col("old_version"))
    retained_df = original_versions_df.select(
        "ukey", "version", recency_struct().alias("kept")
    )
    is_retained = col("kept").eqNullSafe(recency_struct())
    is_dropped = col("kept").isNull()
    reason = (
        when(is_retained, "copy").when(is_dropped, "unchanged").otherwise("lost_race")
    )
    return (
        measurements.groupBy(*STORED_COLUMNS)
        .count()
        .join(retained_df.hint("merge"), ["ukey", "version"], "left")
        .withColumns(
            {"reason": reason, "copies": col("count") - is_retained.cast("long")}
        )
        .filter(col("copies") > 0)
        .select(*STORED_COLUMNS, "reason", "copies")
    )


def diff_latest_values(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the keys that exist in only one table or whose latest values differ."""
    old_df, new_df = (
        get_latest_rows(df).select("ukey", struct("value").alias(name))
        for name, df in (("before", before_df), ("after", after_df))
    )
    return old_df.join(new_df, "ukey", "full").filter(
        ~col("before").eqNullSafe(col("after"))
    )


def _checksum(df: DataFrame) -> Row:
    return df.agg(
        count("*"), F.sum(xxhash64(*STORED_COLUMNS).cast("decimal(20, 0)"))
    ).first()


def _rebuild_version_chains(
    measurements: DataFrame, hot_filter: Column | None
) -> DataFrame:
    deduplicated_df = measurements.groupBy("ukey", "version").agg(
        F.max(recency_struct()).alias("row"), count("*").alias("copies")
    )
    is_changed = col("before").isNull() | ~col("row.value").eqNullSafe(
        col("before.value")
    )
    return (
        OrderedGroups.split(deduplicated_df, ["ukey"], ["version"], hot_filter)
        .with_previous("before", "row")
        .with_running(number=running_sum(is_changed.cast("long")))
        .rows()
        .groupBy("ukey", "number")
        .agg(F.min("row").alias("row"), F.sum("copies").alias("stored_rows"))
        .select(*unpack_row("row"), "number", "stored_rows")
        .withColumns({"version": col("number"), "old_version": col("version")})
        .select(*STORED_COLUMNS, "old_version", "stored_rows")
    )
