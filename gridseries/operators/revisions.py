"""Revision history queries and integrity checks for the version log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_add,
    when,
)

from gridseries.functions.instants import (
    timestamp_literal,
    start_of_day,
    seconds_between,
)
from gridseries.functions.values import is_finite
from gridseries.operators import skew
from gridseries.operators.latest import (
    STORED_COLUMNS,
    recency_struct,
    prune_to_keys,
    unpack_row,
)


def snapshot_at(measurements: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each key's latest row as of load time `cutoff`, with its current value and version."""
    is_loaded = col("inserted_at") <= timestamp_literal(cutoff)
    per_key_df = measurements.groupBy("ukey").agg(
        F.max(when(is_loaded, recency_struct())).alias("past"),
        F.max(recency_struct()).alias("present"),
    )
    return per_key_df.filter(col("past").isNotNull()).select(
        *unpack_row("past"),
        col("present.value").alias("current_value"),
        col("present.version").alias("current_version"),
        (~col("past.value").eqNullSafe(col("present.value"))).alias("changed_since"),
    )


def classify_upserts(
    before_df: DataFrame,
    after_df: DataFrame,
    first_day: date,
    written_df: DataFrame | None = None,
) -> DataFrame:
    """Classify the latest rows after a set of merges as `inserted`, `updated` or `unchanged`.

    The merges cover rows loaded on or after `first_day`, so older rows were already in `before_df`.
    If `after_df` is expensive to compute, the lookup keys can be read from `written_df`: a plain
    scan containing all rows of `after_df` and any rows they replaced.
    """
    inserted_at = col("inserted_at")
    # In this form, both the predicate and its negation allow data skipping via file statistics.
    is_merged = inserted_at.isNotNull() & (inserted_at >= start_of_day(lit(first_day)))
    merged_df = after_df.filter(is_merged)
    lookup_df = merged_df if written_df is None else written_df.filter(is_merged)
    previous_df = prune_to_keys(before_df, lookup_df).select(
        "ukey", recency_struct().alias("earlier")
    )
    outcome = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == recency_struct(), "unchanged")
        .otherwise("updated")
    )
    joined_df = merged_df.join(previous_df.hint("merge"), "ukey", "left")
    combined_df = joined_df.unionByName(
        after_df.filter(~is_merged).withColumn("earlier", recency_struct())
    )
    return combined_df.select(*STORED_COLUMNS, outcome.alias("outcome"))


def hot_key_filter(measurements: DataFrame) -> Column | None:
    """Build a `skew.hot_group_filter` for keys with very long version chains."""
    # Long chains have high version numbers, so file statistics are enough to prune the scan.
    threshold = skew.limit(measurements.sparkSession, skew.HOT_GROUP_ROWS_CONF)
    high_versions_df = measurements.filter(col("version") > threshold)
    return skew.hot_group_filter(high_versions_df, ["ukey"], size=F.max("version"))


def validity_periods(measurements: DataFrame) -> DataFrame:
    """Return each version with its validity period (SCD Type 2) and value delta."""
    versions_df = measurements.groupBy("ukey", "version").agg(
        F.max(struct("inserted_at", "value"))["value"].alias("value"),
        F.min("inserted_at").alias("valid_from"),
    )
    return (
        skew.OrderedGroups.split(
            versions_df, ["ukey"], ["version"], hot_key_filter(measurements)
        )
        .with_previous("previous_value", "value")
        .with_next("valid_to", "valid_from")
        .rows()
        .select(
            "ukey",
            "version",
            "value",
            "previous_value",
            _value_delta("previous_value", "value").alias("delta"),
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def summarize_revisions(measurements: DataFrame) -> DataFrame:
    """Count revised and withdrawn keys per series, with the mean revision size and delay."""
    per_key_df = measurements.groupBy("ukey").agg(
        F.min(recency_struct()).alias("first"), F.max(recency_struct()).alias("latest")
    )
    is_revised = col("first.version") != col("latest.version")
    abs_revision = F.abs(_value_delta("first.value", "latest.value"))
    settle_seconds = seconds_between("first.inserted_at", "latest.inserted_at")
    return per_key_df.groupBy("latest.source", "latest.metric").agg(
        count("*").alias("key_count"),
        count_if(is_revised).alias("revised_keys"),
        count_if(col("latest.value").isNull()).alias("withdrawn_keys"),
        F.max("latest.version").alias("max_version"),
        avg(when(is_revised, abs_revision)).alias("mean_abs_revision"),
        avg(when(is_revised, settle_seconds)).alias("mean_settle_seconds"),
    )


def find_chain_issues(measurements: DataFrame) -> DataFrame:
    """Return one row per version and integrity issue caused by retried or concurrent writes.

    Each row is exploded into its own version's group and the next one's, so a single aggregation
    compares each version with its predecessor regardless of chain length.
    """
    is_own_version = col("step") == 0
    own_value = when(is_own_version, col("value"))
    record = struct("inserted_at", "value", "ts", "source")
    versions_df = (
        measurements.withColumn("step", explode(lit([0, 1])))
        .groupBy("ukey", try_add("version", "step").alias("version"))
        .agg(
            count_if(is_own_version).alias("stored_rows"),
            count(own_value).alias("valued_rows"),
            (F.min(own_value) < F.max(own_value)).alias("numbers_differ"),
            F.max(when(is_own_version, record)).alias("survivor"),
            F.max(when(~is_own_version, record)).alias("predecessor"),
        )
        .filter(col("stored_rows") > 0)
    )
    current = col("survivor")
    previous = col("predecessor")
    stored_count = col("stored_rows")
    non_null_count = col("valued_rows")
    has_conflict = (non_null_count > 0) & (
        (non_null_count < stored_count) | col("numbers_differ")
    )
    checks = {
        "copied": (stored_count > 1) & ~has_conflict,
        "conflict": has_conflict,
        "gap": (col("version") > 1) & previous.isNull(),
        "unchanged": previous.isNotNull()
        & current["value"].eqNullSafe(previous["value"]),
        "out_of_order": current["inserted_at"] < previous["inserted_at"],
        "source_changed": current["source"] != previous["source"],
    }
    issues = array(*(when(condition, issue) for issue, condition in checks.items()))
    issues_df = versions_df.select(
        "ukey", "version", explode(issues).alias("issue"), "stored_rows"
    )
    return issues_df.filter(col("issue").isNotNull())


def _value_delta(old_col: str, new_col: str) -> Column:
    return when(is_finite(old_col) & is_finite(new_col), col(new_col) - col(old_col))
