"""Change-only versioning: a reading is stored only if it changes its key's current value.

These functions take keyed readings as produced by `validation`: the stored columns without
`version`, plus a `position` that breaks ties between readings with the same `inserted_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when, xxhash64

from gridseries.functions.keys import key_without_time
from gridseries.operators.latest import STORED_COLUMNS, prune_to_keys
from gridseries.operators.skew import (
    OrderedGroups,
    hot_group_filter,
    lookup_join,
    running_sum,
    estimate_partitions,
)

ARRIVAL_ORDER = ("inserted_at", "position")


def get_stored_state(readings: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the current `stored_value` and `stored_version` for the readings' existing keys.

    The result may also include other keys.
    """
    latest = F.max(struct("version", "inserted_at", "value"))
    return (
        prune_to_keys(measurements, readings)
        .groupBy("ukey")
        .agg(
            latest["value"].alias("stored_value"),
            latest["version"].alias("stored_version"),
        )
    )


def build_new_versions(readings: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the new versions to append to the store, with their `position`.

    A skipped reading equals the current value, so comparing each reading with the previous one is
    equivalent to comparing it with the last one kept, and no loop is needed. The stored state
    sorts first within each key; a key without stored state starts from null at version 0.

    Keys of the same series and day are shuffled together. Co-located rows compress well regardless
    of the number of tasks, and hot keys can be detected from a single count per series and day.
    """
    state = get_stored_state(readings, measurements).withColumnRenamed(
        "stored_value", "value"
    )
    series_day = {"series_day": xxhash64(key_without_time("ukey"))}
    combined = readings.unionByName(state, allowMissingColumns=True).withColumns(
        series_day
    )
    hot_key_filter = hot_group_filter(readings.withColumns(series_day), ["series_day"])
    has_changed = ~col("value").eqNullSafe(col("previous_value"))
    return (
        OrderedGroups.split(
            combined, ["series_day", "ukey"], ARRIVAL_ORDER, hot_key_filter
        )
        .in_tasks(estimate_partitions(readings, growth=1))
        .with_previous("previous_value", "value")
        .with_running(
            version=running_sum(coalesce("stored_version", has_changed.cast("long")))
        )
        .rows()
        .filter(col("stored_version").isNull() & has_changed)
        .select(*STORED_COLUMNS, "position")
    )


def compare_with_store(readings: DataFrame, measurements: DataFrame) -> DataFrame:
    """Join each reading to its stored state and add an `outcome`: unseen, same or different."""
    outcome = (
        when(col("stored_version").isNull(), "unseen")
        .when(col("value").eqNullSafe(col("stored_value")), "same")
        .otherwise("different")
    )
    joined = lookup_join(
        readings, get_stored_state(readings, measurements), ["ukey"], "left"
    )
    return joined.withColumn("outcome", outcome)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each key, by arrival order."""
    latest = F.max(struct(*ARRIVAL_ORDER, "ts", "source", "metric", "value"))
    return readings.groupBy("ukey").agg(latest.alias("last")).select("ukey", "last.*")


def find_store_mismatches(history: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return readings that are `missing` or `different` in the store. Expects one per key."""
    is_stored = col("stored_version").isNotNull()
    # Use a sort-merge join: the state grows with the history, whatever size Spark estimates
    # from the compressed files.
    state = get_stored_state(history, measurements).hint("merge")
    return (
        history.join(state, "ukey", "left")
        .filter(~col("value").eqNullSafe(col("stored_value")))
        .select(
            "ukey",
            "ts",
            "source",
            "metric",
            col("value").alias("history_value"),
            "stored_value",
            when(is_stored, "different").otherwise("missing").alias("status"),
        )
    )
