"""Daily seasonal decomposition and level shift detection for each source's hourly load.

Both algorithms are sequential, so each source's series is processed as a whole. The input is
`hourly_load`, which has one row per source and hour regardless of the raw data volume.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from gridseries.functions.instants import (
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    period_index,
    period_start,
)


def median_polish(hourly_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose load into a `day_level` and an hour-of-day effect; their sum is `fitted`.

    Uses Tukey's median polish, which is robust to outliers. Missing hours are ignored.
    """

    def fit_series(series: pa.Table) -> pa.Table:
        epoch_day, hour_of_day = np.divmod(
            series["epoch_hour"].to_numpy(), HOURS_PER_DAY
        )
        days, day_idx = np.unique(epoch_day, return_inverse=True)
        hours, hour_idx = np.unique(hour_of_day, return_inverse=True)
        loads = np.full((len(days), len(hours)), np.nan)
        loads[day_idx, hour_idx] = series["load_mw"].to_numpy()
        levels = np.zeros(len(days))
        effects = np.zeros(len(hours))
        for _ in range(iterations):
            levels = np.nanmedian(loads - effects, axis=1)
            effects = np.nanmedian(loads - levels[:, np.newaxis], axis=0)
        with_level = series.append_column("day_level", [levels[day_idx]])
        return with_level.append_column("fitted", [levels[day_idx] + effects[hour_idx]])

    schema = "source string, epoch_hour bigint, load_mw double, day_level double, fitted double"
    hour_start = period_start(col("epoch_hour"), HOUR).alias("hour_start")
    return (
        hourly_df.select(
            "source", period_index("hour_start", HOUR).alias("epoch_hour"), "load_mw"
        )
        .groupBy("source")
        .applyInArrow(fit_series, schema)
        .select("source", hour_start, "load_mw", "day_level", "fitted")
    )


def detect_level_shifts(
    hourly_df: DataFrame,
    max_change: float = 0.2,
    slack: float = 0.05,
    threshold: float = 2.5,
) -> DataFrame:
    """Detect level shifts with a two-sided CUSUM of each hour's relative week-over-week change.

    Changes are clipped to +/- `max_change` so isolated spikes do not trigger an alarm, and only
    the excess over `slack` accumulates. Both sums reset after an alarm.
    """
    prior_week_window = (
        Window.partitionBy("source")
        .orderBy(period_index("hour_start", HOUR))
        .rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    relative_change = col("load_mw") / col("earlier") - 1
    clipped_change = greatest(lit(-max_change), least(lit(max_change), relative_change))
    series_df = (
        hourly_df.withColumn("earlier", F.max("load_mw").over(prior_week_window))
        .filter(col("earlier") > 0)
        .groupBy("source")
        .agg(
            collect_list(struct("hour_start", clipped_change.alias("change"))).alias(
                "hours"
            )
        )
    )
    zero = lit(0.0)

    def build_state(up: Column, down: Column, alarms: Column) -> Column:
        return struct(up.alias("up"), down.alias("down"), alarms.alias("alarms"))

    def update_state(acc: Column, hour: Column) -> Column:
        up = greatest(zero, acc["up"] + hour["change"] - slack)
        down = greatest(zero, acc["down"] - hour["change"] - slack)
        score = greatest(up, down)
        alarm = struct(
            hour["hour_start"].alias("hour_start"),
            when(up > down, "up").otherwise("down").alias("direction"),
            score.alias("score"),
        )
        reset_state = build_state(zero, zero, array_append(acc["alarms"], alarm))
        return when(F.round(score, 9) > threshold, reset_state).otherwise(
            build_state(up, down, acc["alarms"])
        )

    no_alarms = array().cast(
        "array<struct<hour_start: timestamp, direction: string, score: double>>"
    )
    final_state = aggregate(
        sort_array("hours"), build_state(zero, zero, no_alarms), update_state
    )
    return series_df.select("source", inline(final_state["alarms"]))
