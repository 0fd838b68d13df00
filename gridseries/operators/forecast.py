"""Week-ahead load forecasts per source: a recent level plus a weekday or weekend hourly profile.

Both components use medians, so they are robust to spikes and stuck meters. Each model is one
table row, and Spark fits all sources and origins together. Training reads all earlier hourly
loads, which is 8,760 rows per source and year regardless of the raw data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    last,
    least,
    lit,
    map_from_entries,
    median,
    min_by,
    percentile,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from gridseries.functions.instants import (
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    WEEK,
    as_utc,
    floor_to,
    hour_of_day,
    timestamp_literal,
    is_weekend,
    period_index,
    period_start,
    shift_timestamp,
)
from gridseries.functions.values import meets_threshold, zscore
from gridseries.metrics import LOAD
from gridseries.operators.latest import (
    filter_finite_values,
    prune_keys_by_metrics,
    prune_keys_by_time_range,
    recency_struct,
)
from gridseries.operators.sieve import BloomFilter
from gridseries.operators.skew import TASK_BYTES_CONF, repartition_by_keys, limit

# A source gets a model if it has a load for at least half of the hours of the last four weeks.
_QUALIFYING_WEEKS = 4
_MIN_TRAINING_HOURS = 336
# Converts a median absolute error to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Keeps z-scores defined for a source that the model fits perfectly.
_MIN_SIGMA_MW = 1e-6
# An hourly load takes 16 bytes in a shuffle, but up to this many in each sort during fitting.
_HOURLY_ROW_BYTES = 256

_MODEL_KEYS = ("origin", "source")


def build_training_set(
    measurements: DataFrame, origins: Sequence[datetime]
) -> DataFrame:
    """Return the hourly loads before each `origin` for the sources eligible for a model.

    Rows at or after the origin are excluded before each key's latest row is selected. This
    prevents data leakage even when a revision moves a reading across the origin.
    """
    for origin in map(as_utc, origins):
        if origin != origin.replace(minute=0, second=0, microsecond=0):
            raise ValueError(
                f"a forecast origin must be a whole UTC hour, not {origin}"
            )

    def get_latest_before(origin: datetime) -> Column:
        row = F.max(when(col("ts") < timestamp_literal(origin), recency_struct()))
        is_current = (row == F.max(recency_struct())).alias("current")
        return struct(
            timestamp_literal(origin).alias("origin"), row.alias("row"), is_current
        )

    pruned = prune_keys_by_metrics(
        prune_keys_by_time_range(measurements, None, max(origins)), LOAD
    )
    duplicate_candidates, unique_rows = BloomFilter.of_repeated(pruned, ["ukey"]).split(
        pruned
    )
    deduplicated = (
        duplicate_candidates.groupBy("ukey")
        .agg(array(*map(get_latest_before, origins)).alias("views"))
        .select(inline("views"))
        .select("origin", "row.*", "current")
    )
    # Single-row keys need no deduplication, so they skip the sort and shuffle by key.
    rows = deduplicated.unionByName(
        unique_rows.withColumn(
            "origin", explode(array(*map(timestamp_literal, origins)))
        )
        .filter(col("ts") < col("origin"))
        .withColumn("current", lit(True))
        .select(*deduplicated.columns)
    )
    hourly = (
        filter_finite_values(rows, LOAD)
        .groupBy(*_MODEL_KEYS, floor_to("ts", HOUR).alias("hour_start"))
        .agg(avg("value").alias("load_mw"), bool_or("current").alias("current"))
    )
    history = measurements.filter(
        (col("metric") == LOAD) & (col("ts") < timestamp_literal(max(origins)))
    )
    num_partitions = _estimate_training_partitions(history, "ts", len(origins))
    return _filter_eligible_sources(
        repartition_by_keys(hourly, num_partitions, *_MODEL_KEYS), counts=col("current")
    )


def build_training_set_from_hourly(hourly: DataFrame, origin: datetime) -> DataFrame:
    """Build a training set like `build_training_set`, from precomputed hourly loads."""
    history = hourly.withColumn("origin", timestamp_literal(origin)).filter(
        _weeks_ago() >= 0
    )
    return _filter_eligible_sources(
        repartition_by_keys(
            history, _estimate_training_partitions(history, "hour_start"), "source"
        ),
        lit(True),
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit one model, with error statistics, per origin and source of `build_training_set`.

    The level averages the last week's and last day's medians to track level shifts while damping
    noise. Errors come from forecasting each training week with the previous week's level.
    """
    week_window = Window.partitionBy(*_MODEL_KEYS, "weeks_ago")
    slot_window = Window.partitionBy(*_MODEL_KEYS, "slot")
    model_window = Window.partitionBy(*_MODEL_KEYS).orderBy(desc("weeks_ago"))
    prior_weeks_window = model_window.rangeBetween(Window.unboundedPreceding, -1)
    load, deseasonalized, error = map(col, ("load_mw", "flat", "error"))
    in_last_day = (
        row_number().over(week_window.orderBy(desc("hour_start"))) <= HOURS_PER_DAY
    )
    day_level = median(when(col("in_last_day"), deseasonalized)).over(week_window)
    decomposed = (
        training.withColumns({"weeks_ago": _weeks_ago(), "slot": _slot()})
        .withColumns(
            {"swing": load - median(load).over(week_window), "in_last_day": in_last_day}
        )
        .withColumn("effect", median("swing").over(slot_window))
        .withColumn("flat", load - col("effect"))
        .withColumn("level", (median(deseasonalized).over(week_window) + day_level) / 2)
        .withColumn("error", deseasonalized - last("level").over(prior_weeks_window))
    )
    sigma = greatest(median(F.abs(error)) * _MAD_TO_SIGMA, lit(_MIN_SIGMA_MW))
    deciles = percentile(error, [0.1, 0.9])
    return decomposed.groupBy(*_MODEL_KEYS).agg(
        min_by("level", "weeks_ago").alias("level"),
        map_from_entries(collect_set(struct("slot", "effect"))).alias("shape"),
        least(deciles[0], lit(0.0)).alias("error_p10"),
        greatest(deciles[1], lit(0.0)).alias("error_p90"),
        avg(F.abs(error)).alias("usual_error"),
        sigma.alias("sigma"),
    )


def predicted_load() -> Column:
    """Return the load predicted by the row's model at the row's `hour_start`."""
    fallback_slot = (_slot() + HOURS_PER_DAY) % (2 * HOURS_PER_DAY)
    profile = col("shape")
    return col("level") + coalesce(profile[_slot()], profile[fallback_slot], lit(0.0))


def predict(models: DataFrame, horizon_hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Generate each model's hourly `forecast` from its origin, with 10th and 90th percentiles."""
    hour_start = period_start(period_index("origin", HOUR) + col("lead_hours"), HOUR)
    return (
        models.withColumn(
            "lead_hours", explode(sequence(lit(0), lit(horizon_hours - 1)))
        )
        .withColumn("hour_start", hour_start)
        .withColumn("forecast", predicted_load())
        .select(
            *_MODEL_KEYS,
            "hour_start",
            "lead_hours",
            "forecast",
            (col("forecast") + col("error_p10")).alias("p10"),
            (col("forecast") + col("error_p90")).alias("p90"),
            "sigma",
        )
    )


def join_actual_and_naive(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Join forecasts to the `actual` load and the `naive` baseline, the load one week earlier."""
    exploded = hourly.withColumn("weeks_later", explode(lit([0, 1])))
    is_actual = col("weeks_later") == 0
    hour_start = when(is_actual, col("hour_start")).otherwise(
        shift_timestamp("hour_start", WEEK)
    )
    actual_and_naive = exploded.groupBy("source", hour_start.alias("hour_start")).agg(
        F.max(when(is_actual, col("load_mw"))).alias("actual"),
        F.max(when(~is_actual, col("load_mw"))).alias("naive"),
    )
    return forecasts.join(actual_and_naive.dropna(), ["source", "hour_start"])


def mae_by_lead_day(comparison: DataFrame) -> DataFrame:
    """Compute the MAEs of `join_actual_and_naive` output per origin and zero-based lead day."""
    lead_day = floor(col("lead_hours") / HOURS_PER_DAY).cast("int")
    return comparison.groupBy("origin", lead_day.alias("lead_day")).agg(
        count("*").alias("hours"),
        *(
            avg(F.abs(col(method) - col("actual"))).alias(f"{method}_mae")
            for method in ("forecast", "naive")
        ),
    )


def score_residuals(
    forecasts: DataFrame, hourly: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Compute residual z-scores and flag anomalies for forecast hours that have an actual load."""
    column_renames = {"load_mw": "actual", "forecast": "expected"}
    # Force a sort-merge join: Spark estimates forecast size from the models and would broadcast them.
    return (
        forecasts.join(hourly.hint("merge"), ["source", "hour_start"])
        .withColumnsRenamed(column_renames)
        .select(*_MODEL_KEYS, "hour_start", "actual", "expected", "sigma")
        .withColumn("zscore", zscore("actual", "expected", "sigma"))
        .withColumn("is_anomaly", meets_threshold("zscore", threshold))
    )


def _estimate_training_partitions(
    loads: DataFrame, time_column: str, num_origins: int = 1
) -> int:
    """Estimate a partition count so each task sorts about `TASK_BYTES_CONF` bytes of hourly loads."""
    source_hour_hash = xxhash64("source", period_index(time_column, HOUR))
    num_hours = loads.agg(approx_count_distinct(source_hour_hash)).first()[0]
    return (
        num_hours
        * num_origins
        * _HOURLY_ROW_BYTES
        // limit(loads.sparkSession, TASK_BYTES_CONF)
        + 1
    )


def _filter_eligible_sources(hourly: DataFrame, counts: Column) -> DataFrame:
    qualifying_hours = count_if(counts & (_weeks_ago() < _QUALIFYING_WEEKS))
    return (
        hourly.withColumn(
            "hours", qualifying_hours.over(Window.partitionBy(*_MODEL_KEYS))
        )
        .filter(col("hours") >= _MIN_TRAINING_HOURS)
        .select(*_MODEL_KEYS, "hour_start", "load_mw")
    )


def _weeks_ago() -> Column:
    hours_ago = period_index("origin", HOUR) - period_index("hour_start", HOUR)
    return floor((hours_ago - 1) / HOURS_PER_WEEK)


def _slot() -> Column:
    """Return the hourly profile slot: the hour of day, plus 24 on weekends."""
    return (
        hour_of_day("hour_start") + is_weekend("hour_start").cast("int") * HOURS_PER_DAY
    )
