"""Seasonal anomaly detection: a value is compared with the same weekday and minute of past weeks.

A week has 10,080 minutes, so a single metric's baseline has at most that many rows and is
broadcast, avoiding a shuffle of the scored rows. Unless noted otherwise, baselines pool every
stored version of every source. Twelve weeks give one unrevised series only twelve samples per
slot, so flagging anything requires several sources or a lower `min_samples`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    first,
    isnan,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from gridseries.functions.evaluation import evaluate_once
from gridseries.functions.instants import (
    DAY,
    MICROSECOND,
    MINUTE,
    SLOT_COLUMNS,
    WEEK,
    as_utc,
    timestamp_literal,
    period_index,
    period_start,
    slot_columns,
)
from gridseries.functions.moments import MOMENTS, merge_moments, moment_aggregates
from gridseries.functions.values import stddev_or_null, meets_threshold, zscore
from gridseries.metrics import LOAD
from gridseries.operators.latest import (
    SERIES_KEYS,
    filter_finite_values,
    filter_time_range,
)
from gridseries.operators.skew import lookup_join
from gridseries.session import cached, materialize

FLAG_COLUMNS = (
    "ts",
    *SERIES_KEYS,
    "value",
    "zscore",
    "mean",
    "std",
    "threshold",
    *SLOT_COLUMNS,
)

# Z-scores from small baselines often fall exactly on the threshold. Round before comparing so
# that floating-point summation order does not determine whether they are flagged.
_SCORE_DECIMALS = 9

# Pruning evaluates one range predicate per week on every row, so skip it for very long lookbacks.
_MAX_WEEKLY_RANGES = 60


@dataclass(frozen=True)
class DetectionSettings:
    """Detection settings: the last `evaluation` of `lookback` is scored against the rest of it."""

    metric: str = LOAD
    lookback: timedelta = 12 * WEEK
    evaluation: timedelta = DAY
    threshold: float = 3.0
    min_samples: int = 20

    def __post_init__(self) -> None:
        if not timedelta(0) < self.evaluation < self.lookback:
            raise ValueError(
                "the evaluation period must be positive and shorter than the lookback"
            )

    def training(self, df: DataFrame, now: datetime) -> DataFrame:
        """Return the rows in the training window as of `now`."""
        return filter_time_range(
            df, now - self.lookback, now - self.evaluation - MICROSECOND
        )

    def scored(self, df: DataFrame, now: datetime) -> DataFrame:
        """Return the rows in the evaluation window as of `now`."""
        return filter_time_range(df, now - self.evaluation, now)


DEFAULT_DETECTION = DetectionSettings()
PER_SERIES_DETECTION = DetectionSettings(min_samples=5)


def with_slot(df: DataFrame) -> DataFrame:
    """Add the weekly slot columns derived from `ts`."""
    return df.withColumns(slot_columns("ts"))


def prune_to_slots(
    df: DataFrame, start: datetime, end: datetime, since: datetime
) -> DataFrame:
    """Filter to the weekly slots between `start` and `end`, back to `since`. May keep extra rows.

    The filter uses plain range predicates on `ts`, so a time-ordered store can skip other days.
    """
    start, end = as_utc(start) - MINUTE, as_utc(end) + MINUTE
    weeks = (end - as_utc(since)) // WEEK + 1
    if end - start >= WEEK or weeks > _MAX_WEEKLY_RANGES:
        return df
    range_filters = (
        col("ts").between(
            timestamp_literal(start - n * WEEK), timestamp_literal(end - n * WEEK)
        )
        for n in range(weeks)
    )
    return df.filter(reduce(operator.or_, range_filters, lit(False)))


def slot_baseline(df: DataFrame, min_samples: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute `mean`, `std` (null if constant) and `samples` for each slot with enough values."""
    slot_stats = (
        with_slot(df)
        .groupBy(*by, *SLOT_COLUMNS)
        .agg(
            avg("value").alias("mean"),
            stddev_or_null("value").alias("std"),
            count("value").alias("samples"),
        )
    )
    return slot_stats.filter(col("samples") >= min_samples)


def score(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Join one metric's baseline and add `zscore`, which is null for slots without a `std`."""
    joined = with_slot(df).join(broadcast(baseline), list(SLOT_COLUMNS), "left")
    return joined.withColumn("zscore", zscore())


def flag_recent(
    measurements: DataFrame,
    now: datetime,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> DataFrame:
    """Return anomaly flags for one metric's recent rows whose z-score meets the threshold."""
    has_value = col("value").isNotNull() & ~isnan("value")
    metric_df = measurements.filter((col("metric") == settings.metric) & has_value)
    baseline = slot_baseline(settings.training(metric_df, now), settings.min_samples)
    return (
        score(settings.scored(metric_df, now), baseline)
        .filter(meets_threshold("zscore", settings.threshold))
        .withColumn("threshold", lit(float(settings.threshold)))
        .select(*FLAG_COLUMNS)
    )


def metric_baselines(
    measurements: DataFrame,
    now: datetime,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> DataFrame:
    """Compute the baseline of every metric as of `now`, ignoring `settings.metric`."""
    training_df = settings.training(filter_finite_values(measurements), now)
    return slot_baseline(training_df, settings.min_samples, by=["metric"])


def flag_each_series(
    latest: DataFrame, now: datetime, settings: DetectionSettings = PER_SERIES_DETECTION
) -> DataFrame:
    """Flag recent anomalies per source and metric, using its own latest values as the baseline."""
    first_minute = period_index(timestamp_literal(now - settings.evaluation), MINUTE)
    minutes_into_week = pmod(period_index("ts", MINUTE) - first_minute, WEEK // MINUTE)
    in_scored_slot = minutes_into_week <= settings.evaluation // MINUTE + 1
    series_df = materialize(
        filter_time_range(filter_finite_values(latest), now - settings.lookback, now)
        .filter(in_scored_slot)
        .select("ukey", "ts", *SERIES_KEYS, "value")
    )
    baseline = slot_baseline(
        settings.training(series_df, now), settings.min_samples, by=SERIES_KEYS
    )
    return (
        lookup_join(
            with_slot(settings.scored(series_df, now)),
            baseline,
            [*SERIES_KEYS, *SLOT_COLUMNS],
        )
        .withColumn("zscore", zscore())
        .filter(meets_threshold(F.round("zscore", _SCORE_DECIMALS), settings.threshold))
        .select(*series_df.columns, "zscore", "mean", "std", "samples")
    )


def flag_each_day(
    measurements: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> DataFrame:
    """Backtest detection, returning the flags each end-of-day run (`run_at`) would have raised.

    All days are processed at once. Values are pre-aggregated per slot and day, and each baseline
    merges the preceding aggregates (about a dozen), so the cost does not grow with the lookback.
    """
    metric_df = with_slot(filter_finite_values(measurements, settings.metric))
    metric_df = metric_df.withColumn("day", period_index("ts", DAY))
    start = datetime.combine(first_day, time.min) if first_day else None
    end = datetime.combine(last_day, time.max) if last_day else None
    history = filter_time_range(
        metric_df, start - settings.lookback if start else None, end
    )
    slot_window = Window.partitionBy(*SLOT_COLUMNS).orderBy("day")
    prior_moments = collect_list(struct(*MOMENTS)).over(
        slot_window.rangeBetween(1 - settings.lookback // DAY, -1)
    )
    baselines = (
        history.groupBy(*SLOT_COLUMNS, "day")
        .agg(*moment_aggregates("value"))
        .withColumn("earlier", prior_moments)
        .withColumn("baseline", evaluate_once(merge_moments(col("earlier"))))
        .select(*SLOT_COLUMNS, "day", "baseline.*")
        .filter(col("samples") >= settings.min_samples)
    )
    return (
        lookup_join(
            filter_time_range(metric_df, start, end), baselines, [*SLOT_COLUMNS, "day"]
        )
        .withColumns({"zscore": zscore(), "run_at": period_start(col("day") + 1, DAY)})
        .filter(meets_threshold("zscore", settings.threshold))
        .select(
            "run_at",
            "ts",
            "source",
            "ukey",
            "version",
            "value",
            "zscore",
            "mean",
            "std",
            "samples",
        )
    )


def sweep_settings(
    measurements: DataFrame,
    now: datetime,
    metric: str = LOAD,
    lookback_days: Sequence[int] = (28, 56, 84),
    min_samples: Sequence[int] = (5, 10, 20),
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 3.5, 4.0),
) -> DataFrame:
    """Count the rows and sources a run at `now` would flag under each combination of settings."""

    def explode_values(values: Sequence[float]) -> Column:
        return explode(lit(list(values)))

    def with_param_grid(df: DataFrame) -> DataFrame:
        with_min_samples = df.withColumn("min_samples", explode_values(min_samples))
        return with_min_samples.withColumn("threshold", explode_values(thresholds))

    lookback_col = explode_values(lookback_days)
    max_lookback_settings = DetectionSettings(metric, lookback=max(lookback_days) * DAY)
    metric_df = filter_finite_values(measurements, metric)
    age_micros = unix_micros(timestamp_literal(now)) - unix_micros("ts")
    training_df = (
        max_lookback_settings.training(metric_df, now)
        .withColumn("lookback_days", lookback_col)
        .filter(age_micros <= col("lookback_days") * (DAY // MICROSECOND))
    )
    baselines = slot_baseline(training_df, min(min_samples), by=["lookback_days"])
    thresholds_met = [
        when(meets_threshold("distance", t), float(t)) for t in sorted(thresholds)
    ]
    score_counts = (
        score(max_lookback_settings.scored(metric_df, now), baselines)
        .filter(col("std").isNotNull())
        .withColumn("distance", F.round("zscore", _SCORE_DECIMALS))
        .groupBy(
            "lookback_days",
            "samples",
            "source",
            coalesce(*thresholds_met[::-1]).alias("reached"),
        )
        .count()
    )
    trials = with_param_grid(score_counts).filter(col("samples") >= col("min_samples"))
    # Add a placeholder row per combination so those with no scored rows still appear in the report.
    placeholders = with_param_grid(
        metric_df.sparkSession.range(1).withColumn("lookback_days", lookback_col)
    )
    is_flagged = col("reached") >= col("threshold")
    return (
        trials.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("lookback_days", "min_samples", "threshold")
        .agg(
            zeroifnull(F.sum("count")).alias("scored_rows"),
            F.sum(when(is_flagged, col("count")).otherwise(0)).alias("flagged_rows"),
            count_distinct(when(is_flagged, col("source"))).alias("flagged_sources"),
        )
    )


def baseline_without_outliers(
    measurements: DataFrame,
    now: datetime,
    settings: DetectionSettings = DEFAULT_DETECTION,
) -> DataFrame:
    """Compute a sigma-clipped baseline: drop each slot's outliers and refit until none remain.

    A slot's inliers always form a contiguous value range, so each refit is one filtered aggregation
    with no shuffle of raw values. Only slot statistics (at most 10,080 rows) move between refits.
    """
    spark = measurements.sparkSession
    training_df = settings.training(
        filter_finite_values(measurements, settings.metric), now
    )

    def is_outlier(column: str) -> Column:
        return coalesce(meets_threshold(zscore(column), settings.threshold), lit(False))

    def build_aggregates(samples: Column, refit_count: Column) -> list[Column]:
        return [
            samples.alias("samples"),
            count("*").alias("kept"),
            refit_count.alias("rounds"),
            avg("value").alias("mean"),
            stddev_or_null("value").alias("std"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        ]

    initial_aggs = build_aggregates(count("*"), lit(0))
    refit_aggs = build_aggregates(first("samples"), first("rounds") + 1)
    has_min_samples = col("samples") >= settings.min_samples
    has_outliers = is_outlier("low") | is_outlier("high")
    is_inlier = col("value").between(col("low"), col("high")) & ~is_outlier("value")

    def fit(df: DataFrame, aggregates: list[Column]) -> pa.Table:
        slot_stats = df.groupBy(*SLOT_COLUMNS).agg(*aggregates).filter(has_min_samples)
        return slot_stats.withColumn("has_outliers", has_outliers).toArrow()

    with cached(with_slot(training_df).select(*SLOT_COLUMNS, "value")) as values_df:
        fits = [fit(values_df, initial_aggs)]
        while unconverged := fits[-1].filter(fits[-1]["has_outliers"]):
            slot_stats = broadcast(spark.createDataFrame(unconverged))
            fits.append(
                fit(
                    values_df.join(slot_stats, list(SLOT_COLUMNS)).filter(is_inlier),
                    refit_aggs,
                )
            )
    all_fits = spark.createDataFrame(pa.concat_tables(fits, promote_options="default"))
    return all_fits.filter(~col("has_outliers")).drop("low", "high", "has_outliers")
