"""Score stored rows against point-in-time baselines, as of their load time or each scheduled run.

Each row has its own baseline, computed without joining the row to its history. Past values are
pre-aggregated, and each summary contributes to the same minute of the following weeks, from the
time it `opens` (stored and older than the evaluation period) until it `closes` (older than the
lookback). A running total over load time then gives all baselines for a minute in a single pass.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_subtract,
    unix_micros,
    when,
    zeroifnull,
)

from gridseries.functions.evaluation import evaluate_once
from gridseries.functions.instants import (
    MICROSECOND,
    MINUTE,
    WEEK,
    as_utc,
    timestamp_literal,
    period_index,
    shift_timestamp,
)
from gridseries.functions.moments import MOMENTS, merge_moments, moment_aggregates
from gridseries.functions.values import nan_to_null, meets_threshold, zscore
from gridseries.operators import skew
from gridseries.operators.latest import SERIES_KEYS, filter_as_of, filter_time_range
from gridseries.operators.seasonal import (
    FLAG_COLUMNS,
    DetectionSettings,
    prune_to_slots,
    with_slot,
)
from gridseries.session import materialize

# A probe is a baseline lookup for one minute as of one load time (in epoch microseconds).
_PROBE_KEYS = ["epoch_minute", "now"]


def value_summaries(values: DataFrame) -> DataFrame:
    """Aggregate values into moments per timestamp, for use in the baselines of later loads.

    Rows with the latest load time are aggregated separately, because later rows may share that
    load time and must exclude them.
    """
    is_newest = col("inserted_at") == values.agg(F.max("inserted_at")).scalar()
    return (
        values.withColumn("is_newest", is_newest)
        .groupBy("ts", "is_newest")
        .agg(F.max("inserted_at").alias("inserted_at"), *moment_aggregates("value"))
        .drop("is_newest")
    )


def flag_on_arrival(
    values: DataFrame, prior_summaries: DataFrame, settings: DetectionSettings
) -> DataFrame:
    """Flag anomalies in newly stored finite `values`, given the `value_summaries` of prior loads."""
    inserted_at = col("inserted_at")
    is_recent = col("ts").between(
        shift_timestamp(inserted_at, -settings.evaluation), inserted_at
    )
    probe_columns = {
        "epoch_minute": period_index("ts", MINUTE),
        "now": unix_micros(inserted_at),
    }
    new_summaries = materialize(
        values.groupBy("ts", inserted_at).agg(*moment_aggregates("value"))
    )
    probes = (
        new_summaries.filter(is_recent).withColumns(probe_columns).select(*_PROBE_KEYS)
    )
    history = new_summaries.unionByName(prior_summaries.select(*new_summaries.columns))
    return _flag_at_probes(
        values.filter(is_recent).withColumns(probe_columns),
        probes,
        history,
        new_summaries,
        settings,
    )


def flag_on_schedule(
    measurements: DataFrame,
    first_run: datetime,
    interval: timedelta,
    num_runs: int,
    settings: DetectionSettings,
) -> DataFrame:
    """Compute the `seasonal.flag_recent` flags for each scheduled run, using rows stored by then.

    Each flag's `inserted_at` is the scheduled time of its run.
    """
    last_run = first_run + (num_runs - 1) * interval
    interval_micros = interval // MICROSECOND
    lookback_start = first_run - settings.lookback
    evaluation_start = as_utc(first_run) - settings.evaluation
    rows = filter_time_range(
        filter_as_of(measurements, last_run), lookback_start, last_run
    )
    rows = rows.filter(
        (col("metric") == settings.metric) & nan_to_null("value").isNotNull()
    )
    schedule_start = unix_micros(timestamp_literal(first_run))
    visible_at = unix_micros(
        greatest("ts", "inserted_at", timestamp_literal(first_run))
    )
    rows = rows.withColumn(
        "first", visible_at + pmod(schedule_start - visible_at, lit(interval_micros))
    )
    first_scored_at = col("first")
    minute = period_index("ts", MINUTE)
    scored_until = unix_micros(
        least(shift_timestamp("ts", settings.evaluation), timestamp_literal(last_run))
    )

    def filter_scorable(df: DataFrame) -> DataFrame:
        recent = filter_time_range(df, evaluation_start, None).filter(
            first_scored_at <= scored_until
        )
        return recent.withColumns({"epoch_minute": minute, "last": scored_until})

    run_time = explode(sequence("first", "last", lit(interval_micros))).alias("now")
    candidates = filter_scorable(rows).select(
        "ts", *SERIES_KEYS, "value", "epoch_minute", run_time
    )
    baseline_rows = prune_to_slots(rows, evaluation_start, last_run, lookback_start)
    summaries = materialize(
        baseline_rows.groupBy("ts", "first").agg(*moment_aggregates("value"))
    )
    # A run includes rows stored exactly at its run time, so they open one microsecond earlier.
    history = summaries.select(
        "ts", timestamp_micros(first_scored_at - 1).alias("inserted_at"), *MOMENTS
    )
    # Rows in a summary share the same runs, so probes are built per summary instead of per row.
    run_ranges = (
        filter_scorable(summaries).select("epoch_minute", "first", "last").distinct()
    )
    probes = materialize(run_ranges.select("epoch_minute", run_time).distinct())
    anomalies = _flag_at_probes(candidates, probes, history, history, settings)
    return anomalies.select(*FLAG_COLUMNS, timestamp_micros("now").alias("inserted_at"))


def _flag_at_probes(
    candidates: DataFrame,
    probes: DataFrame,
    history: DataFrame,
    new_summaries: DataFrame,
    settings: DetectionSettings,
) -> DataFrame:
    """Flag rows against their probes' baselines.

    `new_summaries` is the subset of `history` that can cause skew in a slot.
    """
    slots = new_summaries.withColumn("epoch_minute", period_index("ts", MINUTE)).select(
        _minute_of_week()
    )
    contributions = _baseline_contributions(history, probes, settings)
    baselines = (
        _running_totals(
            contributions,
            probes.distinct(),
            skew.hot_group_filter(slots, ["week_minute"]),
            settings,
        )
        .groupBy(*_PROBE_KEYS)
        .agg(collect_list(struct(*MOMENTS)).alias("summaries"))
        .withColumn("baseline", evaluate_once(merge_moments(col("summaries"))))
        .select(*_PROBE_KEYS, "baseline.*")
        .filter(col("samples") >= settings.min_samples)
    )
    candidates = skew.lookup_join(candidates, baselines, _PROBE_KEYS).withColumns(
        {"zscore": zscore(), "threshold": lit(float(settings.threshold))}
    )
    return with_slot(candidates.filter(meets_threshold("zscore", settings.threshold)))


def _baseline_contributions(
    history: DataFrame, probes: DataFrame, settings: DetectionSettings
) -> DataFrame:
    """Explode each summary into one row per probed minute whose baseline it contributes to.

    `lasts` is true if the contribution is still open at that minute's last probe. In the rare case
    that it both opens and closes within the probe range, `level` is the most significant bit in
    which those two times differ.
    """
    week_offsets = sequence(lit(0), lit((settings.lookback + MINUTE) // WEEK))
    target_minute = period_index("ts", MINUTE) + col("weeks") * (WEEK // MINUTE)
    probe_ranges = probes.groupBy("epoch_minute").agg(
        F.min("now").alias("first"), F.max("now").alias("last")
    )
    opens, closes, first_probe, last_probe = map(
        col, ("opens", "closes", "first", "last")
    )
    valid_from = greatest("inserted_at", shift_timestamp("ts", settings.evaluation))
    level = (
        length(
            F.bin(
                _micros_since_minute_start(opens).bitwiseXOR(
                    _micros_since_minute_start(closes)
                )
            )
        )
        - 1
    )
    return (
        history.withColumn("weeks", explode(week_offsets))
        .select(
            target_minute.alias("epoch_minute"),
            unix_micros(valid_from).alias("opens"),
            unix_micros(shift_timestamp("ts", settings.lookback)).alias("closes"),
            *MOMENTS,
        )
        .join(skew.broadcast_if_small(probe_ranges), "epoch_minute")
        .filter((opens < last_probe) & (closes >= first_probe) & (opens < closes))
        .withColumn("lasts", closes >= last_probe)
        .withColumn(
            "level", when((opens >= first_probe) & (closes < last_probe), level)
        )
    )


def _running_totals(
    contributions: DataFrame,
    probes: DataFrame,
    hot_slot_filter: Column | None,
    settings: DetectionSettings,
) -> DataFrame:
    """Compute the partial aggregates that merge into each probe's baseline.

    One covers contributions with `lasts` set that have already opened. Another covers the others
    that have not yet closed, using the same running total in reverse time order. A contribution
    with a `level` is split at its `pivot`, the time at which that bit flips: probes before the
    pivot only require it to have opened, and later probes only require it not to have closed.
    These are therefore also running totals, one pair per pivot.
    """
    stays_open, now, level = map(col, ("lasts", "now", "level"))

    def compute_pivot(time_col: str) -> Column:
        bit = F.pow(2, level).cast("long")
        return zeroifnull(
            _micros_since_minute_start(time_col)
            - _micros_since_minute_start(time_col) % (2 * bit)
            + bit
        )

    # Upper bound, from the start of the minute, on any close time within that minute's probe range.
    horizon = settings.evaluation + MINUTE
    max_close_offset = horizon - (horizon - settings.lookback) % WEEK + MINUTE
    within_close_range = (
        _micros_since_minute_start(now) <= max_close_offset // MICROSECOND
    )
    unsplit_probes = probes.withColumn("lasts", explode(lit([True, False])))
    # Each minute has at most one level per timestamp bit.
    levels = contributions.select("epoch_minute", "level").dropna().distinct()
    split_probes = probes.filter(within_close_range).join(levels, "epoch_minute")
    probe_events = (
        unsplit_probes.filter(stays_open | within_close_range)
        .unionByName(
            split_probes.withColumn(
                "lasts", _micros_since_minute_start(now) < compute_pivot("now")
            ),
            True,
        )
        .withColumns(
            {
                "pivot": compute_pivot("now"),
                "step": when(stays_open, now).otherwise(-now),
            }
        )
    )
    directions = when(level.isNull(), array(stays_open)).otherwise(lit([True, False]))
    contribution_events = contributions.withColumn("lasts", explode(directions)).select(
        "epoch_minute",
        "lasts",
        compute_pivot("closes").alias("pivot"),
        when(stays_open, col("opens")).otherwise(-col("closes") - 1).alias("step"),
        *MOMENTS,
    )
    # Probes have a null mean, so they sort before contributions at the same step and exclude them.
    events = probe_events.unionByName(
        contribution_events, allowMissingColumns=True
    ).select("*", _minute_of_week())
    n, count, shifted_sum = map(col, ("n", "count", "moved"))
    # Center the sums on the first contribution's mean to keep them small and numerically stable.
    first_contribution = when(n.isNotNull(), struct("step", "mean"))
    offset = col("mean") - col("first_part.mean")
    partition_keys = ["epoch_minute", "pivot", "lasts"]
    totals = (
        skew.OrderedGroups.split(
            events, partition_keys, ["step", "mean"], hot_slot_filter
        )
        .with_running(first_part=skew.running_min(first_contribution))
        .with_running(
            count=skew.running_sum(n),
            moved=skew.running_sum(n * offset),
            squares=skew.running_sum(col("m2") + n * offset * offset),
            lowest=skew.running_min(col("low")),
            highest=skew.running_max(col("high")),
        )
        .rows()
    )
    return totals.filter(n.isNull() & (count > 0)).select(
        *_PROBE_KEYS,
        count.alias("n"),
        (col("first_part.mean") + shifted_sum / count).alias("mean"),
        (col("squares") - shifted_sum * shifted_sum / count).alias("m2"),
        col("lowest").alias("low"),
        col("highest").alias("high"),
    )


def _micros_since_minute_start(micros: Column | str) -> Column:
    """Return the microseconds elapsed since the start of the probed minute."""
    return try_subtract(micros, col("epoch_minute") * (MINUTE // MICROSECOND))


def _minute_of_week() -> Column:
    return pmod("epoch_minute", lit(WEEK // MINUTE)).alias("week_minute")
