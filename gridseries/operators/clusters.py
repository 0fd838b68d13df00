"""K-means clustering of sources by daily load profile."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    explode,
    lit,
    log,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridseries.functions.evaluation import evaluate_once
from gridseries.functions.instants import HOURS_PER_DAY, hour_of_day
from gridseries.session import materialize

Centres = Sequence[Sequence[float]]

_CONVERGENCE_TOLERANCE = 1e-4
# Squared distances below this are floating-point error between identical profiles.
_SAME_PROFILE_TOLERANCE = 1e-24
_DRAW_RANGE = 2**32


@dataclass(frozen=True)
class _Solution:
    """One k-means result: the `centres` used for assignment and the resulting cluster `means`."""

    cost: float
    attempt: int
    centres: Centres
    means: Centres


def daily_profiles(hourly: DataFrame) -> DataFrame:
    """Return each source's mean load by hour of day, scaled to mean 1. Requires all 24 hours."""
    averages = hourly.groupBy("source").agg(
        array(
            *(
                avg(when(hour_of_day("hour_start") == hour, col("load_mw")))
                for hour in range(HOURS_PER_DAY)
            )
        ).alias("averages")
    )
    return (
        averages.withColumn(
            "mean", evaluate_once(_array_sum(col("averages")) / HOURS_PER_DAY)
        )
        .filter(col("mean") > 0)
        .select(
            "source", transform("averages", lambda x: x / col("mean")).alias("profile")
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, attempts: int = 6
) -> DataFrame:
    """Add each profile's `cluster` and its `distance` to that cluster's mean.

    All `attempts` share each pass over the profiles, and the lowest-cost result is used. Centres
    are initialized by hashing the source rather than by sampling partitions, so the clusters do not
    depend on partitioning. No cluster is empty unless there are too few distinct profiles.
    """
    profiles = materialize(profiles)
    active_centres = {attempt: [[1.0] * HOURS_PER_DAY] for attempt in range(attempts)}
    solutions = []
    while active_centres:
        summaries_by_attempt = _summarise_clusters(profiles, active_centres)
        for attempt, centres in list(active_centres.items()):
            summaries = summaries_by_attempt[attempt]
            means = [summary.mean for summary in summaries]
            candidates = [summary.draw for summary in summaries if summary.draw]
            if len(means) < n_clusters and candidates:
                active_centres[attempt] = [*means, max(candidates).profile]
            elif means and not _has_converged(centres, means):
                active_centres[attempt] = means
            else:
                cost = round(sum(summary.cost for summary in summaries), 9)
                solutions.append(
                    _Solution(
                        cost, attempt, active_centres.pop(attempt), means or centres
                    )
                )
    best = min(solutions, key=lambda solution: (solution.cost, solution.attempt))
    cluster_mean = lit(best.means)[col("cluster")]
    return _assign_nearest_centres(profiles, {best.attempt: best.centres}).select(
        "source",
        "profile",
        "cluster",
        sqrt(_squared_distance(cluster_mean)).alias("distance"),
    )


def _assign_nearest_centres(
    profiles: DataFrame, centres: Mapping[int, Centres]
) -> DataFrame:
    """Return one row per profile and attempt, with the nearest centre and its squared distance."""
    centres_table = pa.table(
        {"attempt": list(centres), "centres": list(centres.values())}
    )
    return (
        profiles.withColumn("attempt", explode(lit(list(centres))))
        .join(
            broadcast(profiles.sparkSession.createDataFrame(centres_table)), "attempt"
        )
        .withColumn("costs", evaluate_once(transform("centres", _squared_distance)))
        .withColumn("cost", array_min("costs"))
        .withColumn("cluster", (array_position("costs", col("cost")) - 1).cast("int"))
    )


def _summarise_clusters(
    profiles: DataFrame, centres: Mapping[int, Centres]
) -> dict[int, list[Row]]:
    """Compute the `mean`, `cost` and best new centre candidate (`draw`) per attempt and cluster.

    Taking the maximum `draw` samples a profile with probability proportional to its cost, as in
    k-means++.
    """
    hashed = pmod(xxhash64("source", "attempt", size("centres")), _DRAW_RANGE)
    priority = col("cost") / -log((hashed + 0.5) / _DRAW_RANGE)
    candidate = when(
        col("cost") > _SAME_PROFILE_TOLERANCE,
        struct(priority.alias("priority"), "profile"),
    )
    mean = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    summaries = (
        _assign_nearest_centres(profiles, centres)
        .groupBy("attempt", "cluster")
        .agg(
            mean.alias("mean"),
            F.sum("cost").alias("cost"),
            F.max(candidate).alias("draw"),
        )
    )
    summaries_by_attempt = defaultdict(list)
    for summary in sorted(summaries.collect(), key=lambda row: row.cluster):
        summaries_by_attempt[summary.attempt].append(summary)
    return summaries_by_attempt


def _has_converged(centres: Centres, means: Centres) -> bool:
    return (
        len(centres) == len(means)
        and max(map(math.dist, centres, means)) <= _CONVERGENCE_TOLERANCE
    )


def _squared_distance(centre: Column) -> Column:
    return _array_sum(zip_with("profile", centre, lambda a, b: (a - b) * (a - b)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
