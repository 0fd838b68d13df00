"""DuckDB reference SQL for the anomaly queries."""

from gridseries.queries.common_sql import (
    DAY_AHEAD_PAIRS,
    STDDEV,
    FINITE,
    LATEST,
    NOW,
    SLOT,
    VALID_POSTS,
)

FINITE_LOADS = f"""
    loads AS (
        SELECT *, {SLOT} FROM measurements WHERE metric = 'consommation' AND isfinite(value))"""


def anomaly_flags_sql(relation: str, now: str) -> str:
    """Build SQL for the flags that a detection run at `now` produces from `relation`."""
    return f"""
        WITH taken AS (
            SELECT *, {SLOT}, ts < {now} - INTERVAL 24 HOUR AS trains FROM {relation}
            WHERE metric = 'consommation' AND NOT isnan(value)
              AND ts BETWEEN {now} - INTERVAL 84 DAY AND {now}),
        baseline AS (
            SELECT dow, "hour", "minute", avg(value) AS mean,
                   stddev_samp(value) FILTER (isfinite(value)) AS std
            FROM taken WHERE trains GROUP BY ALL
            HAVING count(*) >= 20 AND min(value) < max(value) AND bool_and(isfinite(value)))
        SELECT ts, source, metric, value, (value - mean) / std AS zscore, mean, std,
               3.0::DOUBLE AS threshold, dow, "hour", "minute"
        FROM taken JOIN baseline USING (dow, "hour", "minute")
        WHERE NOT trains AND abs(zscore) >= 3"""


RECENT_FLAGS_SQL = anomaly_flags_sql("measurements", NOW)

METRIC_BASELINES_SQL = f"""
    SELECT metric, {SLOT}, avg(value) AS mean, {STDDEV} AS std, count(*) AS samples
    FROM measurements
    WHERE isfinite(value) AND ts >= {NOW} - INTERVAL 84 DAY AND ts < {NOW} - INTERVAL 24 HOUR
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 20"""

SERIES_FLAGS_SQL = f"""
    WITH {FINITE},
    taken AS (
        SELECT *, {SLOT}, ts < {NOW} - INTERVAL 24 HOUR AS trains FROM finite
        WHERE ts BETWEEN {NOW} - INTERVAL 84 DAY AND {NOW}),
    baseline AS (
        SELECT source, metric, dow, "hour", "minute",
               avg(value) AS mean, {STDDEV} AS std, count(*) AS samples
        FROM taken WHERE trains GROUP BY 1, 2, 3, 4, 5)
    SELECT ukey, ts, source, metric, value, (value - mean) / std AS zscore, mean, std, samples
    FROM taken JOIN baseline USING (source, metric, dow, "hour", "minute")
    WHERE NOT trains AND samples >= 5 AND round(abs(zscore), 9) >= 3"""

BACKFILLED_FLAGS_SQL = f"""
    WITH {FINITE_LOADS},
    scored AS (SELECT *, date_trunc('day', ts) + INTERVAL 1 DAY AS run_at FROM loads),
    baseline AS (
        SELECT run_at, dow, "hour", "minute",
               avg(value) AS mean, {STDDEV} AS std, count(*) AS samples
        FROM (SELECT DISTINCT run_at, dow, "hour", "minute", run_at - INTERVAL 84 DAY AS oldest,
                     run_at - INTERVAL 24 HOUR AS newest FROM scored)
        JOIN loads USING (dow, "hour", "minute")
        WHERE ts >= oldest AND ts < newest GROUP BY 1, 2, 3, 4)
    SELECT run_at, ts, source, ukey, version, value, (value - mean) / std AS zscore,
           mean, std, samples
    FROM scored JOIN baseline USING (run_at, dow, "hour", "minute")
    WHERE samples >= 20 AND abs(zscore) >= 3"""

SETTINGS_SWEEP_SQL = f"""
    WITH {FINITE_LOADS},
    lookbacks AS (SELECT unnest([28, 56, 84]) AS lookback_days),
    combinations AS (
        SELECT *, unnest([2, 2.5, 3, 3.5, 4])::DOUBLE AS threshold
        FROM (SELECT *, unnest([5, 10, 20]) AS min_samples FROM lookbacks)),
    baseline AS (
        SELECT lookback_days, dow, "hour", "minute",
               avg(value) AS mean, {STDDEV} AS std, count(*) AS samples
        FROM loads JOIN lookbacks ON ts >= {NOW} - to_days(lookback_days)
        WHERE ts < {NOW} - INTERVAL 24 HOUR GROUP BY 1, 2, 3, 4),
    scores AS (
        SELECT lookback_days, samples, source, round(abs(value - mean) / std, 9) AS distance
        FROM loads JOIN baseline USING (dow, "hour", "minute")
        WHERE ts BETWEEN {NOW} - INTERVAL 24 HOUR AND {NOW})
    SELECT c.lookback_days, min_samples, threshold, count(distance) AS scored_rows,
           count(*) FILTER (distance >= threshold) AS flagged_rows,
           count(DISTINCT source) FILTER (distance >= threshold) AS flagged_sources
    FROM combinations c
    LEFT JOIN scores s ON s.lookback_days = c.lookback_days AND samples >= min_samples
    GROUP BY ALL"""

RESIDUAL_ANOMALIES_SQL = f"""
    WITH {DAY_AHEAD_PAIRS},
    taken AS (
        SELECT *, actual - forecast AS value, ts < {NOW} - INTERVAL 24 HOUR AS trains FROM pairs
        WHERE ts BETWEEN {NOW} - INTERVAL 84 DAY AND {NOW}),
    usual AS (
        SELECT source, avg(value) AS mean, {STDDEV} AS std
        FROM taken WHERE trains GROUP BY source HAVING count(*) >= 20)
    SELECT source, ts, actual, forecast, value AS residual, (value - mean) / std AS zscore
    FROM taken JOIN usual USING (source) WHERE NOT trains AND abs(zscore) >= 3"""

DISTINCT_FLAGS_SQL = f"""
    WITH {VALID_POSTS},
    flags AS (
        SELECT *, 'stored' AS origin FROM anomalies
        UNION ALL BY NAME SELECT *, 'posted' AS origin FROM valid_posts)
    SELECT ts, source, metric, value, zscore, mean, std, threshold, inserted_at, origin,
           count(*) OVER (PARTITION BY ts, source, metric, value) AS copies
    FROM flags
    QUALIFY row_number() OVER (
        PARTITION BY ts, source, metric, value
        ORDER BY origin = 'posted', inserted_at, zscore, mean, std, threshold) = 1"""

EPISODES_SQL = """
    WITH instants AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY source, metric ORDER BY ts) + INTERVAL 60 MINUTE
                  AS after_gap
        FROM (SELECT DISTINCT source, metric, ts FROM anomalies)),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY source, metric ORDER BY ts)
                  AS episode
        FROM instants),
    ranked AS (
        SELECT *, row_number() OVER (
                   PARTITION BY source, metric, episode
                   ORDER BY isnan(zscore), abs(zscore) DESC, ts, zscore DESC) AS place
        FROM anomalies JOIN numbered USING (source, metric, ts))
    SELECT source, metric, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS instants,
           count(*) AS stored_rows, arg_min(ts, place) AS peak_ts,
           arg_min(zscore, place) AS peak_zscore, min(inserted_at) AS first_flagged_at
    FROM ranked GROUP BY source, metric, episode"""

FLAGS_AFTER_REVISION_SQL = f"""
    WITH {LATEST},
    flagged AS (
        SELECT ts, source, metric, value AS flagged_value, count(*) AS copies
        FROM anomalies WHERE value IS NOT NULL GROUP BY ALL)
    SELECT ts, source, metric, flagged_value, copies,
           CASE WHEN count(ukey) = 0 THEN 'unmatched'
                WHEN bool_or(value = flagged_value) THEN 'standing'
                WHEN count(value) = 0 THEN 'withdrawn'
                ELSE 'revised' END AS status,
           first(value ORDER BY value <> flagged_value NULLS LAST,
                                abs(value - flagged_value), value)
               AS current_value
    FROM flagged LEFT JOIN latest USING (ts, source, metric)
    GROUP BY ts, source, metric, flagged_value, copies"""
