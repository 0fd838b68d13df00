"""DuckDB SQL equivalents of the forecasting queries that have exact results."""

from gridseries.queries.common_sql import (
    DAY_AHEAD_PAIRS,
    FINITE,
    NOW,
    POINTS,
    latest_per_key_sql,
)

DAILY_ACCURACY_SQL = f"""
    WITH {POINTS}
    SELECT source, ts::DATE AS data_day, f.metric AS forecast, count(*) AS pairs,
           avg(f.value - a.value) AS bias, avg(abs(f.value - a.value)) AS mae,
           sqrt(avg((f.value - a.value) ^ 2)) AS rmse,
           100 * avg(abs(f.value - a.value) / nullif(abs(a.value), 0)) AS mape
    FROM points a JOIN points f USING (source, ts)
    WHERE a.metric = 'consommation' AND f.metric IN ('prevision_j', 'prevision_j1')
    GROUP BY 1, 2, 3"""

LINEAR_CORRECTIONS_SQL = f"""
    WITH {DAY_AHEAD_PAIRS},
    fitted AS (
        SELECT source, count(*) AS train_pairs, regr_slope(actual, forecast) AS slope,
               regr_intercept(actual, forecast) AS intercept
        FROM pairs WHERE ts < {NOW} - INTERVAL 7 DAY
        GROUP BY source HAVING count(*) >= 20 AND min(forecast) < max(forecast))
    SELECT source, train_pairs, count(ts) AS test_pairs, slope, intercept,
           avg(abs(forecast - actual)) AS raw_mae,
           avg(abs(intercept + slope * forecast - actual)) AS corrected_mae
    FROM fitted LEFT JOIN (FROM pairs WHERE ts >= {NOW} - INTERVAL 7 DAY) USING (source)
    GROUP BY ALL"""

LAG_FEATURES_SQL = f"""
    WITH {FINITE},
    hourly AS (
        SELECT source, date_trunc('hour', ts) AS hour_start, avg(value) AS load_mw
        FROM finite WHERE metric = 'consommation' GROUP BY ALL),
    indexed AS (SELECT *, epoch_ms(hour_start) // 3600000 AS n FROM hourly),
    paired AS (
        SELECT h.source, h.hour_start, h.load_mw, h.n - p.n AS ago, p.load_mw AS past
        FROM indexed h
        LEFT JOIN indexed p ON p.source = h.source AND p.n < h.n AND p.n >= h.n - 168)
    SELECT source, hour_start, any_value(load_mw) AS load_mw,
           max(past) FILTER (ago = 1) AS lag_1h, max(past) FILTER (ago = 24) AS lag_24h,
           max(past) FILTER (ago = 168) AS lag_168h, avg(past) FILTER (ago <= 24) AS mean_24h,
           stddev_samp(past) FILTER (ago <= 24) AS std_24h, avg(past) AS mean_168h,
           (isodow(hour_start) - 1)::INTEGER AS dow, hour(hour_start)::INTEGER AS "hour",
           isodow(hour_start) >= 6 AS is_weekend
    FROM paired GROUP BY source, hour_start"""

NEWEST_KNOWN_SQL = f"""
    WITH loads AS (FROM measurements WHERE metric = 'consommation'),
    lifetimes AS (
        SELECT *, greatest(ts, inserted_at) AS usable_at,
               row_number() OVER (ORDER BY ts, ukey, version, inserted_at, value, source) AS id,
               coalesce(min(inserted_at) OVER (
                   PARTITION BY ukey
                   ORDER BY version DESC, inserted_at DESC, value DESC NULLS LAST,
                            ts DESC, source DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'infinity') AS superseded_at
        FROM loads),
    issues AS (
        SELECT source, unnest(generate_series(date_trunc('hour', min(ts)), {NOW}, INTERVAL 1 HOUR))
               AS issued_at
        FROM loads GROUP BY source),
    chosen AS (
        SELECT source, issued_at, max(id) AS id FROM issues JOIN lifetimes USING (source)
        WHERE value IS NOT NULL AND usable_at <= issued_at AND issued_at < superseded_at
        GROUP BY ALL)
    SELECT k.source, issued_at, k.ts, k.value AS known_value, k.version AS known_version,
           f.value AS final_value
    FROM chosen JOIN lifetimes k USING (id) JOIN ({latest_per_key_sql("loads")}) f USING (ukey)"""
