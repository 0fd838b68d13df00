"""DuckDB SQL for the expected output of each stream after it has processed all input."""

from gridseries.queries.anomalies_sql import FINITE_LOADS, METRIC_BASELINES_SQL
from gridseries.queries.common_sql import (
    STDDEV,
    LATEST,
    NOW,
    SLOT,
    VALID_READINGS,
    key_field_sql,
)
from gridseries.queries.ingestion_sql import FEED_VERSIONS_SQL, new_versions_sql

STREAMING_VERSIONS_SQL = f"""
    WITH {VALID_READINGS}
    SELECT ukey, version, seq, ts, source, metric, value
    FROM ({new_versions_sql("valid_readings", "inserted_at, seq", stored="measurements WHERE false")})"""

ARRIVAL_ANOMALIES_SQL = f"""
    WITH {FINITE_LOADS},
    scored AS (FROM loads WHERE ts BETWEEN inserted_at - INTERVAL 24 HOUR AND inserted_at),
    probes AS (
        SELECT DISTINCT dow, "hour", "minute", inserted_at,
               inserted_at - INTERVAL 84 DAY AS oldest, inserted_at - INTERVAL 24 HOUR AS newest
        FROM scored),
    baseline AS (
        SELECT dow, "hour", "minute", p.inserted_at, avg(value) AS mean, {STDDEV} AS std
        FROM probes p JOIN loads l USING (dow, "hour", "minute")
        WHERE l.inserted_at < p.inserted_at AND ts >= oldest AND ts < newest
        GROUP BY 1, 2, 3, 4 HAVING count(*) >= 20)
    SELECT ts, source, ukey, version, inserted_at, value, (value - mean) / std AS zscore, mean, std
    FROM scored JOIN baseline USING (dow, "hour", "minute", inserted_at) WHERE abs(zscore) >= 3"""

SCHEDULED_ANOMALIES_SQL = f"""
    WITH taken AS (
        SELECT *, {SLOT} FROM (FROM measurements UNION ALL FROM ({FEED_VERSIONS_SQL}))
        WHERE metric = 'consommation' AND NOT isnan(value)),
    runs AS (
        SELECT run, run - INTERVAL 84 DAY AS oldest, run - INTERVAL 24 HOUR AS border
        FROM generate_series({NOW} + INTERVAL 15 MINUTE, {NOW} + INTERVAL 24 HOUR,
                             INTERVAL 15 MINUTE) AS due(run)),
    seen AS (FROM taken JOIN runs ON inserted_at <= run AND ts BETWEEN oldest AND run),
    baseline AS (
        SELECT run, dow, "hour", "minute", avg(value) AS mean,
               stddev_samp(value) FILTER (isfinite(value)) AS std
        FROM seen WHERE ts < border GROUP BY ALL
        HAVING count(*) >= 20 AND min(value) < max(value) AND bool_and(isfinite(value)))
    SELECT ts, source, metric, value, (value - mean) / std AS zscore, mean, std,
           3::DOUBLE AS threshold, dow, "hour", "minute", run AS inserted_at
    FROM seen JOIN baseline USING (run, dow, "hour", "minute")
    WHERE ts >= border AND abs(zscore) >= 3
    UNION ALL FROM anomalies"""

READING_SCORES_SQL = f"""
    WITH {VALID_READINGS}
    SELECT seq, ts, source, value, (value - mean) / std AS zscore,
           coalesce(abs(zscore) >= 3, false) AS is_anomaly
    FROM (SELECT *, {SLOT} FROM valid_readings WHERE metric = 'consommation' AND isfinite(value))
    LEFT JOIN ({METRIC_BASELINES_SQL}) USING (metric, dow, "hour", "minute")"""

LATEST_WITH_COUNTS_SQL = f"""
    WITH {LATEST}
    SELECT latest.*, rows_seen
    FROM latest
    JOIN (SELECT ukey, count(*) AS rows_seen FROM measurements GROUP BY ukey) USING (ukey)"""

DAILY_ACTUALS_SQL = f"""
    WITH {LATEST}
    SELECT ts::DATE AS data_day, source, metric, count(*) AS rows_ingested,
           min(inserted_at) AS first_ingested_at, max(inserted_at) AS last_ingested_at
    FROM latest GROUP BY ALL"""

INSERT_WINDOWS_SQL = """
    SELECT time_bucket(INTERVAL 5 MINUTE, inserted_at) AS window_start, count(*) AS inserted_rows,
           count(*) FILTER (version > 1) AS revision_rows,
           count(*) FILTER (value IS NULL) AS null_rows,
           count(*) FILTER (inserted_at > ts + INTERVAL 24 HOUR) AS late_rows
    FROM measurements GROUP BY ALL"""

FORECAST_ERRORS_SQL = f"""
    WITH named AS (
        SELECT *, {key_field_sql("perimetre")} AS perimetre, {key_field_sql("nature")} AS nature
        FROM measurements WHERE isfinite(value))
    SELECT perimetre, nature, ts, a.version AS actual_version, f.version AS forecast_version,
           a.value AS actual, f.value AS forecast, f.value - a.value AS forecast_error
    FROM named a JOIN named f USING (perimetre, nature, ts)
    WHERE a.metric = 'consommation' AND f.metric = 'prevision_j1'
      AND abs(epoch_us(a.inserted_at) - epoch_us(f.inserted_at)) <= 48 * 3600e6"""

FRESHNESS_ALERTS_SQL = f"""
    SELECT source, inserted_at AS silent_since, inserted_at + INTERVAL 3 HOUR AS alert_at,
           lead(inserted_at) OVER (PARTITION BY source ORDER BY inserted_at) AS resumed_at
    FROM (SELECT DISTINCT source, inserted_at FROM measurements WHERE inserted_at <= {NOW})
    QUALIFY coalesce(resumed_at, {NOW}) > alert_at"""

LOG_LEVEL_COUNTS_SQL = """
    SELECT date_trunc('hour', ts) AS hour_start,
           coalesce(labels['__meta_docker_container_name'], '') AS container,
           CASE WHEN split_part(line, ' ', 3) IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')
                THEN split_part(line, ' ', 3) ELSE 'NONE' END AS "level",
           count(*) AS line_count
    FROM container_logs WHERE labels['__meta_docker_container_label_logging'] = 'promtail'
    GROUP BY ALL"""
