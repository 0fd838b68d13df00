"""DuckDB SQL equivalents of the data quality queries that have exact results."""

from gridseries.queries.common_sql import (
    FINITE,
    LATEST,
    NOW,
    POINTS,
    RECORD_METRICS,
    latest_per_key_sql,
)

REPORTING_GAPS_SQL = f"""
    WITH {LATEST},
    neighbours AS (
        SELECT source, metric, tick AS last_before,
               lead(tick) OVER (PARTITION BY source, metric ORDER BY tick) AS first_after,
               (epoch_ms(first_after) - epoch_ms(tick)) // 60000 AS distance
        FROM (SELECT DISTINCT source, metric, time_bucket(INTERVAL 15 MINUTE, ts) AS tick
              FROM latest WHERE value IS NOT NULL)),
    steps AS (
        SELECT source, metric, first(distance ORDER BY n DESC, distance) AS step_minutes
        FROM (SELECT source, metric, distance, count(distance) AS n FROM neighbours GROUP BY ALL)
        GROUP BY ALL)
    SELECT source, metric, last_before, first_after, step_minutes,
           ceil(distance / step_minutes)::BIGINT - 1 AS missing_steps
    FROM neighbours JOIN steps USING (source, metric) WHERE distance > step_minutes"""

FRESHNESS_SQL = f"""
    SELECT *, (epoch_us({NOW}) - epoch_us(last_ts)) // 60000000 AS lag_minutes,
           coalesce(lag_minutes > 180, true) AS is_stale
    FROM (
        SELECT source, metric, max(inserted_at) AS last_inserted_at,
               max(ts) FILTER (value IS NOT NULL AND ts <= {NOW}) AS last_ts
        FROM ({latest_per_key_sql(f"measurements WHERE inserted_at <= {NOW}")}) GROUP BY ALL)"""

STUCK_VALUES_SQL = f"""
    WITH {POINTS},
    marked AS (
        SELECT *, value <> lag(value) OVER w OR ts > lag(ts) OVER w + INTERVAL 60 MINUTE AS breaks
        FROM points WHERE metric = 'consommation' WINDOW w AS (PARTITION BY source ORDER BY ts)),
    numbered AS (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY source ORDER BY ts) AS run
        FROM marked)
    SELECT source, min(ts) AS first_ts, max(ts) AS last_ts, value, count(*) AS points
    FROM numbered GROUP BY source, run, value HAVING max(ts) >= min(ts) + INTERVAL 3 HOUR"""

BREAKDOWN_MISMATCHES_SQL = f"""
    WITH {RECORD_METRICS},
    components AS (
        SELECT fuel, fuel || '_' || unnest(suffixes) AS component, len(suffixes) AS needed
        FROM (VALUES ('fioul', ['tac', 'cogen', 'autres']),
                     ('gaz', ['tac', 'cogen', 'ccg', 'autres']),
                     ('eolien', ['terrestre', 'offshore']),
                     ('hydraulique', ['fil_eau_eclusee', 'lacs', 'step_turbinage']),
                     ('bioenergies', ['dechets', 'biomasse', 'biogaz'])) AS t(fuel, suffixes)),
    sums AS (
        SELECT perimetre, nature, ts, fuel AS metric, sum(value) AS component_sum
        FROM figures JOIN components ON metric = component WHERE isfinite(value)
        GROUP BY perimetre, nature, ts, fuel, needed HAVING count(*) = needed)
    SELECT perimetre, nature, ts, metric, value AS total_value, component_sum
    FROM figures JOIN sums USING (perimetre, nature, ts, metric)
    WHERE isfinite(value) AND round(abs(value - component_sum), 6) > 2"""

DRIFT_SQL = f"""
    WITH {FINITE},
    taken AS (
        SELECT source, metric, value, ts >= {NOW} - INTERVAL 7 DAY AS recent FROM finite
        WHERE ts >= {NOW} - INTERVAL 35 DAY AND ts < {NOW}),
    shares AS (
        SELECT *,
               count(*) FILTER (recent) OVER up_to / count(*) FILTER (recent) OVER whole
               - count(*) FILTER (NOT recent) OVER up_to / count(*) FILTER (NOT recent) OVER whole
               AS difference
        FROM taken
        WINDOW whole AS (PARTITION BY source, metric),
               up_to AS (PARTITION BY source, metric ORDER BY value))
    SELECT source, metric,
           count(*) FILTER (NOT recent) AS earlier_count, count(*) FILTER (recent) AS recent_count,
           avg(value) FILTER (NOT recent) AS earlier_mean,
           avg(value) FILTER (recent) AS recent_mean,
           max(abs(difference)) AS ks_distance
    FROM shares GROUP BY source, metric HAVING earlier_count >= 20 AND recent_count >= 20"""

RUN_HEALTH_SQL = r"""
    WITH shipped AS (
        SELECT DISTINCT ts, coalesce(labels['__meta_docker_container_name'], '') AS container, line
        FROM container_logs WHERE labels['__meta_docker_container_label_logging'] = 'promtail'),
    summaries AS (
        SELECT ts, container, unnest(regexp_extract(
                   line,
                   '(ingest_cycle rows|anomaly_detection_cycle rows_written)=(\d+)'
                   || ' duration=(\d+(?:\.\d+)?)s errors=(\d+)$',
                   ['head', 'written', 'took', 'errors']))
        FROM shipped),
    runs AS (
        SELECT ts, container, split_part(head, ' ', 1) AS flow,
               TRY_CAST(written AS BIGINT) AS written,
               TRY_CAST(took AS DOUBLE) AS took, TRY_CAST(errors AS BIGINT) AS errors
        FROM summaries WHERE head <> '')
    SELECT ts::DATE AS run_day, container, flow, count(*) AS runs,
           count(*) FILTER (errors > 0) AS failed_runs,
           count(*) FILTER (took > CASE flow WHEN 'ingest_cycle' THEN 300 ELSE 900 END) AS overruns,
           sum(written)::BIGINT AS rows_written, avg(took) AS mean_seconds, max(took) AS max_seconds
    FROM runs GROUP BY 1, 2, 3"""
