"""DuckDB SQL equivalents of the serving queries."""

from gridseries.metrics import MAIN_METRICS
from gridseries.queries.common_sql import (
    LATEST,
    NOW,
    RECORD_METRICS,
    latest_per_key_sql,
)
from gridseries.queries.ingestion_sql import ACCEPTED_POSTS_SQL, FEED_VERSIONS_SQL


def _iso_timestamp_sql(column: str) -> str:
    formatted = f"strftime({column}, '%Y-%m-%dT%H:%M:%S.%f+00:00')"
    return f"replace({formatted}, '.000000', '') AS {column}"


def _listing_sql(from_clause: str, order_by: str, limit: int) -> str:
    return f"""
        SELECT * REPLACE ({_iso_timestamp_sql("ts")}, {_iso_timestamp_sql("inserted_at")})
        FROM (SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS row_no, * FROM {from_clause})
        WHERE row_no <= {limit}"""


def _pivot_metrics_sql(*metrics: str) -> str:
    return ", ".join(
        f"max(value) FILTER (metric = '{name}') AS {name}" for name in metrics
    )


def _anomaly_listing_sql(anomalies_table: str) -> str:
    return _listing_sql(
        f"""{anomalies_table} WHERE metric = 'consommation'
            AND ts BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND {NOW}""",
        """ts, source, value NULLS FIRST, inserted_at,
           zscore, mean, std, threshold, dow, "hour", "minute" """,
        1000,
    )


_NEWEST_FIRST = "ts DESC, ukey, version, inserted_at, value NULLS FIRST, source"

MEASUREMENT_LISTING_SQL = _listing_sql(
    """measurements WHERE metric = 'consommation'
       AND ts BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-08 00:00:00+00'
    """,
    _NEWEST_FIRST,
    5000,
)

LATEST_LISTING_SQL = f"WITH {LATEST} {_listing_sql('latest', 'ts DESC, ukey', 100)}"

ANOMALY_LISTING_SQL = _anomaly_listing_sql("anomalies")

_LOAD_SINCE_MIDNIGHT = (
    f"store WHERE metric = 'consommation' AND ts >= date_trunc('day', {NOW})"
)

LISTINGS_AFTER_LOADING_SQL = f"""
    WITH store AS (FROM measurements UNION ALL FROM ({FEED_VERSIONS_SQL})),
    flags AS (FROM anomalies UNION ALL BY NAME FROM ({ACCEPTED_POSTS_SQL}))
    SELECT endpoint, row_no, ts, source, metric, value, ukey, version, zscore, inserted_at,
           (SELECT count(*) FROM store) AS total_rows
    FROM (
        SELECT 'measurements' AS endpoint, *
        FROM ({_listing_sql(_LOAD_SINCE_MIDNIGHT, _NEWEST_FIRST, 5000)})
        UNION ALL BY NAME
        SELECT 'latest' AS endpoint, *
        FROM ({_listing_sql(f"({latest_per_key_sql('store')})", "ts DESC, ukey", 5000)})
        UNION ALL BY NAME
        SELECT 'anomalies' AS endpoint, * FROM ({_anomaly_listing_sql("flags")}))"""

REQUEST_RESPONSES_SQL = f"""
    WITH {LATEST},
    listable AS (
        SELECT 'measurements' AS endpoint, * FROM measurements
        UNION ALL BY NAME SELECT 'latest' AS endpoint, * FROM latest
        UNION ALL BY NAME SELECT 'anomalies' AS endpoint, * FROM anomalies),
    calls AS (
        SELECT *, coalesce(row_limit, 100) AS wanted,
               lower(coalesce(sort_order, 'desc')) AS direction
        FROM read_requests WHERE wanted BETWEEN 1 AND 5000 AND direction IN ('asc', 'desc'))
    SELECT request_id,
           (row_number() OVER (
               PARTITION BY request_id
               ORDER BY epoch_us(ts) * CASE direction WHEN 'asc' THEN 1 ELSE -1 END,
                        r.source, r.metric, value NULLS FIRST, inserted_at))::INTEGER AS row_no,
           ts, r.source, r.metric, value, inserted_at
    FROM calls c JOIN listable r USING (endpoint)
    WHERE (endpoint = 'anomalies' OR coalesce(c.ukey, '') IN ('', r.ukey))
      AND (endpoint = 'latest' OR (
          ts BETWEEN coalesce(start_ts, ts) AND coalesce(end_ts, ts)
          AND coalesce(c.source, '') IN ('', r.source)
          AND coalesce(c.metric, '') IN ('', r.metric)))
    QUALIFY row_no <= wanted"""

REJECTED_REQUESTS_SQL = """
    SELECT request_id, endpoint, row_limit, sort_order,
           CASE WHEN endpoint NOT IN ('measurements', 'latest', 'anomalies') THEN 'unknown_endpoint'
                WHEN row_limit < 1 OR row_limit > 5000 THEN 'limit_out_of_range'
                WHEN lower(sort_order) NOT IN ('asc', 'desc') THEN 'unknown_order' END AS refusal
    FROM read_requests WHERE refusal IS NOT NULL"""

ROWS_PER_LOAD_SQL = f"""
    SELECT inserted_at, count(*) AS inserted_rows FROM measurements
    WHERE inserted_at BETWEEN {NOW} - INTERVAL 3 HOUR AND {NOW} GROUP BY inserted_at"""

LATEST_TIMESTAMPS_SQL = f"""
    SELECT ts, {_pivot_metrics_sql("consommation", "prevision_j", "prevision_j1")}
    FROM measurements WHERE value IS NOT NULL GROUP BY ts ORDER BY ts DESC LIMIT 1000"""

LOG_SEARCH_SQL = f"""
    SELECT row_number() OVER (ORDER BY ts DESC, line) AS row_no, ts,
           labels['__meta_docker_container_name'] AS container, line
    FROM container_logs
    WHERE labels['__meta_docker_container_label_logging'] = 'promtail' AND container = '/ds_ingest'
      AND ts BETWEEN {NOW} - INTERVAL 3 HOUR AND {NOW}"""

WIDE_RECORDS_SQL = f"""
    WITH {RECORD_METRICS}
    SELECT perimetre, nature, ts, {_pivot_metrics_sql(*MAIN_METRICS)}, count(value)::INTEGER AS metric_count
    FROM figures GROUP BY perimetre, nature, ts"""
