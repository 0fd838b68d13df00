"""DuckDB reference SQL for the coverage queries."""

from gridseries.queries.anomalies_sql import anomaly_flags_sql
from gridseries.queries.common_sql import LATEST, NOW, latest_per_key_sql
from gridseries.queries.ingestion_sql import FEED_VERSIONS_SQL


def _daily_coverage_sql(relation: str, today: str) -> str:
    return f"""
        WITH dated AS (SELECT *, ts::DATE AS data_day FROM ({latest_per_key_sql(relation)})),
        calendar AS (
            SELECT generate_series(
                min(data_day), greatest(max(data_day), DATE '{today}'), INTERVAL 1 DAY) AS all_days
            FROM dated),
        cells AS (
            SELECT source, metric, unnest((SELECT all_days FROM calendar))::DATE AS data_day
            FROM (SELECT DISTINCT source, metric FROM dated))
        SELECT data_day, source, metric, count(ukey) AS rows_ingested,
               min(inserted_at) AS first_ingested_at, max(inserted_at) AS last_ingested_at,
               (count(ukey) > 0)::INTEGER AS has_data, (count(ukey) = 0)::INTEGER AS is_missing_day
        FROM cells LEFT JOIN dated USING (data_day, source, metric)
        GROUP BY data_day, source, metric"""


def _count_per_cell_sql(relation: str) -> str:
    return f"SELECT ts::DATE AS data_day, source, metric, count(*) AS n FROM {relation} GROUP BY ALL"


def _check_failures_sql(
    model: str, check_name: str, failure_predicate: str, columns: str
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{column}' AS column_name, '{check_name}' AS check_name,
                   count(*) AS failures FROM {model} WHERE {column} {failure_predicate}"""
        for column in columns.split()
    )


COVERAGE_SQL = _daily_coverage_sql("measurements", "2024-04-08")

MODEL_CHECKS_SQL = f"""
    WITH {LATEST}, staging AS (FROM measurements), coverage AS ({COVERAGE_SQL})
    SELECT *, failures = 0 AS passed FROM (
        {_check_failures_sql("staging", "not_null", "IS NULL", "ts source metric ukey version")}
        UNION ALL
        {_check_failures_sql("latest", "not_null", "IS NULL", "ts source metric value ukey version")}
        UNION ALL
        {_check_failures_sql("latest", "not_null", "IS NULL", "inserted_at")}
        UNION ALL
        {_check_failures_sql("coverage", "not_null", "IS NULL", "data_day source metric rows_ingested")}
        UNION ALL
        {_check_failures_sql("coverage", "accepted_values", "NOT IN (0, 1)", "has_data is_missing_day")})"""

_STORED_BY_YESTERDAY = f"measurements WHERE inserted_at <= {NOW} - INTERVAL 1 DAY"

COVERAGE_CHANGES_SQL = f"""
    WITH before_refresh AS ({_daily_coverage_sql(_STORED_BY_YESTERDAY, "2024-04-07")}),
         after_refresh AS ({COVERAGE_SQL})
    SELECT data_day, source, metric,
           CASE WHEN b.has_data IS NULL THEN 'inserted' WHEN a.has_data IS NULL THEN 'deleted'
                ELSE 'updated' END AS outcome,
           b.rows_ingested AS old_rows_ingested,
           a.rows_ingested, a.first_ingested_at, a.last_ingested_at
    FROM before_refresh b FULL JOIN after_refresh a USING (data_day, source, metric)
    WHERE a.rows_ingested IS DISTINCT FROM b.rows_ingested
       OR a.first_ingested_at IS DISTINCT FROM b.first_ingested_at
       OR a.last_ingested_at IS DISTINCT FROM b.last_ingested_at"""

CYCLE_SUMMARY_SQL = f"""
    WITH added AS ({FEED_VERSIONS_SQL}),
         updated AS (FROM measurements UNION ALL FROM added),
         flagged AS ({anomaly_flags_sql("updated", f"({NOW} + INTERVAL 1 DAY)")})
    SELECT data_day, source, metric, rows_ingested, is_missing_day,
           coalesce(a.n, 0) AS versions_added, coalesce(f.n, 0) AS anomalies_found
    FROM ({_daily_coverage_sql("updated", "2024-04-09")})
    LEFT JOIN ({_count_per_cell_sql("added")}) a USING (data_day, source, metric)
    LEFT JOIN ({_count_per_cell_sql("flagged")}) f USING (data_day, source, metric)"""

OUTAGES_SQL = f"""
    WITH counted AS (
        SELECT *, sum(has_data) OVER (PARTITION BY source, metric ORDER BY data_day) AS seen,
               sum(has_data) OVER (PARTITION BY source, metric) AS in_all
        FROM ({COVERAGE_SQL}))
    SELECT source, metric, min(data_day) AS first_day, max(data_day) AS last_day,
           count(*)::INTEGER AS missing_days,
           CASE seen WHEN 0 THEN 'before' WHEN in_all THEN 'after' ELSE 'inside' END AS kind
    FROM counted WHERE has_data = 0 GROUP BY source, metric, seen, in_all"""
