"""DuckDB SQL equivalents of the measurement store queries."""

from gridseries.queries.common_sql import (
    FINITE,
    LATEST,
    key_field_sql,
    latest_per_key_sql,
)

_WEEK_START = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

LATEST_ROWS_SQL = latest_per_key_sql("measurements")

ROW_COUNT_SQL = (
    "SELECT count(*) AS total_rows, count(*) = 0 AS is_empty FROM measurements"
)

COMPACTED_STORE_SQL = """
    SELECT *, (year(ts) * 100 + month(ts))::INTEGER AS ts_month FROM measurements
    QUALIFY row_number() OVER (
        PARTITION BY ukey, version
        ORDER BY inserted_at DESC, value DESC NULLS LAST, ts DESC, source DESC, metric DESC) = 1"""

REPAIRED_CHAINS_SQL = f"""
    WITH kept AS (
        FROM ({COMPACTED_STORE_SQL}) WINDOW chain AS (PARTITION BY ukey ORDER BY version)
        QUALIFY row_number() OVER chain = 1 OR value IS DISTINCT FROM lag(value) OVER chain),
    numbered AS (
        SELECT *, row_number() OVER chain AS number, lead(version) OVER chain AS next_version
        FROM kept WINDOW chain AS (PARTITION BY ukey ORDER BY version))
    SELECT k.ts, k.source, k.metric, k.value, k.ukey, number AS version, k.inserted_at,
           k.version AS old_version, count(*) AS stored_rows
    FROM numbered k JOIN measurements m
      ON m.ukey = k.ukey AND m.version >= k.version AND coalesce(m.version < next_version, true)
    GROUP BY ALL"""

SNAPSHOT_SQL = f"""
    WITH {LATEST}, past AS ({latest_per_key_sql(f"measurements WHERE inserted_at <= {_WEEK_START}")})
    SELECT p.*, l.value AS current_value, l.version AS current_version,
           p.value IS DISTINCT FROM l.value AS changed_since
    FROM past p JOIN latest l USING (ukey)"""

UPSERT_OUTCOMES_SQL = f"""
    WITH {LATEST}, past AS ({latest_per_key_sql(f"measurements WHERE inserted_at < {_WEEK_START}")})
    SELECT *, 'unchanged' AS outcome FROM (FROM latest INTERSECT FROM past)
    UNION ALL
    SELECT *, CASE WHEN ukey IN (SELECT ukey FROM past) THEN 'updated' ELSE 'inserted' END
    FROM (FROM latest EXCEPT FROM past)"""

VALIDITY_PERIODS_SQL = """
    WITH versions AS (
        SELECT ukey, version, min(inserted_at) AS valid_from,
               first(value ORDER BY inserted_at DESC, value DESC NULLS LAST) AS value
        FROM measurements GROUP BY ALL),
    linked AS (
        SELECT *, lag(value) OVER w AS previous_value, lead(valid_from) OVER w AS valid_to
        FROM versions WINDOW w AS (PARTITION BY ukey ORDER BY version))
    SELECT ukey, version, value, previous_value,
           CASE WHEN isfinite(value) AND isfinite(previous_value) THEN value - previous_value END
               AS delta,
           valid_from, valid_to, valid_to IS NULL AS is_current
    FROM linked"""

REVISION_SUMMARY_SQL = f"""
    WITH {LATEST},
    earliest AS (
        SELECT * FROM measurements
        QUALIFY row_number() OVER (
            PARTITION BY ukey ORDER BY version, inserted_at, value NULLS FIRST) = 1)
    SELECT l.source, l.metric, count(*) AS key_count,
           count(*) FILTER (l.version <> e.version) AS revised_keys,
           count(*) FILTER (l.value IS NULL) AS withdrawn_keys,
           max(l.version) AS max_version,
           avg(abs(l.value - e.value))
               FILTER (l.version <> e.version AND isfinite(l.value) AND isfinite(e.value))
               AS mean_abs_revision,
           avg((epoch_us(l.inserted_at) - epoch_us(e.inserted_at)) / 1e6)
               FILTER (l.version <> e.version) AS mean_settle_seconds
    FROM latest l JOIN earliest e USING (ukey) GROUP BY ALL"""

CHAIN_ISSUES_SQL = f"""
    WITH survivors AS ({COMPACTED_STORE_SQL}),
    sizes AS (
        SELECT ukey, version, count(*) AS stored_rows,
               count(DISTINCT value) + bool_or(value IS NULL)::INTEGER AS variants
        FROM measurements GROUP BY ALL),
    findings AS (
        SELECT s.ukey, s.version, unnest([
                   CASE WHEN stored_rows > 1 AND variants = 1 THEN 'copied' END,
                   CASE WHEN variants > 1 THEN 'conflict' END,
                   CASE WHEN s.version > 1 AND p.ukey IS NULL THEN 'gap' END,
                   CASE WHEN p.ukey IS NOT NULL AND s.value IS NOT DISTINCT FROM p.value
                        THEN 'unchanged' END,
                   CASE WHEN s.inserted_at < p.inserted_at THEN 'out_of_order' END,
                   CASE WHEN s.source <> p.source THEN 'source_changed' END]) AS issue,
               stored_rows
        FROM survivors s
        JOIN sizes z ON z.ukey = s.ukey AND z.version = s.version
        LEFT JOIN survivors p ON p.ukey = s.ukey AND p.version = s.version - 1)
    SELECT * FROM findings WHERE issue IS NOT NULL"""

NATURE_DIFFERENCES_SQL = f"""
    WITH {FINITE},
    named AS (
        SELECT value, {key_field_sql("perimetre")} AS perimetre, {key_field_sql("metric")} AS metric,
               {key_field_sql("date")} AS key_date, {key_field_sql("time")} AS key_time,
               {key_field_sql("nature")} AS nature
        FROM finite)
    SELECT perimetre, metric, a.nature AS nature_a, b.nature AS nature_b, count(*) AS pairs,
           count(*) FILTER (a.value <> b.value) AS differing_pairs,
           avg(abs(a.value - b.value)) AS mean_abs_diff, max(abs(a.value - b.value)) AS max_abs_diff
    FROM named a JOIN named b USING (perimetre, metric, key_date, key_time)
    WHERE a.nature < b.nature GROUP BY ALL"""
