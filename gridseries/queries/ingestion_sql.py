"""DuckDB SQL equivalents of the ingestion queries, except history ones: DuckDB cannot unzip."""

from gridseries.queries.common_sql import (
    BUSINESS_KEY,
    LATEST,
    VALID_POSTS,
    VALID_READINGS,
    parse_timestamp_sql,
)


def new_versions_sql(readings: str, order_by: str, stored: str = "latest") -> str:
    """Build SQL that selects readings that change their key's value and assigns their versions."""
    return f"""
        SELECT *, base + row_number() OVER (PARTITION BY ukey ORDER BY {order_by}) AS version
        FROM (
            SELECT r.*, coalesce(s.stored_version, 0) AS base
            FROM {readings} r
            LEFT JOIN (SELECT ukey, value AS stored_value, version AS stored_version
                       FROM {stored}) s USING (ukey)
            WINDOW arrival AS (PARTITION BY ukey ORDER BY {order_by})
            QUALIFY value IS DISTINCT FROM
                CASE WHEN row_number() OVER arrival = 1 THEN stored_value
                     ELSE lag(value) OVER arrival END)"""


_PAGES = """
    parsed_pages AS (
        SELECT *, coalesce(json_type(doc, '$.results') = 'ARRAY', false) AS good
        FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM feed_pages))"""

_FIELDS = f"""{_PAGES},
    feed_records AS (
        SELECT page_id, polled_at, unnest(items) AS record,
               (generate_subscripts(items, 1) - 1)::INTEGER AS record_no
        FROM (SELECT *, json_extract(doc, '$.results[*]') AS items FROM parsed_pages WHERE good)),
    fields AS (
        SELECT page_id, polled_at, record_no, name, min(place) AS place,
               json_type(last(item ORDER BY place)) AS kind,
               json_extract_string(last(item ORDER BY place), '$') AS content
        FROM (SELECT *, unnest(json_keys(record)) AS name,
                     unnest(json_extract(record, '$.*')) AS item,
                     generate_subscripts(json_keys(record), 1) AS place
              FROM feed_records WHERE json_type(record) = 'OBJECT')
        GROUP BY ALL)"""

_FEED_READINGS = rf"""{_FIELDS},
    described AS (
        SELECT page_id, record_no,
               coalesce(
                   nullif(max(content) FILTER (name = 'date_heure'), ''),
                   arg_min(trim(content), place)
                       FILTER (regexp_matches(trim(content), '^\d{{4}}-.{{3}}'))
                   || 'T'
                   || arg_min(trim(content), place)
                       FILTER (regexp_matches(trim(content), '^\d\d:\d\d'))
                   || ':00Z') AS stated,
               CASE WHEN bool_or(name = 'perimetre') THEN max(content) FILTER (name = 'perimetre')
                    ELSE 'France' END AS source,
               max(content) FILTER (name = 'nature') AS nature
        FROM fields GROUP BY page_id, record_no),
    feed_readings AS (
        SELECT page_id, record_no, name AS metric, ts, source, nature, polled_at AS inserted_at,
               CASE WHEN kind = 'BOOLEAN' THEN (content = 'true')::DOUBLE
                    ELSE nullif(TRY_CAST(trim(content) AS DOUBLE), 'NaN'::DOUBLE) END AS value
        FROM fields
        JOIN (SELECT *, {parse_timestamp_sql("stated")} AS ts FROM described) USING (page_id, record_no)
        WHERE ts > polled_at - INTERVAL 24 HOUR
          AND name NOT IN
              ('perimetre', 'nature', 'date', 'heure', 'date_heure', 'total_count', 'results')
          AND (kind = 'BOOLEAN' OR regexp_full_match(
              trim(content), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)')))"""

FEED_READINGS_SQL = f"""
    WITH {_FEED_READINGS}
    SELECT page_id, record_no, metric, ts, source, nature, value FROM feed_readings"""

FEED_VERSIONS_SQL = f"""
    WITH {_FEED_READINGS}, {LATEST},
    keyed AS (
        SELECT *, {BUSINESS_KEY} AS ukey FROM (SELECT *, source AS perimetre FROM feed_readings)
        WHERE source IS NOT NULL AND nature IS NOT NULL)
    SELECT ts, source, metric, value, ukey, version, inserted_at
    FROM ({new_versions_sql("keyed", "inserted_at, page_id, record_no")})"""

FEED_REJECTIONS_SQL = f"""
    WITH {_FEED_READINGS},
    faults AS (
        SELECT page_id, CASE WHEN body IS NULL THEN 'no_body'
                             WHEN json_type(doc) = 'OBJECT' THEN 'no_results'
                             ELSE 'not_a_json_object' END AS fault
        FROM parsed_pages WHERE NOT good
        UNION ALL SELECT page_id, 'not_a_record' FROM feed_records
                  WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
        UNION ALL SELECT page_id, 'bad_time'
                  FROM feed_records LEFT JOIN described USING (page_id, record_no)
                  WHERE json_type(record) = 'OBJECT' AND {parse_timestamp_sql("stated")} IS NULL
        UNION ALL SELECT page_id, CASE WHEN source IS NULL THEN 'no_source' ELSE 'no_nature' END
                  FROM feed_readings WHERE source IS NULL OR nature IS NULL)
    SELECT page_id, fault, count(*) AS rejected FROM faults GROUP BY ALL"""

POSTED_VERSIONS_SQL = f"""
    WITH {VALID_READINGS}, {LATEST}
    SELECT ts, source, metric, value, ukey, version, inserted_at
    FROM ({new_versions_sql("valid_readings", "inserted_at, seq")})"""

ACCEPTED_POSTS_SQL = f"WITH {VALID_POSTS} SELECT * FROM valid_posts"

POLL_AUDIT_SQL = f"""
    WITH {_PAGES},
    marked AS (
        SELECT *, good AND EXISTS (
                   SELECT 1 FROM parsed_pages e
                   WHERE e.good AND e.poll_id = p.poll_id AND e.page_offset = p.page_offset
                     AND e.page_id < p.page_id) AS is_repeat
        FROM parsed_pages p),
    polls AS (
        SELECT poll_id, min(polled_at) AS polled_at, count(*) AS pages,
               count(*) FILTER (NOT good) AS bad_pages,
               count(*) FILTER (is_repeat) AS repeated_pages,
               coalesce(sum(json_array_length(doc, '$.results')) FILTER (good AND NOT is_repeat), 0)
                   ::BIGINT AS records,
               max(TRY_CAST(json_extract_string(doc, '$.total_count') AS BIGINT)) FILTER (
                   good AND json_type(doc, '$.total_count') IN ('BIGINT', 'UBIGINT')) AS announced
        FROM marked GROUP BY poll_id)
    SELECT *, coalesce(records >= announced, false) AS is_complete FROM polls"""

FIELD_PROFILE_SQL = f"""
    WITH {_FIELDS}
    SELECT name AS field_name, count(*) AS records,
           count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
           count(*) FILTER (kind = 'VARCHAR') AS text_values,
           count(*) FILTER (kind = 'BOOLEAN') AS boolean_values,
           count(*) FILTER (content IS NULL) AS null_values,
           count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS nested_values,
           min(polled_at) AS first_seen, max(polled_at) AS last_seen,
           name IN (SELECT metric FROM measurements) AS is_stored
    FROM fields GROUP BY name"""

REJECTED_READINGS_SQL = f"""
    WITH inspected AS (
        SELECT seq, batch_id,
               concat_ws(',', CASE WHEN {parse_timestamp_sql("ts")} IS NULL THEN 'ts' END,
                         CASE WHEN source IS NULL THEN 'source' END,
                         CASE WHEN metric IS NULL THEN 'metric' END,
                         CASE WHEN perimetre IS NULL THEN 'perimetre' END,
                         CASE WHEN nature IS NULL THEN 'nature' END) AS faults
        FROM readings)
    SELECT *, count(*) OVER request AS batch_rows,
           count(nullif(faults, '')) OVER request AS batch_rejected
    FROM inspected WINDOW request AS (PARTITION BY batch_id) QUALIFY faults <> ''"""

POST_VALIDATION_ERRORS_SQL = f"""
    SELECT post_id, field_name, 'missing' AS problem
    FROM (UNPIVOT (SELECT post_id, COLUMNS(* EXCLUDE (post_id, received_at, value)) IS NULL
                   FROM anomaly_posts)
          ON COLUMNS(* EXCLUDE (post_id)) INTO NAME field_name VALUE is_missing)
    WHERE is_missing
    UNION ALL SELECT post_id, 'ts', 'malformed' FROM anomaly_posts
              WHERE ts IS NOT NULL AND {parse_timestamp_sql("ts")} IS NULL
    UNION ALL SELECT post_id, 'dow', 'out_of_range' FROM anomaly_posts
              WHERE dow NOT BETWEEN 0 AND 6
    UNION ALL SELECT post_id, 'hour', 'out_of_range' FROM anomaly_posts
              WHERE "hour" NOT BETWEEN 0 AND 23
    UNION ALL SELECT post_id, 'minute', 'out_of_range' FROM anomaly_posts
              WHERE "minute" NOT BETWEEN 0 AND 59"""

STATE_LOOKUP_SQL = f"""
    WITH {VALID_READINGS}, {LATEST}
    SELECT seq, ukey, r.value, s.value AS stored_value, s.version AS stored_version,
           CASE WHEN s.version IS NULL THEN 'unseen'
                WHEN r.value IS NOT DISTINCT FROM s.value THEN 'same'
                ELSE 'different' END AS outcome
    FROM valid_readings r LEFT JOIN latest s USING (ukey)"""
