"""Shared DuckDB SQL fragments. They assume the session time zone is UTC."""

NOW = "TIMESTAMPTZ '2024-04-08 12:00:00+00'"

SLOT = """
    (isodow(ts) - 1)::INTEGER AS dow, hour(ts)::INTEGER AS "hour", minute(ts)::INTEGER AS "minute"
"""

STDDEV = "CASE WHEN min(value) < max(value) THEN stddev_samp(value) END"


def latest_per_key_sql(relation: str) -> str:
    """Build SQL that selects the latest row per key from `relation`."""
    return f"""
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY ukey
            ORDER BY version DESC, inserted_at DESC, value DESC NULLS LAST,
                     ts DESC, source DESC, metric DESC) = 1"""


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ISO-8601 text to a millisecond timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
    with_seconds = rf"regexp_replace({expr}, '^(.{{16}})([^:].*)?$', '\1:00\2')"
    return f"""
        CASE WHEN regexp_full_match({expr}, '{pattern}')
             THEN date_trunc('millisecond', TRY_CAST({with_seconds} AS TIMESTAMPTZ)) END"""


def key_field_sql(name: str) -> str:
    """Build SQL that extracts a JSON field from `ukey`, or null if missing or not a string."""
    return f"""
        CASE WHEN json_type(TRY_CAST(ukey AS JSON), '$.{name}') = 'VARCHAR'
             THEN json_extract_string(TRY_CAST(ukey AS JSON), '$.{name}') END"""


LATEST = f"latest AS ({latest_per_key_sql('measurements')})"

FINITE = f"{LATEST}, finite AS (SELECT * FROM latest WHERE isfinite(value))"

POINTS = f"""{FINITE},
    points AS (SELECT source, metric, ts, avg(value) AS value FROM finite GROUP BY ALL)"""

DAY_AHEAD_PAIRS = f"""{POINTS},
    pairs AS (
        SELECT a.source, a.ts, a.value AS actual, f.value AS forecast
        FROM points a JOIN points f USING (source, ts)
        WHERE a.metric = 'consommation' AND f.metric = 'prevision_j1')"""

RECORD_METRICS = f"""{LATEST},
    figures AS (
        SELECT perimetre, nature, date_trunc('second', ts) AS ts, metric, max(value) AS value
        FROM (SELECT *, {key_field_sql("perimetre")} AS perimetre, {key_field_sql("nature")} AS nature
              FROM latest)
        WHERE perimetre IS NOT NULL AND nature IS NOT NULL
        GROUP BY ALL)"""

VALID_POSTS = f"""
    valid_posts AS (
        SELECT * FROM (
            SELECT post_id, {parse_timestamp_sql("ts")} AS ts, source, metric,
                   CASE WHEN NOT isnan(value) THEN value END AS value,
                   zscore, mean, std, threshold, dow, "hour", "minute", received_at AS inserted_at
            FROM anomaly_posts)
        WHERE ts IS NOT NULL AND source IS NOT NULL AND metric IS NOT NULL AND zscore IS NOT NULL
          AND mean IS NOT NULL AND std IS NOT NULL AND threshold IS NOT NULL
          AND dow BETWEEN 0 AND 6 AND "hour" BETWEEN 0 AND 23 AND "minute" BETWEEN 0 AND 59)"""

BUSINESS_KEY = """
    json_object('date', strftime(ts, '%Y%m%d'), 'metric', metric, 'nature', nature,
                'perimetre', perimetre, 'time', strftime(ts, '%H:%M:%S'))::VARCHAR"""

VALID_READINGS = f"""
    valid_readings AS (
        SELECT *, {BUSINESS_KEY} AS ukey FROM (
            SELECT seq, received_at AS inserted_at, {parse_timestamp_sql("ts")} AS ts, source, metric,
                   CASE WHEN NOT isnan(value) THEN value END AS value, perimetre, nature
            FROM readings)
        WHERE ts IS NOT NULL AND source IS NOT NULL AND metric IS NOT NULL
          AND perimetre IS NOT NULL AND nature IS NOT NULL)"""
