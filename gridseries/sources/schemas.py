"""DDL schemas for the input and output tables."""

# Input.

MEASUREMENTS = """
    ts timestamp, source string, metric string, value double,
    ukey string, version bigint, inserted_at timestamp"""

_ANOMALY_FIELDS = """
    source string, metric string, value double,
    zscore double, mean double, std double, threshold double, dow int, hour int, minute int"""

ANOMALIES = f"ts timestamp, {_ANOMALY_FIELDS}, inserted_at timestamp"

ANOMALY_POSTS = f"post_id bigint, received_at timestamp, ts string, {_ANOMALY_FIELDS}"

READINGS = """
    seq bigint, batch_id bigint, received_at timestamp,
    ts string, source string, metric string, value double, perimetre string, nature string"""

FEED_PAGES = (
    "page_id bigint, poll_id bigint, polled_at timestamp, page_offset int, body string"
)

HISTORY_ARCHIVES = (
    "archive_id bigint, file_name string, fetched_at timestamp, content binary"
)

CONTAINER_LOGS = "ts timestamp, labels map<string, string>, line string"

READ_REQUESTS = """
    request_id bigint, endpoint string, start_ts timestamp, end_ts timestamp,
    source string, metric string, ukey string, row_limit int, sort_order string"""

# Ingestion.

# Parsed rows of a page or archive. `input_id` identifies the page or archive, and `item_no` the
# record or line within it. Each row is either a reading or, if `fault` is set, an error record.
PARSED_INPUT = """
    input_id bigint, item_no int, arrived_at timestamp,
    metric string, ts timestamp, source string, nature string, value double,
    fault string, detail string"""

REJECTED_READINGS = f"{READINGS}, faults string"

REJECTED_POSTS = (
    f"{ANOMALY_POSTS}, problems array<struct<field_name: string, problem: string>>"
)

REJECTED_REQUESTS = f"{READ_REQUESTS}, refusal string"

POSTED_VERSIONS = f"{MEASUREMENTS}, seq bigint"

# Lineage: `post_id` for posted anomalies; `ukey` and `version` for those detected on arrival.
STORED_ANOMALIES = f"{ANOMALIES}, post_id bigint, ukey string, version bigint"

# One row per ingested page, reading or post. `digest` is a hash of all the input's columns.
INGESTION_LOG = "input_id bigint, arrived_at timestamp, digest bigint"

REMOVED_ROWS = f"{MEASUREMENTS}, reason string, copies bigint"

# Derived tables.

LATEST_WITH_COUNTS = f"{MEASUREMENTS}, rows_seen bigint"

DAILY_ACTUALS = """
    data_day date, source string, metric string,
    rows_ingested bigint, first_ingested_at timestamp, last_ingested_at timestamp"""

COVERAGE = f"{DAILY_ACTUALS}, has_data int, is_missing_day int"

BASELINE = "metric string, dow int, hour int, minute int, mean double, std double, samples bigint"

DISTINCT_ANOMALIES = """
    ts timestamp, source string, metric string, value double,
    zscore double, mean double, std double, threshold double,
    inserted_at timestamp, origin string, copies bigint, posted_copies bigint"""

BACKFILLED_ANOMALIES = """
    run_at timestamp, ts timestamp, source string, ukey string, version bigint,
    value double, zscore double, mean double, std double, samples bigint"""

LOAD_FEATURES = """
    source string, hour_start timestamp, load_mw double,
    lag_1h double, lag_24h double, lag_168h double,
    mean_24h double, std_24h double, mean_168h double, dow int, hour int, is_weekend boolean"""

# Forecasting and monitoring.

LOAD_MODELS = """
    origin timestamp, source string, level double, shape map<int, double>,
    error_p10 double, error_p90 double, usual_error double, sigma double"""

LOAD_FORECASTS = """
    origin timestamp, source string, hour_start timestamp, lead_hours int,
    forecast double, p10 double, p90 double"""

BACKTEST_ERRORS = """
    origin timestamp, lead_day int, hours bigint, forecast_mae double, naive_mae double"""

RESIDUAL_ANOMALIES = """
    origin timestamp, source string, hour_start timestamp,
    actual double, expected double, sigma double, zscore double"""

MODEL_DECISIONS = """
    run_at timestamp, source string, ks_distance double, retrain_reason string,
    deployed_mae double, previous_mae double, challenger_mae double, decision string,
    deployed_origin timestamp, previous_origin timestamp, accepted_mae double"""

ALERT_EVENTS = """
    run_at timestamp, kind string, subject string, topic string, status string,
    opened_at timestamp, occurrences int, observed double, threshold double"""

# Streaming.

VALUE_SUMMARIES = """
    ts timestamp, inserted_at timestamp,
    n bigint, mean double, m2 double, low double, high double"""

READING_SCORES = """
    seq bigint, ts timestamp, source string, value double, zscore double, is_anomaly boolean"""

INSERT_WINDOWS = """
    window_start timestamp,
    inserted_rows bigint, revision_rows bigint, null_rows bigint, late_rows bigint"""

FORECAST_JOIN_CANDIDATES = """
    perimetre string, nature string, ts timestamp, metric string,
    value double, version bigint, inserted_at timestamp, row_no bigint"""

FORECAST_ERRORS = """
    perimetre string, nature string, ts timestamp, actual_version bigint, forecast_version bigint,
    actual double, forecast double, forecast_error double"""

LAST_ARRIVALS = "source string, last_at timestamp, alerted boolean"

FRESHNESS_ALERTS = (
    "source string, silent_since timestamp, alert_at timestamp, resumed_at timestamp"
)

SHIPPED_LINES = "ts timestamp, container string, line string"
