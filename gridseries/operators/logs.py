"""Filter and search service logs, and derive job health metrics from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    split_part,
    substring_index,
    try_sum,
    unix_micros,
    when,
)

from gridseries.functions.evaluation import evaluate_once
from gridseries.functions.instants import (
    HOUR,
    MINUTE,
    floor_to,
    timestamp_literal,
    utc_date,
)
from gridseries.operators.skew import OrderedGroups, hot_group_filter, running_sum

# A container opts in to log shipping by setting this label to this value.
SHIPPING_LABEL = "__meta_docker_container_label_logging"
SHIPPING_VALUE = "promtail"
CONTAINER_LABEL = "__meta_docker_container_name"
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

# Scheduled job names, as they appear in summary log lines, and their run intervals.
INGEST_JOB = "ingest_cycle"
INGEST_INTERVAL = 5 * MINUTE
DETECTION_JOB = "anomaly_detection_cycle"
DETECTION_INTERVAL = 15 * MINUTE

_RUN_SUMMARY_PATTERN = (
    rf"({INGEST_JOB} rows|{DETECTION_JOB} rows_written)=(\d+)"
    r" duration=(\d+(?:\.\d+)?)s errors=(\d+)\z"
)


def shipped_lines(logs: DataFrame) -> DataFrame:
    """Return the log lines labelled for shipping, with a nullable `container` column."""
    labels = col("labels")
    shipped_df = logs.filter(labels[SHIPPING_LABEL] == SHIPPING_VALUE)
    return shipped_df.select("ts", labels[CONTAINER_LABEL].alias("container"), "line")


def search(
    logs: DataFrame, container: str, start: datetime, end: datetime, text: str = ""
) -> DataFrame:
    """Search a container's shipped lines in a time range for `text`, numbering newest first."""
    matches_df = shipped_lines(logs).filter(
        (col("container") == container)
        & col("ts").between(timestamp_literal(start), timestamp_literal(end))
        & col("line").contains(text)
    )
    # `copy` is only a tiebreaker, so large runs of duplicate lines can be split across tasks.
    sortable_df = matches_df.withColumns(
        {"age": -unix_micros("ts"), "copy": monotonically_increasing_id()}
    )
    hot_filter = hot_group_filter(matches_df, ["container"])
    return (
        OrderedGroups.split(
            sortable_df, ["container"], ["age", "line", "copy"], hot_filter
        )
        .with_running(row_no=running_sum(lit(1)))
        .rows()
        .select("row_no", *matches_df.columns)
    )


def count_by_level(lines: DataFrame) -> DataFrame:
    """Count shipped lines by hour, container and level (the third token of a formatted line)."""
    level_token = split_part("line", lit(" "), lit(3))
    level = when(level_token.isin(*LEVELS), level_token).otherwise("NONE")
    return lines.groupBy(
        floor_to("ts", HOUR).alias("hour_start"), "container", level.alias("level")
    ).agg(count("*").alias("line_count"))


def parse_job_runs(logs: DataFrame) -> DataFrame:
    """Parse summary lines into one row per job run, deduplicating lines shipped more than once."""

    def extract_group(index: int) -> Column:
        return regexp_extract("summary", _RUN_SUMMARY_PATTERN, index)

    return (
        shipped_lines(logs)
        .fillna({"container": ""})
        .withColumn(
            "summary", evaluate_once(regexp_extract("line", _RUN_SUMMARY_PATTERN, 0))
        )
        .filter(col("summary") != "")
        .distinct()
        .select(
            "ts",
            "container",
            substring_index(extract_group(1), " ", 1).alias("flow"),
            extract_group(2).try_cast("long").alias("rows_written"),
            extract_group(3).cast("double").alias("seconds"),
            (extract_group(4).cast("double") > 0).alias("failed"),
        )
    )


def daily_run_health(logs: DataFrame) -> DataFrame:
    """Summarize runs, failures, schedule overruns and volume per day, container and job."""
    interval = when(
        col("flow") == INGEST_JOB, INGEST_INTERVAL.total_seconds()
    ).otherwise(DETECTION_INTERVAL.total_seconds())
    return (
        parse_job_runs(logs)
        .groupBy(utc_date("ts").alias("run_day"), "container", "flow")
        .agg(
            count("*").alias("runs"),
            count_if("failed").alias("failed_runs"),
            count_if(col("seconds") > interval).alias("overruns"),
            try_sum("rows_written").alias("rows_written"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
