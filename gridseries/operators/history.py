"""Parse history sheets: wide, tab-separated tables of historical readings with French headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    count_if,
    explode_outer,
    get,
    inline,
    lit,
    map_contains_key,
    nullif,
    posexplode_outer,
    split,
    when,
)

from gridseries.functions.evaluation import evaluate_once
from gridseries.functions.instants import (
    DAY,
    build_iso_timestamp,
    floor_to,
    timestamp_literal,
    parse_iso_timestamp,
)
from gridseries.functions.values import parse_decimal
from gridseries.metrics import DEFAULT_SOURCE, METADATA_FIELDS
from gridseries.operators.skew import ensure_min_partitions, estimate_partitions
from gridseries.sources.archives import extract_sheet_chunks

# Cell values that represent null in the sheets.
NULL_CELLS = ("", "NA", "NaN")

_LINE_STATUSES = ("untyped", "bad_time", "recent", "kept")
# Each cell expands from a few compressed bytes into a row with its own key.
_ARCHIVE_EXPANSION_FACTOR = 64


def extract_sheet_lines(archives: DataFrame, now: datetime) -> DataFrame:
    """Return one row per sheet line with `cells`, `ts` and `verdict`; at least one per archive.

    A line is `kept` unless it has no `nature` (`untyped`, e.g. footers), has no valid timestamp
    (`bad_time`), or is from today or later (`recent`), which the live feed covers.
    Blank lines and archives without lines have a null `verdict`.
    """
    chunks = extract_sheet_chunks(ensure_min_partitions(archives, "archive_id"))
    # Repartition the chunks so a huge sheet does not make the task that unzipped it a straggler.
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        archives.rdd.getNumPartitions(),
        estimate_partitions(archives, _ARCHIVE_EXPANSION_FACTOR),
    )
    lines = (
        chunks.repartition(num_partitions, "archive_id", "first_line_no")
        .select("*", posexplode_outer("lines").alias("offset", "line"))
        .withColumn("cells", evaluate_once(split("line", "\t")))
        .withColumn(
            "ts_text",
            build_iso_timestamp(_cell_by_name("date"), _cell_by_name("heure")),
        )
        .withColumn("ts", evaluate_once(parse_iso_timestamp(col("ts_text"))))
    )
    line_status = (
        when(_cell_by_name("nature").isNull(), "untyped")
        .when(col("ts").isNull(), "bad_time")
        .when(col("ts") >= floor_to(timestamp_literal(now), DAY), "recent")
        .otherwise("kept")
    )
    return lines.select(
        "archive_id",
        "fetched_at",
        "status",
        "detail",
        "member",
        (col("first_line_no") + col("offset")).alias("line_no"),
        "positions",
        "cells",
        "ts",
        when(col("line") != "", line_status).alias("verdict"),
    )


def parse_history(lines: DataFrame, default_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Parse the output of `extract_sheet_lines` into `PARSED_INPUT`.

    Emits a reading per metric cell and a fault per invalid archive. An empty cell yields a
    reading with a null value. Non-numeric text such as `ND` is dropped.
    """
    has_perimeter = map_contains_key("positions", "perimetre")
    parsed = lines.filter((col("verdict") == "kept") | (col("status") != "ok")).select(
        col("archive_id").alias("input_id"),
        col("line_no").alias("item_no"),
        col("fetched_at").alias("arrived_at"),
        "ts",
        when(has_perimeter, _cell_by_name("perimetre"))
        .when(~has_perimeter, default_source)
        .alias("source"),
        _cell_by_name("nature").alias("nature"),
        nullif("status", lit("ok")).alias("fault"),
        "detail",
        "positions",
        "cells",
    )
    cell = _cell_at(col("position"))
    return (
        parsed.select("*", explode_outer("positions").alias("metric", "position"))
        .filter(col("fault").isNotNull() | ~col("metric").isin(*METADATA_FIELDS))
        .withColumn("value", evaluate_once(parse_decimal(cell)))
        .filter(cell.isNull() | col("value").isNotNull())
        .drop("positions", "cells", "position")
    )


def summarize_headers(archives: DataFrame) -> DataFrame:
    """List each raw header with its normalized column name and the number of archives using it."""
    headers = extract_sheet_chunks(
        ensure_min_partitions(archives, "archive_id")
    ).select(
        "archive_id",
        inline(arrays_zip("headers", "column_names")).alias("header", "column_name"),
    )
    return headers.groupBy("header", "column_name").agg(
        count_distinct("archive_id").alias("archives")
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Report each archive's status and its `extract_sheet_lines` row counts by `verdict`."""
    counts = [
        count_if(col("verdict") == name).alias(f"{name}_lines")
        for name in _LINE_STATUSES
    ]
    return lines.groupBy("archive_id", "status", "member").agg(*counts)


def _cell_at(position: Column) -> Column:
    text = get("cells", position)
    return when(~text.isin(*NULL_CELLS), text)


def _cell_by_name(name: str) -> Column:
    return _cell_at(col("positions")[name])
