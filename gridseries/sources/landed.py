"""Read raw downloaded files as input tables, using modification time as arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    regexp_extract,
    struct,
    substring_index,
    xxhash64,
    zeroifnull,
)

# By default, file streams silently skip files over a week older than the newest (e.g. restores).
NO_AGE_LIMIT = {"maxFileAge": "365000d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PAGE_NAME_PATTERN = r"^(\d+)-(\d+)"


def read_page_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the feed responses under `path`, named `<poll id>-<offset>.json`, as `FEED_PAGES`.

    A file whose name does not match is treated as a separate poll. The extra `page_order` column
    breaks timestamp ties by poll, offset and file name. A file's directory does not affect its row.
    """
    file_name = _file_name()
    file_id = xxhash64(file_name, "content")
    poll_id = regexp_extract(file_name, _PAGE_NAME_PATTERN, 1).try_cast("bigint")
    offset = zeroifnull(
        regexp_extract(file_name, _PAGE_NAME_PATTERN, 2).try_cast("int")
    )
    return _read_binary_files(spark, path, "*.json", streaming).select(
        file_id.alias("page_id"),
        coalesce(poll_id, file_id).alias("poll_id"),
        col("modificationTime").alias("polled_at"),
        offset.alias("page_offset"),
        col("content").cast("string").alias("body"),
        struct(poll_id, offset, file_name, file_id).alias("page_order"),
    )


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP files under `path` as `HISTORY_ARCHIVES`."""
    return _read_binary_files(spark, path, "*.{zip,ZIP}", streaming=False).select(
        xxhash64(_file_name(), "content").alias("archive_id"),
        _file_name().alias("file_name"),
        col("modificationTime").alias("fetched_at"),
        "content",
    )


def _file_name() -> Column:
    return substring_index("path", "/", -1)


def _read_binary_files(
    spark: SparkSession, path: str, pattern: str, streaming: bool
) -> DataFrame:
    reader = spark.readStream.options(**NO_AGE_LIMIT) if streaming else spark.read
    return reader.load(
        path,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
