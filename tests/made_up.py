"""Test data builders. All names, pages, archives and log lines are synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridseries.sources import schemas


def utc_ts(text: str) -> datetime:
    """Parse a timestamp without a year, such as `01-02 08:30`, as a UTC datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=timezone.utc)


NEW_YEAR = utc_ts("01-01 00:00")


def make_ukey(ts: datetime, metric: str, nature: str, perimetre: str) -> str:
    fields = {
        "date": f"{ts:%Y%m%d}",
        "metric": metric,
        "nature": nature,
        "perimetre": perimetre,
        "time": f"{ts:%H:%M:%S}",
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def make_measurement(
    ts: datetime,
    value: float | None,
    source: str = "Nord",
    metric: str = "consommation",
    nature: str = "N",
    perimetre: str | None = None,
    **overrides: object,
) -> dict:
    """Build a measurement row, defaulting to version 1 with `inserted_at` equal to `ts`."""
    ukey = make_ukey(ts, metric, nature, source if perimetre is None else perimetre)
    row = {"ts": ts, "source": source, "metric": metric, "value": value, "ukey": ukey}
    return row | {"version": 1, "inserted_at": ts} | overrides


def make_reading(seq: int, value: float | None, **overrides: object) -> dict:
    """Build a posted reading whose default key matches `make_measurement(NEW_YEAR, ...)`."""
    return {
        "seq": seq,
        "batch_id": 1,
        "received_at": utc_ts("01-02 00:00"),
        "ts": "2024-01-01T00:00:00Z",
        "source": "Nord",
        "metric": "consommation",
        "value": value,
        "perimetre": "Nord",
        "nature": "N",
    } | overrides


def make_anomaly(
    ts: datetime | str | None, value: float | None, **overrides: object
) -> dict:
    """Build an anomaly row compatible with both the stored and posted schemas."""
    stats = {"zscore": 3.5, "mean": 100.0, "std": 10.0, "threshold": 3.0}
    timestamps = {
        "inserted_at": utc_ts("04-07 00:00"),
        "received_at": utc_ts("04-08 13:00"),
    }
    row = {"ts": ts, "source": "Nord", "metric": "consommation", "value": value}
    return row | stats | {"dow": 0, "hour": 0, "minute": 0} | timestamps | overrides


def record(**overrides: object) -> dict:
    """Build a wide-format feed record, omitting any field set to `...`."""
    defaults = {
        "perimetre": "Nord",
        "nature": "N",
        "date_heure": "2024-01-01T00:00:00+00:00",
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ...
    }


def make_page(page_id: int, content: list | str | None, **overrides: object) -> dict:
    """Build a feed page row from a list of records or a raw body string."""
    if isinstance(content, list):
        content = json.dumps({"total_count": len(content), "results": content})
    defaults = {
        "poll_id": page_id,
        "polled_at": utc_ts("01-01 12:00"),
        "page_offset": 0,
    }
    return {"page_id": page_id, "body": content} | defaults | overrides


def make_zip(members: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, text in members.items():
            zip_file.writestr(zipfile.ZipInfo(name), text.encode("latin-1"))
    return buffer.getvalue()


def make_sheet(*lines: str, end: str = "\n") -> str:
    """Convert pipe-delimited lines to tab-separated text."""
    return "".join(line.replace("|", "\t") + end for line in lines)


def make_archive(archive_id: int, content: str | bytes | None) -> dict:
    """Build a history archive row from sheet text (which is zipped) or raw bytes."""
    if isinstance(content, str):
        content = make_zip({"history.xls": content})
    identifiers = {"archive_id": archive_id, "file_name": f"{archive_id}.zip"}
    return identifiers | {"fetched_at": utc_ts("01-03 06:00"), "content": content}


def table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(schema: str, rows: Iterable[Mapping]) -> DataFrame:
    return SparkSession.active().createDataFrame(table(schema, rows), schema)


def make_measurements_df(*rows: Mapping) -> DataFrame:
    return make_df(schemas.MEASUREMENTS, rows)


def make_readings_df(*rows: Mapping) -> DataFrame:
    return make_df(schemas.READINGS, rows)


def make_pages_df(*rows: Mapping) -> DataFrame:
    return make_df(schemas.FEED_PAGES, rows)


def make_archives_df(*rows: Mapping) -> DataFrame:
    return make_df(schemas.HISTORY_ARCHIVES, rows)
