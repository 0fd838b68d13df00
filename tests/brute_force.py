"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import io
import math
import re
import statistics
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import cache

import pyarrow.parquet as pq

from gridseries.queries.clock import TODAY
from gridseries.sources.archives import column_name
from tests.made_up import make_ukey


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def is_finite(row: dict) -> bool:
    return row["value"] is not None and math.isfinite(row["value"])


@cache
def latest(data_dir: str) -> dict[str, dict]:
    def sort_key(row):
        value = (row["value"] is not None, row["value"] or 0)
        return (
            row["version"],
            row["inserted_at"],
            value,
            row["ts"],
            row["source"],
            row["metric"],
        )

    return {
        row["ukey"]: row
        for row in sorted(table(data_dir, "measurements"), key=sort_key)
    }


@cache
def hourly_load(data_dir: str) -> dict[str, dict[datetime, float]]:
    loads_by_source_hour = group_by_key(
        (
            (row["source"], row["ts"].replace(minute=0, second=0, microsecond=0)),
            row["value"],
        )
        for row in latest(data_dir).values()
        if row["metric"] == "consommation" and is_finite(row)
    )
    series = defaultdict(dict)
    for (source, hour), loads in sorted(loads_by_source_hour.items()):
        series[source][hour] = statistics.fmean(loads)
    return dict(series)


def assign_versions(
    readings: Iterable[dict], state: dict[str, tuple]
) -> Iterator[dict]:
    """Yield changed readings with a new version, updating `state` (ukey -> (value, version))."""
    for reading in readings:
        value, version = state.get(reading["ukey"], (None, 0))
        if reading["value"] != value:
            state[reading["ukey"]] = reading["value"], version + 1
            yield reading | {"version": version + 1}


def add_unique_keys(readings: Iterable[dict]) -> list[dict]:
    return [
        row
        | {"ukey": make_ukey(row["ts"], row["metric"], row["nature"], row["source"])}
        for row in readings
        if row["source"] is not None and row["nature"] is not None
    ]


def open_sheet(content: bytes | None) -> tuple[str, str | None, list[list[str]]]:
    """Parse a ZIP archive and return its status, sheet name and the cells of each line."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable", None, []
    for name in archive.namelist():
        if re.search(r"\.xlsx?$", name, re.IGNORECASE):
            text = archive.read(name).decode("latin-1")
            lines = [line.split("\t") for line in re.split("\r?\n", text)]
            if {"Nature", "Date", "Heures"} <= set(lines[0]):
                return "ok", name, lines
            return "bad_sheet", name, []
    return "no_sheet", None, []


def classify_lines(
    content: bytes | None,
) -> Iterator[tuple[int, str, datetime | None, dict]]:
    """Yield the line number, status, timestamp and parsed record for each non-empty data line."""
    _, _, lines = open_sheet(content)
    for line_no, cells in enumerate(lines[1:], start=2):
        if cells == [""]:
            continue
        fields = zip(lines[0], cells + [""] * len(lines[0]))
        record = {
            column_name(h): None if c in ("", "NA", "NaN") else c for h, c in fields
        }
        try:
            ts = datetime.strptime(
                f"{record['date']} {record['heure']}", "%Y-%m-%d %H:%M"
            )
            ts = ts.replace(tzinfo=timezone.utc)
            status = "kept" if ts.date() < TODAY else "recent"
        except ValueError:
            ts, status = None, "bad_time"
        yield line_no, status if record["nature"] else "untyped", ts, record


def history_readings(data_dir: str) -> Iterator[dict]:
    """Yield readings from the history archives in ingestion order."""
    archives = table(data_dir, "history_archives")
    for archive in sorted(
        archives, key=lambda row: (row["fetched_at"], row["archive_id"])
    ):
        for line_no, status, ts, record in classify_lines(archive["content"]):
            del record["date"], record["heure"]
            common_fields = {
                "archive_id": archive["archive_id"],
                "inserted_at": archive["fetched_at"],
                "line_no": line_no,
                "ts": ts,
                "source": record.pop("perimetre", "France"),
                "nature": record.pop("nature"),
            }
            for metric, cell in record.items():
                if status == "kept" and (
                    cell is None or re.fullmatch(r" *-?[\d.]+ *", cell)
                ):
                    yield common_fields | {
                        "metric": metric,
                        "value": cell and float(cell),
                    }
