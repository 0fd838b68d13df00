"""Run reporting and batch naming utilities shared by all jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from gridseries.functions.instants import as_utc

log = logging.getLogger("gridseries")


@dataclass
class RunReport:
    """The outcome of one job run.

    `batch` is the last batch appended, if any. `details` holds job-specific counters.
    """

    job: str
    batch: str | None = None
    rows_written: int = 0
    rows_rejected: int = 0
    errors: int = 0
    duration: float = 0.0
    details: dict[str, int] = field(default_factory=dict)


@contextmanager
def track_run(job: str, rows_label: str = "rows_written") -> Iterator[RunReport]:
    """Time a run and log its summary line, whether it succeeds or raises."""
    report = RunReport(job)
    start_time = time.monotonic()
    try:
        yield report
    except Exception:
        report.errors = 1
        log.exception("%s failed", job)
        raise
    finally:
        report.duration = time.monotonic() - start_time
        if report.rows_rejected or report.details:
            log.info(
                "%s rows_rejected=%d details=%s",
                job,
                report.rows_rejected,
                report.details,
            )
        log.info(
            "%s %s=%d duration=%.2fs errors=%d",
            job,
            rows_label,
            report.rows_written,
            report.duration,
            report.errors,
        )


def batch_name_from_content(
    prefix: str, df: DataFrame, hash_col: Column | None = None
) -> str:
    """Build a batch name from the row count and checksum, so a retry always gets the same name.

    Pass `hash_col` if the `xxhash64` of each row's columns has already been computed.
    """
    row_hash = xxhash64(*df.columns) if hash_col is None else hash_col
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    return f"{prefix}-{count}-{int(checksum or 0) % 2**64:016x}"


def parse_batch_size(batch: str) -> int:
    """Parse the input row count from a name built by `batch_name_from_content`."""
    return int(batch.split("-")[-2])


def batch_name_from_time(prefix: str, run_time: datetime) -> str:
    """Build a batch name from the run time. Names with the same prefix sort chronologically."""
    return f"{prefix}-{as_utc(run_time):%Y%m%dT%H%M%S.%f}"


def parse_batch_time(batch: str) -> datetime:
    """Parse the run time from a name built by `batch_name_from_time`."""
    return as_utc(datetime.fromisoformat(batch.rpartition("-")[2]))
