"""Extract history archives: ZIP files whose "workbook" is actually Latin-1 tab-separated text.

Python handles only what Spark has no built-in function for: unzipping and normalizing headers.
Sheets are emitted as chunks of raw lines, which Spark then splits, validates and unpivots.
"""

from __future__ import annotations

import io
import lzma
import re
import sys
import unicodedata
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Explicit header-to-column mappings that take precedence over the normalization rules.
HEADER_ALIASES = {
    "Heures": "heure",
    "Prévision J-1": "prevision_j1",
    "Taux de Co2": "taux_co2",
    "Hydraulique - Fil de l'eau + éclusée": "hydraulique_fil_eau_eclusee",
}
REQUIRED_HEADERS = ("Nature", "Date", "Heures")
SHEET_SUFFIXES = (".xls", ".xlsx")

# Magic bytes of binary .xls and .xlsx files, decoded as Latin-1.
_WORKBOOK_SIGNATURES = ("\xd0\xcf\x11\xe0", "PK\x03\x04")
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_CHUNK_LINES = 2_000
_CHUNKS_PER_BATCH = 16
_READ_BYTES = 1 << 20
_HELD_SHEET_BYTES = 32 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.string(),
        "detail": pa.string(),
        "member": pa.string(),
        "headers": pa.list_(pa.string()),
        "column_names": pa.list_(pa.string()),
        "positions": pa.map_(pa.string(), pa.int32()),
        "first_line_no": pa.int32(),
        "lines": pa.list_(pa.string()),
    }
)


def column_name(header: str) -> str:
    """Normalize a sheet header to a snake_case column name without accents."""
    stripped = header.strip()
    if stripped in HEADER_ALIASES:
        return HEADER_ALIASES[stripped]
    chars = (
        c
        for c in unicodedata.normalize("NFKD", stripped)
        if not unicodedata.combining(c)
    )
    return "_".join(re.findall(r"[^\W_]+", "".join(chars).lower())) or header


def extract_sheet_chunks(archives_df: DataFrame) -> DataFrame:
    """Extract each archive's first sheet as one or more rows of up to 2,000 `lines`.

    Every archive produces at least one row, even if extraction fails.
    `status` is `ok`, `unreadable`, `no_sheet` or `bad_sheet`, with the reason in `detail`.
    `positions` maps each column name to its index, using the rightmost for duplicate names.
    """
    input_df = archives_df.select("archive_id", "fetched_at", "content")
    return input_df.mapInArrow(_unpack_archives, from_arrow_schema(_CHUNK_SCHEMA))


def _unpack_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    chunks = (
        archive | chunk
        for archive in archives
        for chunk in _read_archive(archive["content"])
    )
    while chunk_batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk_batch, schema=_CHUNK_SCHEMA)


def _read_archive(content: bytes | None) -> Iterable[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        sheets = [
            m for m in archive.infolist() if m.filename.lower().endswith(SHEET_SUFFIXES)
        ]
        if not sheets:
            return [{"status": "no_sheet", "detail": "no member ends in .xls or .xlsx"}]
        sheet = _open_verified_member(archive, sheets[0])
    except _ZIP_ERRORS as error:
        return [{"status": "unreadable", "detail": str(error)}]
    return _read_sheet(sheet, sheets[0])


def _open_verified_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> BinaryIO:
    """Open a ZIP member after verifying its checksum, so a corrupt member emits no lines.

    Only members too large to buffer in memory are decompressed twice.
    """
    with archive.open(member) as stream:
        content = stream.read(_HELD_SHEET_BYTES)
        if len(content) < _HELD_SHEET_BYTES:
            return io.BytesIO(content)
        while stream.read(_READ_BYTES):
            pass
    return archive.open(member)


def _read_sheet(content: BinaryIO, member: zipfile.ZipInfo) -> Iterator[dict]:
    with io.TextIOWrapper(content, encoding="latin-1", newline="\n") as stream:
        lines = (line.removesuffix("\n").removesuffix("\r") for line in stream)
        headers = next(lines, "").split("\t")
        if error := _get_header_error(headers):
            yield {"status": "bad_sheet", "detail": error, "member": member.filename}
            return
        column_names = [column_name(header) for header in headers]
        sheet_metadata = {
            "status": "ok",
            "member": member.filename,
            "headers": headers,
            "column_names": column_names,
            "positions": {name: position for position, name in enumerate(column_names)},
        }
        for first_line_no in count(2, _CHUNK_LINES):
            chunk = list(islice(lines, _CHUNK_LINES))
            yield sheet_metadata | {"first_line_no": first_line_no, "lines": chunk}
            if len(chunk) < _CHUNK_LINES:
                return


def _get_header_error(headers: list[str]) -> str | None:
    missing = [name for name in REQUIRED_HEADERS if name not in headers]
    if not missing:
        return None
    if headers[0].startswith(_WORKBOOK_SIGNATURES):
        return "a binary workbook, not tab-separated text"
    return f"the header lacks {', '.join(missing)}"
