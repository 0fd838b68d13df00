"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

A dataset is a directory of shards, each stored as three headerless little-endian arrays:

    <name>.tokens    uint16 or uint32: the concatenated token ids of the shard's documents
    <name>.offsets   uint64: each document's start offset in the shard, then the end offset
    <name>.docs      int64: each document's `doc_id`

The Parquet table `manifest` lists the shards in order with their `base`, the total token count of
all preceding shards. It also serves as the commit record: each task attempt writes to unique file
names, so files from failed or speculative attempts are never listed or read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from urllib.parse import quote, unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64, zeroifnull

from gridseries.llm.batches import (
    Columns,
    map_batches,
    slices_by_weight,
    text_bytes,
    text_chunks,
)
from gridseries.llm.tokenization import ID_TYPE, broadcast_tokenizer, get_cached_encoder
from gridseries.sources import folders

_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_NULL_DOC_ID = np.iinfo(_DOC_ID_TYPE).min
_IDS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize documents into `dataset_dir` in ascending `doc_id` order and return the manifest.

    Every document ends with `end_id`, which is the only token for a null or empty text. Null ids
    sort first, ties are broken by text hash, and duplicate rows are preserved. Documents are never
    split across shards, and an empty corpus produces no shards. At most `shards` shards are
    written, by default one per shuffle partition.

    `dataset_dir` is a Spark path on a shared mount or a filesystem supported by PyArrow. The write
    fails if it already contains a dataset.
    """
    spark = docs.sparkSession
    dataset_dir = folders.qualify_path(spark, dataset_dir)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    id_type = (
        "<u2"
        if max(get_cached_encoder(tokenizer.value).largest_id, end_id) < 1 << 16
        else "<u4"
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        encoder = get_cached_encoder(tokenizer.value)
        filesystem, root = _resolve_filesystem(dataset_dir)
        filesystem.create_dir(root)
        n_docs = n_tokens = 0
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    filesystem.open_output_stream(f"{root}/{name}.{extension}")
                )
                for extension in ("tokens", "offsets", "docs")
            )
            offsets_file.write(np.zeros(1, _OFFSET_TYPE))
            for batch in chain([first_batch], batches):
                doc_ids_file.write(batch["doc_id"].to_numpy().astype(_DOC_ID_TYPE))
                n_docs += len(batch)
                for _, texts in text_chunks(batch["text"]):
                    encoded = encoder.encode(texts, end_id)
                    end_offsets = n_tokens + np.cumsum(list(map(len, encoded)))
                    tokens_file.write(np.concatenate(encoded).astype(id_type))
                    offsets_file.write(end_offsets.astype(_OFFSET_TYPE))
                    n_tokens = int(end_offsets[-1])
        yield {
            "shard": [shard_id],
            "name": [name],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }

    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_DOC_ID)).alias("doc_id")
    sort_keys = [col("doc_id"), xxhash64("text")]
    df = docs.select(doc_id, text_bytes())
    partitioned_df = (
        df.repartitionByRange(shards, *sort_keys)
        if shards
        else df.repartitionByRange(*sort_keys)
    )
    shard_stats_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys),
        write_shard,
        "shard int, name string, n_docs long, n_tokens long",
    )
    # An unpartitioned window is safe here: the prefix sum covers only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_stats_df.withColumns(
        {
            "base": zeroifnull(F.sum("n_tokens").over(preceding_shards)),
            "id_type": lit(id_type),
        }
    ).write.parquet(f"{dataset_dir}/manifest")
    return read_manifest(spark, dataset_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return one row per shard: `shard`, `name`, `n_docs`, `n_tokens`, `base` and `id_type`."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values, regardless of the on-disk dtype.
    """
    dataset_dir = folders.qualify_path(spark, dataset_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard_documents(
                    f"{dataset_dir}/{shard['name']}", shard["base"], shard["id_type"]
                )

    manifest_df = read_manifest(spark, dataset_dir)
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), col("shard")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(partitioned_df, read_shards, schema)


def read_array(
    path: str, dtype: np.dtype, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Read an array slice, using a zero-copy memory map for local paths and a range read otherwise."""
    filesystem, file_path = _resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(file_path) if is_local else filesystem.open_input_file(file_path)
    ) as file:
        stop = file.size() // dtype.itemsize if stop is None else stop
        file.seek(start * dtype.itemsize)
        return np.frombuffer(file.read_buffer((stop - start) * dtype.itemsize), dtype)


def _read_shard_documents(
    shard_path: str, base_offset: int, id_type: str
) -> Iterator[Columns]:
    doc_ids = read_array(f"{shard_path}.docs", _DOC_ID_TYPE)
    offsets = read_array(f"{shard_path}.offsets", _OFFSET_TYPE).astype(np.int64)
    lengths = np.diff(offsets)
    for batch in slices_by_weight(lengths, _IDS_PER_READ):
        starts = offsets[batch]
        ids = read_array(
            f"{shard_path}.tokens", np.dtype(id_type), starts[0], offsets[batch.stop]
        )
        tokens_by_doc = np.split(ids.astype(ID_TYPE), starts[1:] - starts[0])
        yield {
            "doc_id": pa.array(doc_ids[batch], mask=doc_ids[batch] == _NULL_DOC_ID),
            "start": base_offset + starts,
            "n_tokens": lengths[batch],
            "ids": [tokens.tobytes() for tokens in tokens_by_doc],
        }


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Spark paths treat `#`, `?`, `%` and spaces literally, but a URI needs them percent-encoded.
    uri = quote(path, safe="/:@")
    parsed_uri = urlparse(uri)
    if parsed_uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parsed_uri.path)
    return fs.FileSystem.from_uri(uri)
