"""Count keys, such as words, across a corpus and aggregate per-key values by document.

The key table grows with the corpus, so it stays distributed. Only the most frequent keys, up to a
fixed byte limit, are broadcast. They resolve most lookups map-side, including all hot keys that
would skew a join. The remaining rare keys go through a shuffle join. Both paths are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log2,
    octet_length,
    xxhash64,
)

from gridseries.llm.batches import (
    Columns,
    FlattenedItems,
    map_batches,
    text_bytes,
    text_chunks,
)
from gridseries.llm.runtime import checkpoint_to_parquet

HEAD_BYTES = 12 << 20

_COUNT_COLUMNS = ["key", "count", "total"]
_KEYS_PER_FLUSH = 3_000_000
_NUMBER_BYTES = 8


class KeyExtractor(NamedTuple):
    """A function that extracts keys from texts, and the keys' Spark type: `long` or `binary`."""

    extract: Callable[[list[bytes]], FlattenedItems]
    data_type: str


def count_keys(docs: DataFrame, training: Column, extractor: KeyExtractor) -> DataFrame:
    """Return each `key` with its `count` in training documents and its `total` in the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for rows, texts in text_chunks(batch["text"]):
                items = extractor.extract(texts)
                encoded = items.values.dictionary_encode()
                codes = encoded.indices.to_numpy()
                is_training = batch["training"][rows].to_numpy(zero_copy_only=False)[
                    items.owners
                ]
                counts = np.bincount(
                    codes[is_training], minlength=len(encoded.dictionary)
                )
                totals = np.bincount(codes)
                buffer.append(
                    pa.table([encoded.dictionary, counts, totals], _COUNT_COLUMNS)
                )
                if sum(map(len, buffer)) > _KEYS_PER_FLUSH:
                    yield from _merge_partial_counts(buffer)
                    buffer = []
        yield from _merge_partial_counts(buffer)

    partial_counts = map_batches(
        docs.select(text_bytes(), coalesce(training, lit(False)).alias("training")),
        count_partition,
        f"key {extractor.data_type}, count long, total long",
    )
    sums = [F.sum(name).alias(name) for name in ("count", "total")]
    # Counts are already combined map-side, so a second partial aggregation would gain nothing.
    return checkpoint_to_parquet(
        partial_counts.repartition("key").groupBy("key").agg(*sums), "counts"
    )


def sum_per_document(
    docs: DataFrame,
    key_table: DataFrame,
    extractor: KeyExtractor,
    value_cols: Sequence[str],
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Sum the `value_cols` of a `count_keys` table over the keys in each document.

    Returns one row per `doc_id` and `content_hash`, with the sums, `n_keys`, and `copies` (the
    number of times that document occurs in `docs`).
    """
    lookup = key_table.select(
        "key", "total", *(col(name).cast("double") for name in value_cols)
    )
    frequent_keys_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_keys(lookup, extractor, head_bytes)
    )

    def look_up_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequent_keys = frequent_keys_bc.value.to_pandas().set_index("key")
        for batch in batches:
            for rows, texts in text_chunks(batch["text"]):
                for text_indices, columns in _build_lookup_rows(
                    extractor.extract(texts), len(texts), frequent_keys
                ):
                    doc_keys = (
                        batch[rows]
                        .select(["doc_id", "content_hash"])
                        .take(text_indices)
                    )
                    yield dict(zip(doc_keys.schema.names, doc_keys.columns)) | columns

    doc_key_cols = col("doc_id").cast("long"), xxhash64("text").alias("content_hash")
    partials = map_batches(
        docs.select(*doc_key_cols, text_bytes()),
        look_up_keys,
        f"doc_id long, content_hash long, key {extractor.data_type}, n_keys long, "
        + ", ".join(f"{name} double" for name in value_cols),
    )
    is_subtotal = partials["key"].isNull()
    # Subtotal rows have a null key and need no match. Salt their join key to avoid skew.
    salt_key = col("content_hash").cast("string").cast(extractor.data_type)
    copies = count_if(is_subtotal)
    contributions = {
        name: coalesce(partials[name], partials["n_keys"] * lookup[name])
        for name in value_cols
    }
    return (
        partials.join(
            lookup, coalesce(partials["key"], salt_key) == lookup["key"], "left"
        )
        .groupBy("doc_id", "content_hash")
        .agg(
            copies.alias("copies"),
            (F.sum("n_keys") / copies).cast("long").alias("n_keys"),
            *(
                (F.sum(value) / copies).alias(name)
                for name, value in contributions.items()
            ),
        )
    )


def _merge_partial_counts(partial_counts: list[pa.Table]) -> Iterator[Columns]:
    if partial_counts:
        groups = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
        for batch in groups.aggregate(
            [("count", "sum"), ("total", "sum")]
        ).to_batches():
            yield {
                "key": batch["key"],
                "count": batch["count_sum"],
                "total": batch["total_sum"],
            }


def _collect_frequent_keys(
    key_table: DataFrame, extractor: KeyExtractor, max_bytes: int
) -> pa.Table:
    """Collect the top keys within `max_bytes`, using at most 8 x 63 frequency histogram buckets."""
    bucket = floor(8 * log2("total"))
    key_bytes = octet_length("key") if extractor.data_type == "binary" else lit(0)
    row_bytes = key_bytes + _NUMBER_BYTES * (len(key_table.columns) - 1)
    histogram = sorted(
        key_table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    cumulative_bytes = np.cumsum([size for _, size in histogram])
    top_buckets = [
        bucket_id
        for (bucket_id, _), size in zip(histogram, cumulative_bytes)
        if size <= max_bytes
    ]
    return (
        key_table.where(bucket.isin(top_buckets))
        .drop("total")
        .toArrow()
        .combine_chunks()
    )


def _build_lookup_rows(
    items: FlattenedItems, n_texts: int, frequent_keys: pd.DataFrame
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield one row of frequent-key subtotals per text, then one row per (text, rare key) pair."""
    encoded = items.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    lookup_indices = frequent_keys.index.get_indexer(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    is_frequent = lookup_indices >= 0

    def sum_per_text(column: pd.Series) -> np.ndarray:
        key_values = np.zeros(len(lookup_indices))
        key_values[is_frequent] = column.to_numpy()[lookup_indices[is_frequent]]
        return np.bincount(items.owners, key_values[codes], n_texts)

    is_rare = ~is_frequent[codes]
    sums = {name: sum_per_text(column) for name, column in frequent_keys.items()}
    n_keys = np.bincount(items.owners[~is_rare], minlength=n_texts)
    yield np.arange(n_texts), {
        "key": pa.nulls(n_texts, items.values.type),
        "n_keys": n_keys,
    } | sums

    pair_ids = codes[is_rare].astype(np.int64) * n_texts + items.owners[is_rare]
    pair_ids, n_keys = np.unique(pair_ids, return_counts=True)
    null_values = dict.fromkeys(sums, pa.nulls(len(pair_ids), pa.float64()))
    rare_keys = encoded.dictionary.take(pair_ids // n_texts)
    yield pair_ids % n_texts, {"key": rare_keys, "n_keys": n_keys} | null_values
