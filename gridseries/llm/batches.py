"""Arrow helpers that pass texts and sorted groups to NumPy code in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridseries.llm.runtime import prepare_workers

# The characters that separate words.
WHITESPACE = " \t\n\v\f\r"

# Bytes of text per chunk. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices with total weight up to `limit`; oversized items get their own."""
    cumulative = np.cumsum(weights)
    start = 0
    while start < len(weights):
        stop = int(
            np.searchsorted(
                cumulative, cumulative[start] - weights[start] + limit, side="right"
            )
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield `(row slice, texts)` chunks of about `CHUNK_BYTES`, never splitting a text."""
    for row_slice in slices_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield row_slice, texts[row_slice].to_pylist()
    # Workers are reused across tasks, so each memory pool would otherwise retain its peak usage.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    spark: SparkSession, func: Callable[[list[bytes]], Columns], schema: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF and return a struct column.

    `func` must return one value per text for each field in `schema`.
    """
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(func(chunk)), arrow_schema)
            for _, chunk in text_chunks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return apply(text_bytes())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition. Output columns may be lists, NumPy arrays or Arrow arrays."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(columns), arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[dict[str, np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups of numeric rows, sorted by `key`.

    Unlike `applyInArrow`, this scales to millions of tiny groups. The caller must bound group size.
    """

    def to_numpy_columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield func(to_numpy_columns(batch[:last_group_start]))
            pending_group = batch[last_group_start:]
        if pending_group is not None:
            yield func(to_numpy_columns(pending_group))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


class FlattenedItems(NamedTuple):
    """Items from several texts, flattened in order, with the index of each item's source text."""

    values: pa.Array
    owners: np.ndarray


def split_words(texts: list[bytes]) -> FlattenedItems:
    """Split texts on `WHITESPACE` and return the non-empty words as bytes."""
    word_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    words = word_lists.flatten().view(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return FlattenedItems(
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
