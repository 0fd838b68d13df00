"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces together with the gaps (free space) in open sequences,
largest first. Assignment then reduces to bracket matching, with gaps as opening brackets and pieces
as closing ones: each piece matches the smallest gap that fits it and was not taken by an earlier
piece. Matching pairs have the same nesting depth, computed with prefix sums, so all depths are
processed in parallel. The longest unmatched pieces open new sequences, the gaps are updated, and
the superstep repeats.

The maximum pending piece length drops by at least 20% per superstep, so the number of supersteps is
logarithmic in the capacity and does not depend on the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from gridseries.llm.batches import Columns, map_batches, text_bytes, text_chunks
from gridseries.llm.runtime import checkpoint_to_parquet
from gridseries.llm.tokenization import broadcast_tokenizer, get_cached_encoder
from gridseries.session import materialize

# Change in bracket nesting depth for each row type.
_GAP, _PIECE = 1, -1


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (offset in the document), `length` and `ids`
    (binary, little-endian uint32). Every piece after a document's first has exactly `capacity`
    tokens. A null or empty text yields one piece of length 1. Input rows are not deduplicated.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_chunks(batch["text"]):
                encoded = get_cached_encoder(tokenizer.value).encode(texts, end_id)
                pieces = [
                    (
                        doc_id,
                        piece_index,
                        start,
                        stop - start,
                        ids[start:stop].tobytes(),
                    )
                    for doc_id, ids in zip(batch["doc_id"][rows].to_pylist(), encoded)
                    for piece_index, (start, stop) in enumerate(
                        _piece_bounds(len(ids), capacity)
                    )
                ]
                yield dict(
                    zip(("doc_id", "piece", "start", "length", "ids"), zip(*pieces))
                )

    return map_batches(
        docs.select(col("doc_id").cast("long"), text_bytes()),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a dense `sequence_id` and a contiguous `offset` within it, both zero-based.

    Packing uses only `length`, which must be between 1 and `capacity`. Other columns are passed
    through and are not involved in the supersteps. Ties between pieces of equal length, including
    duplicate rows, are broken by input order. Empty input produces empty output.
    """
    # Checkpoint so the generated row ids stay stable if tasks are rerun later.
    indexed_pieces = checkpoint_to_parquet(
        pieces.select(
            monotonically_increasing_id().alias("id"), struct("*").alias("piece")
        ),
        "pieces",
    )
    pending = indexed_pieces.select(
        "id", col("piece.length").cast("long").alias("size")
    )
    assignments = _pack_best_fit(pending, capacity)
    # Build the hash table on the narrow side to avoid sorting the rows that carry token ids.
    packed = indexed_pieces.join(assignments.hint("shuffle_hash"), "id")
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(col("piece")[c].alias(c) for c in passthrough_cols), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _piece_bounds(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    return pairwise([0, *range(length % capacity or capacity, length + 1, capacity)])


def _pack_best_fit(pending: DataFrame, capacity: int) -> DataFrame:
    """Map pieces `(id, size)` to `(id, sequence_id, offset)`. A gap's `id` is its sequence id."""
    is_valid_size = coalesce(col("size").between(1, capacity), lit(False))
    max_size, n_invalid = pending.agg(F.max("size"), count_if(~is_valid_size)).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")
    gaps, n_sequences = pending.limit(0), 0
    assignments = [
        gaps.select("id", col("id").alias("sequence_id"), col("size").alias("offset"))
    ]
    is_assigned = col("sequence_id").isNotNull()
    while max_size:
        matched = _match_pieces_to_gaps(
            _with_depth(_build_brackets(pending, gaps, max_size))
        )
        state = materialize(
            _assign_offsets(
                _open_sequences(matched, max_size, capacity, n_sequences), capacity
            )
        )
        assignments.append(
            state.filter(is_assigned).select("id", "sequence_id", "offset").dropna()
        )
        pending = state.filter(~is_assigned).select("id", "size")
        gaps = (
            state.filter(col("left") > 0)
            .select("sequence_id", "left")
            .toDF("id", "size")
        )
        max_size, max_sequence_id = state.agg(
            F.max(when(~is_assigned, col("size"))), F.max("sequence_id")
        ).first()
        n_sequences = max(n_sequences, max_sequence_id + 1)
    return reduce(DataFrame.unionByName, assignments)


def _build_brackets(pending: DataFrame, gaps: DataFrame, max_size: int) -> DataFrame:
    """Union pieces and gaps. A gap that fits the longest piece n times is exploded into n slots."""
    free_space = col("size")
    slot_sizes = sequence(free_space, least(free_space, lit(max_size)), lit(-max_size))
    slots = gaps.select(
        "id", free_space.alias("free"), explode(slot_sizes).alias("size")
    )
    return slots.withColumn("step", lit(_GAP)).unionByName(
        pending.withColumn("step", lit(_PIECE)), allowMissingColumns=True
    )


def _with_depth(brackets: DataFrame) -> DataFrame:
    """Range-sort the brackets and add the nesting `depth` of each.

    The range partitioning key includes the id, so a very common size is spread over many tasks.
    The driver computes prefix sums only over runs of equal rows: two per size, plus one per
    partition.
    """
    sort_keys = [desc("size"), desc("step"), col("id")]
    ranked = materialize(
        brackets.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"block": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )
    run_keys = ["block", "size", "step"]
    run_summary = ranked.groupBy(*run_keys).agg(
        F.min("rank").alias("first"), F.sum("step").alias("change")
    )
    runs = run_summary.toArrow().sort_by("first")
    depth_deltas = runs["change"].to_numpy()
    runs = runs.append_column(
        "entry_depth", pa.array(depth_deltas.cumsum() - depth_deltas)
    )
    depth_before = col("entry_depth") + col("step") * (col("rank") - col("first"))
    depth = greatest(depth_before, depth_before + col("step")).alias("depth")
    return ranked.join(
        broadcast(brackets.sparkSession.createDataFrame(runs)), run_keys
    ).select("id", "size", "free", "step", "rank", depth)


def _match_pieces_to_gaps(brackets: DataFrame) -> DataFrame:
    """Assign each piece its gap's `sequence_id` and `free` space. Gap rows remain, with a null id.

    Within each depth, gaps and pieces alternate, with at most one of each per size.
    """
    depth_window = Window.partitionBy("depth").orderBy("rank")
    is_piece = col("step") == _PIECE
    return brackets.select(
        when(is_piece, col("id")).alias("id"),
        when(is_piece, col("size")).otherwise(0).alias("size"),
        when(is_piece, lag("id").over(depth_window))
        .otherwise(col("id"))
        .alias("sequence_id"),
        when(is_piece, lag("free").over(depth_window))
        .otherwise(col("free"))
        .alias("free"),
        "depth",
    )


def _open_sequences(
    matched: DataFrame, max_size: int, capacity: int, n_sequences: int
) -> DataFrame:
    """Assign the longest unmatched pieces to new sequences. Defer the rest to the next superstep.

    Each unmatched piece reaches a new minimum depth, so its negated depth is its rank among them.
    """
    pieces_per_sequence = capacity // max_size
    max_deferred_size = min(capacity // (pieces_per_sequence + 1), max_size * 4 // 5)
    needs_new_sequence = col("sequence_id").isNull() & (col("size") > max_deferred_size)
    new_id = n_sequences + floor(-col("depth") / pieces_per_sequence)
    return matched.withColumns(
        {
            "sequence_id": when(needs_new_sequence, new_id).otherwise(
                col("sequence_id")
            ),
            "free": when(needs_new_sequence, capacity).otherwise(col("free")),
        }
    )


def _assign_offsets(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to new pieces. Each sequence's last row has its remaining space in `left`."""
    # Pending pieces have a null sequence id. Salt them to avoid a skewed null-key partition.
    salt = when(col("sequence_id").isNull(), col("id"))
    sequence_window = Window.partitionBy("sequence_id", salt).orderBy(
        desc("size"), "id"
    )
    running_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining = col("free") - F.sum("size").over(running_window)
    return matched.select(
        "id",
        "size",
        "sequence_id",
        (capacity - remaining - col("size")).alias("offset"),
        when(lead("size").over(sequence_window).isNull(), remaining).alias("left"),
    )
