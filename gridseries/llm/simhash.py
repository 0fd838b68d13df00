"""SimHash near-duplicate detection, using the anchor points of a covering code as join keys.

Every bit string is within the covering radius of exactly one anchor, its home anchor. Any string
within the distance threshold of it is within radius + threshold of that anchor. Fingerprints are
therefore replicated to every anchor in that range, and each anchor compares its home fingerprints
against all of its replicas.

The anchors are the codewords of the perfect Hamming (31, 26) code (radius 1), applied to each half
of the fingerprint. Two fingerprints within Hamming distance d are within d // 2 on at least one
half, so there are no false negatives. For d = 3 this gives a replication factor of 31 and 2 x 2**26
anchors. A single such code at the full threshold would have a replication factor of 1,139.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from gridseries.llm.batches import (
    Columns,
    map_groups,
    apply_text_udf,
    concat_ranges,
    slices_by_weight,
)
from gridseries.llm.components import connected_components, merge_roots
from gridseries.llm.findings import annotate_documents
from gridseries.llm.runtime import checkpoint_to_parquet
from gridseries.operators.skew import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 1024

_HASH_SEED = 42
_CODE_BITS = 31
_COVERING_RADIUS = 1
_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, a 64-bit `fingerprint` and `component_id` for each input row.

    ASCII letters are lowercased. A shingle is `shingle_words` consecutive words joined by a space,
    or all the words of a shorter text. Each fingerprint bit is a majority vote over the shingles'
    XXH64 hashes, with ties giving 0. Null and empty texts get fingerprint 0 and are grouped normally.

    Fingerprints within Hamming distance `max_distance` are linked. `component_id` is the minimum
    `doc_id` in the connected component, and is null only if all its ids are null. Fingerprints are
    deduplicated before the search, and anchors with over `tile_rows` rows are split across tasks.
    """
    members_df = _assign_duplicate_groups(docs, shingle_words, max_distance, tile_rows)
    return members_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each `near_duplicate_groups` group, unchanged.

    Null ids sort last. Ties are broken by the lowest text hash, and exact duplicate rows are
    reduced to a single copy.
    """
    is_canonical = col("first") == _dedup_sort_key()
    duplicates_df = checkpoint_to_parquet(
        _assign_duplicate_groups(docs, shingle_words, max_distance, TILE_ROWS)
        .groupBy("doc_id", "content_hash")
        .agg(bool_or(is_canonical).alias("stays"), count("*").alias("copies"))
        .filter(~col("stays") | (col("copies") > 1))
        .drop("copies"),
        "surplus",
    )
    annotated_df = annotate_documents(
        docs.select(
            "doc_id", xxhash64("text").alias("hash"), struct("*").alias("document")
        ),
        col("hash"),
        duplicates_df,
        lambda duplicate: {"repeated": duplicate["stays"]},
    )
    deduped_df = annotated_df.filter(col("repeated").isNull())
    if not duplicates_df.filter("stays").isEmpty():
        deduped_df = deduped_df.unionByName(
            annotated_df.filter("repeated").dropDuplicates(["doc_id", "hash"])
        )
    return deduped_df.select("document.*")


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(node, root)` edges between distinct fingerprints.

    The edges give the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    replicas_df = _replicate_to_anchors(fingerprints_df, max_distance // 2)
    return map_groups(
        _assign_tile_cells(replicas_df, tile_rows),
        "cell",
        lambda cells: _spanning_links(cells, max_distance),
        "node long, root long",
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "content_hash")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each document's fingerprint and the key of its group's canonical member (`first`)."""
    simhash = apply_text_udf(
        docs.sparkSession,
        lambda texts: {
            "bits": [_compute_simhash(text, shingle_words) for text in texts]
        },
        "bits long",
    )
    fingerprints_df = checkpoint_to_parquet(
        docs.select(
            "doc_id",
            xxhash64("text").alias("content_hash"),
            simhash["bits"].alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct_df = checkpoint_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("first")
        ),
        "distinct",
    )
    edges_df = link_fingerprints(
        distinct_df.select("fingerprint"), max_distance, tile_rows
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    groups_df = distinct_df.join(roots_df, "fingerprint", "left")
    groups_df = checkpoint_to_parquet(
        groups_df.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    canonical_df = checkpoint_to_parquet(
        groups_df.groupBy("root").agg(F.min("first").alias("first")), "firsts"
    )
    # Join materialized tables so that AQE can split partitions skewed by a large duplicate group.
    return fingerprints_df.join(groups_df.drop("first"), "fingerprint").join(
        canonical_df, "root"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based set bit positions, which is 0 iff `word` is an anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> parity_bit & 1)
        for parity_bit in range(_CODE_BITS.bit_length())
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * (1 << parity_bit)
        for parity_bit, mask in enumerate(parity_masks)
    )


def _build_flip_masks(spark: SparkSession, max_flips: int) -> DataFrame:
    """Build a lookup table of all XOR masks with at most `max_flips` bits set.

    Applying a mask to a word with the same syndrome yields an anchor.
    """
    rows = [
        {
            "syndrome": reduce(xor, (bit + 1 for bit in bits), 0),
            "flips": sum(1 << bit for bit in bits),
            "at_home": n_flips <= _COVERING_RADIUS,
        }
        for n_flips in range(max_flips + 1)
        for bits in combinations(range(_CODE_BITS), n_flips)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _replicate_to_anchors(fingerprints_df: DataFrame, threshold: int) -> DataFrame:
    """Replicate each fingerprint to every anchor within the covering radius plus `threshold`."""
    mask = (1 << _CODE_BITS) - 1
    # Tag the upper half with an extra high bit so the two halves' anchors cannot collide.
    halves = array(
        col("fingerprint").bitwiseAND(mask),
        shiftright("fingerprint", 32).bitwiseAND(mask) + (1 << _CODE_BITS),
    )
    flip_masks_df = _build_flip_masks(
        fingerprints_df.sparkSession, _COVERING_RADIUS + threshold
    )
    return (
        fingerprints_df.select("fingerprint", explode(halves).alias("word"))
        .join(broadcast(flip_masks_df), _syndrome(col("word")) == col("syndrome"))
        .select(
            col("word").bitwiseXOR(col("flips")).alias("anchor"),
            "fingerprint",
            "at_home",
        )
    )


def _assign_tile_cells(replicas_df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign `cell` keys to replicas. Skewed anchors are salted, with one cell per pair of salts."""
    skewed_anchors_df = (
        replicas_df.groupBy("anchor")
        .agg(ceil(count("*") / tile_rows).alias("parts"))
        .filter(col("parts") > 1)
    )
    n_salts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), n_salts)
    other_salt = col("other")
    # Hash collisions between cells are harmless: they only add comparisons.
    cell = xxhash64("anchor", least(salt, other_salt), greatest(salt, other_salt))
    return (
        replicas_df.join(broadcast_if_small(skewed_anchors_df), "anchor", "left")
        .withColumn("other", explode(sequence(lit(0), n_salts - 1)))
        .select(cell.alias("cell"), "fingerprint", "at_home")
    )


def _spanning_links(cells: dict[str, np.ndarray], max_distance: int) -> Columns:
    """Find matches within each cell and return one edge per fingerprint instead of one per pair."""
    fingerprints = cells["fingerprint"]
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    home_rows = np.flatnonzero(cells["at_home"])
    cell_starts = np.searchsorted(cells["cell"], cells["cell"][home_rows], side="left")
    cell_sizes = (
        np.searchsorted(cells["cell"], cells["cell"][home_rows], side="right")
        - cell_starts
    )
    for batch in slices_by_weight(cell_sizes, _COMPARISON_BATCH_SIZE):
        left = np.repeat(home_rows[batch], cell_sizes[batch])
        right = concat_ranges(cell_starts[batch], cell_sizes[batch])
        differing_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        is_match = np.bitwise_count(differing_bits) <= max_distance
        roots = merge_roots(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
    is_non_root = nodes[roots] != nodes
    return {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
