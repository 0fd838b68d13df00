"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, each conditioned on the preceding bits. Every
decision has a context tree that branches on the preceding bytes. A node's zero and one counts give
its Krichevsky-Trofimov (KT) probability Pe, from which its weighted probability is computed:
Pw = (Pe + the product of the children's Pw) / 2. A prediction mixes the KT estimates of all depths:
each node takes the fraction Pe / (2 Pw) of the remaining weight and passes the rest to its child.

Pe depends only on counts, not on the order of the data, so the trees are built by counting n-grams:
a byte and its context, packed into an integer with the oldest byte least significant. Each depth is
a table of n-grams with columns for each bit. Weights are computed bottom-up with aggregations, and
predictions are mixed top-down with joins. A context has at most 256 n-grams and an n-gram at most
256 children, so there are no hot keys.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, shiftright

from gridseries.llm.batches import Columns, FlattenedItems, map_groups
from gridseries.llm.counting import (
    HEAD_BYTES,
    KeyExtractor,
    count_keys,
    sum_per_document,
)
from gridseries.llm.runtime import checkpoint_to_parquet

# Context length in bytes: the default, and the maximum that fits in a packed n-gram.
DEPTH = 4
MAX_DEPTH = 6

_BITS = range(8)
# End-of-text marker, also used to pad the initial context. This byte never occurs in UTF-8.
_BOUNDARY_BYTE = b"\xff"


def context_tree_scores(
    docs: DataFrame, training: Column, depth: int = DEPTH, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Score every document with a context tree trained on the rows where `training` is true.

    Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an
    end-of-text marker. A null or empty text consists of the marker only. Scoring does not update
    the tree. With no training data, each byte costs exactly 8 bits.

    Returns one row per `doc_id` and `content_hash` of the text, with `copies` (duplicates all count
    in training), `n_bytes` (including the marker), `log10_probability` and `bits_per_byte`.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    extractor = KeyExtractor(partial(_extract_ngrams, depth=depth), "long")
    levels = _build_weighted_levels(count_keys(docs, training, extractor), depth)
    code_lengths = checkpoint_to_parquet(_code_lengths(levels), "code-lengths")
    return sum_per_document(docs, code_lengths, extractor, ["bits"], head_bytes).select(
        "doc_id",
        "content_hash",
        "copies",
        col("n_keys").alias("n_bytes"),
        (col("bits") * -math.log10(2)).alias("log10_probability"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
    )


def _extract_ngrams(texts: list[bytes], depth: int) -> FlattenedItems:
    padded = [
        _BOUNDARY_BYTE * depth + b" ".join(text.lower().split()) + _BOUNDARY_BYTE
        for text in texts
    ]
    # Read an overlapping 8-byte window at each position, then mask it to the n-gram length.
    windows = [
        np.ndarray(len(text) - depth, "<i8", text + bytes(8), strides=1)
        for text in padded
    ]
    grams = np.concatenate(windows) & (256 ** (depth + 1) - 1)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), list(map(len, windows))
    )
    return FlattenedItems(pa.array(grams), text_indices)


def _build_weighted_levels(grams: DataFrame, depth: int) -> list[DataFrame]:
    """Return one n-gram table per depth, root first, with the `_compute_node_weights` columns."""
    stat_fields = [
        f"{name}_{bit} double"
        for name in ("estimate", "share", "log_pw")
        for bit in _BITS
    ]
    schema = ", ".join(["key long, count long, total long", *stat_fields])
    sum_cols = ["count", "total", *(f"log_pw_{bit}" for bit in _BITS)]
    levels = []
    for length in range(depth, -1, -1):
        with_context = grams.withColumn("context", col("key") % 256**length)
        weighted = map_groups(
            with_context,
            "context",
            partial(_compute_node_weights, length=length),
            schema,
        )
        levels.insert(0, checkpoint_to_parquet(weighted, f"contexts-{length}"))
        grams = (
            levels[0]
            .groupBy(_parent_ngram().alias("key"))
            .agg(*(F.sum(c).alias(c) for c in sum_cols))
        )
    return levels


def _compute_node_weights(grams: dict[str, np.ndarray], length: int) -> Columns:
    """Compute node weights for `length`-byte contexts, given all n-grams of each context.

    For each n-gram and bit, returns the KT `estimate` of that bit, the node's mixing `share`, and
    the node's `log_pw` split evenly across its n-grams, so a sum over n-grams counts each node
    once. At the leaf level, the input has no child `log_pw` columns.
    """
    last_byte = grams["key"] >> 8 * length
    count = grams["count"]
    result = {name: grams[name] for name in ("key", "count", "total")}
    for bit in _BITS:
        prefix_bits = last_byte >> (8 - bit)
        is_one = (last_byte & (0x80 >> bit)) != 0
        _, node_ids = np.unique(
            grams["context"] * 256 + prefix_bits, return_inverse=True
        )
        zeros = np.bincount(node_ids, count * ~is_one)
        ones = np.bincount(node_ids, count * is_one)
        log_pe = _log_kt(zeros, ones)
        log_pw, share = log_pe, np.ones(len(log_pe))
        if (child_log_pw := grams.get(f"log_pw_{bit}")) is not None:
            log_sum = np.logaddexp(log_pe, np.bincount(node_ids, child_log_pw))
            log_pw = log_sum - math.log(2)
            share = np.exp(log_pe - log_sum)
        observed_count = np.where(is_one, ones[node_ids], zeros[node_ids])
        result[f"estimate_{bit}"] = (observed_count + 0.5) / (zeros + ones + 1)[
            node_ids
        ]
        result[f"share_{bit}"] = share[node_ids]
        result[f"log_pw_{bit}"] = (log_pw / np.bincount(node_ids))[node_ids]
    return result


def _code_lengths(levels: list[DataFrame]) -> DataFrame:
    """Compute the code length, in `bits`, of the last byte of each maximum-depth n-gram."""
    mixture = None
    for level in levels:
        columns = []
        for bit in _BITS:
            mixed_prob = lit(0.0) if mixture is None else col(f"mixed_{bit}")
            remaining_weight = lit(1.0) if mixture is None else col(f"weight_{bit}")
            node_weight = remaining_weight * col(f"share_{bit}")
            columns.append(
                (mixed_prob + node_weight * col(f"estimate_{bit}")).alias(
                    f"mixed_{bit}"
                )
            )
            columns.append((remaining_weight - node_weight).alias(f"weight_{bit}"))
        if mixture is not None:
            parents = mixture.drop("total").withColumnRenamed("key", "parent")
            level = level.join(parents, _parent_ngram() == col("parent"))
        mixture = level.select("key", "total", *columns)
    bits = -sum(log2(f"mixed_{bit}") for bit in _BITS)
    return mixture.select("key", "total", bits.alias("bits"))


def _parent_ngram() -> Column:
    """Return the n-gram key with the oldest context byte dropped."""
    return shiftright("key", 8)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability of a sequence with the given bit counts."""
    log_beta = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array(list(map(math.lgamma, unique_values.tolist())))[inverse]
