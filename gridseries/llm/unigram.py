"""A unigram language model with additive smoothing, used as a baseline for other models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from gridseries.llm.batches import FlattenedItems, split_words
from gridseries.llm.counting import (
    HEAD_BYTES,
    KeyExtractor,
    count_keys,
    sum_per_document,
)

SMOOTHING = 0.1

# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = b""


def unigram_scores(
    docs: DataFrame,
    training: Column,
    smoothing: float = SMOOTHING,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Score every document using token counts from the documents where `training` is true.

    Tokens are the words, with A-Z lowercased, followed by one end token. A null or empty text has
    only the end token. Given N training tokens and a vocabulary of size V, a token with count c has
    probability (c + smoothing) / (N + smoothing * (V + 1)).

    Returns one row per `doc_id` and `content_hash` of the text, with `copies` (duplicates all count
    in training), `n_tokens`, `n_known` (c > 0), `train_tokens` (N) and `log10_probability`.
    """
    extractor = KeyExtractor(_tokenize, "binary")
    token_counts = count_keys(docs, training, extractor)
    count = col("count")
    total_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum(count)), count_if(count > 0)
    ).first()
    probability = (count + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
    token_scores = token_counts.withColumns(
        {"log10_probability": log10(probability), "n_known": count > 0}
    )
    return sum_per_document(
        docs, token_scores, extractor, ["log10_probability", "n_known"], head_bytes
    ).select(
        "doc_id",
        "content_hash",
        "copies",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        "log10_probability",
    )


def _tokenize(texts: list[bytes]) -> FlattenedItems:
    words = split_words([text.lower() for text in texts])
    end_tokens = pa.array([_END_TOKEN] * len(texts), pa.binary())
    return FlattenedItems(
        pa.concat_arrays([words.values, end_tokens]),
        np.r_[words.owners, np.arange(len(texts))],
    )
