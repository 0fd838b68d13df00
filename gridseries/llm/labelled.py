"""Holdout splits and size-limited samples of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64


def is_held_out(n_folds: int, id_col: str = "doc_id") -> Column:
    """Return true if the id is null or the CRC-32 of its string form is a multiple of `n_folds`."""
    return coalesce(crc32(col(id_col).cast("string")) % n_folds == 0, lit(True))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows of `(doc_id, text, label)`, selected by a hash of the id.

    Rows with a null id or label are dropped. Duplicate ids are collapsed to one row with the
    maximum label and the maximum text. The sample does not depend on the input partitioning.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )
