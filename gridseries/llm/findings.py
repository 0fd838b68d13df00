"""Brings what was found in narrow rows back to the documents, with built-in functions only."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    get,
    lit,
    sequence,
    struct,
    transform,
)

from gridseries.operators.skew import broadcast_if_small


def annotate_documents(
    docs: DataFrame,
    content_hash: Column,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add `columns(finding)` to each document; the finding is a struct, or null if there is none.

    `findings` has at most one row per `doc_id` and `content_hash`. The hash keeps different
    documents apart when their id is null or shared. If the findings are measured to be small, the
    texts are not shuffled.
    """
    name = f"finding_{uuid.uuid4().hex}"
    finding = col(name)
    same = col("doc_id").eqNullSafe(finding["doc_id"]) & (
        content_hash == finding["content_hash"]
    )
    packed = broadcast_if_small(findings).select(struct("*").alias(name))
    return (
        docs.join(packed, same, "left").withColumns(dict(columns(finding))).drop(name)
    )


def without_positions(items: Column, positions: Column) -> Column:
    """A non-empty array without the elements at some positions (from 0), in linear time."""

    def rest(computed: Column) -> Column:
        everywhere = sequence(lit(0), array_size(computed) - 1)
        return transform(
            array_except(everywhere, positions), lambda at: get(computed, at)
        )

    # Bound to a lambda variable, `items` is computed once per row instead of once per element.
    return transform(array(items), rest)[0]
