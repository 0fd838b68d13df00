"""Finds and removes passages of test sets in training texts, with built-in functions only.

Texts are compared as words: A-Z is lower-cased, and every ASCII character other than a letter or a
digit separates words. The distinct word windows of the benchmark are broadcast as a hash set, so
the corpus is scanned where it lies and only verified hits are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gridseries.llm.findings import annotate_documents, without_positions
from gridseries.operators.skew import BROADCAST_BYTES_CONF, FIELD_BYTES, limit
from gridseries.session import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Java matches named classes several times faster than a negated list of the separators' ranges.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]*"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: float = CONTAMINATED_PERCENT,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Add to every document what it shares with the `benchmark` items `(item_id, text)`.

    A window is `window_words` consecutive words of an item, or the whole of a shorter item. A
    document's word is hit if it lies inside an occurrence of a window. The added columns are
    `n_words`, `n_hit`, `spans` (the runs of hit words, from `start` up to `stop`, counted from 0),
    `item_ids` (sorted), and `contaminated`: there are hits, and they make up `contaminated_percent`
    of the words or more.

    A null or empty text has no words, on either side. Repeated items count once, and repeated
    documents each get the same result. An item with a null id hits but is not listed.

    A window set larger than `shard_bytes` (by default the session's broadcast limit) is broadcast
    in shards of about that size, one scan of the corpus after the other.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shards = _shard_count(windows, shard_bytes)
    hits = reduce(
        DataFrame.unionByName,
        (
            materialize(
                _find_window_matches(
                    docs, windows.filter(pmod("window_hash", lit(shards)) == shard)
                )
            )
            for shard in range(shards)
        ),
    )

    def merged(name: str) -> Column:
        return array_sort(array_distinct(flatten(collect_list(name)))).alias(name)

    findings = hits.groupBy("doc_id", "content_hash").agg(
        merged("positions"), merged("item_ids")
    )

    def verdict(finding: Column) -> dict[str, Column]:
        positions = coalesce(finding["positions"], array())
        following = transform(positions, lambda position: position + 1)
        n_words = zeroifnull(regexp_count("text", lit(_WORD))).cast("long")
        n_hit = array_size(positions).cast("long")
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "spans": zip_with(
                array_except(positions, following),
                array_except(following, positions),
                lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
            ),
            "item_ids": coalesce(finding["item_ids"], array()),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= contaminated_percent * n_words),
        }

    return annotate_documents(docs, xxhash64("text"), findings, verdict)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that `mark_contamination` does not call contaminated, unchanged."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("document"))
    marked = mark_contamination(wrapped, benchmark, **settings)
    return marked.filter(~col("contaminated")).select("document.*")


def remove_contaminated_spans(marked: DataFrame) -> DataFrame:
    """Cut the `spans` out of each marked `text`: every hit word, with the separators after it."""
    lead = regexp_extract("text", f"^{_SEPARATORS}", 0)
    words = regexp_extract_all("text", lit(_WORD + _SEPARATORS), 0)
    hit = flatten(
        transform("spans", lambda span: sequence(span["start"], span["stop"] - 1))
    )
    rest = concat(lead, array_join(without_positions(words, hit), ""))
    has_hits = array_size("spans") > 0
    return marked.withColumn("text", when(has_hits, rest).otherwise(col("text")))


def _extract_words() -> Column:
    lowered = translate("text", ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows, each with its hash and the items that have it."""
    count = array_size("words")
    starts = sequence(lit(1), greatest(count - window_words + 1, lit(1)))
    return (
        benchmark.select("item_id", _extract_words())
        .filter(count > 0)
        .select("item_id", "words", explode(starts).alias("start"))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("window_hash", xxhash64("window"))
    )


def _shard_count(windows: DataFrame, shard_bytes: int | None) -> int:
    fields = array_size("window") + array_size("item_ids") + len(windows.columns)
    row_bytes = octet_length(array_join("window", "")) + FIELD_BYTES * fields
    total = windows.agg(F.sum(row_bytes)).first()[0] or 1
    return math.ceil(
        total
        / (shard_bytes or limit(windows.sparkSession, BROADCAST_BYTES_CONF) or total)
    )


def _find_window_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document with a hit: the `positions` of its hit words, and the `item_ids`."""
    # A word tells which window lengths can begin with it. Most words begin none.
    openings = windows.select(
        col("window")[0].alias("word"), array_size("window").alias("length")
    ).distinct()
    candidate = F.slice("words", col("start") + 1, col("length"))
    covered = sequence("start", col("start") + col("length") - 1)
    # Not written as an equality, the check follows the probe instead of joining its key.
    verified = array_contains(array("window"), candidate)
    return (
        docs.select("doc_id", xxhash64("text").alias("content_hash"), _extract_words())
        # An inner explode would make the optimizer split each text again, to test for no words.
        .select("*", posexplode_outer("words").alias("start", "word"))
        .join(broadcast(openings), "word")
        .join(
            broadcast(windows), (xxhash64(candidate) == col("window_hash")) & verified
        )
        .select(
            "doc_id", "content_hash", "item_ids", explode(covered).alias("position")
        )
        .groupBy("doc_id", "content_hash")
        .agg(
            collect_set("position").alias("positions"),
            array_distinct(flatten(collect_set("item_ids"))).alias("item_ids"),
        )
    )
