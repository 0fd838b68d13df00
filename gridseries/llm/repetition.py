"""Repetition-based quality filters, computed from a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from gridseries.llm.batches import WHITESPACE, Columns, apply_text_udf, split_words
from gridseries.llm.suffix_array import suffix_and_lcp_arrays

# Markup and decorative characters that carry no content.
SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 3

# Removing whitespace and UTF-8 continuation bytes leaves one byte per word character.
_NON_WORD_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long, spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds, as word counts or percentages. A text exactly at a threshold passes."""

    min_words: int = 50
    max_phrase_percent: float = 50
    min_repeat_words: int = 5
    max_covered_percent: float = 30
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and a `kept` flag for each document, without a shuffle.

    Words are whitespace-delimited and compared exactly. A repeat is a word sequence that occurs at
    least twice in the same text. Occurrences may overlap, and the first one is also counted.

    - `n_words`, `word_chars`, `n_symbols`, and `n_dup_lines` (duplicates of earlier non-blank lines).
    - `n_repeat_words`: number of words in repeats of at least `PHRASE_WORDS` words.
    - `spans`: the union of maximal repeats of at least `min_repeat_words` words, as word offsets
      [`start`, `stop`). `covered_words` and `covered_fraction` give their total size.
    - `longest_repeat`: length of the longest repeat, in words.
    - `base_failed`: the text has too few words, or too many words in repeated phrases.
    - `kept`: the base checks pass, and coverage and longest repeat are both within their thresholds.

    Returns one row per input row. Null and empty texts get 0 for every metric and are not kept.
    """
    metrics = apply_text_udf(
        docs.sparkSession,
        lambda texts: _compute_repetition_metrics(texts, rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    within_limits = (
        100 * col("covered_words") <= rules.max_covered_percent * n_words
    ) & (col("longest_repeat") <= rules.max_repeat_words)
    return (
        docs.select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .withColumns(
            {
                "covered_fraction": col("covered_words") / greatest(n_words, lit(1)),
                "base_failed": base_failed,
                "kept": ~base_failed & within_limits,
            }
        )
    )


def _compute_repetition_metrics(texts: list[bytes], min_repeat_words: int) -> Columns:
    symbols, n_words = _encode_symbols(texts)
    text_starts = np.cumsum(n_words + 1) - n_words - 1
    repeat_lengths = _repeat_lengths(symbols)
    is_covered = _repeat_coverage_mask(repeat_lengths, min_repeat_words)
    return {
        "n_words": n_words,
        "word_chars": [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": np.add.reduceat(
            _repeat_coverage_mask(repeat_lengths, PHRASE_WORDS),
            text_starts,
            dtype=np.int64,
        ),
        "covered_words": np.add.reduceat(is_covered, text_starts, dtype=np.int64),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, text_starts),
        "spans": _mask_to_spans(is_covered, text_starts),
    }


def _encode_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as one integer sequence, with a disjoint alphabet and end sentinel per text."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    n_words = np.bincount(words.owners, minlength=len(texts))
    symbols = np.repeat(
        np.arange(len(texts)) * (len(encoded.dictionary) + 1), n_words + 1
    )
    symbols[np.arange(len(words.owners)) + words.owners] += (
        encoded.indices.to_numpy() + 1
    )
    return symbols, n_words


def _repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each position.

    This is the depth of the innermost LCP interval containing the suffix, i.e. the larger of its
    LCP values with its two neighbours in the suffix array.
    """
    suffix_array, lcp = suffix_and_lcp_arrays(symbols)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.r_[lcp[1:], 0])
    return lengths


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the positions inside a maximal repeat of at least `min_words` words."""
    positions = np.arange(len(repeat_lengths))
    extends_left = np.r_[False, repeat_lengths[:-1] > repeat_lengths[1:]]
    stops = np.where(
        (repeat_lengths >= min_words) & ~extends_left, positions + repeat_lengths, 0
    )
    return np.maximum.accumulate(stops) > positions


def _mask_to_spans(is_covered: np.ndarray, text_starts: np.ndarray) -> pa.Array:
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    offsets = text_starts[np.searchsorted(text_starts, starts, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - offsets, stops - offsets], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.r_[np.searchsorted(starts, text_starts), len(starts)], spans
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
