"""Tests for suffix arrays and repetition rules against brute-force reference implementations."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gridseries.llm import queries
from gridseries.llm.repetition import RepetitionRules, evaluate_repetition
from gridseries.llm.suffix_array import suffix_and_lcp_arrays
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions(words, 3)),
    )


@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp_array = suffix_and_lcp_arrays(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp_array) == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_counts_match_brute_force_on_edge_cases_with_conflicting_columns():
    rows = make_edge_case_rows(long_words=450_000)
    actual_df = evaluate_repetition(
        with_conflicting_columns(make_corpus_df(rows))
    ).select("doc_id", *COUNT_COLUMNS)
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert evaluate_repetition(make_corpus_df([])).count() == 0


def test_spans_and_longest_repeats_match_brute_force():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abc"), size)) for size in range(0, 120, 3)]
    for row in evaluate_repetition(make_corpus_df(enumerate(texts))).collect():
        words = split_words(texts[row.doc_id])
        covered_positions = [
            pos for start, stop in row.spans for pos in range(start, stop)
        ]
        assert covered_positions == sorted(repeated_positions(words, 5))
        assert row.covered_words == len(covered_positions)
        repeat_lengths = [
            length
            for length in range(1, len(words))
            if repeated_positions(words, length)
        ]
        assert row.longest_repeat == max(repeat_lengths, default=0)


def test_thresholds_accept_boundary_values_and_reject_beyond_them():
    def make_text_with_repeat(repeat_length, n_words):
        passage = " ".join(f"r{n}" for n in range(repeat_length))
        return " ".join(
            [passage, *(f"w{n}" for n in range(n_words - 2 * repeat_length)), passage]
        )

    cases = {
        generate_text(1, 49): (True, False),
        generate_text(1, 50): (False, True),
        make_text_with_repeat(15, 100): (False, True),
        make_text_with_repeat(16, 100): (False, False),
        make_text_with_repeat(25, 100): (False, False),
        make_text_with_repeat(26, 100): (True, False),
        make_text_with_repeat(RepetitionRules().max_repeat_words, 5000): (False, True),
        make_text_with_repeat(RepetitionRules().max_repeat_words + 1, 5000): (
            False,
            False,
        ),
    }
    actual_df = (
        evaluate_repetition(make_corpus_df(enumerate(cases)))
        .sort("doc_id")
        .select("base_failed", "kept")
    )
    assert list(map(tuple, actual_df.collect())) == list(cases.values())


def test_query_counts_match_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir).collect()
    actual_df = queries.repetition_rules(spark, sample_dir).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (doc.doc_id, *reference_counts(doc.text)) for doc in docs
    )
