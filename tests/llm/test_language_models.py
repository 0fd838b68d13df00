"""Tests for the unigram and context-tree models against textbook reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from gridseries.llm import queries
from gridseries.llm.context_tree import context_tree_scores
from gridseries.llm.unigram import unigram_scores
from tests.llm.corpus import (
    make_corpus_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

ROWS = [
    *make_edge_case_rows(long_words=400),
    (31, "abab abab abab"),
    (32, "abab cdcd " * 40),
]


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 3 != 1


def tokenize(text):
    return [*split_words(lowercase_ascii(text)), None]


def fit_reference_unigram(training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log10_prob = sum(
            math.log10((count + 0.1) / denominator) for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            counts.total(),
            log10_prob,
        )

    return score


class ReferenceContextTree:
    """Sequential context-tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability (Pw) after the update to
    its value before the update.
    """

    def __init__(self, depth):
        self.depth = depth
        # Per node: zero count, one count, log Pe, log Pw, and the sum of the children's log Pw.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def read(self, text, learn):
        data = (
            b"\xff" * self.depth
            + " ".join(split_words(lowercase_ascii(text))).encode()
            + b"\xff"
        )
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for n in range(8):
                log_prob += self.step(
                    bits[:n], data[pos - self.depth : pos], int(bits[n]), learn
                )
        return len(data) - self.depth, log_prob / math.log(10)

    def step(self, bit_prefix, context, bit, learn):
        log_pw_delta = 0.0
        for start in range(self.depth + 1):
            zeros, ones, log_pe, prev_log_pw, children_log_pw = self.nodes[
                bit_prefix, context[start:]
            ]
            log_pe += math.log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
            children_log_pw += log_pw_delta
            log_pw = (
                np.logaddexp(log_pe, children_log_pw) - math.log(2) if start else log_pe
            )
            log_pw_delta = log_pw - prev_log_pw
            if learn:
                counts = zeros + 1 - bit, ones + bit
                self.nodes[bit_prefix, context[start:]] = (
                    *counts,
                    log_pe,
                    log_pw,
                    children_log_pw,
                )
        return log_pw_delta


def assert_scores(actual_df, score_fn):
    """Assert that each distinct row of ROWS yields `(doc_id, copies, *score_fn(text))`."""
    expected = [
        (doc_id, copies, *score_fn(text))
        for (doc_id, text), copies in Counter(ROWS).items()
    ]
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: repr(row[:3]))
        for rows in (actual_df.collect(), expected)
    )
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    np.testing.assert_allclose(
        [row[3:] for row in actual_rows], [row[3:] for row in expected_rows], rtol=1e-9
    )


@pytest.mark.parametrize("head_bytes", [0, 3000, 1 << 20])
def test_unigram_scores_are_independent_of_broadcast_size(head_bytes):
    docs_df = with_conflicting_columns(make_corpus_df(ROWS))
    scores_df = unigram_scores(
        docs_df, pmod("doc_id", lit(3)) != 1, head_bytes=head_bytes
    )
    reference_scorer = fit_reference_unigram(
        text for doc_id, text in ROWS if is_training_doc(doc_id)
    )
    assert_scores(scores_df.drop("content_hash"), reference_scorer)


@pytest.mark.parametrize(
    ("depth", "head_bytes"), [(0, 99), (2, 0), (4, 5000), (6, 1 << 20)]
)
def test_count_based_context_tree_matches_sequential_weighting(depth, head_bytes):
    tree = ReferenceContextTree(depth)
    for doc_id, text in ROWS:
        if is_training_doc(doc_id):
            tree.read(text, learn=True)
    docs_df = with_conflicting_columns(make_corpus_df(ROWS))
    scores_df = context_tree_scores(
        docs_df, pmod("doc_id", lit(3)) != 1, depth, head_bytes
    )
    actual_df = scores_df.select("doc_id", "copies", "n_bytes", "log10_probability")
    assert_scores(actual_df, lambda text: tree.read(text, learn=False))


def test_untrained_models_assign_uniform_probabilities_on_long_text():
    text = generate_text("long", 450_000)
    row = context_tree_scores(make_corpus_df([(1, text)]), lit(False)).first()
    assert (row.n_bytes, row.bits_per_byte) == (len(text) + 1, pytest.approx(8))
    row = unigram_scores(make_corpus_df([(1, text)]), lit(False)).first()
    assert (row.n_tokens, row.n_known, row.log10_probability) == (450_001, 0, 0)


def test_empty_corpus_returns_no_scores():
    for score_fn in (unigram_scores, context_tree_scores):
        assert score_fn(make_corpus_df([]), lit(True)).count() == 0


def test_query_holds_out_ten_percent_with_low_bits_per_byte(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference_scorer = fit_reference_unigram(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (row.doc_id in held_out_ids) and row.score < 0
        unigram_metrics = row.n_tokens, row.n_known, row.train_tokens, row.base_score
        assert unigram_metrics == pytest.approx(
            reference_scorer(texts[row.doc_id]), rel=1e-9
        )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
