"""Held-out accuracy tests for the quality and toxicity models. Junk and toxic text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from gridseries.llm import queries
from gridseries.llm.labelled import is_held_out, sample_labelled_documents
from gridseries.llm.ordinal import SparseRows, fit_ordinal
from gridseries.llm.subword_classifier import (
    SubwordSettings,
    fit_classifier,
    score_quality,
)
from gridseries.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tests.made_up import make_df

FAST_SETTINGS = SubwordSettings(steps=2500)


def make_labels_df(pairs):
    return make_df(
        "doc_id long, mark int",
        ({"doc_id": doc_id, "mark": label} for doc_id, label in pairs),
    )


def generate_styled_text(seed, style):
    """Generate text in one of three styles: 0 is uppercase, 1 is plain and 2 repeats each word."""
    words = split_words(generate_text(seed, 40))
    return " ".join(
        [f"{word.upper()}!!", word, f"{word} {word} {word}"][style] for word in words
    )


def generate_toxic_text(seed, grade):
    """Generate text with more insults at higher grades. Insults share a stem but rarely repeat."""
    insults = [
        f"Zorgl{word}!"
        for word in split_words(generate_text((seed, "rude"), [0, 2, 8, 30][grade]))
    ]
    words = split_words(generate_text(seed, 100)) + insults
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def styles(spark):
    docs_df = make_corpus_df(
        [
            *((n, generate_styled_text(n, n % 3)) for n in range(100, 220)),
            *make_edge_case_rows(),
        ]
    )
    labels_df = make_labels_df(
        [*((n, n % 3) for n in range(100, 220)), (-2, 0), (20, 1), (21, 1)]
    )
    return fit_classifier(
        *map(with_conflicting_columns, (docs_df, labels_df)), "mark", FAST_SETTINGS
    )


@pytest.fixture(scope="module")
def severity(spark):
    docs_df = make_corpus_df(
        [
            *((n, generate_toxic_text(n, n % 4)) for n in range(100, 400)),
            *make_edge_case_rows(),
        ]
    )
    labels_df = make_labels_df(
        [*((n, n % 4) for n in range(100, 400)), (-2, 0), (20, 0), (21, 0)]
    )
    return fit_toxicity(*map(with_conflicting_columns, (docs_df, labels_df)), "mark")


def test_sample_is_bounded_deterministic_and_deduplicated_by_id():
    docs_df = make_corpus_df([*((n, "a") for n in range(50)), (1, "b"), (None, "c")])
    labels_df = make_labels_df(
        [*((n, 0) for n in range(40)), (1, 1), (45, None), (None, 1)]
    )
    full_sample = to_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, "mark", 100)
    )
    assert len(full_sample) == 40 and (1, "b", 1) in full_sample
    sample_dfs = [
        sample_labelled_documents(docs_df, labels_df.repartition(n), "mark", 7)
        for n in (1, 5)
    ]
    assert (
        to_sorted_tuples(sample_dfs[0]) == to_sorted_tuples(sample_dfs[1])
        and sample_dfs[0].count() == 7
    )


def test_subword_classifier_predicts_style_on_unseen_words(styles):
    probabilities = styles.probabilities(
        [generate_styled_text(n, n % 3).encode() for n in range(999, 1089)]
    )
    assert probabilities.argmax(axis=1).tolist() == [0, 1, 2] * 30
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_batch_scores_match_single_row_scores_on_edge_cases(styles):
    scored_rows = score_quality(
        with_conflicting_columns(make_corpus_df(make_edge_case_rows())), styles, 0.3
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for row in scored_rows:
        assert row.score == pytest.approx(
            styles.probabilities([(row.text or "").encode()])[0, 1]
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_empty_labels_yield_neutral_quality_score_and_no_toxicity():
    docs_df = make_corpus_df([(1, "Zorgl!")])
    quality_model = fit_classifier(make_corpus_df([]), make_labels_df([]), "mark")
    assert to_sorted_tuples(
        score_quality(docs_df, quality_model).select("score", "predicted")
    ) == [(0.5, 1)]
    toxicity_model = fit_toxicity(docs_df, make_labels_df([]), "mark")
    assert drop_toxic(docs_df, toxicity_model).count() == 1
    assert score_quality(make_corpus_df([]), quality_model).count() == 0
    assert score_toxicity(make_corpus_df([]), toxicity_model).count() == 0


def test_drops_no_documents_without_predictive_terms():
    docs_df = make_corpus_df([(1, "rude"), (2, "ruder"), (3, None)])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, make_labels_df([(1, 1), (2, 1)]), "mark")
        ).count()
        == 3
    )


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3)) * (rng.random((6000, 3)) < 0.6)
    weights = np.array([4.0, 0.0, 2.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=6000))
    model = fit_ordinal(
        SparseRows(*features.nonzero(), features[features > 0], features.shape),
        grades,
        0.1,
    )
    np.testing.assert_allclose(model.weights, weights, atol=0.2)
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.15)


def test_predicts_toxicity_grades_on_held_out_texts(severity):
    held_out_df = make_corpus_df(
        (n, generate_toxic_text(n, n % 4)) for n in range(500, 580)
    )
    rows = score_toxicity(held_out_df, severity).collect()
    assert all(
        row.grade == row.doc_id % 4 and row.toxic == (row.grade > 0) for row in rows
    )
    assert max(abs(row.expected_severity - row.grade) for row in rows) < 0.3


def test_drops_padded_toxic_text_and_preserves_edge_case_rows(severity):
    clean_df = with_conflicting_columns(make_corpus_df(make_edge_case_rows()))
    padded_df = with_conflicting_columns(
        make_corpus_df(
            [(99, f"{generate_text(9, 400_000)} {generate_toxic_text(9, 2)}")]
        )
    )
    assert to_sorted_tuples(
        drop_toxic(clean_df.union(padded_df), severity)
    ) == to_sorted_tuples(clean_df)


def test_quality_query_has_high_recall_on_held_out_labels(spark, larger_dir):
    labels_df = queries.read_table(spark, larger_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, larger_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_binary_labels_yield_four_grades_and_high_held_out_accuracy(spark, larger_dir):
    docs_df, labels_df = (
        queries.read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, labels_df.filter(~is_held_out(5)), "toxic")
    assert (np.diff(model.regression.thresholds) > 0).all()
    held_out_df = labels_df.filter(is_held_out(5)).withColumnRenamed("toxic", "flagged")
    scored_df = score_toxicity(docs_df.join(held_out_df, "doc_id"), model)
    assert scored_df.agg(avg(expr("int(int(toxic) = flagged)"))).first()[0] >= 0.93
    grades_df = queries.toxicity_grades(spark, larger_dir).select("grade").distinct()
    assert to_sorted_tuples(grades_df) == [(0,), (1,), (2,), (3,)]
