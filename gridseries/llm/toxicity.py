"""Toxicity scoring with ordinal regression on word and word-stem counts.

There is no built-in word list. Spark selects the terms associated with toxic labels, and the
regression learns their weights. A term can only increase a grade. Occurrences are upweighted in
short texts but never count for less than one, so benign padding cannot mask an abusive passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, struct, when

from gridseries.llm.batches import (
    Columns,
    map_batches,
    apply_text_udf,
    concat_ranges,
    split_words,
    text_bytes,
    text_chunks,
)
from gridseries.llm.labelled import sample_labelled_documents
from gridseries.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from gridseries.llm.runtime import checkpoint_to_parquet

# Above this expected grade, a text is closer to the lowest toxic grade than to the clean grade.
MAX_SEVERITY = 0.5

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Text length, in words, at which each occurrence has a weight of 2.
_SHORT_TEXT_WORDS = 200
# Maps every non-alphanumeric ASCII character to a space.
_SEPARATOR_TRANSLATION = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training uses at most `max_rows` labelled texts and the `max_terms` terms most strongly
    associated with toxicity, each with a G statistic of at least `min_evidence`. `penalty` is the
    L1 (lasso) penalty. Binary labels are refined into `toxic_grades` grades above 0.
    """

    max_rows: int = 20_000
    max_terms: int = 1000
    min_evidence: float = 10.0
    penalty: float = 0.3
    toxic_grades: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary (stems end in `-`) and an ordinal regression on its log-scaled term counts."""

    terms: list[str]
    regression: OrdinalModel

    def exceeding(self, texts: list[bytes]) -> np.ndarray:
        """Return P(grade > k) for each text and each k, starting at 0."""
        features, _ = _extract_features(texts, self.terms)
        return self.regression.exceeding(features)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model to the grades 0 (clean), 1, ... in `label_col` of `labels`, keyed by `doc_id`.

    For binary labels, an initial fit scores the amount of toxic wording in each positive text.
    The positive texts are then binned by that score into equally sized grades.

    The training data comes from `sample_labelled_documents`, deduplicated by text with the highest
    grade kept. If no term separates toxic from clean examples (e.g. there are no examples), the
    model classifies every text as clean.
    """
    sample = checkpoint_to_parquet(
        sample_labelled_documents(docs, labels, label_col, settings.max_rows)
        .groupBy(text_bytes())
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.max("label").alias("grade")
        ),
        "graded-sample",
    )
    grade_table = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    doc_ids = grade_table["doc_id"].to_numpy()
    grades = grade_table["grade"].to_numpy()
    if (grades < 0).any():
        raise ValueError("grades must not be negative")
    has_both_classes = grades.any() and not grades.all()
    terms = (
        _select_toxic_terms(sample, float(np.mean(grades > 0)), settings)
        if has_both_classes
        else []
    )
    if not terms:
        return ToxicityModel([], OrdinalModel(np.zeros(0), np.array([np.inf])))

    features = _build_feature_matrix(sample, doc_ids, terms)
    regression = fit_ordinal(features, grades, settings.penalty)
    if grades.max() == 1 and settings.toxic_grades > 1:
        grades = _ranked_grades(
            grades, features.times(regression.weights), settings.toxic_grades
        )
        # Terms with no weight in the binary fit must not be used to predict severity.
        values = features.values * (regression.weights > 0)[features.columns]
        regression = fit_ordinal(
            features._replace(values=values), grades, settings.penalty
        )
    return ToxicityModel(terms, regression)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Add `expected_severity`, the most likely `grade`, and `toxic` (severity > `max_severity`).

    Reads only `text` and requires no shuffle. Null and empty texts get the lowest score, like any
    text containing none of the model's terms. Ties between grades resolve to the lower grade.
    """

    def predict_severity(texts: list[bytes]) -> Columns:
        exceedance_probs = model.exceeding(texts)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        return {
            "expected_severity": exceedance_probs.sum(axis=1),
            "grade": grade_probs.argmax(axis=1),
        }

    prediction = apply_text_udf(
        docs.sparkSession, predict_severity, "expected_severity double, grade int"
    )
    return docs.withColumn("grade", prediction).withColumns(
        {
            "expected_severity": col("grade.expected_severity"),
            "toxic": col("grade.expected_severity") > max_severity,
            "grade": col("grade.grade"),
        }
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Filter out documents that `score_toxicity` flags as toxic, leaving the rest unchanged."""
    wrapped = docs.select("text", struct("*").alias("document"))
    return (
        score_toxicity(wrapped, model, max_severity)
        .filter(~col("toxic"))
        .select("document.*")
    )


def _extract_features(
    texts: list[bytes], vocabulary: list[str] | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return log-scaled term counts per text and the terms, limited to `vocabulary` if given."""
    tokens = split_words(
        [
            t.decode(errors="replace").encode().translate(_SEPARATOR_TRANSLATION)
            for t in texts
        ]
    )
    encoded = tokens.values.view(pa.string()).dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary)
    token_word_ids = encoded.indices.to_numpy()

    forms = [words]
    form_word_ids = [np.arange(len(words))]
    lengths = pc.utf8_length(words).to_numpy()
    for length in _STEM_LENGTHS:
        longer_word_ids = np.flatnonzero(lengths > length)
        stems = pc.utf8_slice_codeunits(words.take(longer_word_ids), 0, length)
        forms.append(pc.binary_join_element_wise(stems, "-", ""))
        form_word_ids.append(longer_word_ids)
    forms = pa.concat_arrays(forms)
    form_word_ids = np.concatenate(form_word_ids)
    terms = forms.unique() if vocabulary is None else pa.array(vocabulary, pa.string())
    form_term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()

    form_word_ids = form_word_ids[form_term_ids >= 0]
    form_term_ids = form_term_ids[form_term_ids >= 0]
    terms_by_word = form_term_ids[np.argsort(form_word_ids, kind="stable")]
    terms_per_word = np.bincount(form_word_ids, minlength=len(words))
    offsets = (np.cumsum(terms_per_word) - terms_per_word)[token_word_ids]
    terms_per_token = terms_per_word[token_word_ids]
    flat_indices = terms_by_word[concat_ranges(offsets, terms_per_token)].astype(
        np.int64
    ) * len(texts)
    flat_indices, counts = np.unique(
        flat_indices + np.repeat(tokens.owners, terms_per_token), return_counts=True
    )
    columns, rows = np.divmod(flat_indices, len(texts))
    values = np.log1p(
        counts * (1 + _SHORT_TEXT_WORDS / np.bincount(tokens.owners)[rows])
    )
    return SparseRows(rows, columns, values, (len(texts), len(terms))), terms


def _select_toxic_terms(
    sample: DataFrame, toxic_rate: float, settings: ToxicitySettings
) -> list[str]:
    """Return the terms most overrepresented in toxic texts, ranked by G statistic."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_chunks(batch["text"]):
                features, terms = _extract_features(texts)
                is_toxic = batch["grade"][rows].to_numpy()[features.rows] > 0
                toxic_counts = np.bincount(
                    features.columns[is_toxic], minlength=len(terms)
                )
                yield {
                    "term": terms,
                    "texts": np.bincount(features.columns),
                    "toxic": toxic_counts,
                }

    def g_test_component(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (n_texts * expected_rate))
        ).otherwise(0)

    n_texts, n_toxic = F.sum("texts"), F.sum("toxic")
    g_statistic = 2 * (
        g_test_component(n_toxic, toxic_rate)
        + g_test_component(n_texts - n_toxic, 1 - toxic_rate)
    )
    top_terms = (
        map_batches(
            sample, count_document_frequencies, "term string, texts long, toxic long"
        )
        .groupBy("term")
        .agg(when(n_toxic > n_texts * toxic_rate, g_statistic).alias("evidence"))
        .filter(col("evidence") >= settings.min_evidence)
        .orderBy(desc("evidence"), "term")
        .take(settings.max_terms)
    )
    return [row.term for row in top_terms]


def _build_feature_matrix(
    sample: DataFrame, doc_ids: np.ndarray, terms: list[str]
) -> SparseRows:
    """Build the sample's sparse feature matrix, with one row per ID in the sorted `doc_ids`."""

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_chunks(batch["text"]):
                features, _ = _extract_features(texts, terms)
                entry_doc_ids = batch["doc_id"][rows].take(features.rows)
                yield {
                    "doc_id": entry_doc_ids,
                    "term": features.columns,
                    "value": features.values,
                }

    entries = map_batches(
        sample, extract_entries, "doc_id long, term int, value double"
    ).toArrow()
    entries = entries.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    entry_doc_ids, columns, values = (column.to_numpy() for column in entries.columns)
    return SparseRows(
        np.searchsorted(doc_ids, entry_doc_ids),
        columns,
        values,
        (len(doc_ids), len(terms)),
    )


def _ranked_grades(
    binary_labels: np.ndarray, scores: np.ndarray, toxic_grades: int
) -> np.ndarray:
    bin_edges = np.quantile(
        scores[binary_labels > 0], np.arange(1, toxic_grades) / toxic_grades
    )
    return binary_labels * (1 + np.searchsorted(np.unique(bin_edges), scores))
