"""A text classifier on averaged subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Words, word bigrams and each word's character n-grams are hashed into a single embedding table. A
word is represented by the mean of its own embedding and its n-gram embeddings, and a document by
the weighted mean of its word and bigram vectors. A softmax layer classifies the document vector.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridseries.llm.batches import Columns, apply_text_udf, split_words
from gridseries.llm.labelled import sample_labelled_documents

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters. Training uses at most `max_rows` labelled texts."""

    max_rows: int = 4000
    bucket_bits: int = 18
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    pair_weight: float = 0.3
    steps: int = 16_000
    embedding_rate: float = 50.0
    output_rate: float = 0.01
    seed: int = 7


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained subword classifier.

    `embeddings` has one row per hash bucket; `output` and `bias` have one column per label.
    """

    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities of shape (n_texts, n_labels). Texts with no words use only the bias."""
        features = _extract_features(texts, self.settings)
        total_weights = features.sum_per_text(np.ones(len(self.embeddings)))
        # The output layer is linear, so it can be applied before averaging.
        logit_sums = [
            features.sum_per_text(logits)
            for logits in (self.embeddings @ self.output).T.copy()
        ]
        return _softmax(
            (np.array(logit_sums) / np.maximum(total_weights, 1)).T + self.bias
        )


def fit_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordClassifier:
    """Train a classifier on the labels (0, 1, ...) in `labels_df[label_col]`, keyed by `doc_id`.

    Executors convert the output of `sample_labelled_documents` to hash bucket weights, then the
    driver runs stochastic gradient descent on them. With no labelled texts, the model always
    predicts equal probabilities for labels 0 and 1.
    """

    def featurize(texts: list[bytes]) -> Columns:
        buckets, weights = zip(
            *(_extract_features([text], settings).shares() for text in texts)
        )
        return {
            "buckets": [x.tobytes() for x in buckets],
            "shares": [x.tobytes() for x in weights],
        }

    features = apply_text_udf(
        docs.sparkSession, featurize, "buckets binary, shares binary"
    ).alias("bag")
    sample_df = sample_labelled_documents(docs, labels_df, label_col, settings.max_rows)
    rows = sample_df.select("doc_id", "label", features).collect()
    examples = [
        _Example(
            np.frombuffer(buckets, np.int32), np.frombuffer(weights, np.float32), label
        )
        for _, label, (buckets, weights) in sorted(rows)
    ]
    return _train_sgd(examples, settings)


def score_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Reads only `text` and requires no shuffle. All null and empty texts get the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scores = apply_text_udf(
        docs.sparkSession,
        lambda texts: {"p": broadcast_model.value.probabilities(texts)[:, 1]},
        "p double",
    )
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", scores["p"]).withColumn("predicted", predicted)


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    label: int


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Subword buckets are stored once per distinct word."""

    n_texts: int
    token_words: np.ndarray
    token_texts: np.ndarray
    subword_buckets: np.ndarray
    subword_words: np.ndarray
    pair_buckets: np.ndarray
    pair_texts: np.ndarray
    pair_weight: float

    def sum_per_text(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of `bucket_values` over each text's words and bigrams."""
        word_values = np.bincount(
            self.subword_words, bucket_values[self.subword_buckets]
        )
        word_values = word_values / np.bincount(self.subword_words)
        word_sums = np.bincount(
            self.token_texts, word_values[self.token_words], self.n_texts
        )
        bigram_sums = np.bincount(
            self.pair_texts, bucket_values[self.pair_buckets], self.n_texts
        )
        return word_sums + self.pair_weight * bigram_sums

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their weights, normalized to sum to 1."""
        word_weights = np.bincount(self.token_words) / np.bincount(self.subword_words)
        bigram_weights = np.full(len(self.pair_buckets), self.pair_weight)
        weights = np.r_[word_weights[self.subword_words], bigram_weights]
        buckets, inverse = np.unique(
            np.r_[self.subword_buckets, self.pair_buckets], return_inverse=True
        )
        return buckets.astype(np.int32), (
            np.bincount(inverse, weights) / weights.sum()
        ).astype(np.float32)


def _extract_features(texts: list[bytes], settings: SubwordSettings) -> _Features:
    def hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (
            hashes * _HASH_MULTIPLIER >> np.uint64(64 - settings.bucket_bits)
        ).astype(np.int64)

    tokens = split_words(texts)
    encoded = tokens.values.dictionary_encode()
    words = encoded.dictionary.to_pylist()
    token_words = encoded.indices.to_numpy()
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))

    # Use spaces as word boundary markers, since words never contain them.
    padded_words = [f" {word.decode(errors='replace')} " for word in words]
    code_points = np.frombuffer(
        "".join(padded_words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_to_word = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, padded_words), np.int64)
    )
    hashes = [word_hashes]
    word_indices = [np.arange(len(words))]
    rolling_hashes = code_points
    for length in range(1, max(settings.gram_lengths) + 1):
        if length in settings.gram_lengths:
            within_bounds = (
                char_to_word[: len(rolling_hashes)] == char_to_word[length - 1 :]
            )
            hashes.append(rolling_hashes[within_bounds])
            word_indices.append(char_to_word[: len(rolling_hashes)][within_bounds])
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + code_points[length:]

    # A bigram's hash is the difference of its word hashes, so all bigrams that repeat a word share
    # one embedding, even for out-of-vocabulary words.
    bigram_hashes = np.diff(word_hashes[token_words])
    within_bounds = np.diff(tokens.owners) == 0
    return _Features(
        len(texts),
        token_words,
        tokens.owners,
        hash_to_buckets(np.concatenate(hashes)),
        np.concatenate(word_indices),
        hash_to_buckets(bigram_hashes[within_bounds]),
        tokens.owners[1:][within_bounds],
        settings.pair_weight,
    )


def _train_sgd(
    examples: list[_Example], settings: SubwordSettings
) -> SubwordClassifier:
    """Run SGD on one random example per step, decaying the learning rates linearly to 0."""
    if any(example.label < 0 for example in examples):
        raise ValueError("labels must not be negative")
    n_labels = max([1, *(example.label for example in examples)]) + 1
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.standard_normal((settings.dimensions, n_labels), np.float32)
    bias = np.zeros(n_labels, np.float32)
    sampled_indices = (
        rng.integers(len(examples), size=settings.steps) if examples else []
    )
    for step, example_index in enumerate(sampled_indices):
        buckets, weights, label = examples[example_index]
        decay = 1 - step / settings.steps
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        error = _softmax(doc_vector @ output + bias)
        error[label] -= 1
        embedding_update = decay * settings.embedding_rate * (output @ error)
        embeddings[buckets] = vectors - np.outer(weights, embedding_update)
        output -= decay * settings.output_rate * np.outer(doc_vector, error)
        bias -= decay * settings.output_rate * error
    return SubwordClassifier(settings, embeddings, output, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
