"""A quality classifier based on supervised subword embeddings.

Each text is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a
softmax layer maps that mean to class probabilities (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). The model is trained by stochastic gradient descent on a bounded sample. Scoring takes one
pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from barloom.llm.texts import (
    Words,
    hash_strings,
    dictionary_encode,
    per_text,
    slice_by_bytes,
)
from barloom.llm.training import (
    SampleBounds,
    hash_to_bucket,
    combine_hashes,
    collect_labelled_sample,
    sigmoid,
)

# All bigrams that repeat a word share this hash, so the repetition signal generalises to unseen words.
_REPEATED_WORD_HASH = np.uint64(1)


@dataclass(frozen=True)
class SubwordSettings:
    """Model shape (``2 ** bucket_bits`` embeddings of size ``dimensions``) and training hyperparameters."""

    bucket_bits: int = 18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (3, 4)
    epochs: int = 5
    min_steps: int = 10_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: one embedding per hash bucket, plus the output weights and biases of the two classes."""

    settings: SubwordSettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null and blank texts are scored from the biases only."""
        # Averaging commutes with the output layer, so tasks need only one scalar per bucket.
        margins = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])
        settings = self.settings

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(Subwords(texts, settings).means(margins) + intercept)
            )

        return per_text(predict_proba, text, "double")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    bounds: SampleBounds = SampleBounds(),
) -> QualityClassifier:
    """Train a model on a sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label), limited by ``bounds``.

    Other columns are ignored; see ``collect_labelled_sample`` for null and duplicate handling. Training is
    deterministic for the same rows. If there is no labelled text, every score is 0.5.
    """
    return fit_subword_model(*collect_labelled_sample(docs, labels, bounds), settings)


def fit_subword_model(
    texts: pa.Array, labels: np.ndarray, settings: SubwordSettings
) -> QualityClassifier:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = [
        bag
        for chunk in slice_by_bytes(texts, 1 << 17)
        for bag in Subwords(texts[chunk], settings).bags()
    ]
    epochs = max(settings.epochs, -(-settings.min_steps // len(bags))) if bags else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(bags))]
    for step, index in enumerate(order):
        buckets, freqs = bags[index]
        bag_embeddings = embeddings.take(buckets, axis=0)
        hidden = freqs @ bag_embeddings
        logits = hidden @ output_weights + bias
        grad = np.exp(logits - logits.max())
        grad /= grad.sum()
        grad[labels[index]] -= 1
        grad *= settings.learning_rate * (1 - step / len(order))
        # Divide by the sum of squared frequencies so the mean embedding's step size is independent of text length.
        embeddings[buckets] = bag_embeddings - np.outer(
            freqs / (freqs @ freqs or 1), output_weights @ grad
        )
        output_weights -= np.outer(hidden, grad)
        bias -= grad
    return QualityClassifier(settings, embeddings, output_weights, bias)


class Subwords:
    """Hashed features for a batch of texts. Subword features are extracted only once per distinct word."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings):
        self.bits = settings.bucket_bits
        self.words = Words.of(texts)
        self.codes, vocabulary = dictionary_encode(self.words.values)
        hashes = hash_strings(vocabulary)
        features = [
            (np.arange(len(hashes)), hashes),
            *_character_ngrams(vocabulary, settings.ngram_sizes),
        ]
        self.feature_codes = np.concatenate([codes for codes, _ in features])
        self.feature_buckets = hash_to_bucket(
            np.concatenate([hashed for _, hashed in features]), self.bits
        )
        self.features_per_code = np.bincount(self.feature_codes)

        starts = self.words.window_starts(2)
        first = self.codes[starts]
        second = self.codes[starts + 1]
        bigram_hashes = np.where(
            first == second,
            _REPEATED_WORD_HASH,
            combine_hashes(hashes[first], hashes[second]),
        )
        self.pair_owners, self.pair_buckets = self.words.owners[starts], hash_to_bucket(
            bigram_hashes, self.bits
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features, or 0 for a text with no features."""
        word_sums = np.bincount(self.feature_codes, bucket_values[self.feature_buckets])
        bigram_sums = np.bincount(
            self.pair_owners, bucket_values[self.pair_buckets], self.words.texts
        )
        counts = self.words.totals(self.features_per_code[self.codes]) + np.maximum(
            self.words.totals() - 1, 0
        )
        return (self.words.totals(word_sums[self.codes]) + bigram_sums) / np.maximum(
            counts, 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        buckets_by_code = self.feature_buckets[
            np.argsort(self.feature_codes, kind="stable")
        ]
        word_buckets = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(self.features_per_code)), buckets_by_code
        )
        buckets = np.append(
            word_buckets.take(self.codes).flatten().to_numpy(), self.pair_buckets
        )
        text_idx = np.append(
            np.repeat(self.words.owners, self.features_per_code[self.codes]),
            self.pair_owners,
        )
        keys, counts = np.unique(text_idx << self.bits | buckets, return_counts=True)
        for start, end in pairwise(
            np.searchsorted(keys >> self.bits, np.arange(self.words.texts + 1))
        ):
            freqs = counts[start:end] / counts[start:end].sum()
            yield (keys[start:end] % (1 << self.bits)).astype(np.int32), freqs.astype(
                np.float32
            )


def _character_ngrams(
    vocabulary: pa.Array, sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word codes, hashes) for the character n-grams of each size. Spaces mark both word boundaries."""
    codes = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 2
    )
    padded = f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} "
    characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32)[
        : len(codes)
    ].astype(np.uint64)
    hashes = np.ones(len(characters), np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        last_chars = characters[size - 1 :]
        hashes = combine_hashes(hashes[: len(last_chars)], last_chars)
        if size in sizes:
            within_word = codes[: len(last_chars)] == codes[size - 1 :]
            yield codes[size - 1 :][within_word], hashes[within_word]
