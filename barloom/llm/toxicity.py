"""A toxicity classifier regularised to score a sentence the same whichever identity group it mentions.

Abuse often names its target, so a plain classifier learns that the identity term itself is toxic and flags neutral
mentions. Here every labelled sentence with an identity term is paired with copies in which the terms are swapped,
and differences between their logits are penalised (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", 2019).

The model is a sparse logistic regression on binary features: hashed words, word stems and bigrams. Binary
features, unlike term frequencies, do not let a long text dilute an insult. It is fitted on a bounded sample, and
scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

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

# Lower-case identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "nigerian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. ``pairing`` weights the counterfactual penalty (0 disables it), ``sparsity`` the L1 penalty.

    Each step drops a ``dropout`` fraction of a text's features, so that one insult has to be enough to flag it.
    """

    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
    pairing: float = 1.0
    swaps_per_sentence: int = 2
    sparsity: float = 0.3
    dropout: float = 0.4
    stem_lengths: tuple[int, ...] = (4, 5)
    bucket_bits: int = 22
    steps: int = 300
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model: the hash buckets with non-zero weights, those weights, and the bias."""

    settings: ToxicitySettings
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null and blank texts are scored by the bias alone."""
        return per_text(self.probabilities, text, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Score texts that are already in memory."""
        dense_weights = np.zeros(1 << self.settings.bucket_bits, np.float32)
        dense_weights[self.buckets] = self.weights
        text_indices, buckets = _extract_features(texts, self.settings)
        has_weight = dense_weights[buckets] != 0
        matrix = _BinaryFeatureMatrix.of(
            text_indices[has_weight], buckets[has_weight], len(texts)
        )
        return pa.array(sigmoid(matrix.per_text(dense_weights) + self.bias))


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    bounds: SampleBounds = SampleBounds(),
) -> ToxicityClassifier:
    """Fit a model on a sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label), within ``bounds``.

    Other columns are ignored; see ``collect_labelled_sample`` for nulls and duplicates. Training is deterministic.
    Without any labelled text every score is 0.5.
    """
    return fit_paired_model(*collect_labelled_sample(docs, labels, bounds), settings)


def generate_counterfactual_pairs(
    texts: pa.Array, settings: ToxicitySettings
) -> Iterator[tuple[str, str]]:
    """Yield lower-cased (sentence, counterfactual) pairs, swapping identity terms at random within their group."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in settings.identity_terms
        for term in group
    }
    terms_pattern = "|".join(
        re.escape(term) for term, choices in alternatives.items() if choices
    )
    if not terms_pattern:
        return
    term_regex = re.compile(rf"\b(?:{terms_pattern})\b")
    rng = np.random.default_rng(settings.seed)
    for text in texts.filter(
        pc.match_substring_regex(texts, terms_pattern, ignore_case=True)
    ):
        for sentence in filter(
            term_regex.search, _SENTENCE.findall(text.as_py().lower())
        ):
            for _ in range(settings.swaps_per_sentence):
                yield sentence, term_regex.sub(
                    lambda match: rng.choice(alternatives[match[0]]), sentence
                )


def fit_paired_model(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityClassifier:
    """Minimise log loss, squared logit gaps of the counterfactual pairs and the L1 norm using proximal Adam."""
    pairs = (
        list(generate_counterfactual_pairs(texts, settings)) if settings.pairing else []
    )
    sentences = [
        pa.array([pair[side] for pair in pairs], pa.large_string()) for side in (0, 1)
    ]
    buckets, abs_log_odds = _select_candidate_features(
        texts, labels, sentences, settings
    )
    x_docs, x_original, x_swapped = (
        _BinaryFeatureMatrix.among(buckets, text_array, settings)
        for text_array in (texts, *sentences)
    )

    num_rows = max(len(labels), 1)
    # The last parameter is the bias. The least discriminative features get the highest L1 penalty.
    l1_penalty = np.append(settings.sparsity / num_rows / abs_log_odds, 0)
    parameters = np.append(
        np.zeros(len(buckets)), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    momentum = np.zeros_like(parameters)
    variance = 0.0
    rng = np.random.default_rng(settings.seed)
    for step in range(1, settings.steps + 1):
        x_dropout = x_docs.thinned(settings.dropout, rng)
        errors = (
            sigmoid(x_dropout.per_text(parameters) + parameters[-1]) - labels
        ) / num_rows
        logit_gaps = (
            (x_original.per_text(parameters) - x_swapped.per_text(parameters))
            * settings.pairing
            / max(len(pairs), 1)
        )
        gradient_terms = [
            x.per_feature(grad, len(buckets))
            for x, grad in (
                (x_dropout, errors),
                (x_original, logit_gaps),
                (x_swapped, -logit_gaps),
            )
        ]
        gradient = np.append(sum(gradient_terms), errors.sum())
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        step_size = (
            settings.learning_rate
            * (1 - step / settings.steps)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        updated = parameters - step_size * momentum
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityClassifier(
        settings, buckets[nonzero], parameters[nonzero], float(parameters[-1])
    )


def _select_candidate_features(
    texts: pa.Array,
    labels: np.ndarray,
    sentences: list[pa.Array],
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate buckets and each one's absolute smoothed log odds ratio between the classes.

    A candidate occurs in a counterfactual pair, or occurs in two or more texts and at least doubles or halves the odds.
    """
    counts = np.zeros((2, 1 << settings.bucket_bits), np.int32)
    for chunk in slice_by_bytes(texts):
        matrix = _BinaryFeatureMatrix.of(
            *_extract_features(texts[chunk], settings), len(texts[chunk])
        )
        np.add.at(
            counts.ravel(),
            labels[chunk][matrix.owners] * counts.shape[1] + matrix.features,
            np.int32(1),
        )
    in_pairs = np.zeros(counts.shape[1], bool)
    for side in sentences:
        for chunk in slice_by_bytes(side):
            in_pairs[_extract_features(side[chunk], settings)[1]] = True
    buckets = np.flatnonzero(in_pairs | (counts[0] + counts[1] > 1))
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    abs_log_odds = np.abs(
        np.log(
            (counts[1, buckets] / positive_rate + 10)
            / (counts[0, buckets] / (1 - positive_rate) + 10)
        )
    )
    is_candidate = in_pairs[buckets] | (abs_log_odds > np.log(2))
    return buckets[is_candidate], np.maximum(abs_log_odds[is_candidate], np.log(2))


def _extract_features(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word, stem and bigram, ignoring case and punctuation."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    codes, vocabulary = dictionary_encode(words.values)
    hashes = hash_strings(vocabulary)[codes]
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, length), length)[codes]
        for length in settings.stem_lengths
    ]
    bigram_starts = words.window_starts(2)
    text_indices = np.concatenate(
        [words.owners] * (1 + len(stem_hashes)) + [words.owners[bigram_starts]]
    )
    hashes = np.concatenate(
        [
            hashes,
            *stem_hashes,
            combine_hashes(hashes[bigram_starts], hashes[bigram_starts + 1]),
        ]
    )
    return text_indices, hash_to_bucket(hashes, settings.bucket_bits)


@dataclass(frozen=True)
class _BinaryFeatureMatrix:
    """A sparse binary matrix in COO format: ``texts`` rows, row indices ``owners``, column indices ``features``."""

    owners: np.ndarray
    features: np.ndarray
    texts: int

    @staticmethod
    def of(
        text_indices: np.ndarray, features: np.ndarray, num_texts: int
    ) -> _BinaryFeatureMatrix:
        packed_coords = pc.unique(pa.array(text_indices << 32 | features)).to_numpy()
        return _BinaryFeatureMatrix(
            packed_coords >> 32, packed_coords & 0xFFFFFFFF, num_texts
        )

    @staticmethod
    def among(
        buckets: np.ndarray, texts: pa.Array, settings: ToxicitySettings
    ) -> _BinaryFeatureMatrix:
        """Build a matrix restricted to ``buckets``, with each feature indexed by its position in that array."""
        positions = np.full(1 << settings.bucket_bits, -1, np.int32)
        positions[buckets] = np.arange(len(buckets))
        coords = []
        for chunk in slice_by_bytes(texts):
            text_indices, features = _extract_features(texts[chunk], settings)
            is_selected = positions[features] >= 0
            coords.append(
                np.stack(
                    [
                        text_indices[is_selected] + chunk.start,
                        positions[features[is_selected]],
                    ]
                )
            )
        return _BinaryFeatureMatrix.of(*np.concatenate(coords, axis=1), len(texts))

    def thinned(
        self, dropout_rate: float, rng: np.random.Generator
    ) -> _BinaryFeatureMatrix:
        keep_indices = np.flatnonzero(
            rng.random(len(self.owners), np.float32) >= dropout_rate
        )
        return _BinaryFeatureMatrix(
            self.owners[keep_indices], self.features[keep_indices], self.texts
        )

    def per_text(self, feature_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, feature_weights[self.features], self.texts)

    def per_feature(self, text_weights: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(self.features, text_weights[self.owners], num_features)
