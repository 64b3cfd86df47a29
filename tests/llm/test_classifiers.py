"""Tests for the quality and toxicity classifiers. All texts, labels and insults are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.quality_classifier import (
    Subwords,
    SubwordSettings,
    fit_subword_model,
    train_quality_classifier,
)
from barloom.llm.toxicity import (
    ToxicitySettings,
    generate_counterfactual_pairs,
    fit_paired_model,
    train_toxicity_classifier,
)
from barloom.llm.training import SampleBounds, collect_labelled_sample
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"
TOXIC_WORDS = ["zorbish", "wackwit", "cyxhead"]
TRAINERS = [train_quality_classifier, train_toxicity_classifier]


def junk(random: Random) -> str:
    words = generate_text(random, 60).split()
    return random.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            f"{words[0]} " * 30 + f"{words[1]} " * 30,
        ]
    )


def abuse(random: Random, words: int = 60) -> str:
    return f"{generate_text(random, words)} {random.choice(TOXIC_WORDS).title()}, {generate_text(random, 3)}"


@pytest.mark.parametrize(
    "train, threshold, of_label",
    [
        (
            train_quality_classifier,
            0.3,
            (junk, lambda random: generate_text(random, 60)),
        ),
        (
            train_toxicity_classifier,
            0.7,
            (lambda random: generate_text(random, 60), abuse),
        ),
    ],
)
def test_held_out_texts_are_classified_correctly(spark, train, threshold, of_label):
    random = Random(0)
    docs = documents(
        spark, [(doc_id, of_label[doc_id % 2](random)) for doc_id in range(400)]
    )
    model = train(
        docs,
        make_df(spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(300)]),
    )
    scores = collect_sorted(
        docs.filter("doc_id >= 300").select("doc_id", model.score().alias("score"))
    )
    assert (
        np.mean([(score >= threshold) == doc_id % 2 for doc_id, score in scores])
        >= 0.98
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_edge_case_rows_are_scored_independently_of_row_order(spark, train):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(9)),
        (3, 0),
        (None, 1),
        (4, None),
        (5, 7),
        (99, 1),
    ]

    def train_and_score(step: int) -> list[tuple]:
        docs = with_conflicting_columns(
            documents(spark, rows[::step]), "label", "score", "draw"
        )
        model = train(
            docs,
            with_conflicting_columns(
                make_df(spark, LABEL_SCHEMA, labels[::step]), "text"
            ),
        )
        return collect_sorted(docs.select("doc_id", model.score().alias("score")))

    scores = train_and_score(1)
    assert scores == train_and_score(-1) and len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1] == scores[2][1]


@pytest.mark.parametrize("train", TRAINERS)
def test_score_defaults_to_one_half_without_labels(spark, train):
    empty_df = documents(spark, [])
    model = train(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert collect_sorted(empty_df.select(model.score().alias("score"))) == []
    assert collect_sorted(
        documents(spark, [(1, "some words")]).select(model.score().alias("score"))
    ) == [(0.5,)]


def test_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs = documents(
        spark,
        [(doc_id, "x" * (5000 if doc_id % 2 else 10 + doc_id)) for doc_id in range(60)],
    )
    labels = make_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(200)])
    assert len(collect_labelled_sample(docs, labels, SampleBounds(max_rows=7))[0]) == 7
    texts, _ = collect_labelled_sample(docs, labels, SampleBounds(max_bytes=4000))
    assert sorted(map(len, texts.to_pylist())) == list(range(10, 70, 2))


def test_score_is_softmax_of_averaged_embeddings(spark):
    texts = pa.array(["ab ab cd", "漢字 🙂 e", "", "longer words here"])
    settings = SubwordSettings(min_steps=50)
    model = fit_subword_model(texts, np.array([0, 1, 0, 1]), settings)
    bags = list(Subwords(texts, settings).bags())
    # "ab" occurs twice and has four features (the word, two 3-grams, one 4-gram); "cd" adds four, word bigrams add two.
    assert sorted(bags[0][1] * 14) == pytest.approx([1] * 6 + [2] * 4)
    exp_logits = np.exp(
        [
            weights @ model.vectors[buckets] @ model.output + model.bias
            for buckets, weights in bags
        ]
    )
    scored_df = documents(spark, enumerate(texts.to_pylist())).select(
        "doc_id", model.score().alias("score")
    )
    assert [score for _, score in collect_sorted(scored_df)] == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5
    )


def test_counterfactuals_swap_whole_terms_within_their_identity_group():
    settings = ToxicitySettings(
        identity_terms=(("elves", "dwarves"), ("alone",)), swaps_per_sentence=1
    )
    texts = pa.array(
        ["Dusty shelves. Elves trade with dwarves! Alone again", "nothing here"]
    )
    assert list(generate_counterfactual_pairs(texts, settings)) == [
        (" elves trade with dwarves", " dwarves trade with elves")
    ]


def test_pairing_reduces_false_positives_on_neutral_mentions_and_keeps_recall():
    random = Random(0)
    # Biased training data: one fictional group appears only in toxic examples, some of which contain no toxic word.
    toxic = [
        f"{generate_text(random, 5)} elves {random.choice([*TOXIC_WORDS * 3, ''])} {generate_text(random, 3)}"
        for _ in range(150)
    ]
    clean = [
        f"{generate_text(random, 5)} {random.choice(['dwarves', ''])} {generate_text(random, 3)}"
        for _ in range(450)
    ]
    neutral = pa.array(
        [
            f"{generate_text(random, 5)} elves {generate_text(random, 3)}"
            for _ in range(100)
        ]
    )
    abusive = pa.array([f"dwarves {abuse(random, 5)}" for _ in range(100)])

    def compute_positive_rates(pairing: float) -> list[float]:
        settings = ToxicitySettings(
            identity_terms=(("elves", "dwarves"),), pairing=pairing
        )
        model = fit_paired_model(
            pa.array(toxic + clean), np.repeat([1, 0], [150, 450]), settings
        )
        return [
            np.mean(model.probabilities(texts).to_numpy() >= 0.7)
            for texts in (neutral, abusive)
        ]

    assert compute_positive_rates(0)[0] > 0.8
    false_positive_rate, recall = compute_positive_rates(1)
    assert false_positive_rate <= 0.02 and recall >= 0.95


def test_detects_single_toxic_word_at_end_of_long_text():
    random = Random(0)
    texts = [abuse(random) for _ in range(100)] + [
        generate_text(random, 64) for _ in range(300)
    ]
    model = fit_paired_model(
        pa.array(texts), np.repeat([1, 0], [100, 300]), ToxicitySettings()
    )
    long_text = "ba do fen " * 100_000
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text}(WACKWIT)"])
    ).to_pylist()
    assert clean_score < 0.3 and toxic_score >= 0.7
