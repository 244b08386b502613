"""Test the toxicity model's gradients and held-out accuracy. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tapewatch.llm.attention_gru import gradients, init_weights, compute_logits
from tapewatch.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tapewatch.llm.window_model import TEXTS_PER_CLASS, WIDTH, fit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_multiset,
    make_dataframe,
    vocabulary,
)

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
INSULTS = ["nincompoop", "blockhead", "dunderhead"]
WORDS = vocabulary(random.Random(6), 500)


def make_synthetic_text(rng: random.Random, is_toxic: bool) -> str:
    words = rng.choices(WORDS, k=rng.randint(5, 120)) + rng.choices(
        INSULTS, k=2 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    docs_df = documents(
        spark,
        [(doc_id, make_synthetic_text(rng, toxic)) for doc_id, toxic in labels]
        + [(600, None)],
    )
    edge_case_labels = [(600, 1), (None, 1), (1, None), (2, 7), (999, 1), labels[0]]
    return train_toxicity(
        docs_df,
        make_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA),
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    word_mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    weight_grads, input_grads = gradients(
        weights, inputs, word_mask, lambda logit: logit
    )

    for values, grad in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    (compute_logits(weights, inputs, word_mask) ** 2).sum() / 2
                )
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_held_out_texts_accurately(spark, model):
    rng = random.Random(8)
    docs_df = documents(
        spark, [(doc_id, make_synthetic_text(rng, doc_id % 2)) for doc_id in range(400)]
    )
    assert (
        sum(
            row.predicted == row.doc_id % 2
            for row in score_toxicity(docs_df, model).collect()
        )
        >= 396
    )


def test_detects_insult_at_any_position_and_in_long_text(model):
    clean_words = random.Random(9).choices(WORDS, k=200_000)
    short_texts = [
        " ".join([*clean_words[:position], "Blockhead!", *clean_words[position:90]])
        for position in range(91)
    ]
    scores = model.scores(
        pa.array(
            [" ".join(clean_words), " ".join([*clean_words, "blockhead"]), *short_texts]
        )
    )
    assert scores[0] < 0.3 <= scores[1:].min()


def test_training_selects_toxic_window_in_long_text(monkeypatch):
    rng = random.Random(10)
    texts = []
    training_inputs = []
    labels = np.arange(200) % 2 == 1
    for is_toxic in labels:
        words = rng.choices(WORDS, k=rng.choice([20, 3_000])) + ["blockhead"] * int(
            is_toxic
        )
        texts.append(" ".join(rng.sample(words, len(words))))

    def spy_on_gradients(weights, inputs, *args):
        training_inputs.append(inputs)
        return gradients(weights, inputs, *args)

    monkeypatch.setattr("tapewatch.llm.window_model.gradients", spy_on_gradients)
    fit(pa.array(texts), labels, prior=0.5, steps=40)
    # The first n-gram feature is the count-based toxicity evidence, which only the insult has.
    evidence = np.array(training_inputs[-10:])[:, :, TEXTS_PER_CLASS:, WIDTH].max(
        axis=1
    )
    assert evidence.min() > 2


def test_character_features_detect_unseen_word_forms(model):
    assert (
        model.scores(
            pa.array([" ".join([*WORDS[:20], "nincompoops", "dunderheaded"])])
        )[0]
        >= 0.3
    )


def test_scores_all_edge_case_rows_and_keeps_non_toxic_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, WORDS[0]),
        (1, ""),
        (99, "you blockhead"),
    ]
    docs_df = documents(spark, rows)
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.score for row in scores if row.doc_id in (0, 1, 2, 3)} == {0}
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 99")
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.1), ([(1, 0)], 0.05), ([(1, 1)], 0.55)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = documents(spark, [(1, "some words"), (2, "you blockhead")])
    scores = score_toxicity(
        docs_df, train_toxicity(docs_df, make_dataframe(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([share, share], rel=1e-5)
