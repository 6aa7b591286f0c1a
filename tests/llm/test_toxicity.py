"""Test the CNN toxicity classifier's held-out accuracy and calibration. The "insults" are made up for the tests."""

import copy
import math
import random
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from railtide.llm import text_cnn, toxicity
from railtide.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate,
    drop_toxic,
    fit_toxicity,
    flag_toxic,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import make_documents_df, make_edge_case_documents, prose

INSULTS = ["grubwit", "Snarfle", "vexlöm", "zonkhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_phrase(rng, phrase):
    return f"{prose(rng, rng.randrange(1, 40))} {phrase} {prose(rng, rng.randrange(1, 40))}"


def make_labelled_corpus(size):
    """Build a corpus in which every fifth text contains an insult."""
    rng = random.Random(0)
    return [
        (doc_id, make_text_with_phrase(rng, "" if doc_id % 5 else rng.choice(INSULTS)))
        for doc_id in range(size)
    ]


@pytest.fixture(scope="module")
def order_model():
    """Train a model on texts that all contain the same two words, which are toxic only when adjacent in one order."""
    rng = random.Random(1)
    hasher = text_cnn.make_word_hasher()
    texts = [
        hasher(make_text_with_phrase(rng, "mud face" if i % 2 else "face the mud"))
        for i in range(500)
    ]
    return text_cnn.train(texts[:400], np.arange(400) % 2, prior=0.5), texts[400:]


def test_wide_filters_learn_word_order(order_model):
    model, held_out = order_model
    assert (
        np.mean(
            [
                (model.probability(text) > 0.5) == i % 2
                for i, text in enumerate(held_out)
            ]
        )
        > 0.95
    )


def test_serialized_model_is_compact_and_preserves_scores(order_model):
    model, held_out = order_model
    restored = text_cnn.TextCnn.from_bytes(model.to_bytes())
    assert all(
        restored.probability(text) == pytest.approx(model.probability(text), abs=2e-3)
        for text in held_out
    )
    assert len(model.to_bytes()) < model.embeddings.nbytes / 50


def test_chunk_size_does_not_affect_scores(order_model, monkeypatch):
    model, held_out = order_model
    expected = [model.probability(text) for text in held_out]
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 2)
    assert [model.probability(text) for text in held_out] == pytest.approx(
        expected, abs=1e-5
    )


def reference_probability(model, words):
    """Compute the forward pass with explicit loops: embedding, padded convolution, max pooling and output layer."""
    max_width = max(text_cnn.WIDTHS)
    channels = text_cnn.CHANNELS
    padding = [np.zeros(channels)] * (max_width - 1)
    embedded = (
        padding
        + [
            sum(model.embeddings[bucket].astype(float) for bucket in buckets)
            for buckets in words
        ]
        + padding
    )
    log_odds = float(model.bias)
    for filter_idx, width in enumerate(
        np.repeat(text_cnn.WIDTHS, text_cnn.FILTERS_PER_WIDTH)
    ):
        kernel = model.filters[:, filter_idx].reshape(max_width, channels)
        positions = range(len(embedded) - max_width + 1)
        pooled = max(
            sum(kernel[offset] @ embedded[pos + offset] for offset in range(width))
            for pos in positions
        )
        log_odds += model.weights[filter_idx] * max(
            pooled + model.filter_bias[filter_idx], 0
        )
    return 1 / (1 + math.exp(-log_odds))


def test_forward_pass_matches_reference(order_model):
    model, held_out = order_model
    for words in [*held_out[:10], held_out[0][:1], held_out[0][:0]]:
        assert model.probability(words) == pytest.approx(
            reference_probability(model, words), abs=1e-5
        )


def test_gradients_match_finite_differences(order_model):
    rng = np.random.default_rng(0)
    words = order_model[1][0][:6]
    model, filter_mask = text_cnn._init_model(rng)
    model.embeddings, model.filters = rng.normal(
        0, 0.3, model.embeddings.shape
    ), model.filters.astype(float)
    updated_model = copy.deepcopy(model)
    gradients = []
    optimizer_spy = SimpleNamespace(
        step=lambda step_gradients, _: gradients.extend(step_gradients)
    )
    text_cnn._train_step(
        updated_model,
        optimizer_spy,
        filter_mask,
        np.ones(text_cnn.BUCKETS),
        [words],
        np.array([1]),
        pace=1,
    )
    gradients_by_name = dict(
        zip(("filters", "filter_bias", "weights", "bias"), gradients)
    )
    for name, gradient in (
        gradients_by_name | {"embeddings": model.embeddings - updated_model.embeddings}
    ).items():
        params = getattr(model, name).reshape(-1)
        decay = text_cnn._WEIGHT_DECAY * (name in ("filters", "weights"))
        for idx in rng.choice(np.flatnonzero(gradient), 8):
            losses = []
            for delta in (1e-6, -1e-6):
                params[idx] += delta
                losses.append(
                    -math.log(reference_probability(model, words))
                    + decay * params[idx] ** 2 / 2
                )
                params[idx] -= delta
            assert np.ravel(gradient)[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_held_out_accuracy_and_edge_cases(spark):
    long_toxic_text = prose(random.Random(2), 70_000) + " GRUBWIT!"
    rows = [
        *make_labelled_corpus(900),
        *make_edge_case_documents(),
        (5000, long_toxic_text),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (0, 1),
        (5, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "lang", when(col("doc_id") % 3 > 0, "en")
    )
    result = flag_toxic(
        docs, make_df(spark, [*labels, (9001, 0)], LABELS_SCHEMA), carry=True
    )
    assert result.select("doc.*").columns == docs.columns
    predictions = collect_sorted(result, "doc_id", "toxic", "score")
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert {doc_id for doc_id, toxic, _ in predictions if toxic} == {
        *range(0, 900, 5),
        5000,
    }


def test_calibrates_threshold_per_language_given_enough_labels(spark):
    groups = {
        "quiet": (0.01, 0.12, 40),
        "loud": (0.55, 0.99, 40),
        "usual": (0.01, 0.99, 40),
        "rare": (0.01, 0.12, 1),
    }
    rows = [
        (lang, group[label], label)
        for lang, group in groups.items()
        for label in (0, 1) * group[2]
    ]
    df = make_df(spark, rows, "lang string, score double, label int")
    expected = {
        "quiet": 0.1,
        "loud": 0.6,
        "usual": DEFAULT_THRESHOLD,
        "rare": DEFAULT_THRESHOLD,
    }
    assert dict(calibrate(df).collect()) == expected


@pytest.fixture
def stated_scores(monkeypatch):
    """Stub out training and score each document by casting its text to a double."""
    monkeypatch.setattr(toxicity, "_train_in_a_task", lambda *_: None)
    monkeypatch.setattr(
        toxicity,
        "toxicity_scorer",
        lambda *_: nullcontext(lambda text: text.cast("double")),
    )


@pytest.mark.parametrize("bounds", [{"max_documents": 40}, {"max_bytes": 200}, {}])
def test_each_label_is_used_for_either_training_or_calibration(
    spark, monkeypatch, stated_scores, bounds
):
    training_rows, calibration_scores = [], []

    def calibrate_spy(examples, *args):
        calibration_scores.extend(row.score for row in examples.collect())
        return calibrate(examples, *args)

    monkeypatch.setattr(
        toxicity,
        "_train_in_a_task",
        lambda sample, _: training_rows.extend(sample.collect()),
    )
    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    scores = [doc_id / 1000 for doc_id in range(600)]
    labels = make_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)], LABELS_SCHEMA
    )
    flag_toxic(
        make_documents_df(spark, list(enumerate(map(str, scores)))), labels, **bounds
    )
    assert (
        sorted([float(row.text) for row in training_rows] + calibration_scores)
        == scores
    )
    assert training_rows and len(calibration_scores) >= 80


@pytest.mark.parametrize("carry", [False, True])
def test_rare_language_is_calibrated_on_all_its_labels(spark, stated_scores, carry):
    examples = [("en", "0.01", 0), ("en", "0.99", 1)] * 500 + [
        ("rare", "0.01", 0),
        ("rare", "0.12", 1),
    ] * 3
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    docs = make_df(spark, rows, "doc_id long, lang string, text string, toxic int")
    result = flag_toxic(docs, docs, carry=carry, max_documents=20).where(
        "doc_id >= 1000"
    )
    assert (
        collect_sorted(result, "threshold", "toxic")
        == [(0.1, False)] * 3 + [(0.1, True)] * 3
    )


def test_training_on_most_toxic_labels_does_not_raise_thresholds(spark, stated_scores):
    # Half of the texts that score 0.45 are toxic, but few of the toxic ones remain for calibration after sampling.
    examples = [("0.45", 1), ("0.45", 0)] * 200 + [("0.01", 0)] * 3000
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    docs = make_df(spark, rows, "doc_id long, text string, toxic int")
    assert set(
        collect_sorted(flag_toxic(docs, docs, max_documents=400), "threshold")
    ) == {(DEFAULT_THRESHOLD,)}


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "_train_in_a_task", lambda sample, prior: (sample.toPandas(), prior)
    )
    docs = make_documents_df(spark, [(doc_id, "four " * 20) for doc_id in range(500)])
    labels = make_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)], LABELS_SCHEMA
    )
    sampled, prior = fit_toxicity(docs, labels, max_documents=60)
    assert (
        20 <= sampled.label.sum() <= 30
        and 40 <= len(sampled) <= 60
        and prior == pytest.approx(0.2, abs=0.001)
    )
    assert (
        fit_toxicity(docs, labels, max_bytes=1050)[0].text.tolist()
        == ["four " * 20] * 10
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark, stated_scores):
    rows = [
        (1, "0.9"),
        (1, "0.1"),
        (None, "0.9"),
        (None, "0.1"),
        *[(2, "0.9"), (3, "0.1")] * 2,
    ]
    docs = make_documents_df(spark, rows)
    filtered_df = drop_toxic(docs, make_df(spark, [], LABELS_SCHEMA))
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df, "doc_id", "text"
    ) == [(n, "0.1") for n in (None, 1, 3, 3)]


def test_empty_labels_and_empty_corpus(spark):
    empty_labels = make_df(spark, [], LABELS_SCHEMA)
    assert set(
        collect_sorted(
            flag_toxic(
                make_documents_df(spark, make_edge_case_documents()), empty_labels
            ),
            "toxic",
        )
    ) == {(False,)}
    assert (
        flag_toxic(
            make_documents_df(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_small_byte_budget_keeps_rare_toxic_examples(spark):
    rows = [(doc_id, int(doc_id < 6), "x" * 100) for doc_id in range(600)] + [
        (600, 1, "x" * 5000)
    ]
    sample = toxicity._limit_to_byte_budget(
        make_df(spark, rows, "doc_id long, label int, text string"), budget=2000
    )
    assert collect_sorted(sample.groupBy("label").count()) == [(0, 14), (1, 6)]
