"""Toxicity filtering: score every text with a convolutional classifier and apply per-language thresholds."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from railtide.llm.arrays import release_memory, batches_to_rows
from railtide.llm.frames import (
    broadcast_if_small,
    select_document_columns,
    text_or_empty,
)
from railtide.llm.labels import bounded_sample, clean_labels
from railtide.llm.sieve import identity, join_findings
from railtide.llm.text_cnn import TextCnn, train, make_word_hasher
from railtide.scratch import materialize
from railtide.session import create_literal_df

DEFAULT_THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_BYTES = 32 << 20

_THRESHOLDS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
_CALIBRATION_MODULUS = 6
_MODEL_PART_BYTES = 1 << 16


def flag_toxic(
    docs: DataFrame, labels: DataFrame, carry: bool = False, **training_limits: int
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``score`` (0 to 1), its language's ``threshold``, and ``toxic``.

    ``labels`` has ``doc_id`` and ``toxic``. The classifier is trained on a sample of them, capped by
    ``training_limits`` (see ``fit_toxicity``), and all other labelled rows calibrate the thresholds. A fixed sixth is
    always held out, so that small corpora have calibration data too. A score depends only on the full text, so
    duplicate texts get the same score; a null text is scored as empty. Languages without calibration labels, and a
    null or missing ``lang``, use the default threshold. A row with a null id is scored but has no label. Unless both
    classes have labels, every text is scored with the smoothed positive rate, which flags nothing if there are no
    labels. Other columns are ignored, and empty input gives empty output.
    """
    return _score_and_flag(
        docs, labels, [struct("*").alias("doc")] if carry else [], training_limits
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **training_limits: int) -> DataFrame:
    """Return the rows that ``flag_toxic`` does not flag, with all their columns, without materializing the corpus text."""
    join_key = identity(text_or_empty(), _lang(docs))
    toxic_df = _score_and_flag(
        docs, labels, [join_key.alias("identity")], training_limits
    ).filter("toxic")
    toxic_keys = materialize(
        toxic_df.select("identity", "toxic").distinct(), "toxic-rows"
    )
    return (
        join_findings(docs, join_key, toxic_keys)
        .filter(col("toxic").isNull())
        .select("row.*")
    )


def _lang(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _score_and_flag(
    docs: DataFrame,
    labels: DataFrame,
    extra_columns: list[Column],
    training_limits: dict[str, int],
) -> DataFrame:
    """Score every text once, then calibrate thresholds on the materialized scores and apply them."""
    is_holdout = pmod(xxhash64(col("doc_id").cast("long")), _CALIBRATION_MODULUS) == 0
    model, training_ids = _train_classifier(
        docs, labels.filter(~is_holdout), **training_limits
    )
    with toxicity_scorer(docs.sparkSession, model) as score:
        scored = select_document_columns(
            docs,
            _lang(docs).alias("lang"),
            score(text_or_empty()).alias("score"),
            *extra_columns,
        )
        scores = materialize(scored, "toxicity-scores")
    thresholds = materialize(
        _calibrate_on_holdout(scores, labels, training_ids), "toxicity-thresholds"
    )
    return (
        scores.join(broadcast_if_small(thresholds), "lang", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("toxic", col("score") >= col("threshold"))
        .drop("lang")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TextCnn:
    """Train the classifier on a sample of untruncated labelled texts, capped at ``max_documents`` and ``max_bytes`` in total.

    Toxic texts fill up to half of the sample, however rare they are; scores are corrected to the overall positive rate.
    """
    return _train_classifier(docs, labels, max_documents, max_bytes)[0]


def _train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> tuple[TextCnn, DataFrame]:
    """Return the trained classifier and the ``doc_id`` of each training example."""
    texts = select_document_columns(docs, text_or_empty().alias("text"))
    labelled = materialize(
        clean_labels(labels, "toxic").join(texts, "doc_id", "left_semi"),
        "toxicity-labels",
    )
    class_counts = {0: 0, 1: 0} | dict(labelled.groupBy("label").count().collect())
    clean_df, toxic_df = (
        bounded_sample(
            labelled.filter(col("label") == label),
            class_counts[label],
            max_documents // 2,
        )
        for label in (0, 1)
    )
    sample = texts.join(broadcast(clean_df.union(toxic_df)), "doc_id")
    sample = materialize(
        sample.groupBy("doc_id", "label").agg(F.max("text").alias("text")),
        "toxicity-sample",
    )
    training_df = _limit_to_byte_budget(sample, max_bytes)
    prior = (class_counts[1] + 0.1) / (class_counts[0] + class_counts[1] + 1)
    return _train_in_a_task(training_df, prior), training_df.select("doc_id")


def _train_in_a_task(sample: DataFrame, prior: float) -> TextCnn:
    """Train on the bounded sample on one executor, hashing texts as they stream in. Only the weights are collected."""

    def fit(batches: Iterator[pa.RecordBatch]) -> bytes:
        hasher = make_word_hasher()
        hashed_texts = []
        labels = []
        for label, text in batches_to_rows(batches):
            labels.append(label)
            hashed_texts.append(hasher(text.decode(errors="replace")))
        return train(hashed_texts, np.array(labels), prior).to_bytes()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = fit(batches)
        release_memory()
        for start in range(0, len(weights), _MODEL_PART_BYTES):
            yield pa.record_batch(
                {"part": [weights[start : start + _MODEL_PART_BYTES]]}
            )

    sorted_df = (
        sample.repartition(1)
        .sortWithinPartitions("doc_id")
        .select("label", col("text").cast("binary"))
    )
    model_bytes = b"".join(
        row.part
        for row in sorted_df.mapInArrow(train_partition, "part binary").collect()
    )
    # Spark launches no task for empty input.
    return (
        TextCnn.from_bytes(model_bytes)
        if model_bytes
        else train([], np.array([]), prior)
    )


@contextmanager
def toxicity_scorer(
    spark: SparkSession, model: TextCnn
) -> Iterator[Callable[[Column], Column]]:
    """Yield a UDF that scores non-null texts. The model (at most 9 MB) stays broadcast until the context exits."""
    broadcast_weights = spark.sparkContext.broadcast(model.to_bytes())

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = TextCnn.from_bytes(broadcast_weights.value)
        hasher = make_word_hasher()
        for batch in batches:
            texts = (
                text.as_py().decode(errors="replace")
                for text in batch.cast(pa.large_binary())
            )
            yield pa.array(
                [classifier.probability(hasher(text)) for text in texts], pa.float64()
            )

    try:
        yield score_texts
    finally:
        broadcast_weights.destroy()


def calibrate(
    examples: DataFrame, clean_weight: float = 1.0, toxic_weight: float = 1.0
) -> DataFrame:
    """Return the minimum-cost ``threshold`` for each ``lang``, given rows of ``score`` and ``label``.

    False negative and false positive costs are set so that the default is optimal if scores are true probabilities.
    Deviating from the default is penalized by one error per unit of log odds, so a few labels cannot move a threshold
    far. ``clean_weight`` and ``toxic_weight`` are the class weights.
    """

    def log_odds(probability: float) -> float:
        return math.log(probability / (1 - probability))

    def evaluate_threshold(threshold: float) -> Column:
        flagged = col("score") >= threshold
        toxic = col("label") == 1
        false_negatives = toxic_weight * count_if(toxic & ~flagged)
        false_positives = clean_weight * count_if(flagged & ~toxic)
        penalty = abs(log_odds(threshold) - log_odds(DEFAULT_THRESHOLD))
        cost = (
            (1 - DEFAULT_THRESHOLD) * false_negatives
            + DEFAULT_THRESHOLD * false_positives
            + penalty
        )
        return struct(cost.alias("cost"), lit(threshold).alias("threshold"))

    return examples.groupBy("lang").agg(
        least(*map(evaluate_threshold, _THRESHOLDS)).threshold.alias("threshold")
    )


def _calibrate_on_holdout(
    scores: DataFrame, labels: DataFrame, training_ids: DataFrame
) -> DataFrame:
    """Calibrate thresholds on every labelled row whose id is not in ``training_ids``.

    Training consumes a larger fraction of the minority class. The majority class is downweighted to match, or the
    thresholds would be biased in its favour.
    """
    valid_labels = materialize(clean_labels(labels, "toxic"), "calibration-labels")
    seen_df = broadcast(training_ids.withColumn("seen", lit(True)))
    examples = scores.join(broadcast_if_small(valid_labels), "doc_id").join(
        seen_df, "doc_id", "left"
    )
    examples = materialize(
        examples.select("lang", "score", "label", "seen"), "calibration-examples"
    )
    is_holdout = col("seen").isNull()
    holdout_rates = dict(
        examples.groupBy("label")
        .agg(avg(is_holdout.cast("int")).alias("share"))
        .filter("share > 0")
        .collect()
    )
    class_weights = (
        (
            min(holdout_rates.values()) / holdout_rates[label]
            if label in holdout_rates
            else 1.0
        )
        for label in (0, 1)
    )
    return calibrate(examples.filter(is_holdout), *class_weights)


def _limit_to_byte_budget(sample: DataFrame, budget: int) -> DataFrame:
    """Select whole texts from a bounded sample in deterministic hash order, skipping any that exceed the remaining budget.

    The classes are interleaved, so that the majority class cannot exhaust the budget and crowd out the minority class.
    """
    sizes = sorted(
        sample.select(
            xxhash64("doc_id", "label"), "label", "doc_id", octet_length("text")
        ).collect()
    )
    class_pairs = zip_longest(
        *([row for row in sizes if row.label == label] for label in (1, 0))
    )
    selected_ids = []
    for *_, doc_id, size in filter(None, chain.from_iterable(class_pairs)):
        if size <= budget:
            selected_ids.append(doc_id)
            budget -= size
    ids_df = create_literal_df(
        sample.sparkSession,
        [{"doc_id": doc_id} for doc_id in selected_ids],
        "doc_id long",
    )
    return sample.join(broadcast(ids_df), "doc_id", "left_semi")
