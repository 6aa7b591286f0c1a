"""Document quality classification that combines text features with host and path priors.

A logistic regression on text statistics produces a log likelihood ratio. ``site_priors`` derives a prior from the
labels and predictions of all other documents, and the two are added in log-odds space by Bayes' rule.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from railtide.functions.numbers import doubles, lookup, integer_divide
from railtide.llm.frames import (
    select_document_columns,
    materialize_with_row_key,
    text_or_empty,
)
from railtide.llm.labels import bounded_sample, clean_labels
from railtide.llm.site_priors import with_site_priors
from railtide.scratch import materialize

MAX_TRAINING_DOCUMENTS = 50_000
KEEP_THRESHOLD = 0.5

_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PUNCTUATION),
)
_CHARACTER_CLASS_MATRIX = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _CHARACTER_CLASSES],
    np.float64,
)
_KNOT_QUANTILES = (0.0, 0.05, 0.25, 0.75, 0.95)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
# Clamp the site prior at both ends so that strong text evidence can always override it.
_MAX_PRIOR = 0.99


@dataclass(frozen=True)
class TextModel:
    """Logistic regression that is piecewise linear in each text statistic and constant outside the training range.

    ``knots`` and ``slopes`` are flat arrays grouped by statistic. ``rate`` is the positive rate of the training sample.
    """

    knots: np.ndarray
    ceilings: np.ndarray
    slopes: np.ndarray
    intercept: float
    rate: float

    def log_odds(self, statistics: Column) -> Column:
        def hinge_term(slope: Column, knot_index: Column) -> Column:
            feature_index = integer_divide(knot_index, len(_KNOT_QUANTILES)).cast("int")
            value = least(
                statistics[feature_index], lookup(self.ceilings, feature_index)
            )
            return slope * greatest(value - lookup(self.knots, knot_index), lit(0.0))

        terms = transform(doubles(self.slopes), hinge_term)
        return aggregate(terms, lit(self.intercept), lambda acc, x: acc + x)


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return the host and first path directory of a URL, for corpora that have URLs; null if there is no URL."""
    directory = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
    return lower(try_parse_url(url, lit("HOST"))), directory


def extract_document_urls(pages: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``url`` for pages whose path ends in a number, for sites that publish documents by id."""
    trailing_id = regexp_extract(try_parse_url("url", lit("PATH")), "/([0-9]+)/?$", 1)
    return pages.select(trailing_id.try_cast("long").alias("doc_id"), "url").na.drop()


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    carry: bool = False,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    urls: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``site_prior``, ``score`` and ``keep`` for each input row.

    ``labels`` has ``doc_id`` and ``quality``. The text model is fitted on at most ``max_documents`` labelled documents.
    Site statistics cover every row, using its label if present and its ``text_score`` otherwise. ``score`` is the
    probability of good quality, and ``keep`` is true when it is at least 0.5. If a ``doc_id`` appears in ``urls``, its
    site comes from its smallest ``url`` that has a host; otherwise it comes from ``host`` and ``path``.

    Texts are never truncated. A text with no letters or digits, including a null, empty or blank one, scores 0
    regardless of site. Null hosts are grouped together, as are the null paths within a host. Rows with a null id are
    scored but have no label. Duplicate rows each count towards their site and get the same score. Text statistics only
    affect the score if both label classes are present; with no labels, every text that has words is kept. Other
    columns are ignored, and empty input gives an empty result.
    """
    text = text_or_empty()
    feature_cols = text.rlike(r"[\p{L}\p{N}]").alias("has_words"), text_statistics(
        text
    ).alias("statistics")
    features_df = select_document_columns(
        docs, _site_key(host, path).alias("site"), *feature_cols, carry=carry
    )
    if urls is not None:
        features_df = _join_url_sites(features_df, urls)
    features_df = features_df.select("*", "site.*").drop("site")
    labels_df = materialize(clean_labels(labels, "quality"), "quality-labels")
    df = materialize_with_row_key(
        features_df.join(labels_df, "doc_id", "left"), "text-statistics"
    )

    model = fit_text_model(
        df.filter(col("label").isNotNull() & col("has_words")), max_documents
    )
    df = df.withColumn("log_odds", model.log_odds(col("statistics"))).drop("statistics")
    df = df.withColumn("text_score", _probability(col("log_odds")))
    # For site statistics, impute the base rate for texts without words, such as failed downloads.
    pseudo_label = when(col("has_words"), col("text_score")).otherwise(model.rate)
    df = with_site_priors(df.withColumn("seen", coalesce("label", pseudo_label)))

    prior = least(greatest("site_prior", lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
    log_likelihood_ratio = col("log_odds") - math.log(model.rate / (1 - model.rate))
    score = _probability(log_likelihood_ratio + log(prior / (1 - prior)))
    score_cols = score.alias("score"), (score >= KEEP_THRESHOLD).alias("keep")
    return df.select(
        "doc_id",
        "text_score",
        "host_prior",
        "site_prior",
        *score_cols,
        *(["doc"] if carry else []),
    )


def text_statistics(text: Column) -> Column:
    """Compute language-independent length, character, word and repetition features for a non-null text."""

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_text_statistics(text.as_py())
                for text in texts.cast(pa.large_binary())
            ],
            pa.list_(pa.float64()),
        )

    return statistics_udf(text)


def fit_text_model(
    labelled_df: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> TextModel:
    """Fit a ridge model by Newton's method, on at most ``max_documents`` rows of ``doc_id, statistics, label``."""
    deduped_df = labelled_df.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    sample = bounded_sample(deduped_df, deduped_df.count(), max_documents).toArrow()
    labels = sample["label"].to_numpy()
    rate = (labels.sum() + 0.9) / (len(labels) + 1)
    if len(set(labels)) < 2:
        return TextModel(
            np.empty(0), np.empty(0), np.empty(0), math.log(rate / (1 - rate)), rate
        )

    features = np.stack(sample["statistics"].to_numpy())
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0).T
    hinges = np.maximum(features[:, :, None] - knots, 0).reshape(len(features), -1)
    mean = hinges.mean(axis=0)
    scale = np.repeat(features.std(axis=0), knots.shape[1]) + 1e-9
    design = np.column_stack([(hinges - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = design.T * (fitted * (1 - fitted)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - fitted) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    slopes = weights[:-1] / scale
    return TextModel(
        knots.ravel(),
        features.max(axis=0),
        slopes,
        float(weights[-1] - mean @ slopes),
        rate,
    )


def _site_key(host: Column, path: Column) -> Column:
    host, path = (coalesce(part.cast("string"), lit("")) for part in (host, path))
    return struct(xxhash64(host).alias("host"), xxhash64(host, path).alias("path"))


def _join_url_sites(features_df: DataFrame, urls: DataFrame) -> DataFrame:
    host, path = parse_url_site(col("url"))
    doc_urls = (
        urls.filter(host.isNotNull()).groupBy("doc_id").agg(F.min("url").alias("url"))
    )
    site = when(col("url").isNull(), col("site")).otherwise(_site_key(host, path))
    return (
        features_df.join(materialize(doc_urls, "listed-sites"), "doc_id", "left")
        .withColumn("site", site)
        .drop("url")
    )


def _probability(log_odds: Column) -> Column:
    return when(col("has_words"), 1 / (1 + exp(-log_odds))).otherwise(0.0)


def _compute_text_statistics(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    char_class_ratios = (
        _CHARACTER_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    return [
        *char_class_ratios,
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / n_words),
        np.count_nonzero(word_lengths <= 3) / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
    ]
