"""A small convolutional text classifier in numpy (after Kim, 2014).

A word's embedding is the sum of hashed embeddings for the word, its prefix and its suffix, so that inflected forms
share parameters. Convolution filters of several widths run over the whole text, followed by global max pooling and a
logistic output layer.

Max pooling backpropagates to only one position per filter, which under random initialization is rarely the informative
word. So one embedding channel is initialized from how overrepresented each hash bucket is in positive texts
(Li et al., 2017).
"""

from __future__ import annotations

import io
import re
import sys
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from railtide.llm.arrays import mix64

BUCKETS = 1 << 19
CHANNELS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Long texts are hashed in chunks that end at word boundaries, to bound memory usage.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,500000}\w*", re.DOTALL)
_AFFIX_LENGTH = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_MAX_FILTER_WIDTH = max(WIDTHS)
_WORDS_AT_ONCE = 50_000

_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 1e-3
_WORD_DROPOUT = 0.05
_PRIOR_PSEUDOCOUNT = 5.0
_SUPPORT_SMOOTHING = 10.0
_NOISE_MARGIN_STDDEVS = 2.0
_NOISE_MARGIN_TEXTS = 2.0
_EMBEDDING_INIT_SCALE = 0.15


def make_word_hasher() -> Callable[[str], np.ndarray]:
    """Return a function that maps each word of a text to hash buckets: two for the word, one each for prefix and suffix.

    Words are lowercased alphanumeric runs. Prefix sums give the polynomial hash of any substring in constant time.
    """
    is_alnum = np.strings.isalnum(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    )

    def hash_chunk(chunk: str) -> np.ndarray:
        code_points = np.frombuffer(f" {chunk} ".encode("utf-32-le"), "<u4")
        before, last = (
            np.flatnonzero(np.diff(is_alnum.take(code_points))).reshape(-1, 2).T
        )
        powers, inverses = (
            np.full(len(code_points), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = (code_points * powers).cumsum()
        starts = np.column_stack(
            [before, before, before, np.maximum(last - _AFFIX_LENGTH, before)]
        )
        ends = np.column_stack(
            [last, last, np.minimum(before + _AFFIX_LENGTH, last), last]
        )
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses[
            starts
        ] + np.arange(starts.shape[1], dtype=np.uint64)
        return mix64(hashes).astype(np.uint32) % BUCKETS

    return lambda text: np.vstack(
        [
            hash_chunk(chunk)
            for chunk in _TEXT_CHUNK_PATTERN.findall(text.lower()) or [""]
        ]
    )


@dataclass
class TextCnn:
    """Model parameters. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model. Embeddings are stored as float16, omitting the all-zero rows unused in training."""
        used = self.embeddings.any(axis=1)
        buffer = io.BytesIO()
        compact = {
            "embeddings": self.embeddings[used].astype(np.float16),
            "used": np.packbits(used),
        }
        np.savez(buffer, **vars(self) | compact)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> TextCnn:
        arrays = dict(np.load(io.BytesIO(data)))
        embeddings = np.zeros((BUCKETS, CHANNELS), np.float32)
        embeddings[np.unpackbits(arrays.pop("used")).view(bool)] = arrays["embeddings"]
        return cls(**arrays | {"embeddings": embeddings})

    def probability(self, words: np.ndarray) -> float:
        """Return the positive-class probability of a hashed text. The result depends only on the text."""
        starts = range(0, len(words) + _MAX_FILTER_WIDTH - 1, _WORDS_AT_ONCE)
        chunk_maxima = [
            (self.filters.T @ self.windows(words, start, _WORDS_AT_ONCE).T).max(axis=1)
            for start in starts
        ]
        return float(self.output(np.max(chunk_maxima, axis=0))[1])

    def windows(self, words: np.ndarray, start: int, count: int) -> np.ndarray:
        """Return the embeddings of the windows ending at ``count`` positions from ``start``, zero-padding the text."""
        first = start - (_MAX_FILTER_WIDTH - 1)
        end = min(start + count, len(words) + _MAX_FILTER_WIDTH - 1)
        embedded = self.embeddings.take(words[max(first, 0) : end].T, axis=0).sum(
            axis=0
        )
        padded = np.zeros((end - first, CHANNELS), np.float32)
        padded[max(-first, 0) :][: len(embedded)] = embedded
        return np.hstack(
            [
                padded[offset : offset + end - start]
                for offset in range(_MAX_FILTER_WIDTH)
            ]
        )

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and the output probability for max-pooled filter responses."""
        activations = np.maximum(pooled + self.filter_bias, 0)
        return activations, 0.5 + 0.5 * np.tanh(
            (activations @ self.weights + self.bias).astype(np.float64) / 2
        )


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    prior: float,
    steps: int = 300,
    seed: int = 0,
) -> TextCnn:
    """Train on hashed texts by stochastic gradient descent, for a corpus whose positive rate is ``prior``.

    Sampling is class-balanced, and near-duplicates share the weight of one text. If either class has no examples, the
    model predicts the prior for every text.
    """
    rng = np.random.default_rng(seed)
    model, filter_mask = _init_model(rng)
    if len(set(labels)) == 2:
        weights = _near_duplicate_weights(texts)
        counts = _weighted_document_frequencies(texts, labels, weights)
        model.embeddings = _init_embeddings(counts, rng)
        # Rare buckets get a lower learning rate, or the model would memorize a hard example through any rare word in it.
        bucket_rates = (
            _EMBEDDING_LEARNING_RATE
            * (counts.sum(axis=0) / (counts.sum(axis=0) + _SUPPORT_SMOOTHING)) ** 2
        )
        sampling_probs = weights / np.bincount(labels, weights)[labels] / 2
        optimizer = _Adam([model.filters, model.filter_bias, model.weights, model.bias])
        for step in range(steps):
            indices = rng.choice(len(texts), _BATCH_SIZE, p=sampling_probs)
            batch = [
                texts[index][rng.random(len(texts[index])) >= _WORD_DROPOUT]
                for index in indices
            ]
            _train_step(
                model,
                optimizer,
                filter_mask,
                bucket_rates,
                batch,
                labels[indices],
                pace=1 - step / steps,
            )
    else:
        model.weights[:] = 0
    model.bias += np.log(prior / (1 - prior))
    return model


def _init_model(rng: np.random.Generator) -> tuple[TextCnn, np.ndarray]:
    """Return a newly initialized model and a mask of the filter matrix entries within each filter's width."""
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = np.repeat(np.arange(_MAX_FILTER_WIDTH), CHANNELS)[:, None] < widths
    filters = rng.normal(0, 0.3, filter_mask.shape)
    filters[::CHANNELS] = rng.uniform(0.5, 1, (_MAX_FILTER_WIDTH, len(widths))) / widths
    return (
        TextCnn(
            embeddings=np.zeros((BUCKETS, CHANNELS), np.float32),
            filters=(filters * filter_mask).astype(np.float32),
            filter_bias=rng.uniform(-1, 0, len(widths)),
            weights=np.full(len(widths), 0.1),
            bias=np.zeros(()),
        ),
        filter_mask,
    )


def _near_duplicate_weights(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Weight each text by 1/n, where n texts share its bottom-2 MinHash of bigrams, as near-duplicates usually do."""
    signatures = []
    for words in texts:
        buckets = words[:, 0].astype(np.int64)
        signatures.append(
            np.unique(mix64(buckets * BUCKETS + np.roll(buckets, 1)))[:2].tobytes()
        )
    signature_counts = Counter(signatures)
    return np.array([1 / signature_counts[signature] for signature in signatures])


def _weighted_document_frequencies(
    texts: Sequence[np.ndarray], labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the total weight of the texts that contain each hash bucket, per class."""
    counts = np.zeros((2, BUCKETS))
    for words, label, weight in zip(texts, labels, weights):
        counts[label, np.unique(words)] += weight
    return counts


def _init_embeddings(counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Initialize the first channel to how far a bucket's positive rate exceeds chance, shrunk for rare buckets.

    The other channels are random and scaled by bucket frequency, so filters can distinguish common words from the start.
    """
    base_rate = counts[1].sum() / max(counts.sum(), 1)
    total = counts.sum(axis=0)
    embeddings = rng.standard_normal((BUCKETS, CHANNELS), np.float32)
    embeddings *= _EMBEDDING_INIT_SCALE * total[:, None] / max(total.max(), 1)
    noise_floor = base_rate * total + np.maximum(
        _NOISE_MARGIN_STDDEVS * np.sqrt(total * base_rate * (1 - base_rate)),
        _NOISE_MARGIN_TEXTS,
    )
    embeddings[:, 0] = (
        np.maximum(counts[1] - noise_floor, 0)
        / (total + _PRIOR_PSEUDOCOUNT)
        / max(1 - base_rate, 0.1)
    )
    return embeddings


def _train_step(
    model: TextCnn,
    optimizer: _Adam,
    filter_mask: np.ndarray,
    bucket_rates: np.ndarray,
    batch: list[np.ndarray],
    labels: np.ndarray,
    pace: float,
) -> None:
    """Take one gradient step on the log loss of a batch, with the learning rates scaled by ``pace``."""
    max_positions, inputs = [], []
    for words in batch:
        windows = model.windows(words, 0, len(words) + _MAX_FILTER_WIDTH)
        max_positions.append((model.filters.T @ windows.T).argmax(axis=1))
        inputs.append(windows[max_positions[-1]])
    activations, probability = model.output(
        np.einsum("bfi,if->bf", inputs, model.filters)
    )
    error = probability - labels
    pooled_gradients = error[:, None] * model.weights * (activations > 0)

    kernels = model.filters.T.reshape(-1, _MAX_FILTER_WIDTH, CHANNELS)
    for words, max_position, gradient in zip(batch, max_positions, pooled_gradients):
        positions = max_position[:, None] + np.arange(1 - _MAX_FILTER_WIDTH, 1)
        in_bounds = (positions >= 0) & (positions < len(words))
        buckets = words[positions[in_bounds]]
        update = (pace / len(batch) * gradient[:, None, None] * kernels)[in_bounds]
        np.subtract.at(
            model.embeddings,
            buckets,
            (bucket_rates[buckets][..., None] * update[:, None]).astype(np.float32),
        )

    filter_gradient = (
        np.einsum("bfi,bf->if", inputs, pooled_gradients) / len(batch) * filter_mask
        + _WEIGHT_DECAY * model.filters
    )
    weight_gradient = error @ activations / len(batch) + _WEIGHT_DECAY * model.weights
    optimizer.step(
        [filter_gradient, pooled_gradients.mean(axis=0), weight_gradient, error.mean()],
        pace * _LEARNING_RATE,
    )


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**self._steps))
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8)
            )
