"""A linear softmax classifier over averaged embeddings of hashed subwords (Joulin et al., 2017), in NumPy."""

import sys
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelstar.llm.batches import Ragged

BUCKET_BITS = 16
MAX_SUBWORD_CHARS = 4
PIECE_CHARS = 1 << 15

EXAMPLE_RUNS = 8
RUN_SUBWORDS = 128
MIN_SNIPPET_SUBWORDS = 4
BATCH_SIZE = 16
EMBEDDING_LEARNING_RATE = 4.0
SOFTMAX_LEARNING_RATE = 0.1
CALIBRATION_SHARE = 0.2
CALIBRATION_SNIPPETS = 4000
MIN_CONFIDENCE_THRESHOLD = 0.5

_BOUNDARY = 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SubwordModel(NamedTuple):
    """Learned weights and confidence calibration parameters.

    Logits are multiplied by `sharpness * n / (n + half_evidence)` for a text of n subwords, since an
    average over few subwords is less reliable. Predictions with confidence below `threshold` are rejected.
    """

    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    threshold: float = MIN_CONFIDENCE_THRESHOLD

    def probabilities(
        self, mean_embeddings: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        logit_scale = self.sharpness * counts / (counts + self.half_evidence)
        return _softmax(mean_embeddings @ self.softmax * logit_scale[:, None])


class SubwordHasher:
    """Hashes character n-grams (n = 2 to 4) of lowercased words, with a boundary marker at each end of a word."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        in_word = np.fromiter(
            (
                unicodedata.category(chr(cp))[0] in "LM"
                for cp in range(len(code_points))
            ),
            bool,
        )
        self._letters = np.where(in_word, code_points, np.uint32(_BOUNDARY))

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield the hash bucket of every subword in text order, in chunks of bounded size."""
        padded = f" {text.lower()}" + " " * MAX_SUBWORD_CHARS
        for start in range(0, len(padded) - MAX_SUBWORD_CHARS, PIECE_CHARS):
            chunk = padded[start : start + PIECE_CHARS + MAX_SUBWORD_CHARS - 1]
            letters = self._letters.take(
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            )
            in_word = letters != _BOUNDARY
            size = len(letters) - MAX_SUBWORD_CHARS + 1
            buckets = np.empty((size, MAX_SUBWORD_CHARS - 1), np.uint16)
            valid = np.empty(buckets.shape, bool)
            hashes = letters[:size] * _HASH_MULTIPLIER
            is_subword = in_word[:size] | in_word[1 : size + 1]
            for offset in range(1, MAX_SUBWORD_CHARS):
                hashes = (hashes + letters[offset : offset + size]) * _HASH_MULTIPLIER
                buckets[:, offset - 1], valid[:, offset - 1] = (
                    hashes >> (32 - BUCKET_BITS),
                    is_subword,
                )
                is_subword = is_subword & in_word[offset : offset + size]
            yield buckets.ravel().compress(valid.ravel())

    def average(self, text: str, embeddings: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a text's mean subword embedding and its subword count."""
        total, count = np.zeros(embeddings.shape[1]), 0
        for buckets in self.buckets(text):
            total += np.ones(len(buckets), np.float32) @ embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / max(count, 1), count

    def example(self, text: str) -> bytes:
        """Build a training example of bounded size, sampling runs of subwords at random offsets in long texts."""
        buckets = np.concatenate(list(self.buckets(text)))
        if len(buckets) > EXAMPLE_RUNS * RUN_SUBWORDS:
            rng = np.random.default_rng(zlib.crc32(buckets))
            starts = rng.integers(len(buckets) - RUN_SUBWORDS + 1, size=EXAMPLE_RUNS)
            buckets = buckets[starts[:, None] + np.arange(RUN_SUBWORDS)]
        return buckets.tobytes()


def fit_subword_model(
    examples: Ragged,
    labels: np.ndarray,
    embedding_dim: int,
    steps: int,
    target_precision: float,
    seed: int,
) -> SubwordModel:
    """Train the model and calibrate it on a held-out split. `labels` must be consecutive integers from 0."""
    rng = np.random.default_rng(seed)
    n_classes = int(labels.max(initial=0)) + 1
    # Initialize embeddings to zero so that unseen subwords do not favor any language.
    embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
    model = SubwordModel(
        embeddings,
        rng.normal(0, embedding_dim**-0.5, (embedding_dim, n_classes)).astype(
            np.float32
        ),
    )
    if len(labels) == 0:
        return model
    held_out = rng.random(len(labels)) < CALIBRATION_SHARE
    held_out[np.unique(labels, return_index=True)[1]] = False

    for step, batch in enumerate(
        _sample_balanced_rows(labels, ~held_out, (steps, BATCH_SIZE), rng)
    ):
        _sgd_step(
            model,
            _sample_snippets(examples.take(batch), rng),
            labels[batch],
            1 - step / steps,
        )
    if not held_out.any():
        return model
    rows = _sample_balanced_rows(labels, held_out, (CALIBRATION_SNIPPETS,), rng)
    return _calibrate(
        model,
        _sample_snippets(examples.take(rows), rng),
        labels[rows],
        target_precision,
    )


def _sample_balanced_rows(
    labels: np.ndarray, row_mask: np.ndarray, shape: tuple, rng: np.random.Generator
) -> np.ndarray:
    """Sample indices of the rows selected by `row_mask`, giving each class equal probability."""
    rows = np.flatnonzero(row_mask)
    weights = 1 / np.bincount(labels[rows])[labels[rows]]
    return rng.choice(rows, shape, p=weights / weights.sum())


def _sample_snippets(examples: Ragged, rng: np.random.Generator) -> Ragged:
    """Sample a span of each example, from about one word to full length, so the model also learns short texts."""
    target_lengths = np.exp(
        rng.uniform(
            np.log(MIN_SNIPPET_SUBWORDS),
            np.log(EXAMPLE_RUNS * RUN_SUBWORDS),
            len(examples),
        )
    )
    lengths = np.minimum(target_lengths.astype(np.int64), examples.lengths)
    positions = (
        examples.places()
        - rng.integers(examples.lengths - lengths + 1)[examples.owners()]
    )
    return examples.where(positions >= 0).heads(lengths)


def _mean_embeddings(model: SubwordModel, snippets: Ragged) -> np.ndarray:
    return np.array(
        [
            model.embeddings.take(snippets[row], axis=0).mean(axis=0)
            for row in range(len(snippets))
        ]
    )


def _sgd_step(
    model: SubwordModel, snippets: Ragged, labels: np.ndarray, lr_scale: float
) -> None:
    """Update the model in place with one stochastic gradient descent step on the cross-entropy loss."""
    mean_embeddings = _mean_embeddings(model, snippets)
    errors = _softmax(mean_embeddings @ model.softmax)
    errors[np.arange(len(labels)), labels] -= 1
    subword_updates = (
        lr_scale
        * EMBEDDING_LEARNING_RATE
        * errors
        @ model.softmax.T
        / snippets.lengths[:, None]
    )
    model.softmax[:] -= (
        lr_scale * SOFTMAX_LEARNING_RATE * mean_embeddings.T @ errors / len(labels)
    )
    np.subtract.at(
        model.embeddings,
        snippets.values,
        subword_updates.astype(np.float32)[snippets.owners()],
    )


def _calibrate(
    model: SubwordModel, snippets: Ragged, labels: np.ndarray, target_precision: float
) -> SubwordModel:
    """Scale the logits to minimize log loss, then pick the lowest threshold that meets `target_precision`."""
    mean_embeddings = _mean_embeddings(model, snippets)

    def log_loss(candidate: SubwordModel) -> float:
        likelihoods = candidate.probabilities(mean_embeddings, snippets.lengths)[
            np.arange(len(labels)), labels
        ]
        return -np.log(likelihoods + 1e-12).mean()

    param_grid = [(2 ** (a / 2), 2.0**b) for a in range(-4, 9) for b in range(9)]
    model = min(
        (model._replace(sharpness=a, half_evidence=b) for a, b in param_grid),
        key=log_loss,
    )
    probabilities = model.probabilities(mean_embeddings, snippets.lengths)
    confidence = probabilities.max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    precision_at_k = np.cumsum(
        (probabilities.argmax(axis=1) == labels)[order]
    ) / np.arange(1, len(labels) + 1)
    min_confidence = confidence[order][precision_at_k >= target_precision].min(
        initial=1
    )
    return model._replace(
        threshold=max(float(min_confidence), MIN_CONFIDENCE_THRESHOLD)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
