"""A convolutional text classifier in numpy (Kim, "Convolutional neural networks for sentence classification").

A word's vector is the sum of two hashed embeddings, one for the word and one for its stem, so
unseen forms of a known word are recognised. Filters of several widths are convolved with the vectors,
their responses are max-pooled over the text, and a linear layer maps the result to log odds.

Max pooling passes gradients to one position per filter, so a randomly initialized network rarely
finds the few informative words in a long text. Training therefore distributes each filter's gradient
over the positions using a softmax of their responses. This reaches all words while the weights are
small and converges to the true gradient as they grow. Weights are randomly initialized, not pretrained.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pairsift.llm.arrays import (
    iter_bounded_slices,
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from pairsift.llm.logistic import sigmoid
from pairsift.llm.words import WordBatch, hash_spans

STEM_BYTES = 4
# A hash must occur in this many training texts to get an embedding. All others share the zero vector.
MIN_DOC_FREQUENCY = 2

# A text's embedding row indices and its label.
Example = tuple[np.ndarray, int]

_EMPTY_SLOT = 0
_SLOTS_PER_HASH = 8
_BATCH_WORDS = 16_384
# Fixed overhead per text, in words, so that minibatches of short texts also stay small.
_TEXT_WORDS = 256
_INITIAL_SQUARED_GRADIENT = 1e-4
_VALIDATION_INTERVAL = 10
# After random initialization the loss can plateau for this many steps before it decreases.
_WARM_UP_STEPS = 400
# Mean losses are rounded to this many decimal places before they are compared.
_LOSS_DECIMALS = 3


@dataclass(frozen=True)
class CnnConfig:
    """Architecture and training hyperparameters. `filters` is the number of filters per width.

    Training stops after `epochs`, or early once the validation loss has not improved for `patience` epochs.
    `dropout` is the fraction of word embeddings masked per step; `sharpness` is the softmax's inverse temperature.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 30
    patience: int = 3
    learning_rate: float = 0.05
    dropout: float = 0.2
    sharpness: float = 4.0
    seed: int = 0


class HashedTexts(NamedTuple):
    """Non-zero 32-bit hashes of all words (row 0) and their stems (row 1), with each text's word count."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> HashedTexts:
        """Hash the normalized words of a string column."""
        words = WordBatch.folded(column)
        stems = hash_spans(
            words.texts.data,
            words.starts,
            np.minimum(words.ends - words.starts, STEM_BYTES),
        )
        return cls(
            np.maximum(np.stack([words.hashes, stems >> 32]).astype(np.uint32), 1),
            words.counts,
        )


class Vocabulary:
    """An open-addressing hash table that maps hashes to embedding row indices, starting at 1."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.size = len(hashes) + 1
        self._mask = (1 << (_SLOTS_PER_HASH * self.size).bit_length() - 1) - 1
        self._hashes, self._rows = np.append(np.uint32(_EMPTY_SLOT), hashes), np.zeros(
            self._mask + 1, np.int32
        )
        rows = np.arange(1, self.size)
        slots = hashes & self._mask
        while len(rows):
            is_free = self._rows[slots] == _EMPTY_SLOT
            self._rows[slots[is_free]] = rows[is_free]
            collided = self._rows[slots] != rows
            rows = rows[collided]
            slots = slots[collided] + 1 & self._mask

    @property
    def hashes(self) -> np.ndarray:
        """The known hashes, ordered by embedding row."""
        return self._hashes[1:]

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding row of each hash, or 0 if it is out of vocabulary."""
        flat_hashes = hashes.ravel()
        rows = self._rows.take(flat_hashes & self._mask)
        pending = np.flatnonzero(
            (rows != _EMPTY_SLOT) & (self._hashes.take(rows) != flat_hashes)
        )
        probes = 1
        while len(pending):
            rows[pending] = candidates = self._rows.take(
                flat_hashes[pending] + probes & self._mask
            )
            pending = pending[
                (candidates != _EMPTY_SLOT)
                & (self._hashes.take(candidates) != flat_hashes[pending])
            ]
            probes = probes + 1
        return rows.reshape(hashes.shape)


@dataclass
class TextCnn:
    """A CNN for binary text classification. `kernels[i]` has shape (width, filters, dimensions)."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    shifts: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, vocabulary: Vocabulary, config: CnnConfig, log_odds: float = 0.0
    ) -> TextCnn:
        """Create a randomly initialized network that gives every text about the same log odds."""
        rng = np.random.default_rng(config.seed)

        def sample_normal(scale: float, *size: int) -> np.ndarray:
            return scale * rng.standard_normal(size, np.float32)

        embeddings = sample_normal(0.003, vocabulary.size, config.dimensions)
        embeddings[0] = 0
        kernels = [
            sample_normal(0.3 / width**2, width, config.filters, config.dimensions)
            for width in config.widths
        ]
        head = np.abs(sample_normal(0.3, len(kernels) * config.filters))
        return cls(
            vocabulary,
            embeddings,
            kernels,
            np.zeros_like(head),
            head,
            np.array([log_odds], np.float32),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> TextCnn:
        """Deserialize a network from the output of `to_bytes`."""
        hashes, embeddings, *kernels, shifts, head, bias = np.load(
            io.BytesIO(data)
        ).values()
        return cls(Vocabulary(hashes), embeddings, kernels, shifts, head, bias)

    def to_bytes(self) -> bytes:
        """Serialize the vocabulary hashes and weights as a numpy archive."""
        archive = io.BytesIO()
        np.savez(
            archive, self.vocabulary.hashes, self.embeddings, *self.dense_weights()
        )
        return archive.getvalue()

    @classmethod
    def fit(
        cls, sample: Iterable[tuple[HashedTexts, np.ndarray]], config: CnnConfig
    ) -> TextCnn:
        """Train with AdaGrad on the log loss. `sample` yields chunks of randomly ordered texts with their 0/1 labels."""
        vocabulary, train_set, val_set = _prepare_examples(list(sample))
        num_positives = sum(label for _, label in train_set)
        network = cls.initial(
            vocabulary,
            config,
            np.log((num_positives + 1) / (len(train_set) - num_positives + 10)),
        )
        best_network = network
        best_loss = np.inf
        epochs_since_improvement = 0
        for steps in network._epochs(train_set, config):
            batches = _iter_minibatches(val_set, np.arange(len(val_set)))
            val_loss = round(
                sum(network.loss(*batch) / len(val_set) for batch in batches),
                _LOSS_DECIMALS,
            )
            epochs_since_improvement = (
                0 if val_loss < best_loss else epochs_since_improvement + 1
            )
            if val_loss <= best_loss:
                best_network = deepcopy(network)
                best_loss = val_loss
            if epochs_since_improvement >= config.patience and steps >= _WARM_UP_STEPS:
                break
        return best_network

    def margins(self, texts: HashedTexts) -> np.ndarray:
        """Return the log odds of each text."""
        return self._margins(self.vocabulary.rows(texts.hashes), texts.counts)

    def loss(self, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> float:
        """Return the total log loss of texts given as embedding row indices."""
        margins = self._margins(rows, counts)
        return float(np.sum(np.logaddexp(0, margins) - labels * margins))

    def dense_weights(self) -> list[np.ndarray]:
        """Return all weights except the embeddings."""
        return [*self.kernels, self.shifts, self.head, self.bias]

    def gradients(
        self, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, sharpness: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding rows that `loss` depends on, and its smoothed gradients for those and the dense weights."""
        padded_rows, vectors, bounds = self._embed(rows, counts)
        lengths = bounds[:, 1] - bounds[:, 0]
        positions = concat_ranges(bounds[:, 0], lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        windows = [
            vectors.take(positions + offset, axis=0)
            for offset in range(max(map(len, self.kernels)))
        ]
        responses = np.vstack(
            [
                sum(tap @ inputs.T for tap, inputs in zip(kernel, windows))
                for kernel in self.kernels
            ]
        )
        pooled = np.maximum.reduceat(responses, starts, axis=1)
        activations = np.maximum(pooled.T + self.shifts, 0)
        errors = (sigmoid(activations @ self.head + self.bias) - labels).astype(
            responses.dtype
        )
        pooled_grads = errors[:, None] * self.head * (activations > 0)

        response_grads = np.exp(
            np.maximum(sharpness * (responses - pooled.repeat(lengths, axis=1)), -20)
        )
        response_grads *= (
            pooled_grads.T / np.add.reduceat(response_grads, starts, axis=1)
        ).repeat(lengths, axis=1)
        response_grads, vector_grads = np.vsplit(
            response_grads, len(self.kernels)
        ), np.zeros_like(vectors)
        for offset in range(len(windows)):
            contributions = (
                grad.T @ kernel[offset]
                for kernel, grad in zip(self.kernels, response_grads)
                if offset < len(kernel)
            )
            vector_grads[positions + offset] += sum(contributions)
        kernel_grads = [
            grad @ np.stack(windows[: len(kernel)])
            for kernel, grad in zip(self.kernels, response_grads)
        ]
        used_rows, codes = factorize(padded_rows.ravel())
        embedding_grads = np.column_stack(
            [np.bincount(codes, np.tile(grad, 2)) for grad in vector_grads.T]
        )
        dense_grads = [
            *kernel_grads,
            pooled_grads.sum(axis=0),
            errors @ activations,
            errors.sum(keepdims=True),
        ]
        return used_rows[used_rows > 0], [
            embedding_grads[used_rows > 0].astype(vectors.dtype),
            *dense_grads,
        ]

    def _epochs(self, examples: Sequence[Example], config: CnnConfig) -> Iterator[int]:
        """Train in place, yielding the cumulative step count after each epoch."""
        weights = [self.embeddings, *self.dense_weights()]
        steps = 0
        accumulators = [
            np.full_like(weight, _INITIAL_SQUARED_GRADIENT) for weight in weights
        ]
        rng = np.random.default_rng(config.seed)
        for _ in range(config.epochs):
            for rows, counts, labels in _iter_minibatches(
                examples, rng.permutation(len(examples))
            ):
                rows[0] *= rng.random(rows.shape[1], np.float32) >= config.dropout
                used_rows, gradients = self.gradients(
                    rows, counts, labels, config.sharpness
                )
                for weight, accumulator, idx, gradient in zip(
                    weights, accumulators, chain([used_rows], repeat(...)), gradients
                ):
                    accumulator[idx] = sum_of_squares = accumulator[idx] + gradient**2
                    weight[idx] -= (
                        config.learning_rate * gradient / np.sqrt(sum_of_squares)
                    )
                steps += 1
            yield steps

    def _margins(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, vectors, bounds = self._embed(rows, counts)
        responses = (_convolve(kernel, vectors) for kernel in self.kernels)
        pooled = [
            np.maximum.reduceat(response, bounds.ravel(), axis=1)[:, ::2]
            for response in responses
        ]
        return (
            np.maximum(np.vstack(pooled).T + self.shifts, 0) @ self.head + self.bias
        ).astype(np.float64)

    def _embed(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices padded after each text, their vectors, and each text's bounds (at least one position)."""
        padding = max(map(len, self.kernels))
        starts = lengths_to_offsets(counts + padding)
        padded_rows = np.zeros((2, starts[-1] + padding), np.int64)
        padded_rows[:, concat_ranges(starts[:-1], counts)] = rows
        vectors = self.embeddings.take(padded_rows[0], axis=0) + self.embeddings.take(
            padded_rows[1], axis=0
        )
        return (
            padded_rows,
            vectors,
            np.column_stack([starts[:-1], starts[:-1] + np.maximum(counts, 1)]),
        )


def _convolve(kernel: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the response of each filter (rows) at each position (columns)."""
    num_positions = len(vectors) - len(kernel) + 1
    response = kernel[0] @ vectors[:num_positions].T
    for offset in range(1, len(kernel)):
        response += kernel[offset] @ vectors[offset : offset + num_positions].T
    return response


def _distinct_text_hash_pairs(texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, hash) pairs as two parallel arrays."""
    pairs = np.sort(
        lengths_to_segment_ids(texts.counts) << 32 | texts.hashes, axis=None
    )
    pairs = pairs[find_runs(pairs)[0]]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.uint32)


def _recurring_hashes(chunks: Iterable[HashedTexts]) -> np.ndarray:
    hashes = np.concatenate(
        [
            np.zeros(0, np.uint32),
            *(_distinct_text_hash_pairs(chunk)[1] for chunk in chunks),
        ]
    )
    hashes.sort()
    is_recurring = hashes[MIN_DOC_FREQUENCY - 1 :] == hashes[: 1 - MIN_DOC_FREQUENCY]
    is_recurring[1:] &= ~is_recurring[:-1]
    return hashes[: 1 - MIN_DOC_FREQUENCY][is_recurring]


def _prepare_examples(
    chunks: list[tuple[HashedTexts, np.ndarray]],
) -> tuple[Vocabulary, list[Example], list[Example]]:
    """Build the vocabulary and the training and validation sets. Empties `chunks` to avoid holding the data twice."""
    vocabulary = Vocabulary(_recurring_hashes(texts for texts, _ in chunks))
    train_set = []
    val_set = []
    while chunks:
        texts, labels = chunks.pop()
        for example in zip(
            np.split(vocabulary.rows(texts.hashes), texts.counts.cumsum()[:-1], axis=1),
            labels,
        ):
            (
                train_set
                if (len(train_set) + len(val_set) + 1) % _VALIDATION_INTERVAL
                else val_set
            ).append(example)
    return vocabulary, train_set, val_set


def _iter_minibatches(
    examples: Sequence[Example], order: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield minibatches of (embedding rows, word counts, labels) in the given order."""
    counts = np.array([examples[idx][0].shape[1] for idx in order], np.int64)
    for batch_slice in iter_bounded_slices(counts + _TEXT_WORDS, _BATCH_WORDS):
        rows, labels = zip(*(examples[idx] for idx in order[batch_slice]))
        yield np.hstack(rows), counts[batch_slice], np.array(labels)
