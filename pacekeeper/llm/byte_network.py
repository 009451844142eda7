"""A small byte-level convolutional text classifier, implemented in numpy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce its logit. The hidden layer also gets
a feature measuring how often the maximum activations recur, because the filters are too narrow to
detect repetitive text. A text's logit is the mean over all its chunks, regardless of its length.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pacekeeper.llm.arrays import concat_ranges

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
EMBEDDING_SIZE = 8
FILTER_BYTES = 5
FILTERS = 32
HIDDEN_UNITS = 32

TEXTS_PER_STEP = 32
LEARNING_RATE = 0.01

# Maximum chunks per text in a training step, resampled from all of its chunks at each step.
CHUNKS_PER_STEP = 6

_PADDING = 256
_ACTIVATION_TOLERANCE = 1e-4
_CHUNK_BATCH_SIZE = 16


class Network(NamedTuple):
    """The weights and biases of all layers."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text in ``data``, using all of its bytes."""
        counts = _chunk_counts(np.diff(offsets))
        text_idx = np.repeat(np.arange(len(counts)), counts)
        chunk_idx = concat_ranges(0, counts)
        pooled = np.empty((len(text_idx), FILTERS + 1))
        for start in range(0, len(text_idx), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            chunks = _extract_chunks(data, offsets, text_idx[batch], chunk_idx[batch])
            pooled[batch] = self._pooled(self._responses(chunks))
        _, logits = self._head(pooled)
        return _sigmoid(np.bincount(text_idx, logits) / counts)

    def gradient(
        self, chunks: np.ndarray, text_idx: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute the gradient of the mean log loss. ``text_idx`` maps each chunk to its text."""
        activations = self._responses(chunks)
        max_positions = activations.argmax(axis=0)
        pooled = self._pooled(activations)
        hidden, logits = self._head(pooled)
        counts = np.bincount(text_idx)
        errors = _sigmoid(np.bincount(text_idx, logits) / counts) - labels
        d_logits = (errors / counts / len(labels))[text_idx].astype(self.output.dtype)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = (d_hidden @ self.hidden.T * (pooled > 0))[:, :FILTERS]

        # Max pooling backpropagates only to the bytes under each filter's maximum activation.
        rows = np.arange(len(chunks))[:, None, None]
        byte_ids = chunks[rows, max_positions[:, :, None] + np.arange(FILTER_BYTES)]
        windows = self.embedding[byte_ids].reshape(len(chunks), FILTERS, -1)
        d_windows = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = [
            np.bincount(byte_ids.ravel(), grad, _PADDING + 1) for grad in d_windows.T
        ]
        return Network(
            embedding=np.column_stack(d_embedding),
            filters=np.einsum("cfw,cf->wf", windows, d_pooled),
            filter_bias=d_pooled.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ hidden,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution activations, with shape (position, chunk, filter)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        stacked = windows.transpose(1, 0, 2).copy().reshape(-1, len(self.filters))
        return (stacked @ self.filters).reshape(-1, len(chunks), FILTERS)

    def _pooled(self, activations: np.ndarray) -> np.ndarray:
        """Max-pool each filter per chunk and append a feature for how often the maxima recur."""
        maxima = activations.max(axis=0)
        peak_counts = (activations >= maxima - _ACTIVATION_TOLERANCE).sum(
            axis=0, dtype=np.uint16
        )
        repetition_score = np.log(peak_counts).sum(axis=1) / FILTERS**0.5
        return np.column_stack(
            [np.maximum(maxima + self.filter_bias, 0), repetition_score]
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights with a zero output layer, so every text has probability 0.5."""

    def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    params = Network(
        embedding=rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_SIZE)),
        filters=init_weights(FILTER_BYTES * EMBEDDING_SIZE, FILTERS),
        filter_bias=np.zeros(FILTERS),
        hidden=init_weights(FILTERS + 1, HIDDEN_UNITS),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    return Network(*(param.astype(np.float32) for param in params))


def train_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train on the texts delimited by ``offsets``, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not len(labels):
        return network
    counts = _chunk_counts(np.diff(offsets))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=TEXTS_PER_STEP)
        sample_sizes = np.minimum(counts[batch_idx], CHUNKS_PER_STEP)
        text_idx = np.repeat(np.arange(TEXTS_PER_STEP), sample_sizes)
        chunk_positions = (
            concat_ranges(0, sample_sizes) + rng.random(len(text_idx))
        ) * (counts[batch_idx] / sample_sizes)[text_idx]
        chunks = _extract_chunks(
            data, offsets, batch_idx[text_idx], chunk_positions.astype(np.int64)
        )
        grads = network.gradient(chunks, text_idx, labels[batch_idx])
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _chunk_counts(sizes: np.ndarray) -> np.ndarray:
    return 1 + (np.maximum(sizes - CHUNK_BYTES, 0) + CHUNK_STRIDE - 1) // CHUNK_STRIDE


def _extract_chunks(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Extract chunks by index. A text's last is right-aligned, so only short texts are padded."""
    starts = offsets[text_idx]
    ends = offsets[text_idx + 1]
    chunk_starts = np.maximum(
        np.minimum(starts + chunk_idx * CHUNK_STRIDE, ends - CHUNK_BYTES), starts
    )
    positions = chunk_starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < ends[:, None]
    chunks = np.full(positions.shape, _PADDING)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
