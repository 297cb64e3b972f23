"""A CNN classifier for byte windows: embeddings, convolution filters of several widths, max pooling and softmax."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

_PADDING_ID = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column per window, including lookahead bytes for the widest filter and padded from ``ends`` on."""
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(_PADDING_ID)
    )


class ByteNetwork(NamedTuple):
    """Model weights. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of class probabilities for each column of ``windows``."""
        max_activations = [
            self._convolve(windows[:, start : start + _BATCH_WINDOWS])[1].max(axis=0)
            for start in range(0, windows.shape[1], _BATCH_WINDOWS)
        ]
        return self._classify(np.concatenate(max_activations))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        patches, feature_maps = self._convolve(windows)
        window_idx = np.arange(len(labels))
        max_positions = feature_maps.argmax(axis=0)
        pooled, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[window_idx, labels] -= 1
        d_logits /= len(labels)

        d_pooled = (d_logits @ self.output.T) * (pooled > 0)
        d_filters = np.einsum(
            "wfp,wf->pf", patches[max_positions, window_idx[:, None]], d_pooled
        )
        byte_ids = windows[
            max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH),
            window_idx[:, None, None],
        ].ravel()
        d_patches = (d_pooled[..., None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embeddings = np.column_stack(
            [np.bincount(byte_ids, grad, _PADDING_ID + 1) for grad in d_patches.T]
        )
        return ByteNetwork(
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        shape = (WINDOW_BYTES, windows.shape[1], -1)
        patches = self.embeddings.take(
            sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0), axis=0
        )
        return patches.reshape(shape), (
            patches.reshape(-1, len(self.filters)) @ self.filters
        ).reshape(shape)

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_classes: int,
    filters_per_width: int,
    steps: int,
    rng: np.random.Generator,
) -> ByteNetwork:
    """Train a network using Adam with linear learning rate decay, on one batch of windows and labels per step."""
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
    initial_weights = (
        rng.normal(0, 0.3, (_PADDING_ID + 1, EMBEDDING_SIZE)),
        rng.normal(0, 1 / np.sqrt(widths * EMBEDDING_SIZE), filter_mask.shape)
        * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0, 1 / np.sqrt(len(widths)), (len(widths), n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = network.gradients(*next(batches))
        gradients.filters[~filter_mask] = 0
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
