"""A small convolutional neural network that classifies text from byte windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fixlake.llm import arrays

_PADDING = 0xFF  # This byte never occurs in valid UTF-8.
_WINDOW_BATCH_SIZE = 32  # Small enough for the activations to fit in the CPU cache.


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 900
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def reach(self) -> int:
        """The maximum filter width."""
        return max(self.widths)

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split lowercased texts into windows; return the windows, text indices and byte lengths.

        Consecutive windows overlap by ``reach - 1`` bytes. The last window of each text is padded.
        """
        lowercased = pc.utf8_lower(texts)
        sizes = np.asarray(pc.binary_length(lowercased), np.int64)
        window_counts = -(-sizes // self.window)
        text_indices = arrays.owners(window_counts)
        starts = arrays.ranges(0, window_counts) * self.window
        span = self.window + self.reach - 1
        data = b"".join(lowercased.cast(pa.large_binary()).to_pylist()) + bytes(span)
        sliding_windows = sliding_window_view(np.frombuffer(data, np.uint8), span)
        windows = sliding_windows[arrays.offsets(sizes)[text_indices] + starts]
        remaining = sizes[text_indices] - starts
        windows[np.arange(span) >= remaining[:, None]] = _PADDING
        return windows, text_indices, np.minimum(remaining, self.window)


class ByteNetwork:
    """A text CNN with byte embeddings, multi-width convolutions, max pooling, ReLU and softmax.

    Filters are zero-padded to the maximum width so one matrix multiplication applies them all.
    """

    def __init__(self, design: NetworkConfig, n_classes: int):
        self.design = design
        rng = np.random.default_rng(design.seed)
        widths = np.repeat(design.widths, design.filters_per_width)
        self._used = np.arange(design.reach).repeat(design.embedding)[:, None] < widths
        self.embeddings = rng.standard_normal((256, design.embedding), np.float32) * 0.5
        self.filters = (
            rng.standard_normal(self._used.shape, np.float32) * 0.2 * self._used
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = rng.standard_normal((len(widths), n_classes), np.float32) * 0.1
        self.output_bias = np.zeros(n_classes, np.float32)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch_slice] = self._convolve(windows[batch_slice]).max(axis=0)
        return self._classify(pooled)[1]

    def train(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Minimise cross-entropy on labelled windows using Adam with linear learning rate decay."""
        design = self.design
        rng = np.random.default_rng(design.seed)
        weights = [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step in range(1, design.steps + 1):
            batch_indices = rng.integers(len(windows), size=design.batch)
            batch = windows[batch_indices]
            # Truncate about half of the windows so the model also learns to classify short texts.
            cutoffs = rng.integers(design.reach, 2 * design.window, (design.batch, 1))
            batch[np.arange(batch.shape[1]) >= cutoffs] = _PADDING
            learning_rate = design.learning_rate * (1 - (step - 1) / design.steps)
            gradients = self.gradients(batch, labels[batch_indices])
            for weight, gradient, (exp_avg, exp_avg_sq) in zip(
                weights, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
                weight -= learning_rate * exp_avg / (1 - 0.9**step) / denom

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss.

        The order is embeddings, filters, filter bias, output weights and output bias.
        """
        rows = np.arange(len(windows))
        activations = self._convolve(windows)
        features, d_logits = self._classify(activations.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T * (features > 0)
        # Max pooling backpropagates only through the position of each filter's highest activation.
        positions = activations.argmax(axis=0)[:, :, None] + np.arange(
            self.design.reach
        )
        byte_ids = windows[rows[:, None, None], positions]
        patches = self.embeddings[byte_ids].reshape(*d_pooled.shape, -1)
        d_filters = np.einsum("wfp,wf->pf", patches, d_pooled) * self._used
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.design.embedding
        )
        d_embed = np.stack(
            [np.bincount(byte_ids.ravel(), grad, 256) for grad in d_patches.T], 1
        )
        return [
            d_embed,
            d_filters,
            d_pooled.sum(0),
            features.T @ d_logits,
            d_logits.sum(0),
        ]

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (positions, windows, filters)."""
        spans = sliding_window_view(windows.T, self.design.reach, axis=0)
        patches = self.embeddings.take(spans, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(len(spans), len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
