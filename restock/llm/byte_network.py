"""NumPy building blocks for a small byte-level CNN: windowing, convolutions, dense layers and training."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Windows per convolution batch, sized to keep the activations in the CPU cache.
_WINDOW_BATCH_SIZE = 256
_POSITION_BATCH_SIZE = 16


def iter_window_batches(
    texts: Sequence[bytes], window_size: int, stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split texts into zero-padded sliding windows that cover every byte. An empty text has one window.

    Yields batches of byte ids (one row per window), each window's index into ``texts``, and its weight
    within that text. The weights of each text sum to 1.
    """
    text_lengths = np.array([max(1, len(text)) for text in texts], np.int64)
    window_counts = np.maximum(1, -(-(text_lengths - window_size + stride) // stride))
    padded_lengths = (window_counts - 1) * stride + window_size
    buffer = np.frombuffer(
        b"".join(
            text.ljust(length, b"\0")
            for text, length in zip(texts, padded_lengths.tolist())
        ),
        np.uint8,
    )
    text_ids = np.repeat(np.arange(len(texts)), window_counts)
    offsets = (
        np.arange(len(text_ids)) - (np.cumsum(window_counts) - window_counts)[text_ids]
    ) * stride
    valid_lengths = np.minimum(window_size, text_lengths[text_ids] - offsets)
    weights = (valid_lengths / np.bincount(text_ids, valid_lengths)[text_ids]).astype(
        np.float32
    )
    starts = (np.cumsum(padded_lengths) - padded_lengths)[text_ids] + offsets
    for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        yield np.lib.stride_tricks.sliding_window_view(buffer, window_size)[
            starts[batch]
        ], text_ids[batch], weights[batch]


def add_segment_sums(
    totals: np.ndarray, segment_ids: np.ndarray, values: np.ndarray
) -> None:
    """Add the per-segment sums of ``values`` to ``totals`` in place. Equal segment ids must be contiguous."""
    segment_starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    totals[segment_ids[segment_starts]] += np.add.reduceat(
        values, segment_starts, dtype=totals.dtype
    )


class ByteConvEncoder:
    """Encoder with byte embeddings, convolutions of several kernel sizes, and max pooling over each window."""

    def __init__(
        self,
        rng: np.random.Generator,
        kernel_sizes: Sequence[int],
        num_filters: int,
        embed_dim: int = 8,
    ) -> None:
        self.embedding = rng.normal(0, 0.3, (256, embed_dim)).astype(np.float32)
        self.kernels = [
            _init_weights(rng, kernel_size * embed_dim, num_filters).T.copy()
            for kernel_size in kernel_sizes
        ]
        self.outputs = len(kernel_sizes) * num_filters

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.kernels]

    def pooled(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the max-pooled features, one row per window."""
        embedded, maxima = self._embedded(byte_ids), []
        for kernel in self.kernels:
            patches = _sliding_patches(embedded, kernel)
            batch_starts = range(0, len(patches), _POSITION_BATCH_SIZE)
            maxima.append(
                np.max(
                    [
                        (kernel @ patches[i : i + _POSITION_BATCH_SIZE]).max(axis=0)
                        for i in batch_starts
                    ],
                    axis=0,
                )
            )
        return np.concatenate(maxima).T

    def pooled_for_training(
        self, byte_ids: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], list[np.ndarray]]]:
        """Return the max-pooled features and a backward function that maps their gradient to weight gradients."""
        embedded = self._embedded(byte_ids)
        embed_dim = self.embedding.shape[1]
        window_indices = np.arange(len(byte_ids))[:, None, None]
        # Only the bytes at each filter's argmax contribute. Shape: [window, filter, kernel position].
        argmax_patches = [
            byte_ids[
                window_indices,
                (kernel @ _sliding_patches(embedded, kernel))
                .argmax(axis=0)
                .T[..., None]
                + np.arange(kernel_size),
            ]
            for kernel in self.kernels
            for kernel_size in [kernel.shape[1] // embed_dim]
        ]
        inputs = [
            self.embedding.take(patches, axis=0).reshape(*patches.shape[:2], -1)
            for patches in argmax_patches
        ]
        features = np.hstack(
            [
                np.einsum("wfi,fi->wf", x, kernel)
                for x, kernel in zip(inputs, self.kernels)
            ]
        )

        def backward(grad_output: np.ndarray) -> list[np.ndarray]:
            embedding_grad = np.zeros_like(self.embedding)
            kernel_grads = []
            for grad, kernel, patches, x in zip(
                np.hsplit(grad_output, len(inputs)),
                self.kernels,
                argmax_patches,
                inputs,
            ):
                kernel_grads.append(np.einsum("wf,wfi->fi", grad, x))
                num_taps = patches[0].size
                bin_indices = patches.reshape(-1, num_taps).astype(
                    np.int64
                ) * num_taps + np.arange(num_taps)
                grad_by_byte = np.bincount(
                    bin_indices.ravel(),
                    np.repeat(grad, patches.shape[2]),
                    256 * num_taps,
                )
                embedding_grad += grad_by_byte.reshape(256, num_taps) @ kernel.reshape(
                    num_taps, embed_dim
                )
            return [embedding_grad, *kernel_grads]

        return features, backward

    def _embedded(self, byte_ids: np.ndarray) -> np.ndarray:
        """Embed bytes as [position, embed_dim, window], so a filter's input at each position is contiguous."""
        return np.ascontiguousarray(
            self.embedding.take(byte_ids.T, axis=0).transpose(0, 2, 1)
        )


class Dense:
    """A linear layer."""

    def __init__(
        self, rng: np.random.Generator, in_features: int, out_features: int
    ) -> None:
        self.weights = [
            _init_weights(rng, in_features, out_features),
            np.zeros(out_features, np.float32),
        ]

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[0] + self.weights[1]

    def backward(
        self, inputs: np.ndarray, grad_output: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the gradients with respect to the inputs and the weights."""
        return grad_output @ self.weights[0].T, [
            inputs.T @ grad_output,
            grad_output.sum(axis=0),
        ]


def train(
    weights: list[np.ndarray],
    grad_fn: Callable[[], list[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam, with linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(
            weights, grad_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def _init_weights(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


def _sliding_patches(embedded: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the input patch at every position: [position, kernel_size * embed_dim, window]."""
    num_positions, embed_dim, num_windows = embedded.shape
    shape = (
        num_positions - kernel.shape[1] // embed_dim + 1,
        kernel.shape[1],
        num_windows,
    )
    strides = [
        embedded.itemsize * step for step in (embed_dim * num_windows, num_windows, 1)
    ]
    return np.lib.stride_tricks.as_strided(embedded, shape, strides, writeable=False)
