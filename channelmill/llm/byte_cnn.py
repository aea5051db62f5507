"""A CNN classifier over byte windows, with multi-width filters, max pooling and softmax."""

from dataclasses import dataclass

import numpy as np

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

TRAINING_STEPS = 600
BATCH_SIZE = 96
LEARNING_RATE = 0.03
LABEL_SMOOTHING = 0.02

# Maximum windows per batch to encipher as synthetic out-of-distribution (OOD) examples.
OUT_OF_DISTRIBUTION_WINDOWS = 16

# Cipher output byte ranges: Latin letters and other scripts. Digits and punctuation are excluded,
# or texts containing numbers would be classified as OOD.
CIPHER_ALPHABETS = np.array([(ord("a"), ord("z") + 1), (128, 256)])

IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])

# Small enough for the filter activations to fit in the CPU cache.
INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ByteCNN:
    """A CNN over one-hot encoded bytes. Each input window is a zero-padded row of bytes.

    `filters[w][tap, byte]` is the contribution of a byte to the filter activations.
    """

    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, n_filters: int, rng: np.random.Generator
    ) -> "ByteCNN":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [init_weights(width, 256, n_filters) for width in FILTER_WIDTHS]
        return cls(
            filters,
            init_weights(len(filters) * n_filters, n_classes),
            init_weights(n_classes),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.zeros(
            (len(self.filters), len(windows), self.filters[0].shape[2]), np.float32
        )
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + INFERENCE_BATCH_SIZE)
            by_position = windows[batch_slice].T.astype(np.intp, order="C")
            for bank, running_max in zip(self.filters, pooled[:, batch_slice]):
                for position in range(len(by_position) - len(bank) + 1):
                    receptive_field = by_position[position : position + len(bank)]
                    np.maximum(
                        running_max,
                        _convolve(bank, receptive_field)[0],
                        out=running_max,
                    )
        return self._softmax(np.hstack(pooled))

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return each parameter's gradient of the mean cross-entropy loss against `targets`."""
        feature_maps = [_convolve(bank, windows.T) for bank in self.filters]
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grad = (self._softmax(pooled) - targets) / len(windows)
        pooled_grads = np.hsplit(
            (logit_grad @ self.weights.T) * (pooled > 0), len(self.filters)
        )
        filter_grads = []
        for bank, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            grad = np.zeros_like(bank)
            max_positions = feature_map.argmax(axis=0)
            for tap in range(len(bank)):
                input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
                np.add.at(
                    grad[tap], (input_bytes, np.arange(bank.shape[2])), pooled_grad
                )
            filter_grads.append(grad)
        return [*filter_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(bank: np.ndarray, by_position: np.ndarray) -> np.ndarray:
    """Apply a filter bank and return activations of shape (position, window, filter)."""
    n_positions = len(by_position) - len(bank) + 1
    activations = bank[0].take(by_position[:n_positions], axis=0)
    for tap in range(1, len(bank)):
        activations += bank[tap].take(by_position[tap : tap + n_positions], axis=0)
    return activations


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract a `width`-byte window of `data` at each start, zero-padded beyond its length."""
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        starts
    ]
    short_idx = np.flatnonzero(lengths < width)
    windows[short_idx] *= np.arange(width) < lengths[short_idx, None]
    return windows


def apply_substitution_cipher(
    windows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly substitute the letters of each window to simulate text in an unknown language."""
    low, high = np.hsplit(rng.choice(CIPHER_ALPHABETS, len(windows)), 2)
    ciphers = rng.integers(low, high, (len(windows), 256), np.uint8)
    return np.where(
        IS_LETTER_BYTE[windows], np.take_along_axis(ciphers, windows, axis=1), windows
    )


def train(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, width: int, seed: int = 0
) -> ByteCNN:
    """Train a model with Adam on random windows of the texts, using class-balanced sampling.

    About half of the windows are truncated so that the model also learns to classify short texts.
    The last output is an extra class for OOD text. Very short windows are never labelled OOD.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    n_classes = len(class_counts)
    model = ByteCNN.random(n_classes + 1, max(FILTERS_PER_WIDTH, 2 * n_classes), rng)
    n_steps = TRAINING_STEPS * max(1, n_classes // 8)
    targets = (1 - LABEL_SMOOTHING) * np.eye(n_classes + 1) + LABEL_SMOOTHING / (
        n_classes + 1
    )
    batches = rng.choice(
        len(labels), (n_steps, BATCH_SIZE), p=1 / class_counts[labels] / n_classes
    )
    first_moments, second_moments = (
        [np.zeros_like(p) for p in model.parameters()] for _ in range(2)
    )
    for step, text_idx in enumerate(batches, 1):
        max_lengths = np.minimum(rng.integers(4, 2 * width, BATCH_SIZE), width)
        lengths = np.minimum(max_lengths, offsets[text_idx + 1] - offsets[text_idx])
        starts = rng.integers(offsets[text_idx], offsets[text_idx + 1] - lengths + 1)
        windows = extract_windows(data, starts, lengths, width)
        batch_labels = labels[text_idx]
        ood_idx = np.flatnonzero(lengths >= width // 4)[:OUT_OF_DISTRIBUTION_WINDOWS]
        windows[ood_idx], batch_labels[ood_idx] = (
            apply_substitution_cipher(windows[ood_idx], rng),
            n_classes,
        )
        grads = model.gradients(windows, targets[batch_labels].astype(np.float32))
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = LEARNING_RATE * (1 - step / (n_steps + 1)) * bias_correction
        for param, grad, m, v in zip(
            model.parameters(), grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-4)
    return model
