"""A log-bilinear next-symbol model trained with noise-contrastive estimation (NCE).

Context embeddings are multiplied by position-specific matrices and summed into a predicted vector.
A symbol's score is the dot product of its output embedding with that vector, plus a bias (Mnih and
Hinton, 2007). Training only discriminates true symbols from noise samples, so it needs no
normalization (Mnih and Teh, 2012). Scoring uses the full softmax, so probabilities sum to one.
"""

from dataclasses import dataclass

import numpy as np

_NOISE_SAMPLES = 16
_EVENTS_PER_NOISE_DRAW = 64
_CONTEXT_BATCH_SIZE = 512


@dataclass(frozen=True)
class ModelShape:
    symbols: int
    context: int
    dimensions: int


class LogBilinear:
    """A log-bilinear model backed by a flat ``weights`` array to simplify model averaging.

    An event is a row of symbol IDs: the context, oldest first, followed by the target.
    """

    def __init__(self, shape: ModelShape, weights: np.ndarray | None = None) -> None:
        n_symbols = shape.symbols
        context_size = shape.context
        dim = shape.dimensions
        offsets = np.cumsum([n_symbols * dim] * 2 + [context_size * dim**2, n_symbols])
        self.shape = shape
        self.weights = (
            np.zeros(offsets[-1], np.float32)
            if weights is None
            else np.float32(weights)
        )
        inputs, outputs, positions, self._biases = np.split(self.weights, offsets[:-1])
        self._inputs = inputs.reshape(n_symbols, -1)
        self._outputs = outputs.reshape(n_symbols, -1)
        self._positions = positions.reshape(-1, dim)

    def __reduce__(self):
        return LogBilinear, (self.shape, self.weights)

    @classmethod
    def untrained(cls, shape: ModelShape, noise_probs: np.ndarray) -> "LogBilinear":
        """Initialize a model whose predictions approximate ``noise_probs`` for any context."""
        model = cls(shape)
        model.weights[:] = np.random.default_rng(0).normal(0, 0.1, len(model.weights))
        model._biases[:] = np.log(noise_probs)
        return model

    def log_probabilities(self, events: np.ndarray) -> np.ndarray:
        """Return each event's natural log probability, normalizing once per distinct context."""
        shape = (self.shape.symbols,) * self.shape.context
        keys, context_ids = np.unique(
            np.ravel_multi_index(events.T[:-1], shape), return_inverse=True
        )
        contexts = np.column_stack(np.unravel_index(keys, shape))
        sort_order = np.argsort(context_ids)
        batch_starts = np.arange(0, len(keys), _CONTEXT_BATCH_SIZE)
        batches = np.split(
            sort_order, np.searchsorted(context_ids[sort_order], batch_starts[1:])
        )
        log_probs = np.empty(len(events))
        for start, event_indices in zip(batch_starts, batches):
            _, predicted = self._predict(contexts[start : start + _CONTEXT_BATCH_SIZE])
            logits = predicted @ self._outputs.T
            logits += self._biases
            logits -= logits.max(axis=1, keepdims=True)
            row_indices = context_ids[event_indices] - start
            log_probs[event_indices] = logits[row_indices, events[event_indices, -1]]
            log_probs[event_indices] -= np.log(np.exp(logits, out=logits).sum(axis=1))[
                row_indices
            ]
        return log_probs

    def nce_gradient(
        self, events: np.ndarray, noise_ids: np.ndarray, log_noise_probs: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean NCE log-likelihood.

        Each row of ``noise_ids`` holds the noise samples shared by an equal-sized group of events.
        """
        targets = events[:, -1]
        offsets = (
            self._biases - log_noise_probs - np.float32(np.log(noise_ids.shape[1]))
        )
        context_vectors, predicted = self._predict(events[:, :-1])
        true_vectors = self._outputs.take(targets, axis=0)
        noise_vectors = self._outputs[noise_ids]
        grouped = predicted.reshape(len(noise_ids), -1, predicted.shape[1])
        true_logits = np.einsum("ij,ij->i", predicted, true_vectors) + offsets[targets]
        noise_logits = (
            grouped @ noise_vectors.swapaxes(1, 2) + offsets[noise_ids][:, None]
        )
        true_grad = _sigmoid(-true_logits)[:, None]
        noise_grad = -_sigmoid(noise_logits)

        gradient = LogBilinear(self.shape)
        _scatter_add_rows(gradient._outputs, targets, true_grad * predicted)
        _scatter_add_rows(
            gradient._outputs, noise_ids, noise_grad.swapaxes(1, 2) @ grouped
        )
        np.add.at(gradient._biases, targets, true_grad.ravel())
        np.add.at(gradient._biases, noise_ids.ravel(), noise_grad.sum(axis=1).ravel())
        predicted_grad = true_grad * true_vectors + (
            noise_grad @ noise_vectors
        ).reshape(predicted.shape)
        gradient._positions[:] = context_vectors.T @ predicted_grad
        _scatter_add_rows(
            gradient._inputs, events[:, :-1], predicted_grad @ self._positions.T
        )
        return gradient.weights / len(events)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_vectors = self._inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        return context_vectors, context_vectors @ self._positions


class Trainer:
    """Trains a copy of the given model with minibatch RMSProp and exposes it as ``model``."""

    def __init__(
        self,
        model: LogBilinear,
        noise_probs: np.ndarray,
        learning_rate: float,
        seed: list[int],
    ) -> None:
        self.model = LogBilinear(model.shape, model.weights.copy())
        self._noise = noise_probs
        self._log_noise = np.log(noise_probs, dtype=np.float32)
        self._rate, self._steps = learning_rate, 0
        self._squares = np.zeros_like(self.model.weights)
        self._random = np.random.default_rng(seed)

    def train(self, events: np.ndarray, batch_size: int) -> None:
        """Run one epoch over shuffled events, padding the last batch with events from the first."""
        n_draws = max(1, batch_size // _EVENTS_PER_NOISE_DRAW)
        batch_size = n_draws * _EVENTS_PER_NOISE_DRAW
        n_steps = -(-len(events) // batch_size)
        batches = np.resize(
            self._random.permutation(len(events)), (n_steps, batch_size)
        )
        noise_batches = self._random.choice(
            len(self._noise), (n_steps, n_draws, _NOISE_SAMPLES), p=self._noise
        )
        for batch, noise_ids in zip(batches, noise_batches):
            gradient = self.model.nce_gradient(
                events.take(batch, axis=0), noise_ids, self._log_noise
            )
            self._steps += 1
            self._squares += max(0.01, 1 / self._steps) * (
                gradient * gradient - self._squares
            )
            self.model.weights += (
                self._rate * gradient / (np.sqrt(self._squares) + 1e-4)
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    n_cols = matrix.shape[1]
    flat_indices = (
        row_indices.reshape(-1, 1).astype(np.intp) * n_cols + np.arange(n_cols)
    ).ravel()
    np.add.at(matrix.reshape(-1), flat_indices, values.ravel())
