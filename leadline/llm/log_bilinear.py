"""A log-bilinear next-symbol model, trained with noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context symbols are combined linearly into a predicted vector. A symbol's logit
is the dot product of that vector with the symbol's target embedding, plus its bias.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_MATMUL_BATCH_ROWS = 256


@dataclass(frozen=True)
class LogBilinearModel:
    """A log-bilinear model whose parameters are stored in one flat vector for easy averaging across tasks."""

    parameters: np.ndarray
    noise: np.ndarray
    """Noise distribution: the unigram probability of each symbol."""
    context: int
    dimensions: int

    @classmethod
    def untrained(
        cls, noise_probs: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinearModel:
        """Initialize a model that predicts approximately the unigram distribution for any context."""
        n_parameters = len(noise_probs) * (2 * dimensions + 1) + context * dimensions**2
        parameters = (
            np.random.default_rng(seed).normal(0, 0.1, n_parameters).astype(np.float32)
        )
        parameters[-len(noise_probs) :] = np.log(noise_probs)
        return cls(parameters, noise_probs, context, dimensions)

    def with_parameters(self, parameters: np.ndarray) -> LogBilinearModel:
        """Return a model with the same architecture and a copy of the given parameters."""
        return replace(self, parameters=np.array(parameters, np.float32))

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context, using the full softmax."""
        context_embeddings, position_weights, target_embeddings, biases = self._parts(
            self.parameters
        )
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _MATMUL_BATCH_ROWS):
            rows = slice(start, start + _MATMUL_BATCH_ROWS)
            predicted = (
                context_embeddings.take(contexts[rows], axis=0).reshape(
                    -1, len(position_weights)
                )
                @ position_weights
            )
            logits = target_embeddings @ predicted.T
            logits += biases[:, None]
            logits -= logits.max(axis=0)
            true_logits = logits[symbols[rows], np.arange(len(predicted))]
            log_probs[rows] = true_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise_samples: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the logistic loss for classifying true symbols against `noise_samples`."""
        context_embeddings, position_weights, target_embeddings, biases = self._parts(
            self.parameters
        )
        logit_offsets = biases - np.log(len(noise_samples) * self.noise).astype(
            biases.dtype
        )
        inputs = context_embeddings.take(contexts, axis=0).reshape(len(symbols), -1)
        predicted = inputs @ position_weights
        true_targets = target_embeddings.take(symbols, axis=0)
        true_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, true_targets) + logit_offsets[symbols]
            )
            - 1
        )
        noise_errors = _sigmoid(
            predicted @ target_embeddings[noise_samples].T
            + logit_offsets[noise_samples]
        )
        grad_predicted = (
            true_errors[:, None] * true_targets
            + noise_errors @ target_embeddings[noise_samples]
        )

        gradient = np.zeros_like(self.parameters)
        grad_context, grad_position, grad_target, grad_biases = self._parts(gradient)
        _scatter_add_rows(
            grad_context, contexts.ravel(), grad_predicted @ position_weights.T
        )
        grad_position += inputs.T @ grad_predicted
        _scatter_add_rows(grad_target, symbols, true_errors[:, None] * predicted)
        _scatter_add_rows(grad_target, noise_samples, noise_errors.T @ predicted)
        grad_biases += np.bincount(symbols, true_errors, len(biases))
        grad_biases += np.bincount(noise_samples, noise_errors.sum(axis=0), len(biases))
        return gradient

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the context embeddings, stacked position matrices, target embeddings and biases."""
        n_symbols = len(self.noise)
        rows = flat[:-n_symbols].reshape(-1, self.dimensions)
        return [
            rows[:n_symbols],
            rows[n_symbols:-n_symbols],
            rows[-n_symbols:],
            flat[-n_symbols:],
        ]


class Trainer:
    """Trains a copy of a model with AdaGrad. All examples in a minibatch share the same noise samples."""

    def __init__(
        self,
        model: LogBilinearModel,
        learning_rate: float,
        batch: int,
        n_noise_samples: int,
        seed: list[int],
    ) -> None:
        self.model = model.with_parameters(model.parameters)
        self.examples = 0
        self._rate = learning_rate
        self._batch = batch
        self._draws = n_noise_samples
        self._squares = np.ones_like(model.parameters)
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one epoch over the examples, in random order."""
        order = self._random.permutation(len(symbols))
        batch_starts = range(0, len(order), self._batch)
        noise_probs = self.model.noise
        for start, noise_samples in zip(
            batch_starts,
            self._random.choice(
                len(noise_probs), (len(batch_starts), self._draws), p=noise_probs
            ),
        ):
            rows = order[start : start + self._batch]
            gradient = self.model.gradient(contexts[rows], symbols[rows], noise_samples)
            self._squares += gradient * gradient
            self.model.parameters[:] -= self._rate * gradient / np.sqrt(self._squares)
        self.examples += len(symbols)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to the given rows in place. Avoids `np.add.at`, which is much slower on unpickled arrays."""
    flat_indices = rows[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    matrix += np.bincount(flat_indices.ravel(), values.ravel(), matrix.size).reshape(
        matrix.shape
    )
