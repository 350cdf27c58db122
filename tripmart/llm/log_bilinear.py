"""NumPy implementation of a log-bilinear model trained with noise-contrastive estimation (NCE).

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific
matrix. A token's score is the dot product of that prediction and its output embedding, plus a bias.
See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models".
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from tripmart.llm.training import sigmoid

NOISE_SAMPLES = 16
LEARNING_RATE = 0.1

# Tokens in a group share noise samples, so they can be scored with one matrix multiplication.
_TOKENS_PER_GROUP = 32
_TOKENS_PER_STEP = 2048
_CONTEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class LogBilinearNetwork:
    """A log-bilinear model over the vocabulary of the unigram distribution ``noise``.

    ``state`` holds the flattened parameters followed by their accumulated squared gradients.
    """

    noise: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(cls, noise: np.ndarray, context: int, dimensions: int) -> Self:
        """Initialise a network whose predictions approximate the unigram distribution."""
        n_parameters = (2 * len(noise) + context * dimensions) * dimensions + len(noise)
        parameters = np.random.default_rng(0).normal(0, 0.1, n_parameters)
        parameters[-len(noise) :] = np.log(noise)
        state = np.concatenate([parameters, np.ones(n_parameters)], dtype=np.float32)
        return cls(noise, context, dimensions, state)

    def with_state(self, state: np.ndarray) -> Self:
        """Return a network with the same configuration and a copy of ``state``."""
        # Unpickled arrays have a non-canonical dtype instance, making ``np.add.at`` 25x slower.
        return replace(self, state=state.astype(state.dtype.type))

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, normalised over the full vocabulary."""
        input_emb, context_weights, output_emb, biases = self._parts(self.state)
        shape = (len(self.noise),) * self.context
        keys, inverse = np.unique(
            np.ravel_multi_index(contexts.T, shape), return_inverse=True
        )
        unique_contexts = np.stack(np.unravel_index(keys, shape), axis=1)
        predictions = (
            input_emb.take(unique_contexts, axis=0).reshape(len(unique_contexts), -1)
            @ context_weights
        )

        log_normalisers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXTS_PER_BATCH):
            batch = slice(start, start + _CONTEXTS_PER_BATCH)
            scores = predictions[batch] @ output_emb.T + biases
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalisers[batch] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )

        scores = np.einsum(
            "td,td->t", predictions.take(inverse, 0), output_emb.take(targets, 0)
        )
        return np.minimum(scores + biases[targets] - log_normalisers[inverse], 0)

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad pass over the shuffled examples, updating ``state`` in place."""
        n_groups = -(-len(targets) // _TOKENS_PER_GROUP)
        order = np.resize(rng.permutation(len(targets)), (n_groups, _TOKENS_PER_GROUP))
        noise_samples = rng.choice(
            len(self.noise), (n_groups, NOISE_SAMPLES), p=self.noise
        )
        parameters, grad_sq_sums = np.split(self.state, 2)
        step = _TOKENS_PER_STEP // _TOKENS_PER_GROUP
        for start in range(0, n_groups, step):
            rows = order[start : start + step]
            gradient = self.gradient(
                contexts.take(rows, axis=0),
                targets[rows],
                noise_samples[start : start + step],
            )
            grad_sq_sums += gradient**2
            parameters += LEARNING_RATE * gradient / np.sqrt(grad_sq_sums)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise_samples: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for targets versus ``noise_samples``.

        The first axis of each argument indexes the token group.
        """
        input_emb, context_weights, output_emb, biases = self._parts(self.state)
        offsets = biases - np.log(NOISE_SAMPLES * self.noise, dtype=np.float32)
        context_emb = input_emb.take(contexts, axis=0).reshape(targets.size, -1)
        predictions = (context_emb @ context_weights).reshape(*targets.shape, -1)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise_samples, axis=0)

        target_grad = 1 - sigmoid(
            np.einsum("gtd,gtd->gt", predictions, target_emb) + offsets[targets]
        )
        noise_grad = -sigmoid(
            predictions @ noise_emb.swapaxes(1, 2) + offsets[noise_samples][:, None]
        )
        prediction_grad = (
            target_grad[..., None] * target_emb + noise_grad @ noise_emb
        ).reshape(targets.size, -1)

        gradient = np.zeros(len(self.state) // 2, self.state.dtype)
        input_grad, weight_grad, output_grad, bias_grad = self._parts(gradient)
        _scatter_add_rows(input_grad, contexts, prediction_grad @ context_weights.T)
        weight_grad += context_emb.T @ prediction_grad
        _scatter_add_rows(output_grad, targets, target_grad[..., None] * predictions)
        _scatter_add_rows(
            output_grad, noise_samples, noise_grad.swapaxes(1, 2) @ predictions
        )
        np.add.at(bias_grad, targets.ravel(), target_grad.ravel())
        np.add.at(bias_grad, noise_samples.ravel(), noise_grad.sum(axis=1).ravel())
        return gradient

    def _parts(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, context weights, output embeddings and biases."""
        vocab_size, dim = len(self.noise), self.dimensions
        ends = np.cumsum(
            [vocab_size * dim, self.context * dim * dim, vocab_size * dim, vocab_size]
        )
        *matrices, biases, _ = np.split(vector, ends)
        return [*(matrix.reshape(-1, dim) for matrix in matrices), biases]


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to rows in place, using flat indices to make ``np.add.at`` much faster."""
    flat_indices = rows[..., None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())
