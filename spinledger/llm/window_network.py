"""A feed-forward network that predicts a class from a window of tokens (Bengio et al., 2003)."""

from dataclasses import dataclass
from math import prod

import numpy as np
import pandas as pd

ROWS_PER_STEP = 1024


@dataclass(frozen=True)
class NetworkShape:
    """Context window radius (tokens per side) and layer sizes."""

    radius: int = 2
    n_inputs: int = 4096
    embedding: int = 12
    hidden: int = 32
    n_classes: int = 64

    def __post_init__(self):
        if not 2 <= self.n_classes < self.n_inputs:
            raise ValueError(
                "There must be two classes or more, and more inputs than classes."
            )

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings, hidden weights and bias, and output weights and bias."""
        return [
            (self.n_inputs, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden, self.n_classes),
            (self.n_classes,),
        ]


class WindowNetwork:
    """Concatenated embeddings, a tanh layer and a softmax, stored in one flat ``weights`` array."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights

    @classmethod
    def initial(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Create a randomly initialised network whose initial predictions are the class priors."""
        rng = np.random.default_rng(seed)
        embedding_shape, hidden_shape, hidden_bias_shape, output_shape, _ = shape.layers
        layers = [
            rng.normal(0, 0.1, embedding_shape),
            rng.normal(0, hidden_shape[0] ** -0.5, hidden_shape),
            np.zeros(hidden_bias_shape),
            np.zeros(output_shape),
            np.log((class_counts + 0.01) / (class_counts + 0.01).sum()),
        ]
        return cls(shape, np.concatenate(layers, axis=None, dtype=np.float32))

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target class, given its row of ``windows``."""
        probs = np.empty(len(targets), self.weights.dtype)
        layers = self._layers()
        for start in range(0, len(targets), ROWS_PER_STEP):
            batch = slice(start, start + ROWS_PER_STEP)
            *_, scores, row_sums = _forward(layers, windows[batch])
            probs[batch] = scores[np.arange(len(scores)), targets[batch]] / row_sums
        return np.log(np.maximum(probs, 1e-30))

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the layout of ``weights``."""
        token_ids, sparse_grad, dense_grad = self.sparse_gradient(windows, targets)
        embedding_grad = np.zeros(self.shape.layers[0], self.weights.dtype)
        embedding_grad[token_ids] = sparse_grad
        return np.concatenate([embedding_grad, dense_grad], axis=None)

    def sparse_gradient(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct token IDs, their embedding gradients and the dense layers' gradient."""
        embeddings, hidden_weights, _, output_weights, _ = layers = self._layers()
        inputs, hidden, error, row_sums = _forward(layers, windows)
        error *= (1 / (row_sums * len(targets)))[:, None]
        error[np.arange(len(targets)), targets] -= 1 / len(targets)
        hidden_error = (error @ output_weights.T) * (1 - hidden * hidden)
        input_error = (hidden_error @ hidden_weights.T).reshape(
            -1, self.shape.embedding
        )
        (codes, token_ids), ones = pd.factorize(windows.ravel()), np.ones(
            len(targets), error.dtype
        )
        columns = [np.bincount(codes, column) for column in input_error.T]
        sparse_grad = np.stack(columns, axis=1, dtype=embeddings.dtype)
        dense_grads = [
            inputs.T @ hidden_error,
            ones @ hidden_error,
            hidden.T @ error,
            ones @ error,
        ]
        return (
            token_ids,
            sparse_grad,
            np.concatenate(dense_grads, axis=None, dtype=self.weights.dtype),
        )

    def embeddings_and_rest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two views of ``weights``: the embedding table and the flattened dense layers."""
        embeddings = self._layers()[0]
        return embeddings, self.weights[embeddings.size :]

    def _layers(self) -> list[np.ndarray]:
        end_offsets = np.cumsum(
            [prod(layer_shape) for layer_shape in self.shape.layers]
        )
        return list(
            map(np.reshape, np.split(self.weights, end_offsets), self.shape.layers)
        )


def _forward(layers: list[np.ndarray], windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the embedded inputs, hidden activations, exponentiated logits and their row sums."""
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
    inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
    hidden = inputs @ hidden_weights
    np.tanh(np.add(hidden, hidden_bias, out=hidden), out=hidden)
    scores = hidden @ output_weights
    scores += output_bias
    # Clipping prevents overflow and is much cheaper than subtracting each row's maximum.
    np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    return inputs, hidden, scores, scores @ np.ones(len(output_bias), scores.dtype)
