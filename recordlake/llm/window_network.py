"""A small neural network that predicts a token from its left and right context."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Logits up to this magnitude can be exponentiated and summed without overflow.
_MAX_SAFE_LOGIT = 60


class _Layers(NamedTuple):
    """Per-layer views into a flat weight or gradient vector.

    The last row of each output layer is its bias, fed by a constant hidden unit.
    """

    embeddings: np.ndarray
    to_hidden: np.ndarray
    hidden_bias: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds `reach` context tokens per side, then applies a hidden layer and hierarchical softmax.

    The softmax selects a class and then a member, costing `classes + members` rather than
    `classes * members`. Weights are stored in one flat vector for easy updating and averaging.
    """

    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    classes: int = 32
    members: int = 64

    @property
    def symbols(self) -> int:
        """The vocabulary size, which is also the padding token ID at text boundaries."""
        return self.classes * self.members

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that approximate the unigram distribution of `counts`."""
        size = sum(map(math.prod, self._shapes()))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = self._layers(weights)
        counts_by_class = counts.reshape(self.classes, self.members)
        layers.hidden_bias[:] = 0
        layers.to_class[-1] = np.log(counts_by_class.sum(axis=1) / counts.sum())
        layers.to_member[:, -1] = np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log probability of each target given its row of `contexts`.

        If `gradient` is provided, it is overwritten with the gradient of their sum.
        """
        layers = self._layers(weights)
        order = np.argsort((targets // self.members).astype(np.uint16), kind="stable")
        contexts = contexts.take(order, axis=0)
        classes, members = np.divmod(targets[order], self.members)
        bounds = np.searchsorted(classes, np.arange(self.classes + 1)).tolist()
        class_slices = list(map(slice, bounds, bounds[1:]))

        inputs = layers.embeddings.take(contexts, axis=0).reshape(
            -1, len(layers.to_hidden)
        )
        activations = np.tanh(inputs @ layers.to_hidden + layers.hidden_bias)
        hidden = np.ones((len(targets), self.hidden + 1), weights.dtype)
        hidden[:, :-1] = activations
        class_logits = hidden @ layers.to_class
        log_probs, class_scale = _log_softmax_at(class_logits, classes)
        member_logits = np.empty((len(targets), self.members), weights.dtype)
        logits_by_class = [member_logits[rows] for rows in class_slices]
        for rows, logits, member_weights in zip(
            class_slices, logits_by_class, layers.to_member
        ):
            hidden[rows].dot(member_weights, logits)
        member_log_probs, member_scale = _log_softmax_at(member_logits, members)
        log_probs[order] = log_probs + member_log_probs
        if gradient is None:
            return log_probs

        grads = self._layers(gradient)
        scaled_hidden = hidden * member_scale
        grads.to_class[:] = _chunked_transpose_matmul(
            hidden * class_scale, class_logits
        )
        hidden_grad = np.empty_like(activations)
        member_weights_t = layers.to_member[:, :-1].mT
        for rows, logits, grad, weights_t in zip(
            class_slices, logits_by_class, grads.to_member, member_weights_t
        ):
            scaled_hidden[rows].T.dot(logits, grad)
            logits.dot(weights_t, hidden_grad[rows])
        hidden_grad *= member_scale
        hidden_grad += class_logits @ layers.to_class[:-1].T * class_scale
        hidden_grad *= 1 - activations * activations
        grads.to_hidden[:] = _chunked_transpose_matmul(inputs, hidden_grad)
        grads.hidden_bias[:] = hidden[:, -1] @ hidden_grad
        grads.embeddings[:] = 0
        input_grad = hidden_grad @ layers.to_hidden.T
        token_ids = contexts.ravel().astype(np.intp)
        for grad, updates in zip(
            grads.embeddings.T, input_grad.reshape(len(token_ids), -1).T
        ):
            np.add.at(grad, token_ids, updates)
        return log_probs

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden + 1, self.classes),
            (self.classes, self.hidden + 1, self.members),
        ]

    def _layers(self, vector: np.ndarray) -> _Layers:
        shapes = self._shapes()
        spans = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return _Layers(
            *(vector[slice(*span)].reshape(shape) for span, shape in zip(spans, shapes))
        )


def _chunked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in row chunks, which is twice as fast for these tall matrices."""
    return sum(
        left[i : i + 512].T.dot(right[i : i + 512]) for i in range(0, len(left), 512)
    )


def _log_softmax_at(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log softmax at its target index and a column of scale factors.

    Overwrites `logits` so that multiplying it by the scale factors gives the gradient. As it is the
    widest array, scaling is left to the caller, which can apply it to narrower arrays.
    """
    flat_logits = logits.reshape(-1)
    indices = np.arange(len(targets)) * logits.shape[1] + targets
    if (
        flat_logits.max() > _MAX_SAFE_LOGIT
        or flat_logits[indices].min() < -_MAX_SAFE_LOGIT
    ):
        logits -= logits.max(axis=1, keepdims=True)
    target_logits = flat_logits[indices]
    exp_sums = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    flat_logits[indices] -= exp_sums
    return target_logits - np.log(exp_sums), -1 / exp_sums[:, None]
