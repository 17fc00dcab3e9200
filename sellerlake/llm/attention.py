"""Gated-attention multiple instance learning over bags of passages (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np

HIDDEN_UNITS = 24
ATTENTION_UNITS = 12
TRAINING_STEPS = 600
BAGS_PER_BATCH = 128

_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 3e-4


class GatedAttention:
    """Network that encodes each passage, applies attention pooling per bag and scores the result.

    Bags are passed as a single matrix with one row per passage, plus the passage count of each bag.
    An untrained network scores every bag 0.5.
    """

    def __init__(self, n_features: int) -> None:
        rng = np.random.default_rng(0)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        self.centre = np.zeros(n_features)
        self.scale = np.ones(n_features)
        self.weights = {
            "encoder": init_weights(n_features, HIDDEN_UNITS),
            "encoder_bias": np.zeros(HIDDEN_UNITS),
            "content": init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            "attention": init_weights(ATTENTION_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }

    def predict(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's score and each passage's attention weight within its bag."""
        *_, attention, _, scores = self._forward(passages, bag_sizes)
        return scores, attention

    def fit(self, bags: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Minimize cross-entropy on the bags' 0/1 labels with Adam, using a deterministic batch order."""
        if not bags:
            return
        passages = np.concatenate(bags)
        self.centre, self.scale = (
            passages.mean(axis=0, dtype=float),
            passages.std(axis=0, dtype=float) + 0.05,
        )
        first_moments, second_moments = (
            {name: 0.0 for name in self.weights} for _ in range(2)
        )
        rng = np.random.default_rng(0)
        sampler = itertools.chain.from_iterable(
            rng.permutation(len(bags)) for _ in itertools.count()
        )
        for step in range(1, TRAINING_STEPS + 1):
            batch_indices = list(itertools.islice(sampler, BAGS_PER_BATCH))
            batch = [bags[index] for index in batch_indices]
            gradients = self.gradients(
                np.concatenate(batch),
                np.array(list(map(len, batch))),
                labels[batch_indices],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (TRAINING_STEPS + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                gradient = gradient + _WEIGHT_DECAY * self.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def gradients(
        self, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        inputs, encoded, content, gate, attention, pooled, scores = self._forward(
            passages, bag_sizes
        )
        weights = self.weights
        bag_indices = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        d_logit = (scores - labels) / len(labels)
        d_value = d_logit[bag_indices] * attention
        d_attn_logits = d_value * ((encoded - pooled[bag_indices]) @ weights["output"])
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_value, weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - encoded**2
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_offsets = np.cumsum(bag_sizes) - bag_sizes
        inputs = (passages - self.centre) / self.scale
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits
            - np.repeat(np.maximum.reduceat(attn_logits, bag_offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bag_sizes)
        pooled = np.add.reduceat(encoded * attention[:, None], bag_offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return inputs, encoded, content, gate, attention, pooled, scores


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
