"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages with one label. Each passage is embedded, a gated attention unit assigns weights to
the passages within a bag, and the weighted mean of the embeddings is scored.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from staycast.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from staycast.llm.weak_labels import sigmoid

EMBEDDING_UNITS = 32
ATTENTION_UNITS = 16


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model. Methods take the concatenated passages of multiple bags and the size of each bag."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, n_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialize a model with random weights and a zero output layer, so every bag scores 0.5."""
        shapes = {
            "embed": (n_features, EMBEDDING_UNITS),
            "content": (EMBEDDING_UNITS, ATTENTION_UNITS),
            "gate": (EMBEDDING_UNITS, ATTENTION_UNITS),
            "attend": (ATTENTION_UNITS,),
        }
        zeros = {
            "embed_bias": np.zeros(EMBEDDING_UNITS),
            "score": np.zeros(EMBEDDING_UNITS),
            "score_bias": np.zeros(1),
        }
        return cls(
            {
                name: rng.normal(0, shape[0] ** -0.5, shape)
                for name, shape in shapes.items()
            }
            | zeros
        )

    def forward(self, passages: np.ndarray, sizes: np.ndarray) -> _ForwardPass:
        """Compute bag scores, passage attention weights and intermediate activations."""
        w = self.weights
        starts = lengths_to_offsets(sizes)[:-1]
        bag_idx = lengths_to_parent_indices(sizes)
        embedded = np.tanh(passages.astype(np.float64) @ w["embed"] + w["embed_bias"])
        content = np.tanh(embedded @ w["content"])
        gate = sigmoid(embedded @ w["gate"])
        logits = (content * gate) @ w["attend"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
        attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * embedded, starts)
        return _ForwardPass(
            embedded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ w["score"] + w["score_bias"]),
        )

    def gradients(
        self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        w = self.weights
        bag_idx = lengths_to_parent_indices(sizes)
        embedded, content, gate, attention, pooled, scores = self.forward(
            passages, sizes
        )
        error = (scores - labels) / len(sizes)
        d_logits = (
            attention * error[bag_idx] * ((embedded - pooled[bag_idx]) @ w["score"])
        )
        d_content = np.outer(d_logits, w["attend"]) * gate * (1 - content**2)
        d_gate = np.outer(d_logits, w["attend"]) * content * gate * (1 - gate)
        d_embed = (
            np.outer(attention * error[bag_idx], w["score"])
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        d_embed *= 1 - embedded**2
        return {
            "embed": passages.astype(np.float64).T @ d_embed,
            "embed_bias": d_embed.sum(axis=0),
            "content": embedded.T @ d_content,
            "gate": embedded.T @ d_gate,
            "attend": d_logits @ (content * gate),
            "score": error @ pooled,
            "score_bias": error.sum(keepdims=True),
        }

    @classmethod
    def fit(
        cls,
        passages: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        steps: int = 600,
        batch_size: int = 96,
        learning_rate: float = 0.02,
        weight_decay: float = 1e-4,
        seed: int = 0,
    ) -> "GatedAttention":
        """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        starts = lengths_to_offsets(sizes)
        model = cls.initial(passages.shape[1], rng)
        moments = {name: (0.0, 0.0) for name in model.weights}
        for step in range(1, steps + 1 if len(sizes) else 0):
            bag_idx = rng.integers(len(sizes), size=batch_size)
            batch = passages[ranges(starts[bag_idx], sizes[bag_idx])]
            for name, gradient in model.gradients(
                batch, sizes[bag_idx], labels[bag_idx]
            ).items():
                gradient += weight_decay * model.weights[name]
                m, v = moments[name]
                m, v = moments[name] = (
                    0.9 * m + 0.1 * gradient,
                    0.99 * v + 0.01 * gradient**2,
                )
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                model.weights[name] -= learning_rate * (1 - step / (steps + 1)) * update
        return model
