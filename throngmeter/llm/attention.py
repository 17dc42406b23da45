"""A multiple-instance classifier for bags of passages, using gated attention (Ilse, Tomczak and Welling 2018).

A passage ``x`` is encoded as ``h = tanh(x E)``. Its attention weight is the softmax, within its bag, of
``(tanh(h V) * sigmoid(h U)) w``. The bag is scored by a logistic output layer on the attention-weighted sum of ``h``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from throngmeter.llm.batches import bounds, positions_within_groups

ENCODING_SIZE, ATTENTION_SIZE = 24, 12
STEPS = 800
STEP_BAGS = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 2e-3
Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Forward pass activations: four arrays with one row per passage, and two with one row per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize hidden layers randomly and the output layer to zero, so an untrained model always scores 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    return {
        "encoder": init_layer(num_features, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
        "content": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": init_layer(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    """Run a forward pass over consecutive bags of passages. All ``bag_sizes`` must be positive."""
    starts = bounds(bag_sizes)[:-1]
    encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
    )
    attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardPass(encoded, content, gate, attention, pooled, scores)


def gradients(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, passages, bag_sizes
    )
    errors = (scores - labels) / len(labels)
    weighted_errors = np.repeat(errors, bag_sizes) * attention
    d_logits = weighted_errors * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
    )
    d_product = np.outer(d_logits, weights["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_errors, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return {
        "encoder": passages.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_logits,
        "output": pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def fit(
    passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Train on bag-level labels using Adam, with linear learning rate decay and weight decay on non-bias weights."""
    rng = np.random.default_rng(seed)
    starts = bounds(bag_sizes)
    weights = initial_weights(passages.shape[1], rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, STEPS + 1) if len(labels) else ():
        bags = rng.integers(len(labels), size=STEP_BAGS)
        rows = np.repeat(starts[bags], bag_sizes[bags]) + positions_within_groups(
            bag_sizes[bags]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients(
            weights, passages[rows], bag_sizes[bags], labels[bags]
        ).items():
            if not name.endswith("bias"):
                gradient += WEIGHT_DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
