"""Forward and backward passes for a bidirectional GRU with attention pooling that outputs one logit per window.

Inputs have shape (step, window, feature). Hidden states have shape (direction, unit, window), so each time step is
vectorised over both directions and all windows.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_features: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Each direction has three row blocks: update gate, reset gate and candidate state."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_units, n_features),
        "recurrent": sample_normal(2, 3 * n_units, n_units) / 2,
        "bias": np.zeros((2, 3 * n_units, 1), np.float32),
        "attention": sample_normal(2 * n_units),
        "output": sample_normal(2 * n_units),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via ``tanh`` to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def compute_logits(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> np.ndarray:
    """Compute one logit per window. ``attention_mask`` marks the positions to attend to, at least one per window."""
    return _attention_pool(
        weights, _compute_hidden_states(weights, inputs), attention_mask
    )[0]


def gradients(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Backpropagate a loss to the weights and inputs. ``loss_grad_fn`` returns its gradient w.r.t. the logits."""
    cache = []
    states = _compute_hidden_states(weights, inputs, cache)
    logits, attention, values = _attention_pool(weights, states, attention_mask)
    d_logits = loss_grad_fn(logits)
    d_values = d_logits * attention
    d_scores = d_values * (values - logits)
    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    grads["output_bias"] += d_logits.sum()
    grads["output"] += np.einsum("tuw,tw->u", states, d_values)
    grads["attention"] += np.einsum("tuw,tw->u", states, d_scores)
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )

    n_units = states.shape[1] // 2
    d_inputs, d_state = np.zeros_like(inputs), 0
    for step, (prev_state, update, reset, candidate, recurrent_candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + np.stack(
            [d_states[step, :n_units], d_states[~step, n_units:]]
        )
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * recurrent_candidate * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_recurrent_proj = np.concatenate(
            [d_update, d_reset, d_candidate * reset], axis=1
        )
        grads["input"] += d_input_proj @ inputs[[step, ~step]]
        grads["recurrent"] += d_recurrent_proj @ prev_state.mT
        grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward, d_backward = d_input_proj.mT @ weights["input"]
        d_inputs[step] += d_forward
        d_inputs[~step] += d_backward
        d_state = d_state * update + weights["recurrent"].mT @ d_recurrent_proj
    return grads, d_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015) with the paper's default decay rates."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, grads: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, grad in grads.items():
            self.means[name] += 0.1 * (grad - self.means[name])
            self.squares[name] += 0.001 * (grad**2 - self.squares[name])
            denominator = np.sqrt(self.squares[name] / (1 - 0.999**self.steps)) + 1e-8
            self.weights[name] -= (
                learning_rate * self.means[name] / (1 - 0.9**self.steps) / denominator
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the concatenated forward and backward hidden states, with shape (step, unit, window)."""
    n_steps, n_windows, _ = inputs.shape
    n_units = weights["recurrent"].shape[-1]
    state = np.zeros((2, n_units, n_windows), inputs.dtype)
    states = np.empty((n_steps, 2 * n_units, n_windows), inputs.dtype)
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[[step, ~step]].mT + weights["bias"]
        recurrent_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_units] + recurrent_proj[:, : 2 * n_units])
        update = gates[:, :n_units]
        reset = gates[:, n_units:]
        recurrent_candidate = recurrent_proj[:, 2 * n_units :]
        candidate = np.tanh(input_proj[:, 2 * n_units :] + reset * recurrent_candidate)
        if cache is not None:
            cache.append((state, update, reset, candidate, recurrent_candidate))
        state = candidate + update * (state - candidate)
        states[step, :n_units], states[~step, n_units:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = np.where(attention_mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states + weights["output_bias"]
    return (attention * values).sum(axis=0), attention, values
