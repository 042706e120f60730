"""NumPy implementation of a bidirectional GRU with attention pooling, including training.

Sequences are arrays of shape (time step, feature, batch). Both directions run in a single loop,
stacked on an extra axis, with the backward direction reading the time steps in reverse.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Outputs and activations of a forward pass, cached for the backward pass."""

    logits: np.ndarray
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights. Gates are stacked in the order reset, update, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": sample_normal(hidden_size, 2 * hidden_size),
        "query": sample_normal(hidden_size),
        "output": np.zeros(2 * hidden_size, np.float32),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, for_training: bool = False
) -> ForwardCache:
    """Run the forward pass, computing one logit per sequence."""
    hidden_size = len(weights["query"])
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype)
    steps = []
    for step in range(len(inputs)):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        if for_training:
            steps.append((step_inputs, state, reset, update, candidate_proj, candidate))
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    keys = np.tanh(weights["key"] @ states)
    scores = weights["query"] @ keys
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tfb->fb", attention, states)
    return ForwardCache(
        weights["output"] @ pooled + weights["bias"],
        states,
        keys,
        attention,
        pooled,
        steps,
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` through time and return the weight and input gradients."""
    hidden_size = len(weights["query"])
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("fb,tfb->tb", d_pooled, cache.states)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_states = cache.attention[:, None] * d_pooled + weights["key"].T @ d_keys
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    step_inputs, prev_states, reset, update, candidate_proj, candidate = map(
        np.stack, zip(*cache.steps)
    )
    # Partial derivatives of each step's new state with respect to its three gate pre-activations.
    candidate_deriv = (1 - update) * (1 - candidate**2)
    reset_deriv = candidate_deriv * candidate_proj * reset * (1 - reset)
    update_deriv = (prev_states - candidate) * update * (1 - update)
    d_hidden_proj = np.concatenate(
        [reset_deriv, update_deriv, candidate_deriv * reset], axis=2
    )
    for step in reversed(range(len(step_inputs))):
        d_hidden_proj[step] *= np.concatenate([d_states[step]] * 3, axis=1)
        if step:
            d_states[step - 1] += d_states[step] * update[step]
            d_states[step - 1] += weights["recurrent"].mT @ d_hidden_proj[step]
    d_input_proj = np.concatenate(
        [d_hidden_proj[:, :, : 2 * hidden_size], d_states * candidate_deriv], axis=2
    )

    gradients = {
        "input": (d_input_proj @ step_inputs.mT).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_states.mT).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "key": (d_keys @ cache.states.mT).sum(axis=0),
        "query": np.einsum("tb,tfb->f", d_scores, cache.keys),
        "output": cache.pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }
    d_step_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_step_inputs[:, 0] + d_step_inputs[::-1, 1]


class Adam:
    """Adam optimiser that updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )
