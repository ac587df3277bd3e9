"""Forward and backward passes for a bidirectional GRU with attention pooling.

Sequences have shape (step, feature, window), so each gate is contiguous in memory at each time step.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]
DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for a network with `hidden_size` units per direction."""

    def random_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, columns**-0.5, (rows, columns)).astype(np.float32)

    weights = {
        "attention": random_matrix(1, 2 * hidden_size),
        "output": random_matrix(1, 2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }
    for direction in DIRECTIONS:
        weights[f"{direction}_input"] = random_matrix(3 * hidden_size, input_size)
        weights[f"{direction}_state"] = random_matrix(3 * hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return weights


@dataclass(frozen=True)
class _StepCache:
    """Activations from one time step, cached for backpropagation."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardPass:
    """A forward pass that computes `logits` for a batch of windows. `attention_mask` is false at padding steps."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._steps: dict[str, list[_StepCache]] = {}
        self._states = np.concatenate(
            [self._recur(direction) for direction in DIRECTIONS], axis=1
        )

        scores = np.where(
            attention_mask, (weights["attention"] @ self._states)[:, 0], -np.inf
        )
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = np.einsum("tb,thb->hb", self._attention, self._states)
        self.logits = (weights["output"] @ self._pooled)[0] + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the weight and input gradients, given the gradient of the loss with respect to the logits."""
        weights = self._weights
        grad_pooled = weights["output"].T * grad_logits
        grad_attention = np.einsum("hb,thb->tb", grad_pooled, self._states)
        grad_scores = self._attention * (
            grad_attention - (self._attention * grad_attention).sum(axis=0)
        )
        grad_states = (
            self._attention[:, None] * grad_pooled
            + grad_scores[:, None] * weights["attention"].T
        )
        grad_weights = {
            "attention": np.einsum("tb,thb->h", grad_scores, self._states)[None],
            "output": (self._pooled @ grad_logits)[None],
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = np.zeros_like(self._inputs)
        for direction, grad_direction_states in zip(
            DIRECTIONS, np.split(grad_states, 2, axis=1)
        ):
            grad_input_proj, grad_weights[f"{direction}_state"] = self._unroll(
                direction, grad_direction_states
            )
            grad_weights[f"{direction}_input"] = (
                grad_input_proj @ self._inputs.transpose(0, 2, 1)
            ).sum(axis=0)
            grad_weights[f"{direction}_bias"] = grad_input_proj.sum(axis=(0, 2))[
                :, None
            ]
            grad_inputs += weights[f"{direction}_input"].T @ grad_input_proj
        return grad_weights, grad_inputs

    def _recur(self, direction: str) -> np.ndarray:
        """Run the GRU in one direction and return the hidden state after each step."""
        input_weights, state_weights, bias = (
            self._weights[f"{direction}_{name}"] for name in ("input", "state", "bias")
        )
        hidden_size = state_weights.shape[1]
        order = DIRECTIONS[direction]
        states = np.empty(
            (len(self._inputs), hidden_size, self._inputs.shape[2]), self._inputs.dtype
        )
        state, steps = np.zeros_like(states[0]), []
        for step_input, step_output in zip(self._inputs[order], states[order]):
            input_proj = input_weights @ step_input + bias
            state_proj = state_weights @ state
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            steps.append(
                _StepCache(state, update, reset, state_proj[-hidden_size:], candidate)
            )
            state = np.add(candidate, update * (state - candidate), out=step_output)
        self._steps[direction] = steps
        return states

    def _unroll(
        self, direction: str, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients for each step's input projection and the state weights."""
        state_weights = self._weights[f"{direction}_state"]
        order = DIRECTIONS[direction]
        grad_state_weights = np.zeros_like(state_weights)
        grad_input_proj = []
        grad_recurrent = 0
        for step, grad_output in zip(
            reversed(self._steps[direction]), grad_states[order][::-1]
        ):
            grad_state = grad_output + grad_recurrent
            grad_candidate = grad_state * (1 - step.update) * (1 - step.candidate**2)
            grad_update = (
                grad_state
                * (step.before - step.candidate)
                * step.update
                * (1 - step.update)
            )
            grad_reset = grad_candidate * step.recalled * step.reset * (1 - step.reset)
            grad_state_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * step.reset]
            )
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate])
            )
            grad_state_weights += grad_state_proj @ step.before.T
            grad_recurrent = (
                grad_state * step.update + state_weights.T @ grad_state_proj
            )
        return np.stack(grad_input_proj[::-1])[order], grad_state_weights


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._count = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        self._count += 1
        step_size = (
            self._rate * (1 - 0.999**self._count) ** 0.5 / (1 - 0.9**self._count)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
