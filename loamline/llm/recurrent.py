"""A bidirectional GRU that labels every byte of a window.

The cell follows Cho et al. (2014), with softsign replacing tanh and sigmoid, which would account
for half of the runtime. Windows are arrays of shape (time, batch). Both directions of the whole
batch are computed together, so each time step takes only a few large vectorized operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loamline.llm.descent import softmax

# Right-padding symbol. It forces the update gate to zero, leaving the hidden state unchanged.
PADDING = 256

_RESET, _UPDATE, _PROPOSAL = range(3)


class ByteRNN(NamedTuple):
    """Weights of the byte-level GRU.

    ``inputs`` and ``recurrent`` are indexed by gate and direction, and ``outputs`` by direction
    and class.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> ByteRNN:
        """Return a randomly initialized network with ``hidden_size`` units per direction."""

        def init_weights(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        inputs = init_weights(0.5, 3, 2, PADDING + 1, hidden_size)
        inputs[_UPDATE] -= 1
        inputs[_UPDATE, :, PADDING] = -1e20
        recurrent = init_weights(hidden_size**-0.5, 3, 2, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            init_weights(0.3, 2, num_classes, hidden_size),
            init_weights(0, num_classes, 1),
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, class, batch), with zeros at padded positions."""
        return self._probabilities(
            windows, (state for state, _, _ in self._run(windows))
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteRNN:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        states, gates, hidden_projs = map(np.stack, zip(*self._run(windows)))
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        valid_mask = windows != PADDING
        grad_logits = self._probabilities(windows, iter(states))
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= max(int(valid_mask.sum()), 1)
        grad_logits_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_logits_by_direction.swapaxes(2, 3) @ self.outputs

        # Derivatives of the new state w.r.t. each gate's input. For y = softsign(x), y' = (1 - |y|)^2.
        reset, update, candidate = gates.swapaxes(0, 1)
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_reset = d_candidate * hidden_projs * (1 - np.abs(2 * reset - 1)) ** 2 / 2
        d_update = (candidate - prev_states) * (1 - np.abs(2 * update - 1)) ** 2 / 2
        grad_input_projs = np.stack([d_reset, d_update, d_candidate], axis=1)
        grad_hidden_projs = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            grad_state += grad_from_output[step]
            grad_input_projs[step] *= grad_state
            grad_hidden_projs[step] *= grad_state
            grad_state = grad_state * (1 - update[step]) + (
                grad_hidden_projs[step] @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        row_indices = (
            _input_weight_indices(windows)[:, None]
            + 2 * (PADDING + 1) * np.arange(3)[:, None, None]
        )
        flat_indices = row_indices[..., None] * hidden_size + np.arange(hidden_size)
        grad_input_weights = np.bincount(
            flat_indices.ravel(), grad_input_projs.ravel(), self.inputs.size
        )
        return ByteRNN(
            grad_input_weights.reshape(self.inputs.shape),
            (prev_states.swapaxes(2, 3)[:, None] @ grad_hidden_projs).sum(axis=0),
            (grad_logits_by_direction @ states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's new state, gate activations and the candidate's recurrent projection."""
        input_weights = self.inputs.reshape(3, 2 * (PADDING + 1), -1)
        state = np.zeros(
            (2, windows.shape[1], input_weights.shape[-1]), input_weights.dtype
        )
        for row_indices in _input_weight_indices(windows):
            gates = input_weights.take(row_indices, axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            reset_and_update = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            buffer = hidden_proj[:_PROPOSAL]
            reset_and_update += buffer
            _softsign(reset_and_update, buffer)
            reset_and_update += 1
            reset_and_update *= 0.5
            candidate += np.multiply(
                gates[_RESET], hidden_proj[_PROPOSAL], out=buffer[0]
            )
            _softsign(candidate, buffer[0])
            delta = np.subtract(candidate, state, out=buffer[0])
            delta *= gates[_UPDATE]
            state = state + delta
            yield state, gates, hidden_proj[_PROPOSAL]

    def _probabilities(
        self, windows: np.ndarray, states: Iterator[np.ndarray]
    ) -> np.ndarray:
        logits = np.zeros(
            (len(windows), len(self.bias), windows.shape[1]), self.bias.dtype
        )
        for step, state in enumerate(states):
            forward, backward = self.outputs @ state.swapaxes(1, 2)
            logits[step] += forward + self.bias
            logits[-1 - step] += backward
        probs = softmax(logits, axis=1)
        probs *= (windows != PADDING).astype(probs.dtype)[:, None]
        return probs


def _input_weight_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, batch)."""
    return np.stack([windows, windows[::-1] + PADDING + 1], axis=1, dtype=np.intp)


def _softsign(values: np.ndarray, buffer: np.ndarray) -> None:
    np.abs(values, out=buffer)
    buffer += 1
    values /= buffer
