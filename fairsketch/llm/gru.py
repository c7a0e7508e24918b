"""A bidirectional GRU with attention pooling, implemented in NumPy.

Inputs have shape (steps, features, windows). Feature 0 is 1 at word positions, where it also serves
as the bias input, and padding is all zeros. Padding therefore leaves a zero hidden state unchanged,
so the backward direction reaches the last word in its initial state. Attention masks padded steps.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fairsketch.llm.classifiers import sigmoid


class Network(NamedTuple):
    """Model weights. ``inputs`` and ``recurrent`` hold the three gates of each direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_features: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise random weights scaled by fan-in (LeCun normal), with a zero bias."""
        shapes = [
            (2, 3 * hidden_size, n_features),
            (2, 3 * hidden_size, hidden_size),
            (2 * hidden_size,),
            (2 * hidden_size,),
        ]
        weights = [
            rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
            for shape in shapes
        ]
        return cls(*weights, np.zeros(1, np.float32))

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Return the logit of each window. Every window must contain at least one word."""
        pooled, _ = self._attend(self._states(_stack_bidirectional(x)), x)
        return self.output @ pooled + self.bias

    def gradients(
        self, x: np.ndarray, loss_grad_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple["Network", np.ndarray]:
        """Return weight and input gradients; ``loss_grad_fn`` maps logits to the loss gradient."""
        x_bidir, tape = _stack_bidirectional(x), []
        states = self._states(x_bidir, tape)
        pooled, attn = self._attend(states, x)

        d_logits = loss_grad_fn(self.output @ pooled + self.bias).astype(x.dtype)
        d_pooled = np.outer(self.output, d_logits)
        d_attn = (states * d_pooled).sum(axis=1)
        d_scores = attn * (d_attn - (attn * d_attn).sum(axis=0))
        d_states = (
            attn[:, None] * d_pooled + self.attention[:, None] * d_scores[:, None]
        )
        d_gates_x, d_gates_h = self._through_time(d_states, tape)

        prev_states = np.stack([step[0] for step in tape])
        d_x_bidir = self.inputs.mT @ d_gates_x
        d_weights = Network(
            (d_gates_x @ x_bidir.mT).sum(axis=0),
            (d_gates_h @ prev_states.mT).sum(axis=0),
            (states * d_scores[:, None]).sum(axis=(0, 2)),
            pooled @ d_logits,
            d_logits.sum(keepdims=True),
        )
        return d_weights, d_x_bidir[:, 0] + d_x_bidir[::-1, 1]

    def _states(self, x_bidir: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the concatenated forward and backward hidden states at each step."""
        n_steps = len(x_bidir)
        hidden_size = self.recurrent.shape[-1]
        n_windows = x_bidir.shape[-1]
        states = np.empty((n_steps, 2 * hidden_size, n_windows), x_bidir.dtype)
        state = np.zeros((2, hidden_size, n_windows), x_bidir.dtype)
        for step in range(n_steps):
            gates_x = self.inputs @ x_bidir[step]
            gates_h = self.recurrent @ state
            gates = sigmoid(gates_x[:, :-hidden_size] + gates_h[:, :-hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_h = gates_h[:, -hidden_size:]
            candidate = np.tanh(gates_x[:, -hidden_size:] + reset * candidate_h)
            if tape is not None:
                tape.append((state, update, reset, candidate_h, candidate))
            state = state + update * (candidate - state)
            states[step, :hidden_size], states[-1 - step, hidden_size:] = state
        return states

    def _attend(
        self, states: np.ndarray, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.where(x[:, 0] > 0, self.attention @ states, -np.inf)
        attn = np.exp(scores - scores.max(axis=0))
        attn /= attn.sum(axis=0)
        return np.einsum("tsw,tw->sw", states, attn), attn

    def _through_time(
        self, d_states: np.ndarray, tape: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to the input and recurrent terms of each step's gates."""
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)
        d_state, d_gates_x, d_gates_h = 0.0, [], []
        for (state, update, reset, candidate_h, candidate), d_output in zip(
            tape[::-1], d_outputs[::-1]
        ):
            d_state = d_state + d_output
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * candidate_h * reset * (1 - reset)
            d_gates_x.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_gates_h.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_state = d_state * (1 - update) + self.recurrent.mT @ d_gates_h[-1]
        return np.stack(d_gates_x[::-1]), np.stack(d_gates_h[::-1])


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with inverse-time learning rate decay."""

    def __init__(self, network: Network, learning_rate: float, decay_steps: int):
        self._network = network
        self._rate = learning_rate
        self._halved_after = decay_steps
        self._steps = 0
        self._moments = [
            np.zeros((2, *weights.shape), weights.dtype) for weights in network
        ]

    def step(self, gradients: Network) -> None:
        """Apply one optimization step using ``gradients``."""
        self._steps += 1
        step_size = self._rate / (1 + self._steps / self._halved_after)
        step_size *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            self._network, gradients, self._moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


class Adagrad:
    """Sparse Adagrad optimizer (Duchi et al., 2011) that updates matrix columns in place.

    ``damping`` limits the step size of columns with little accumulated gradient, so rare words do
    not get large updates from only a few examples.
    """

    def __init__(self, matrix: np.ndarray, learning_rate: float, damping: float):
        self._matrix = matrix
        self._rate = learning_rate
        self._damping = damping
        self._squares = np.zeros(matrix.shape[1])

    def step(self, columns: np.ndarray, gradients: np.ndarray) -> None:
        """Apply ``gradients``, one column per entry of ``columns``; duplicates are summed."""
        unique_cols, inverse = np.unique(columns, return_inverse=True)
        summed_grads = np.stack([np.bincount(inverse, row) for row in gradients])
        self._squares[unique_cols] += np.square(summed_grads).sum(axis=0)
        step_sizes = self._rate / (np.sqrt(self._squares[unique_cols]) + self._damping)
        self._matrix[:, unique_cols] -= step_sizes * summed_grads

    def shrink(self, length: float) -> None:
        """Soft-threshold each column's L2 norm by ``length`` (group lasso shrinkage).

        Only columns whose gradients consistently point in one direction stay non-zero.
        """
        norms = np.sqrt(np.einsum("ij,ij->j", self._matrix, self._matrix))
        self._matrix *= 1 - length / np.maximum(norms, length)


def _stack_bidirectional(x: np.ndarray) -> np.ndarray:
    return np.stack([x, x[::-1]], axis=1)
