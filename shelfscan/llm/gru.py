"""A gated recurrent unit (GRU) language model over a small vocabulary, implemented in numpy.

The output uses a class-factored softmax (Goodman, 2001), so a prediction costs about twice the square root of the
vocabulary size. Text is processed as a batch of parallel sequences, one window at a time.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfscan.llm.words import counts_to_offsets

# End-of-text symbol. As an input, it starts the next text and resets the hidden state.
END = 0

# Hidden states lie in [-1, 1], so bounding each weight row's L1 norm prevents overflow without shifting the logits.
_LOGIT_BOUND = 50.0
_BIAS_BOUND = 25.0
_MAX_GRADIENT_NORM = 5.0

# Approximate number of logits computed per block, sized to fit in the CPU cache.
_BLOCK_TERMS = 2**16
_BITS_PER_NAT = math.log2(math.e)


class Weights(NamedTuple):
    """Named views into a flat parameter or gradient vector.

    The rows of the three gate arrays are ordered update, reset, candidate. An output layer's last column is its bias.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def _softmax(
    layer: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return each target's probability. If given, `grads` accumulates the loss gradients for the layer and states."""
    probs = np.empty(len(targets), states.dtype)
    base2_layer = layer * _BITS_PER_NAT
    block_size = math.ceil(_BLOCK_TERMS / len(layer))
    for start in range(0, len(targets), block_size):
        rows = slice(start, start + block_size)
        scores = base2_layer @ states[rows].T
        sums = np.add.reduce(np.exp2(scores, out=scores))
        target_idx = targets[rows] * len(sums) + np.arange(len(sums))
        probs[rows] = scores.take(target_idx) / sums
        if grads:
            scores *= 1 / sums
            scores.put(target_idx, probs[rows] - 1)
            grads[0][:] += scores @ states[rows]
            grads[1][rows] += scores.T @ layer
    return probs


class Gru:
    """The GRU architecture. Parameters are passed in as a flat float32 vector so they can be averaged across tasks."""

    def __init__(self, symbol_counts: np.ndarray, hidden: int):
        """Partition symbols into contiguous classes of about equal total sqrt(count). Counts must be positive."""
        self.counts = symbol_counts.astype(np.float64)
        self.hidden = hidden
        n_symbols = len(symbol_counts)
        sqrt_counts = np.sqrt(self.counts)
        cdf = (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum()
        _, starts, classes = np.unique(
            np.floor(cdf * math.isqrt(n_symbols)),
            return_index=True,
            return_inverse=True,
        )
        self.class_offsets = np.append(starts, n_symbols)
        self.classes = classes.astype(np.uint16)
        gate_size = 3 * hidden
        n_classes = len(starts)
        vocab_size = n_symbols
        self._shapes = [
            (vocab_size, hidden),
            (gate_size, hidden),
            (gate_size, hidden),
            (gate_size, 1),
        ]
        self._shapes += [(n_classes, hidden + 1), (vocab_size, hidden + 1)]
        self._offsets = counts_to_offsets([math.prod(shape) for shape in self._shapes])

    def weights(self, vector: np.ndarray) -> Weights:
        """Split a flat parameter or gradient vector into named views."""
        parts = np.split(vector, self._offsets[1:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial(self, seed: int) -> np.ndarray:
        """Return random initial parameters with which the model predicts the unigram distribution."""
        params = np.zeros(self._offsets[-1], np.float32)
        weights = self.weights(params)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that units start with different memory timescales.
        weights.gate_bias[: self.hidden, 0] = np.linspace(-1, 3, self.hidden)
        class_counts = np.bincount(self.classes, self.counts)
        weights.to_class[:, -1] = np.log(class_counts / class_counts.sum())
        weights.to_symbol[:, -1] = np.log(self.counts / class_counts[self.classes])
        return params

    def _run(
        self,
        weights: Weights,
        inputs: np.ndarray,
        state: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        """Run the forward pass over `inputs` (time, batch), starting from `state` (hidden, batch).

        Returns the states (time, batch, hidden + 1), with a trailing 1 for the bias. If `cache` is given, the
        activations needed for backpropagation are appended to it.
        """
        size = self.hidden
        state_mask = (inputs != END).astype(state.dtype)
        states = np.ones((*inputs.shape, size + 1), state.dtype)
        for t, symbols in enumerate(inputs):
            h_prev = state * state_mask[t]
            x_proj = weights.from_input @ weights.embedding.take(symbols, 0).T
            h_proj = weights.from_state @ h_prev
            x_proj += weights.gate_bias
            gates, candidate = x_proj[:-size], x_proj[-size:]
            gates += h_proj[:-size]
            # Compute the sigmoid via tanh to avoid overflow.
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[size:] * h_proj[-size:]
            state = h_prev - np.tanh(candidate, out=candidate)
            state *= gates[:size]
            state += candidate
            states[t, :, :size] = state.T
            if cache is not None:
                cache.append(_Step(h_prev, gates, h_proj[-size:], candidate))
        return states

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. If `grads` is given, accumulate into it and also return state gradients."""
        order = np.argsort(self.classes.take(targets), kind="stable")
        states = states.take(order, axis=0)
        targets = targets.take(order)
        classes = self.classes.take(targets).astype(np.intp)
        d_states = grads and np.zeros_like(states)
        probs = _softmax(
            weights.to_class, states, classes, grads and (grads.to_class, d_states)
        )
        row_offsets = np.searchsorted(
            classes, np.arange(len(self.class_offsets))
        ).tolist()
        for (class_start, class_end), (start, end) in zip(
            pairwise(self.class_offsets.tolist()), pairwise(row_offsets)
        ):
            if class_end - class_start > 1 and end > start:
                rows = slice(start, end)
                layer = weights.to_symbol[class_start:class_end]
                symbol_grads = grads and (
                    grads.to_symbol[class_start:class_end],
                    d_states[rows],
                )
                probs[rows] *= _softmax(
                    layer, states[rows], targets[rows] - class_start, symbol_grads
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = np.log(np.maximum(probs, np.finfo(probs.dtype).tiny))
        return log_probs.take(inverse_order), grads and d_states.take(
            inverse_order, axis=0
        )

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's mean loss, gradient and final state. Backpropagation is truncated at the window's start."""
        flat_grads = np.zeros_like(params)
        weights = self.weights(params)
        grads = self.weights(flat_grads)
        size = self.hidden
        states = self._run(weights, inputs, state, cache := [])
        log_probs, d_states = self._predict(
            weights, states.reshape(-1, size + 1), targets.ravel(), grads
        )
        d_states = d_states.reshape(states.shape)
        embedded = weights.embedding.take(inputs, axis=0)

        d_next = np.zeros_like(state)
        d_embedded = np.empty((size, *inputs.shape), state.dtype)
        d_gates = np.empty((3 * size, inputs.shape[1]), state.dtype)
        for t, (h_prev, gates, h_proj, candidate) in reversed(list(enumerate(cache))):
            d_hidden = d_next + d_states[t, :, :size].T
            d_carry = d_hidden * gates[:size]
            np.multiply(
                d_hidden - d_carry, 1 - candidate * candidate, out=d_gates[-size:]
            )
            np.multiply(d_hidden, h_prev - candidate, out=d_gates[:size])
            np.multiply(d_gates[-size:], h_proj, out=d_gates[size:-size])
            d_gates[:-size] *= gates * (1 - gates)
            grads.from_input[:] += d_gates @ embedded[t]
            grads.gate_bias[:, 0] += d_gates.sum(axis=1)
            d_embedded[:, t] = weights.from_input.T @ d_gates
            d_gates[-size:] *= gates[size:]
            grads.from_state[:] += d_gates @ h_prev.T
            d_next = (d_carry + weights.from_state.T @ d_gates) * (
                inputs[t] != END
            ).astype(state.dtype)
        for unit, d_unit in enumerate(d_embedded):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_unit.ravel(), len(self.counts)
            )
        return (
            -log_probs.mean(),
            flat_grads / inputs.size,
            states[-1, :, :size].T.copy(),
        )

    def train(
        self,
        params: np.ndarray,
        optimizer: Adam,
        symbols: np.ndarray,
        batch_size: int,
        window: int,
    ) -> None:
        """Train `params` in place for one epoch on concatenated texts, split into `batch_size` equal sequences."""
        seq_len = math.ceil(len(symbols) / batch_size)
        # Pad the last sequence by wrapping around to the start.
        targets, inputs = (
            np.resize(array, (batch_size, seq_len)).T
            for array in (symbols, np.roll(symbols, 1))
        )
        state = np.zeros((self.hidden, batch_size), np.float32)
        bounds = np.full_like(params, np.inf)
        for layer in (self.weights(bounds).to_class, self.weights(bounds).to_symbol):
            layer[:, :-1], layer[:, -1] = _LOGIT_BOUND / self.hidden, _BIAS_BOUND
        for start in range(0, seq_len, window):
            batch = [
                np.ascontiguousarray(array[start : start + window], np.intp)
                for array in (inputs, targets)
            ]
            _, gradient, state = self.gradient(params, *batch, state)
            params -= optimizer.step(
                gradient
                / max(1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
            )
            np.minimum(np.maximum(params, -bounds, out=params), bounds, out=params)

    def score(
        self, params: np.ndarray, symbols: np.ndarray, batch_size: int, window: int
    ) -> np.ndarray:
        """Return the log probability of each symbol in a series of complete texts, given its prefix within its text.

        Each sequence in the batch holds complete texts and carries its state across windows, so the result does not
        depend on `batch_size` or `window`.
        """
        text_starts = np.flatnonzero(np.roll(symbols, 1) == END)
        starts = text_starts[
            np.unique(text_starts * batch_size // len(symbols), return_index=True)[1]
        ]
        ends = np.append(starts[1:], len(symbols))
        weights = self.weights(params)
        state = np.zeros((self.hidden, len(starts)), params.dtype)
        log_probs = np.empty(len(symbols), params.dtype)
        while len(starts):
            # As sequences finish, lengthen the window for the rest to amortize the per-window overhead.
            n_steps = min(window * batch_size // len(starts), (ends - starts).max())
            positions = starts + np.arange(n_steps)[:, None]
            states = self._run(weights, symbols.take(positions - 1, mode="wrap"), state)
            valid_idx = np.flatnonzero(positions < ends)
            positions = positions.ravel()[valid_idx]
            valid_states = states.reshape(-1, self.hidden + 1).take(valid_idx, axis=0)
            log_probs[positions], _ = self._predict(
                weights, valid_states, symbols[positions]
            )
            is_active = starts + n_steps < ends
            starts = starts[is_active] + n_steps
            ends = ends[is_active]
            state = states[-1, is_active, :-1].T.copy()
        return log_probs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(self, rate: float):
        self._rate = rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the parameters."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient * gradient
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        return step_size * self._mean / (np.sqrt(self._square) + 1e-6)
