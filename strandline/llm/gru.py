"""A GRU language model with a class-factored softmax, implemented in NumPy.

P(token | history) = P(class | state) * P(token | class, state), so a prediction evaluates one weight row
per class and one per token in the target class. Gates and candidate states use the softsign activation
x / (1 + |x|), which is much cheaper than tanh. Arrays have one column per token.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import prod
from types import SimpleNamespace

import numpy as np

from strandline.kernels.arrays import expand_ranges
from strandline.llm.batches import sizes_to_bounds

# End-of-text token. It is also the first input of each text, paired with a zero hidden state.
END_TOKEN = 0
_SCORING_BATCH_TOKENS = 1 << 13
_MAX_SAFE_LOGIT = 70


def _softsign_inplace(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place and return the divisors. The derivative is 1 / divisors**2."""
    divisors = np.abs(values)
    divisors += 1
    values /= divisors
    return divisors


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with the paper's default decay rates."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


class GRUNetwork:
    """A GRU language model for tokens with the given counts, which should be in roughly descending order.

    `weights` is a flat parameter vector. If omitted, the network is initialized close to the unigram model.
    """

    def __init__(
        self,
        counts: np.ndarray,
        hidden_size: int,
        n_classes: int,
        weights: np.ndarray | None = None,
    ):
        # Balance classes by the sum of sqrt(count), so frequent tokens get small classes that are cheap to evaluate.
        cumulative_mass = sizes_to_bounds(np.sqrt(counts))
        _, class_ids = np.unique(
            (cumulative_mass[:-1] * n_classes / cumulative_mass[-1]).astype(int),
            return_inverse=True,
        )
        self._class_of = class_ids.astype(np.uint16)
        self._class_bounds = sizes_to_bounds(np.bincount(class_ids))
        self._hidden = hidden_size
        self._shapes = {
            "embedding": (len(counts), hidden_size),
            "from_input": (3 * hidden_size, hidden_size),
            "from_state": (3 * hidden_size, hidden_size),
            "gate_bias": (3 * hidden_size, 1),
            "to_class": (class_ids[-1] + 1, hidden_size + 1),
            "to_token": (len(counts), hidden_size + 1),
        }
        self.weights = (
            self._first_weights(counts) if weights is None else weights.copy()
        )
        self._layers = self._named(self.weights)

    def _named(self, vector: np.ndarray) -> SimpleNamespace:
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self._shapes.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(self._shapes[name])
                for name, part in zip(self._shapes, parts)
            }
        )

    def _first_weights(self, counts: np.ndarray) -> np.ndarray:
        n_params = sum(map(prod, self._shapes.values()))
        weights = (
            np.random.default_rng(0)
            .normal(0, self._hidden**-0.5 / 2, n_params)
            .astype(np.float32)
        )
        layers = self._named(weights)
        class_counts = np.add.reduceat(counts, self._class_bounds[:-1])
        layers.to_class[:, -1] = np.log(class_counts / counts.sum())
        layers.to_token[:, -1] = np.log(counts / class_counts[self._class_of])
        # Initialize the update gate biases for memory time scales of two to ten tokens.
        layers.gate_bias[self._hidden : 2 * self._hidden, 0] = np.linspace(
            0, 4, self._hidden
        )
        return weights

    def _advance(
        self, embedded: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run one forward step. Returns the next hidden state and the values cached for the backward pass."""
        layers, size = self._layers, self._hidden
        preact = layers.from_input @ embedded
        recurrent = layers.from_state @ state
        preact += layers.gate_bias
        gates = preact[:-size]
        reset = preact[:size]
        update = preact[size:-size]
        candidate = preact[-size:]
        gates += recurrent[:-size]
        gate_divisors = _softsign_inplace(gates)
        gates += 1
        gates *= 0.5
        candidate += reset * recurrent[-size:]
        divisors = gate_divisors, _softsign_inplace(candidate)
        state_diff = state - candidate
        return candidate + update * state_diff, (
            embedded,
            state,
            reset,
            update,
            state_diff,
            recurrent[-size:],
            divisors,
        )

    def _retreat(
        self, d_next: np.ndarray, cache: tuple, grads: SimpleNamespace
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one step, accumulating into `grads`. Returns the input and hidden state gradients."""
        (
            embedded,
            state,
            reset,
            update,
            state_diff,
            recurrent,
            (gate_divisors, candidate_divisors),
        ) = cache
        d_retained = d_next * update
        d_candidate = (d_next - d_retained) / candidate_divisors**2
        d_preact = np.concatenate(
            [d_candidate * recurrent, d_next * state_diff, d_candidate]
        )
        d_preact[: -self._hidden] /= 2 * gate_divisors**2
        grads.from_input += d_preact @ embedded.T
        grads.gate_bias += d_preact.sum(axis=1, keepdims=True)
        d_embedded = self._layers.from_input.T @ d_preact
        d_preact[-self._hidden :] *= reset
        grads.from_state += d_preact @ state.T
        return d_embedded, d_retained + self._layers.from_state.T @ d_preact

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> np.ndarray:
        """Return each target's log probability or, if `grads` is given, accumulate into it and return the state gradients."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        classes = classes[order].astype(int)
        targets = targets[order]
        inputs = np.ones((self._hidden + 1, len(order)), states.dtype)
        states.take(order, axis=1, out=inputs[:-1], mode="clip")
        result = np.zeros_like(states) if grads else np.zeros(len(order))
        # Hidden states lie in [-1, 1], so each logit is bounded by the L1 norm of its weight row.
        output_layers = self._layers.to_class, self._layers.to_token
        may_overflow = any(
            np.abs(matrix).sum(axis=1).max() > _MAX_SAFE_LOGIT
            for matrix in output_layers
        )

        def apply_softmax(
            layer_name: str, rows: slice, columns: slice, labels: np.ndarray
        ) -> None:
            matrix = getattr(self._layers, layer_name)[rows]
            label_idx = labels * len(labels) + np.arange(len(labels))
            logits = matrix @ inputs[:, columns]
            if may_overflow:
                logits -= logits.max(axis=0)
            if grads:
                d_logits = np.exp(logits, out=logits)
                d_logits *= 1 / d_logits.sum(axis=0)
                d_logits.ravel()[label_idx] -= 1
                getattr(grads, layer_name)[rows] += d_logits @ inputs[:, columns].T
                result[:, columns] += matrix[:, :-1].T @ d_logits
            else:
                result[columns] += logits.ravel()[label_idx]
                result[columns] -= np.log(np.exp(logits, out=logits).sum(axis=0))

        apply_softmax("to_class", slice(None), slice(None), classes)
        for (start, end), (low, high) in zip(
            pairwise(self._class_bounds),
            pairwise(sizes_to_bounds(np.bincount(classes))),
        ):
            if high > low:
                apply_softmax(
                    "to_token",
                    slice(start, end),
                    slice(low, high),
                    targets[low:high] - start,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return result.take(inverse_order, axis=-1)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over a (time step, batch) window of tokens, and the final hidden state."""
        gradient = np.zeros_like(self.weights)
        grads = self._named(gradient)
        states = []
        caches = []
        state_masks = (inputs != END_TOKEN).astype(state.dtype)
        for tokens, mask in zip(inputs, state_masks):
            state, cache = self._advance(
                self._layers.embedding.take(tokens, axis=0).T, state * mask
            )
            states.append(state)
            caches.append(cache)
        d_states = self._predict(np.concatenate(states, axis=1), targets.ravel(), grads)
        d_states = d_states.reshape(self._hidden, *inputs.shape)
        d_embedded, d_next = np.empty_like(d_states), 0
        for step in reversed(range(len(inputs))):
            d_embedded[:, step], d_next = self._retreat(
                d_states[:, step] + d_next, caches[step], grads
            )
            d_next *= state_masks[step]
        for row, values in zip(grads.embedding.T, d_embedded):
            row += np.bincount(inputs.ravel(), values.ravel(), len(row))
        return gradient / inputs.size, state

    def learn(
        self, tokens: np.ndarray, optimizer: Adam, batch_size: int, window: int
    ) -> None:
        """Run one pass of truncated backpropagation through time over concatenated texts, in `batch_size` parallel sequences."""
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(seq, shape).T.astype(int, order="C")
            for seq in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self._hidden, batch_size), self.weights.dtype)
        for step in range(0, len(inputs), window):
            gradient, state = self.gradient(
                inputs[step : step + window], targets[step : step + window], state
            )
            optimizer.step(gradient)

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each full text. The hidden state is carried across windows."""
        longest_first = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[longest_first]
        log_probs = np.zeros(len(longest_first))
        state = np.zeros((self._hidden, len(starts)), self.weights.dtype)
        for steps, batch_sizes in _time_step_windows(np.diff(bounds)):
            seq_idx = expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
            positions = starts[seq_idx] + np.repeat(steps, batch_sizes)
            embedded = self._layers.embedding.take(tokens[positions - 1], axis=0).T
            states = np.empty_like(embedded, order="C")
            for low, high in pairwise(sizes_to_bounds(batch_sizes).tolist()):
                states[:, low:high] = state = self._advance(
                    embedded[:, low:high], state[:, : high - low]
                )[0]
            log_probs[longest_first[: batch_sizes[0]]] += np.bincount(
                seq_idx, self._predict(states, tokens[positions])
            )
        return log_probs


def _time_step_windows(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield windows of time steps with a bounded token count, along with the number of active texts at each step."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    window_ids = np.cumsum(batch_sizes) // _SCORING_BATCH_TOKENS
    for steps in np.split(
        np.arange(len(batch_sizes)), np.flatnonzero(np.diff(window_ids)) + 1
    ):
        yield steps, batch_sizes[steps]
