"""A GRU language model with a class-factored softmax, in NumPy (Cho et al., 2014; Goodman, 2001).

Sequences are batched so that each time step is one matrix product. Inside the recurrence, arrays have the shape
(step, feature, batch). The hidden state is reset after every end token, so a batch row may hold many packed sequences.
"""

import heapq
import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, runs

END = 0
"""The end-of-sequence token id. It is also the input used to predict the first token of a sequence."""

_PADDING = -1
_MAX_LANES = 512
_TOKENS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Network:
    """The model architecture. Weights are one flat vector, which makes them easy to serialise, update and average.

    Each word class is a contiguous range of token ids; ``class_of`` maps a token id to its zero-based class index.
    """

    class_of: np.ndarray
    hidden: int

    def initial_weights(self, token_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialise the recurrent weights randomly and the output layers to predict the unigram distribution."""
        weights = np.zeros(sum(map(math.prod, self._shapes().values())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embedding[:, :-1] = rng.normal(0, 0.1, layers.embedding[:, :-1].shape)
        layers.embedding[:, -1] = 1
        layers.input[:, :-1] = rng.normal(0, self.hidden**-0.5, layers.recurrent.shape)
        layers.recurrent[:] = rng.normal(
            0, 0.3 * self.hidden**-0.5, layers.recurrent.shape
        )
        # Initialise the update gate biases for time scales from two tokens to about fifty.
        layers.input[: self.hidden, -1] = np.linspace(-2, 0, self.hidden)
        class_counts = np.bincount(self.class_of, token_counts)
        layers.classes[:, -1] = np.log(class_counts / class_counts.sum())
        layers.words[:, -1] = np.log(token_counts / class_counts[self.class_of])
        return weights

    def log_likelihoods(
        self, weights: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each ``END``-terminated sequence concatenated in ``token_ids``."""
        batch_size = int(np.clip(len(token_ids) // lengths.max(), 1, _MAX_LANES))
        batch_rows, start_steps, num_steps = _pack_sequences(lengths, batch_size)
        flat_indices = concat_ranges(batch_rows * num_steps + start_steps, lengths)
        packed = np.full(batch_size * num_steps, _PADDING, token_ids.dtype)
        packed[flat_indices] = token_ids
        inputs, targets = _inputs_and_targets(packed.reshape(batch_size, num_steps).T)

        layers = self._layers(weights)
        state = np.zeros((self.hidden, batch_size), weights.dtype)
        log_probs = np.empty((batch_size, num_steps), weights.dtype)
        for start in range(0, num_steps, _TOKENS_PER_BATCH // batch_size):
            window = slice(start, start + _TOKENS_PER_BATCH // batch_size)
            states = self._advance(layers, inputs[window], state).states
            log_probs.T[window], state = (
                self._predict(layers, states, targets[window])[0],
                states[-1],
            )
        return np.add.reduceat(
            log_probs.take(flat_indices),
            lengths_to_offsets(lengths)[:-1],
            dtype=np.float64,
        )

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one window and return the gradient of its summed loss and the final hidden state."""
        gradient = np.zeros_like(weights)
        hidden_size = self.hidden
        layers = self._layers(weights)
        grads = self._layers(gradient)
        cache = self._advance(layers, inputs, state)
        d_states = self._predict(layers, cache.states, targets, grads)[1]

        d_embedded = np.empty_like(cache.embedded)
        d_next = np.zeros_like(state)
        d_gates = np.empty_like(cache.gates[0])
        d_update, d_reset, d_candidate = d_gates.reshape(3, hidden_size, -1)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_state = d_next + d_states[step]
            d_gated = d_state * update
            np.multiply(d_gated, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_gated, 2 * (candidate - cache.states[step]), out=d_update)
            d_hidden_proj = d_candidate * reset
            np.multiply(
                d_hidden_proj * cache.recalled[step], 2 - 2 * reset, out=d_reset
            )
            grads.input += d_gates @ cache.embedded[step]
            np.matmul(d_gates.T, layers.input, out=d_embedded[step])

            d_candidate[:] = d_hidden_proj
            grads.recurrent += d_gates @ cache.previous[step].T
            d_next = (d_state - d_gated + layers.recurrent.T @ d_gates) * cache.goes_on[
                step
            ]

        rows = inputs.ravel().astype(np.intp)
        for feature in range(hidden_size):
            grads.embedding[:, feature] = np.bincount(
                rows, d_embedded[:, :, feature].ravel(), len(self.class_of)
            )
        return gradient, cache.states[-1]

    def _advance(
        self, layers: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run the forward pass over a window, caching the activations needed for backpropagation."""
        hidden_size = self.hidden
        embedded = layers.embedding.take(inputs, axis=0)
        gates = layers.input @ embedded.transpose(0, 2, 1)
        state_mask = (inputs != END).astype(state.dtype)
        previous, hidden_proj, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, gate in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=previous[step])
            recurrent = layers.recurrent @ state
            sigmoid_gates = gate[: 2 * hidden_size]
            candidate = gate[2 * hidden_size :]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            sigmoid_gates += recurrent[: 2 * hidden_size]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            hidden_proj[step] = recurrent[2 * hidden_size :]
            candidate += sigmoid_gates[hidden_size:] * hidden_proj[step]
            np.tanh(candidate, out=candidate)
            state = np.add(
                state,
                sigmoid_gates[:hidden_size] * (candidate - state),
                out=states[step],
            )
        return SimpleNamespace(
            embedded=embedded,
            gates=gates,
            goes_on=state_mask,
            previous=previous,
            recalled=hidden_proj,
            states=states,
        )

    def _predict(
        self,
        layers: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability, computed as log P(class) + log P(word | class).

        If ``grads`` is given, also accumulate the output layer gradients into it and return the hidden state gradients.
        """
        num_steps, dim, batch_size = states.shape
        features = np.ones((num_steps, batch_size, dim + 1), states.dtype)
        features[:, :, :dim] = states.transpose(0, 2, 1)
        words = targets.ravel()
        order = np.flatnonzero(words != _PADDING)
        order = order[np.argsort(self.class_of[words[order]], kind="stable")]
        words = words[order]
        features = features.reshape(-1, dim + 1).take(order, axis=0)
        classes = self.class_of[words]

        log_probs, d_features = _softmax(
            layers.classes, features, classes, grads and grads.classes
        )
        class_bounds = np.searchsorted(
            self.class_of, np.arange(len(layers.classes) + 1)
        ).tolist()
        for run in runs(classes):
            members = slice(*class_bounds[classes[run.start] :][:2])
            if members.stop - members.start > 1:
                d_words = grads and grads.words[members]
                log_prob, d_within = _softmax(
                    layers.words[members],
                    features[run],
                    words[run] - members.start,
                    d_words,
                )
                log_probs[run] += log_prob
                if grads:
                    d_features[run] += d_within

        output = np.zeros(num_steps * batch_size, states.dtype)
        output[order] = log_probs
        if not grads:
            return output.reshape(num_steps, batch_size), None
        d_states = np.zeros((num_steps * batch_size, dim + 1), states.dtype)
        d_states[order] = d_features
        return (
            output.reshape(num_steps, batch_size),
            d_states.reshape(num_steps, batch_size, -1)
            .transpose(0, 2, 1)[:, :dim]
            .copy(),
        )

    def _shapes(self) -> dict[str, tuple[int, int]]:
        """Return the layer shapes. Embeddings and states end in a constant 1, so a layer's last column is its bias."""
        vocab_size = len(self.class_of)
        hidden_size = self.hidden
        return {
            "embedding": (vocab_size, hidden_size + 1),
            "input": (3 * hidden_size, hidden_size + 1),
            "recurrent": (3 * hidden_size, hidden_size),
            "classes": (int(self.class_of[-1]) + 1, hidden_size + 1),
            "words": (vocab_size, hidden_size + 1),
        }

    def _layers(self, weights: np.ndarray) -> SimpleNamespace:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(shapes.items(), parts)
            }
        )


class Trainer:
    """Truncated backpropagation through time with Adam. The hidden state carries across windows; gradients do not."""

    _MIN_UPDATES = 100

    def __init__(
        self, network: Network, weights: np.ndarray, window: int, learning_rate: float
    ):
        self.weights = weights.copy()
        self._network = network
        self._window = window
        self._rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._updates = 0

    def learn(self, token_ids: np.ndarray) -> None:
        """Train for one pass over concatenated sequences, split into batch rows of equal length."""
        batch_size = int(
            np.clip(len(token_ids) // (self._window * self._MIN_UPDATES), 1, _MAX_LANES)
        )
        padded = np.append(
            token_ids, np.full(-len(token_ids) % batch_size, _PADDING, token_ids.dtype)
        )
        inputs, targets = _inputs_and_targets(padded.reshape(batch_size, -1).T)
        state = np.zeros((self._network.hidden, batch_size), self.weights.dtype)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            gradient, state = self._network.gradient(
                self.weights, inputs[window], targets[window], state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.02 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.98**self._updates) / (1 - 0.8**self._updates)
        )
        # The loss is summed, so epsilon is on the scale of a few occurrences and damps updates for words seen once.
        self.weights -= step_size * self._mean / np.sqrt(self._square + 0.1)


def _softmax(
    layer: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    d_layer: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log-probabilities. If ``d_layer`` is given, accumulate into it and return feature gradients too."""
    scores = layer @ features.T
    scores -= scores.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    target_logits = scores.take(target_indices)
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if d_layer is None:
        return target_logits - np.log(sum_exp), None
    scores *= 1 / sum_exp
    scores.ravel()[target_indices] -= 1
    d_layer += scores @ features
    return target_logits - np.log(sum_exp), scores.T @ layer


def _inputs_and_targets(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    targets = np.ascontiguousarray(batch)
    inputs = np.full_like(targets, END)
    np.maximum(targets[:-1], END, out=inputs[1:])
    return inputs, targets


def _pack_sequences(
    lengths: np.ndarray, batch_size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Greedily assign whole sequences, longest first, to the least loaded batch row.

    Return each sequence's row and start step, and the length of the longest row.
    """
    batch_rows, start_steps = np.empty((2, len(lengths)), np.int64)
    loads = [(0, row) for row in range(batch_size)]
    for seq_index in np.argsort(-lengths, kind="stable"):
        start_steps[seq_index], batch_rows[seq_index] = load, row = loads[0]
        heapq.heapreplace(loads, (load + int(lengths[seq_index]), row))
    return batch_rows, start_steps, max(loads)[0]
