"""A GRU language model with a class-factored softmax, implemented in NumPy.

A token's probability is factored as P(class) * P(token | class), so a prediction costs a few dozen
logits instead of one per word. The batch dimension, which indexes the parallel sequences, is the
last axis.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import block_slices, run_start_mask, time_major_layout
from millrace.llm.learning import Adam

# Token id that ends every document. It is also the input for predicting a document's first token.
EOS_ID = 0

_WINDOW_TOKENS = 8192


class Weights(NamedTuple):
    """Views into one flat vector. The last column of the input and output layers is their bias."""

    embeddings: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    def biased_embeddings(self) -> np.ndarray:
        return np.pad(self.embeddings, ((0, 0), (0, 1)), constant_values=1)


def _gru_step(
    input_proj: np.ndarray, state: np.ndarray, recurrent: np.ndarray
) -> tuple:
    """Return the next state, the gates, the candidate and the candidate's recurrent projection."""
    size = len(state)
    hidden_proj = recurrent @ state
    gates = np.tanh(input_proj[:-size] + hidden_proj[:-size])
    gates += 1
    gates *= 0.5
    candidate = np.tanh(gates[size:] * hidden_proj[-size:] + input_proj[-size:])
    return (
        (candidate - state) * gates[:size] + state,
        gates,
        candidate,
        hidden_proj[-size:],
    )


def _softmax_layer(
    layer: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability and the loss gradient with respect to ``states``.

    The layer's gradient is written to ``gradient``. If that is None, no gradients are computed.
    """
    logits = layer @ states
    logits -= logits.max(axis=0)
    target_idx = targets * len(targets) + np.arange(len(targets))
    target_logits = logits.ravel()[target_idx]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if gradient is None:
        return target_logits - np.log(sum_exp), None
    logits /= sum_exp
    logits.ravel()[target_idx] -= 1
    gradient[:] = logits @ states.T
    return target_logits - np.log(sum_exp), layer[:, :-1].T @ logits


@dataclass(frozen=True)
class Network:
    """The model architecture: hidden state size and the token id boundaries of the word classes."""

    hidden: int
    class_bounds: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray, hidden: int, classes: int) -> Network:
        """Bin ids so that each class has an equal share of the square roots of ``counts``."""
        cum_mass = np.cumsum(np.sqrt(counts))
        bounds = np.searchsorted(
            cum_mass, np.linspace(0, cum_mass[-1], classes, endpoint=False)
        )
        return cls(hidden, np.unique([*bounds, len(counts) - 1, len(counts)]))

    def _shapes(self) -> list[tuple[int, int]]:
        size = self.hidden
        vocab_size = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        encoder_shapes = [
            (vocab_size, size // 2),
            (3 * size, size // 2 + 1),
            (3 * size, size),
        ]
        return [*encoder_shapes, (num_classes, size + 1), (vocab_size, size + 1)]

    def unflatten(self, flat_weights: np.ndarray) -> Weights:
        parts = np.split(flat_weights, np.cumsum(np.prod(self._shapes(), axis=1))[:-1])
        return Weights(*map(np.reshape, parts, self._shapes()))

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return small random weights, with output biases set from the unigram ``counts``."""
        num_params = np.prod(self._shapes(), axis=1).sum()
        flat_weights = (
            np.random.default_rng(0).normal(0, 0.1, num_params).astype(np.float32)
        )
        weights = self.unflatten(flat_weights)
        # A negative update gate bias makes the model retain its state longer early in training.
        weights.inputs[: self.hidden, -1] -= 0.5
        weights.classes[:, -1] = np.log(np.add.reduceat(counts, self.class_bounds[:-1]))
        weights.words[:, -1] = np.log(counts)
        return flat_weights

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and the loss gradient with respect to ``states``.

        Output layer gradients are written to ``grads``. If that is None, no gradients are computed.
        """
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        targets = targets[order]
        biased_states = np.ones((self.hidden + 1, len(order)), states.dtype)
        biased_states[:-1] = states.take(order, axis=1)
        bounds = np.searchsorted(targets, self.class_bounds)
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        log_probs, grad_states = _softmax_layer(
            weights.classes, biased_states, classes, grads and grads.classes
        )
        for class_id in np.flatnonzero(
            (np.diff(bounds) > 0) & (np.diff(self.class_bounds) > 1)
        ):
            ids = slice(*self.class_bounds[class_id : class_id + 2])
            batch = slice(*bounds[class_id : class_id + 2])
            layer = weights.words[ids]
            grad_layer = grads and grads.words[ids]
            word_log_probs, grad_batch = _softmax_layer(
                layer, biased_states[:, batch], targets[batch] - ids.start, grad_layer
            )
            log_probs[batch] += word_log_probs
            if grads:
                grad_states[:, batch] += grad_batch
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grads and grad_states.take(
            inverse_order, axis=1
        )

    def backpropagate(
        self,
        flat_weights: np.ndarray,
        state: np.ndarray,
        input_ids: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (steps, batch) window."""
        gradient = np.zeros_like(flat_weights)
        size = self.hidden
        weights = self.unflatten(flat_weights)
        grads = self.unflatten(gradient)
        state_masks = (input_ids != EOS_ID).astype(flat_weights.dtype)
        tape, states = [], []
        embedded = weights.biased_embeddings().take(input_ids, axis=0)
        for step_inputs, mask in zip(embedded, state_masks):
            prev_state = state * mask
            state, *activations = _gru_step(
                weights.inputs @ step_inputs.T, prev_state, weights.recurrent
            )
            tape.append((prev_state, *activations))
            states.append(state)
        log_probs, grad_states = self._predict(
            weights, np.hstack(states), targets.ravel(), grads
        )

        grad_states = grad_states.reshape(size, *targets.shape)
        grad_hidden = 0
        grad_embedded = np.empty((size // 2, *targets.shape))
        for step, (prev_state, gates, candidate, hidden_proj) in reversed(
            list(enumerate(tape))
        ):
            grad_hidden = grad_hidden + grad_states[:, step]
            grad_candidate = grad_hidden * gates[:size]
            grad_pre_tanh = grad_candidate * (1 - candidate * candidate)
            grad_gates = np.vstack(
                [
                    grad_hidden * (candidate - prev_state),
                    grad_pre_tanh * hidden_proj,
                    grad_pre_tanh,
                ]
            )
            grad_gates[:-size] *= 2 * (gates - gates * gates)
            grads.inputs[:] += grad_gates @ embedded[step]
            grad_embedded[:, step] = weights.inputs[:, :-1].T @ grad_gates
            grad_gates[-size:] *= gates[size:]
            grads.recurrent[:] += grad_gates @ prev_state.T
            grad_hidden = (
                grad_hidden - grad_candidate + weights.recurrent.T @ grad_gates
            ) * state_masks[step]
        ids = input_ids.ravel().astype(np.intp)
        for column, values in zip(grads.embeddings.T, grad_embedded):
            column[:] = np.bincount(ids, values.ravel(), len(column))
        return -log_probs.mean(), gradient / targets.size, state

    def train(self, optimizer: Adam, ids: np.ndarray, window: int) -> None:
        """Run one epoch of truncated backpropagation through time over concatenated documents.

        The token stream is reshaped into a batch of parallel sequences, fewer if it is short.
        Gradients are truncated every ``window`` steps, while the hidden state carries over.
        """
        batch_size = int(
            np.clip(len(ids) // (32 * window), 1, max(_WINDOW_TOKENS // window, 1))
        )
        shape = (batch_size, -(-len(ids) // batch_size))
        targets = np.resize(ids, shape).T
        input_ids = np.resize(np.roll(ids, 1), shape).T
        state = np.zeros((self.hidden, batch_size), np.float32)
        for steps in block_slices(len(targets), window):
            _, gradient, state = self.backpropagate(
                optimizer.weights, state, input_ids[steps], targets[steps]
            )
            optimizer.step(gradient)

    def log_probabilities(
        self, flat_weights: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability given the earlier tokens in its document."""
        weights = self.unflatten(flat_weights)
        embeddings, (positions, step_offsets) = (
            weights.biased_embeddings(),
            time_major_layout(offsets),
        )
        targets = np.empty_like(ids)
        input_ids = np.empty_like(ids)
        log_probs = np.empty(len(ids))
        targets[positions], input_ids[positions] = ids, np.roll(ids, 1)
        state = np.zeros((self.hidden, len(offsets) - 1), flat_weights.dtype)
        window_bounds = [
            *np.flatnonzero(run_start_mask(step_offsets[:-1] // _WINDOW_TOKENS)),
            len(step_offsets) - 1,
        ]
        for start_step, end_step in zip(window_bounds, window_bounds[1:]):
            window = slice(step_offsets[start_step], step_offsets[end_step])
            input_proj = weights.inputs @ embeddings.take(input_ids[window], axis=0).T
            bounds = (
                step_offsets[start_step : end_step + 1] - step_offsets[start_step]
            ).tolist()
            states = []
            for start, end in zip(bounds, bounds[1:]):
                state = _gru_step(
                    input_proj[:, start:end], state[:, : end - start], weights.recurrent
                )[0]
                states.append(state)
            log_probs[window], _ = self._predict(
                weights, np.concatenate(states, 1), targets[window], None
            )
        return log_probs[positions]
