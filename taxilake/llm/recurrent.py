"""A gated recurrent layer over symbols, in numpy, with its gradients and an optimizer."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def new_layer(symbols: int, hidden: int, rng: np.random.Generator) -> Weights:
    """``inputs``: what each symbol adds to the update, reset and new-state gates. ``steps``: the same for the state."""
    return {
        "inputs": rng.normal(0, 0.3, (symbols, 3 * hidden)).astype(np.float32),
        "steps": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32),
    }


def run_layer(layer: Weights, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States (time + 1, rows, hidden) from ``state`` on, for ``symbols`` (time, rows); and what the gradients need."""
    size = state.shape[1]
    states = np.empty((len(symbols) + 1, *state.shape), np.float32)
    states[0] = state
    kept = []
    for t, now in enumerate(symbols):
        given, own = layer["inputs"][now], states[t] @ layer["steps"]
        gates = _sigmoid(given[:, : 2 * size] + own[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(given[:, 2 * size :] + reset * own[:, 2 * size :])
        states[t + 1] = new + update * (states[t] - new)
        kept.append((update, reset, new, own[:, 2 * size :]))
    return states, kept


def layer_gradients(layer: Weights, symbols: np.ndarray, states: np.ndarray, kept: list, towards: np.ndarray) -> Weights:
    """Gradients of the layer's weights, ``towards`` being those of its states after each step."""
    grads = {name: np.zeros_like(w) for name, w in layer.items()}
    flow = np.zeros_like(states[0])
    for t in range(len(symbols) - 1, -1, -1):
        update, reset, new, own = kept[t]
        flow = flow + towards[t]
        d_new = flow * (1 - update) * (1 - new * new)
        d_update = flow * (states[t] - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        through = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        np.add.at(grads["inputs"], symbols[t], np.concatenate([d_update, d_reset, d_new], axis=1))
        grads["steps"] += states[t].T @ through
        flow = flow * update + through @ layer["steps"].T
    return grads


def carry_state(layer: Weights, symbols: np.ndarray, state: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """States (time + 1, hidden, rows), as those of :func:`run_layer`; and, with ``learn``, what :func:`carried_gradients` needs.

    Rows lie along the last axis, so that each step works on long unbroken runs of memory.
    """
    size = len(state)
    # sigmoid(x) is 0.5 * tanh(0.5 * x) + 0.5; the inner half is in the weights.
    halves = np.repeat(np.array([0.5, 0.5, 1], np.float32), size)
    inputs, steps = layer["inputs"] * halves, np.ascontiguousarray((layer["steps"] * halves).T)
    states = np.empty((len(symbols) + 1, *state.shape), np.float32)
    states[0] = state
    # Update and reset gates, the state's share in the new one, the new state.
    kept = np.empty((len(symbols) if learn else 1, 4 * size, state.shape[1]), np.float32)
    for t, now in enumerate(symbols):
        given, here = np.ascontiguousarray(inputs.take(now, axis=0).T), kept[t if learn else 0]
        gates, new = here[: 2 * size], here[3 * size :]
        np.matmul(steps, states[t], out=here[: 3 * size])
        gates += given[: 2 * size]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        np.multiply(here[2 * size : 3 * size], gates[size:], out=new)
        new += given[2 * size :]
        np.tanh(new, out=new)
        states[t + 1] = new + gates[:size] * (states[t] - new)
    return states, kept


def carried_gradients(layer: Weights, symbols: np.ndarray, states: np.ndarray, kept: np.ndarray, towards: np.ndarray) -> Weights:
    """What :func:`layer_gradients` returns, for states of :func:`carry_state`."""
    size, rows = states.shape[1:]
    steps, flow = np.roll(layer["steps"], size, axis=1), np.zeros((size, rows), np.float32)
    # The gradients of what goes into: the new state by way of the state, both gates, the new state.
    parts = np.empty((len(symbols), 4, size, rows), np.float32)
    sums = np.zeros((size, 3 * size), np.float32)
    for t in range(len(symbols) - 1, -1, -1):
        update, reset, own, new = kept[t].reshape(4, size, rows)
        part, through = parts[t], parts[t, :3].reshape(3 * size, rows)
        flow += towards[t]
        kept_on = flow * update
        flow -= kept_on
        np.multiply(new, new, out=part[3])
        np.subtract(1, part[3], out=part[3])
        part[3] *= flow
        np.multiply(part[3], reset, out=part[0])
        np.subtract(states[t], new, out=part[1])
        part[1] *= update
        part[1] *= flow
        np.subtract(1, reset, out=part[2])
        part[2] *= own
        part[2] *= part[0]
        sums += states[t] @ through.T
        flow = steps @ through
        flow += kept_on
    # All that a symbol adds is summed at once.
    columns = np.ascontiguousarray(parts[:, 1:].transpose(1, 2, 0, 3)).reshape(3 * size, -1)
    places, held = symbols.ravel(), len(layer["inputs"])
    return {
        "inputs": np.ascontiguousarray(np.array([np.bincount(places, column, held) for column in columns], np.float32).T),
        "steps": np.roll(sums, -size, axis=1),
    }


class Adam:
    """Adaptive steps for named weights, each gradient clipped to a norm of one.

    ``rows`` names weights whose gradient is that of the given rows only; their other rows stay as they are.
    """

    def __init__(self, rate: float):
        self.rate, self.steps, self.mean, self.square = rate, 0, {}, {}

    def step(self, weights: Weights, grads: Weights, rows: dict[str, np.ndarray] | None = None) -> None:
        self.steps += 1
        scale = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, grad in grads.items():
            grad = grad / max(1.0, float(np.sqrt((grad * grad).sum())))
            at = (rows or {}).get(name, slice(None))
            if name not in self.mean:
                self.mean[name], self.square[name] = (np.zeros(weights[name].shape, grad.dtype) for _ in range(2))
            mean = self.mean[name][at] = 0.9 * self.mean[name][at] + 0.1 * grad
            square = self.square[name][at] = 0.999 * self.square[name][at] + 0.001 * grad * grad
            weights[name][at] -= scale * mean / (np.sqrt(square) + 1e-8)
