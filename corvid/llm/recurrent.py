"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Arrays are laid out as (time, features, windows), so that each step works on
contiguous memory for many windows at once.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedAttention:
    """Scores windows of feature vectors between 0 and 1."""

    def __init__(self, inputs: int, hidden: int = 6, seed: int = 7):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"attend": np.zeros(2 * hidden), "out": random.normal(0, 0.5, 2 * hidden), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = random.normal(0, 0.5, (3 * hidden, inputs))
            self.weights[f"{way}_state"] = random.normal(0, 0.3, (3 * hidden, hidden))
            self.weights[f"{way}_bias"] = np.zeros((3 * hidden, 1))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        """States of one direction, in the order of ``x``."""
        h, state_weights = self.hidden, self.weights[f"{way}_state"]
        states = np.empty((len(x), h, x.shape[2]), dtype=x.dtype)
        state = np.zeros((h, x.shape[2]), dtype=x.dtype)
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            fed = self.weights[f"{way}_in"] @ x[t] + self.weights[f"{way}_bias"]
            recalled = state_weights @ state
            gates = _sigmoid(fed[: 2 * h] + recalled[: 2 * h])
            keep, reset = gates[:h], gates[h:]
            new = np.tanh(fed[2 * h :] + reset * recalled[2 * h :])
            if trace is not None:
                trace.append((t, state, keep, reset, new, recalled[2 * h :]))
            state = (new + keep * (state - new)) * mask[t]
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heed = np.einsum("f,tfw->tw", self.weights["attend"], states)
        heed = np.exp(heed - heed.max(axis=0)) * mask
        heed /= heed.sum(axis=0) + 1e-9
        return heed, np.einsum("tw,tfw->fw", heed, states)

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The score of each window; ``mask`` (time, windows) is 0 beyond a window's end."""
        states = np.concatenate([self._run(way, x, mask, None) for way in ("ahead", "back")], axis=1)
        return _sigmoid(self.weights["out"] @ self._pool(states, mask)[1] + self.weights["bias"])

    def gradient(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of the windows and its gradient by every weight."""
        h, w = self.hidden, self.weights
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(way, x, mask, trace) for way, trace in traces.items()], axis=1)
        heed, pooled = self._pool(states, mask)
        score = _sigmoid(w["out"] @ pooled + w["bias"])
        loss = -np.mean(label * np.log(score + 1e-9) + (1 - label) * np.log(1 - score + 1e-9))
        by_logit = (score - label) / len(label)
        out = {"out": pooled @ by_logit, "bias": np.array([by_logit.sum()])}
        by_pooled = w["out"][:, None] * by_logit
        by_heed = np.einsum("fw,tfw->tw", by_pooled, states)
        by_heed = heed * (by_heed - (heed * by_heed).sum(axis=0))
        out["attend"] = np.einsum("tw,tfw->f", by_heed, states)
        by_states = heed[:, None] * by_pooled + by_heed[:, None] * w["attend"][:, None]
        for way, trace in traces.items():
            own = by_states[:, :h] if way == "ahead" else by_states[:, h:]
            by_in, by_state, by_bias = (np.zeros_like(w[f"{way}_{k}"]) for k in ("in", "state", "bias"))
            carried = 0
            for t, before, keep, reset, new, recalled in reversed(trace):
                by_h = (own[t] + carried) * mask[t]
                by_new = by_h * (1 - keep) * (1 - new * new)
                by_keep = by_h * (before - new) * keep * (1 - keep)
                by_reset = by_new * recalled * reset * (1 - reset)
                fed = np.concatenate([by_keep, by_reset, by_new])
                back = np.concatenate([by_keep, by_reset, by_new * reset])
                by_in += fed @ x[t].T
                by_bias += fed.sum(axis=1, keepdims=True)
                by_state += back @ before.T
                carried = by_h * keep + w[f"{way}_state"].T @ back
            out |= {f"{way}_in": by_in, f"{way}_state": by_state, f"{way}_bias": by_bias}
        return float(loss), out

    def train(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 7) -> None:
        """Fit to windows by Adam over random batches."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = random.integers(0, len(label), batch)
            _, by = self.gradient(x[:, :, pick], mask[:, pick], label[pick])
            for k, g in by.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
