"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

GATES = ("update", "reset", "state")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WindowClassifier:
    """Gives sequences ``(n, steps, inputs)`` a probability; ``fit`` trains it by Adam."""

    def __init__(self, inputs: int, hidden: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            "attention": np.zeros(2 * hidden),
            "out": random.standard_normal(2 * hidden) * 0.3,
            "out_bias": np.zeros(1),
        }
        for side in ("forward", "backward"):
            for gate in GATES:
                self.weights[f"{side}_{gate}_in"] = random.standard_normal((inputs, hidden)) * 0.3
                self.weights[f"{side}_{gate}_back"] = random.standard_normal((hidden, hidden)) * 0.3
                self.weights[f"{side}_{gate}_bias"] = np.zeros(hidden)

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list[tuple]]:
        """States after each step, and what the gradient needs of every step."""
        (zi, zb, z0), (ri, rb, r0), (ci, cb, c0) = (
            [self.weights[f"{side}_{gate}_{part}"] for part in ("in", "back", "bias")] for gate in GATES
        )
        h, states, steps = np.zeros((len(x), self.hidden)), np.empty((*x.shape[:2], self.hidden)), []
        for t in range(x.shape[1]):
            z = _sigmoid(x[:, t] @ zi + h @ zb + z0)
            r = _sigmoid(x[:, t] @ ri + h @ rb + r0)
            c = np.tanh(x[:, t] @ ci + (r * h) @ cb + c0)
            steps.append((h, z, r, c))
            h = states[:, t] = (1 - z) * h + z * c
        return states, steps

    def _pool(self, x: np.ndarray):
        ahead, ahead_steps = self._read(x, "forward")
        back, back_steps = self._read(x[:, ::-1], "backward")
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        pull = np.exp(np.clip(states @ self.weights["attention"], -30, 30))
        share = pull / pull.sum(axis=1, keepdims=True)
        pooled = (share[:, :, None] * states).sum(axis=1)
        chance = _sigmoid(pooled @ self.weights["out"] + self.weights["out_bias"])
        return chance, pooled, share, states, ahead_steps, back_steps

    def predict(self, x: np.ndarray, rows: int = 4096) -> np.ndarray:
        parts = [self._pool(x[i : i + rows])[0] for i in range(0, len(x), rows)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy between predictions for ``x`` and labels ``y``."""
        chance, pooled, share, states, ahead_steps, back_steps = self._pool(x)
        error = (chance - y) / len(y)
        found = {"out": error @ pooled, "out_bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["out"]
        to_share = states @ to_pooled[:, :, None]
        to_pull = share * (to_share[:, :, 0] - (share * to_share[:, :, 0]).sum(axis=1, keepdims=True))
        found["attention"] = np.einsum("nt,nth->h", to_pull, states)
        to_states = share[:, :, None] * to_pooled[:, None] + to_pull[:, :, None] * self.weights["attention"]
        self._back(found, x, to_states[:, :, : self.hidden], ahead_steps, "forward")
        self._back(found, x[:, ::-1], to_states[:, ::-1, self.hidden :], back_steps, "backward")
        return found

    def _back(self, found: dict, x: np.ndarray, to_states: np.ndarray, steps: list[tuple], side: str) -> None:
        back = {gate: self.weights[f"{side}_{gate}_back"] for gate in GATES}
        for gate in GATES:
            for part in ("in", "back", "bias"):
                found[f"{side}_{gate}_{part}"] = np.zeros_like(self.weights[f"{side}_{gate}_{part}"])
        later = np.zeros((len(x), self.hidden))
        for t in range(len(steps) - 1, -1, -1):
            h, z, r, c = steps[t]
            to_h = later + to_states[:, t]
            to_state = to_h * z * (1 - c**2)
            to_kept = to_state @ back["state"].T
            to_gate = {
                "update": to_h * (c - h) * z * (1 - z),
                "reset": to_kept * h * r * (1 - r),
                "state": to_state,
            }
            for gate, slope in to_gate.items():
                found[f"{side}_{gate}_in"] += x[:, t].T @ slope
                found[f"{side}_{gate}_back"] += (r * h if gate == "state" else h).T @ slope
                found[f"{side}_{gate}_bias"] += slope.sum(axis=0)
            later = (
                to_h * (1 - z) + to_kept * r + to_gate["update"] @ back["update"].T + to_gate["reset"] @ back["reset"].T
            )

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.02) -> None:
        random = np.random.default_rng(1)
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            drawn = random.integers(0, len(x), batch)
            for name, slope in self.gradients(x[drawn], y[drawn]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                self.weights[name] = self.weights[name] - rate * move
