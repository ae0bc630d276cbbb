"""A bidirectional LSTM that gives every element of a sequence a score, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.1, 2 * hidden), "bias": np.zeros(1)}
    for way in "fb":
        weights |= {f"{way}x": rng.normal(0, inputs ** -0.5, (inputs, 4 * hidden)),
                    f"{way}h": rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden)), f"{way}0": np.zeros(4 * hidden)}
        weights[f"{way}0"][hidden:2 * hidden] = 1.0  # remember by default
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _run(x: np.ndarray, mask: np.ndarray, w: Weights, way: str, keep: list | None) -> np.ndarray:
    """States over time of one direction; padded steps reset to zero."""
    n = w[f"{way}h"].shape[0]
    inputs = x @ w[f"{way}x"] + w[f"{way}0"]
    states = np.zeros((*x.shape[:2], n))
    h, c = np.zeros((x.shape[1], n)), np.zeros((x.shape[1], n))
    for t in range(len(x)) if way == "f" else reversed(range(len(x))):
        z = inputs[t] + h @ w[f"{way}h"]
        gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
        i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
        before = h, c
        c = (f * c + i * new) * mask[t]
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if keep is not None:
            keep.append((t, *before, i, f, o, new, squashed))
    return states


def scores(x: np.ndarray, mask: np.ndarray, w: Weights) -> np.ndarray:
    """Probabilities (steps, sequences) for inputs (steps, sequences, features)."""
    mask = mask[:, :, None]
    states = np.concatenate([_run(x, mask, w, way, None) for way in "fb"], axis=2)
    return _sigmoid(states @ w["out"] + w["bias"])


def gradients(x: np.ndarray, mask: np.ndarray, target: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean cross entropy over unpadded steps, and its gradient for every weight."""
    wide, kept = mask[:, :, None], {"f": [], "b": []}
    states = {way: _run(x, wide, w, way, kept[way]) for way in "fb"}
    both = np.concatenate([states["f"], states["b"]], axis=2)
    p = _sigmoid(both @ w["out"] + w["bias"])
    total = mask.sum()
    loss = -(mask * np.log(np.where(target > 0, p, 1 - p) + 1e-12)).sum() / total
    error = (p - target) * mask / total
    grad = {"out": np.tensordot(error, both, 2), "bias": np.array([error.sum()])}
    n = len(w["out"]) // 2
    for way, part in (("f", w["out"][:n]), ("b", w["out"][n:])):
        dh, dc = np.zeros((x.shape[1], n)), np.zeros((x.shape[1], n))
        dz = np.zeros((*x.shape[:2], 4 * n))
        recurrent = np.zeros_like(w[f"{way}h"])
        for t, h, c, i, f, o, new, squashed in reversed(kept[way]):
            dh = dh + error[t][:, None] * part
            dc = (dc + dh * o * (1 - squashed ** 2)) * wide[t]
            dz[t] = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
            recurrent += h.T @ dz[t]
            dh, dc = dz[t] @ w[f"{way}h"].T, dc * f
        grad |= {f"{way}x": np.tensordot(x, dz, ([0, 1], [0, 1])), f"{way}h": recurrent, f"{way}0": dz.sum(axis=(0, 1))}
    return loss, grad


def train(batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], hidden: int, rounds: int, rate: float = 0.01, seed: int = 7) -> Weights:
    """Fit weights to batches of (inputs, mask, target) with Adam."""
    w = new_weights(batches[0][0].shape[2], hidden, seed)
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        for batch in batches:
            step += 1
            _, grad = gradients(*batch, w)
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return w
