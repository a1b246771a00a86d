"""A small bidirectional LSTM with a CRF on top, trained and run in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class SequenceTagger:
    """Tags fixed-length windows of symbol codes.

    Both directions run as one batch: index 0 reads a window from the left,
    index 1 from the right.  Windows are arrays of shape (rows, length).
    """

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.weights = {
            "input": rng.normal(0, scale, (2, symbols, 4 * hidden)),
            "state": rng.normal(0, scale, (2, hidden, 4 * hidden)),
            "emit": rng.normal(0, scale, (2, hidden, tags)),
            "bias": np.zeros(tags),
            "next": np.zeros((tags, tags)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.weights["input"][:, :, hidden : 2 * hidden] += 1  # remember by default
        self.hidden = hidden

    def _read(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states (length, 2, rows, hidden) in reading order, and what training needs."""
        w, n = self.weights, self.hidden
        codes = np.stack([windows, windows[:, ::-1]]).transpose(2, 0, 1)
        h = np.zeros((2, len(windows), n), np.float32)
        c = h
        states, steps = np.empty((len(codes), *h.shape), np.float32), []
        for t, code in enumerate(codes):
            gates = np.stack([w["input"][0][code[0]], w["input"][1][code[1]]]) + h @ w["state"]
            ifo, g = _sigmoid(gates[..., : 3 * n]), np.tanh(gates[..., 3 * n :])
            i, f, o = ifo[..., :n], ifo[..., n : 2 * n], ifo[..., 2 * n :]
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            if keep:
                steps.append((h, before, i, f, o, g, squashed))
            h = o * squashed
            states[t] = h
        return states, [codes, steps]

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        w = self.weights
        return states[:, 0] @ w["emit"][0] + states[::-1, 1] @ w["emit"][1] + w["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window (Viterbi)."""
        scores = self._emissions(self._read(windows)[0])
        step, best = self.weights["next"], scores[0]
        origins = np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + step
            origins[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tags = np.empty(windows.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(windows))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = origins[t][rows, tags[:, t]]
        return tags

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w, n, rows = self.weights, self.hidden, np.arange(len(windows))
        states, (codes, steps) = self._read(windows, keep=True)
        scores, length = self._emissions(states), windows.shape[1]
        # Forward-backward over the CRF, each step scaled to sum to one.
        links, local = np.exp(w["next"]), np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            ahead[t] = (ahead[t - 1] @ links) * local[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            back[t] = (back[t + 1] * local[t + 1]) @ links.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        slope = ahead * back
        slope /= slope.sum(axis=2, keepdims=True)
        right = local[1:] * back[1:]
        total = np.einsum("tbi,ij,tbj->tb", ahead[:-1], links, right)
        grads = {"next": np.einsum("tbi,tbj->ij", ahead[:-1] / total[..., None], right) * links}
        np.subtract.at(grads["next"], (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        for t in range(length):
            slope[t][rows, tags[:, t]] -= 1
        reading = np.stack([slope, slope[::-1]], axis=1)
        grads["bias"] = slope.sum(axis=(0, 1))
        grads["emit"] = np.einsum("tdbh,tdbk->dhk", states, reading)
        grads["input"], grads["state"] = np.zeros_like(w["input"]), np.zeros_like(w["state"])
        dh, dc = np.zeros_like(states[0]), np.zeros_like(states[0])
        outward, backward = w["emit"].transpose(0, 2, 1), w["state"].transpose(0, 2, 1)
        for t in range(length - 1, -1, -1):
            h, before, i, f, o, g, squashed = steps[t]
            dh = dh + reading[t] @ outward
            dc = dc + dh * o * (1 - squashed**2)
            gates = np.concatenate(
                [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=2
            )
            for d in (0, 1):
                np.add.at(grads["input"][d], codes[t, d], gates[d])
            grads["state"] += h.transpose(0, 2, 1) @ gates
            dh, dc = gates @ backward, dc * f
        return {k: v / len(windows) for k, v in grads.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02) -> None:
        """Adam on the CRF's log-likelihood, over random batches drawn with a fixed seed."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(windows), batch)
            for k, g in self._gradients(windows[some], tags[some]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                own = rate * min(1, 3 * (1 - step / (steps + 1)))
                self.weights[k] -= (own * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
