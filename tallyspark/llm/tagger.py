"""A character tagger: bidirectional LSTM with a CRF on top, in numpy.

Arrays are (time, batch, feature).  Characters come as small class numbers, so the
input weights are rows of a table.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    def __init__(self, inputs: int, tags: int, hidden: int = 16, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        shapes = {"x0": (inputs, 4 * hidden), "h0": (hidden, 4 * hidden), "x1": (inputs, 4 * hidden),
                  "h1": (hidden, 4 * hidden), "out": (2 * hidden, tags), "bias": (tags,), "step": (tags, tags)}
        self.w = {k: (draw.normal(0, 0.25, s)).astype(np.float32) for k, s in shapes.items()}

    def _run(self, chars: np.ndarray, way: int) -> list[tuple[np.ndarray, ...]]:
        """Per step: hidden and cell state before, gates, cell and hidden state after."""
        n, size = chars.shape[1], self.hidden
        h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
        kept = []
        for x in chars if way == 0 else chars[::-1]:
            z = self.w[f"x{way}"][x] + h @ self.w[f"h{way}"]
            gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            after = f * c + i * new
            squashed = np.tanh(after)
            kept.append((h, c, gates, new, squashed))
            h, c = o * squashed, after
        kept.append((h, c))
        return kept

    def scores(self, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores of each character, and what training needs again."""
        runs = [self._run(chars, way) for way in (0, 1)]
        ahead = np.stack([step[0] for step in runs[0][1:]])
        back = np.stack([step[0] for step in runs[1][1:]])[::-1]
        both = np.concatenate((ahead, back), axis=2)
        return both @ self.w["out"] + self.w["bias"], (runs, both)

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tag sequence of each column (Viterbi)."""
        emit, _ = self.scores(chars)
        best, back = emit[0], []
        for now in emit[1:]:
            paths = best[:, :, None] + self.w["step"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1])

    def gradient(self, chars: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the gold tags."""
        emit, (runs, both) = self.scores(chars)
        length, n, tags = emit.shape
        step = self.w["step"]
        fore, aft = [emit[0]], [np.zeros((n, tags), np.float32)]
        for now in emit[1:]:
            fore.append(_lse(fore[-1][:, :, None] + step, 1) + now)
        for now in emit[:0:-1]:
            aft.append(_lse(step + (now + aft[-1])[:, None, :], 2))
        fore, aft = np.stack(fore), np.stack(aft[::-1])
        total = _lse(fore[-1], 1)
        d_emit = np.exp(fore + aft - total[:, None])
        pairs = np.exp(fore[:-1, :, :, None] + step + (emit[1:] + aft[1:])[:, :, None, :] - total[:, None, None])
        d_step = pairs.sum(axis=(0, 1))
        np.subtract.at(d_step, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        d_emit -= np.eye(tags, dtype=np.float32)[gold]
        d_emit, d_step = d_emit / n, d_step / n
        grads = {"step": d_step, "bias": d_emit.sum(axis=(0, 1)), "out": np.einsum("tnh,tnk->hk", both, d_emit)}
        d_both = d_emit @ self.w["out"].T
        rows = np.eye(len(self.w["x0"]), dtype=np.float32)
        for way in (0, 1):
            size = self.hidden
            part = d_both[:, :, :size] if way == 0 else d_both[::-1, :, size:]
            seen = chars if way == 0 else chars[::-1]
            gx, gh = np.zeros_like(self.w[f"x{way}"]), np.zeros_like(self.w[f"h{way}"])
            dh, dc = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
            for t in range(length - 1, -1, -1):
                h, c, gates, new, squashed = runs[way][t]
                i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
                dh = dh + part[t]
                dc = dc + dh * o * (1 - squashed**2)
                slope = gates * (1 - gates) * np.concatenate((dc * new, dc * c, dh * squashed), axis=1)
                dz = np.concatenate((slope, dc * i * (1 - new**2)), axis=1)
                gx += rows[seen[t]].T @ dz
                gh += h.T @ dz
                dh, dc = dz @ self.w[f"h{way}"].T, dc * f
            grads[f"x{way}"], grads[f"h{way}"] = gx, gh
        return grads

    def fit(self, chars: np.ndarray, gold: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.02) -> None:
        """Adam over shuffled batches; the rate falls to a tenth."""
        draw = np.random.default_rng(5)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        steps, done = epochs * (chars.shape[1] // batch), 0
        for _ in range(epochs):
            order = draw.permutation(chars.shape[1])
            for start in range(0, len(order) - batch + 1, batch):
                pick, done = order[start : start + batch], done + 1
                for k, g in self.gradient(chars[:, pick], gold[:, pick]).items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    now = rate * (1 - 0.9 * done / steps)
                    self.w[k] -= (now * (mean[k] / (1 - 0.9**done)) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-8)).astype(np.float32)
