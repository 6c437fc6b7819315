"""A character tagger in numpy: bidirectional LSTM with a layer of tag transitions (CRF) on top."""

from __future__ import annotations

import numpy as np

from eventide.llm.linear import sigmoid


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags sequences of equal length; inputs are arrays (sequence, position) of character classes."""

    def __init__(self, classes: int, tags: int, hidden: int = 16, seed: int = 3):
        random = np.random.RandomState(seed)
        shape = {"out": (2 * hidden, tags), "out_b": (tags,), "move": (tags, tags)}
        for d in "fb":
            shape |= {f"{d}x": (classes, 4 * hidden), f"{d}h": (hidden, 4 * hidden)}
        self.hidden = hidden
        self.p = {k: (random.randn(*s) * 0.2).astype(np.float32) for k, s in shape.items()}

    def _lstm(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (position, sequence, unit) of one direction; ``keep`` gathers what training needs."""
        n, length, size = *x.shape, self.hidden
        h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
        out = np.empty((length, n, size), np.float32)
        table, recur = self.p[f"{d}x"], self.p[f"{d}h"]
        for t in range(length) if d == "f" else range(length - 1, -1, -1):
            a = table[x[:, t]] + h @ recur
            gates, new = sigmoid(a[:, : 3 * size]), np.tanh(a[:, 3 * size:])
            previous = c
            c = gates[:, size: 2 * size] * c + gates[:, :size] * new
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((t, h, previous, gates, new, squashed))
            h = gates[:, 2 * size:] * squashed
            out[t] = h
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._lstm(x, "f"), self._lstm(x, "b")], 2) @ self.p["out"] + self.p["out_b"]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags ``y`` and its slope in every parameter."""
        kept = {"f": [], "b": []}
        states = np.concatenate([self._lstm(x, d, kept[d]) for d in "fb"], 2)
        e, move, (n, length) = states @ self.p["out"] + self.p["out_b"], self.p["move"], x.shape
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + move, 1) + e[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(move + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        rows, tags = np.arange(n), y.T
        slope = np.exp(ahead + behind - total[:, None])
        gold = np.take_along_axis(e, tags[:, :, None], 2).sum() + move[tags[:-1], tags[1:]].sum()
        for t in range(length):
            slope[t, rows, tags[t]] -= 1
        g = {"move": np.zeros_like(move)}
        for t in range(1, length):
            g["move"] += np.exp(ahead[t - 1][:, :, None] + move + (e[t] + behind[t] - total[:, None])[:, None, :]).sum(0)
        np.subtract.at(g["move"], (tags[:-1], tags[1:]), 1)
        g["out"], g["out_b"] = np.einsum("tnh,tnk->hk", states, slope, optimize=True), slope.sum((0, 1))
        back, size, codes = slope @ self.p["out"].T, self.hidden, np.arange(len(self.p["fx"]))
        for k, d in enumerate("fb"):
            dx, dh_w = np.zeros_like(self.p[f"{d}x"]), np.zeros_like(self.p[f"{d}h"])
            dh, dc = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
            for t, h, c, gates, new, squashed in reversed(kept[d]):
                i, f, o = gates[:, :size], gates[:, size: 2 * size], gates[:, 2 * size:]
                dh = dh + back[t][:, k * size: (k + 1) * size]
                dc = dc + dh * o * (1 - squashed ** 2)
                da = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], 1)
                dx += (x[:, t, None] == codes).T.astype(np.float32) @ da
                dh_w += h.T @ da
                dh, dc = da @ self.p[f"{d}h"].T, dc * f
            g[f"{d}x"], g[f"{d}h"] = dx, dh_w
        return float(total.sum() - gold) / n, {k: v / n for k, v in g.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 180, batch: int = 64, rate: float = 0.02, seed: int = 4) -> Tagger:
        random, first, second = np.random.RandomState(seed), {}, {}
        for step in range(1, steps + 1 if len(x) else 1):
            rows = random.randint(0, len(x), batch)
            _, g = self.gradient(x[rows], y[rows])
            norm = np.sqrt(sum((v ** 2).sum() for v in g.values()))
            for k, v in g.items():
                v = v * min(1, 5 / (norm + 1e-9))
                first[k] = 0.9 * first.get(k, 0) + 0.1 * v
                second[k] = 0.99 * second.get(k, 0) + 0.01 * v * v
                pace = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.p[k] = (self.p[k] - pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags (sequence, position), and at each position how much its tag's score exceeds that of tag 0."""
        e, move, (n, length) = self.emissions(x), self.p["move"], x.shape
        best, came = e[0], np.zeros((length, n, e.shape[2]), np.int8)
        for t in range(1, length):
            options = best[:, :, None] + move
            came[t] = options.argmax(1)
            best = options.max(1) + e[t]
        tags, rows = np.zeros((length, n), np.int64), np.arange(n)
        tags[-1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[t - 1] = came[t][rows, tags[t]]
        return tags.T, (np.take_along_axis(e, tags[:, :, None], 2)[:, :, 0] - e[:, :, 0]).T
