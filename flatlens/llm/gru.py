"""A bidirectional gated recurrent network with attention pooling, in numpy.

Each step reads one word, as its own embedding beside the mean embedding of its character
n-grams, so unseen endings of a known stem still look familiar. Two gated recurrent layers read
a window of words forwards and backwards, attention weighs their states, and a linear layer
turns the pooled state into one logit per window.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 1 << 18
GRAM, WINDOWS_AT_ONCE = 5, 2048
FLOOR = 1e-7  # of the summed squared gradients


class WordFeatures:
    """Hashed features of a list of words: one bucket per word and one per character n-gram."""

    def __init__(self, word: np.ndarray, gram: np.ndarray, count: np.ndarray):
        self.word, self.gram, self.count = word, gram, count
        self.first = np.cumsum(count) - count

    @classmethod
    def of(cls, words: list[str]) -> WordFeatures:
        """Every word is framed, so that even an empty one has an n-gram."""
        if not words:
            none = np.zeros(0, np.int64)
            return cls(none, none, none)
        codes = np.frombuffer("".join([f"<<{w}>>>" for w in words]).encode("utf-32-le", "replace"), np.uint32)
        count = np.fromiter(map(len, words), np.int64, len(words)) + 1
        mixed = codes * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        value = mixed[:1 - GRAM].copy()
        for k in range(1, GRAM):
            value = value * np.uint64(0xFF51AFD7ED558CCD) + mixed[k:len(codes) + 1 - GRAM + k]
        # Only n-grams inside one word count; those over a border are skipped.
        first = np.cumsum(count) - count
        inside = np.arange(count.sum()) + np.repeat(np.arange(len(words)) * (GRAM - 1), count)
        value = value[inside]
        return cls(_bucket(np.add.reduceat(value ^ (value >> np.uint64(7)), first)), _bucket(value), count)

    def forget_rare(self, seen: np.ndarray, least: int) -> None:
        """Point features that are rare in the sample at bucket 0, whose embedding stays zero.

        ``seen`` has the number of a word, from 1, once for each document that holds it.
        """
        docs = np.bincount(seen, minlength=len(self.word) + 1)[1:]
        for buckets, weight in ((self.word, docs), (self.gram, np.repeat(docs, self.count))):
            buckets[np.bincount(buckets, weight, BUCKETS)[buckets] < least] = 0

    def take(self, rows: np.ndarray) -> WordFeatures:
        count = self.count[rows]
        start = np.cumsum(count) - count
        return WordFeatures(self.word[rows], self.gram[np.repeat(self.first[rows] - start, count) + np.arange(count.sum())], count)


def _bucket(value: np.ndarray) -> np.ndarray:
    return ((value ^ (value >> np.uint64(31))) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowScorer:
    """Parameters, forward pass and gradients. Word 0 of every batch stands for padding."""

    def __init__(self, width: int = 8, hidden: int = 8, seed: int = 5):
        random = np.random.default_rng(seed)
        small = lambda *shape: (random.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)
        self.hidden = hidden
        self.p = {
            "word": np.zeros((BUCKETS, width), np.float32), "gram": np.zeros((BUCKETS, width), np.float32),
            "inputs": small(2 * width, 6 * hidden), "bias": np.zeros(6 * hidden, np.float32),
            "states": np.stack([small(hidden, 3 * hidden) for _ in range(2)]),
            "attend": small(2 * hidden), "out": small(2 * hidden), "out_bias": np.zeros(1, np.float32),
        }
        self.seen = {name: np.full_like(value, FLOOR) for name, value in self.p.items()}

    def embed(self, features: WordFeatures) -> np.ndarray:
        """One row per word, after a row of zeros for padding."""
        width = self.p["word"].shape[1]
        rows = np.zeros((len(features.word) + 1, 2 * width), np.float32)
        if len(features.word):
            rows[1:, :width] = self.p["word"][features.word]
            rows[1:, width:] = np.add.reduceat(self.p["gram"][features.gram], features.first)
            rows[1:, width:] /= features.count[:, None]
        return rows

    def project(self, rows: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions, side by side."""
        return rows @ self.p["inputs"] + self.p["bias"]

    def run(self, gates: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Logits of ``windows`` (steps x windows of word numbers) and what gradients need."""
        steps, count = windows.shape
        h, size = self.hidden, 3 * self.hidden
        state = np.zeros((2, count, h), np.float32)
        states, trace = np.empty((steps, 2, count, h), np.float32), []
        ahead, back = np.ascontiguousarray(gates[:, :size]), np.ascontiguousarray(gates[:, size:])
        x = np.empty((2, count, size), np.float32)
        for t in range(steps):
            np.take(ahead, windows[t], 0, out=x[0])
            np.take(back, windows[steps - 1 - t], 0, out=x[1])
            mixed = state @ self.p["states"]
            gate = _sigmoid(x[:, :, :2 * h] + mixed[:, :, :2 * h])
            update, reset, inner = gate[:, :, :h], gate[:, :, h:], mixed[:, :, 2 * h:]
            fresh = np.tanh(x[:, :, 2 * h:] + reset * inner)
            if keep:
                trace.append((state, update, reset, inner, fresh))
            state = fresh + update * (state - fresh)
            states[t, 0] = state[0]
            states[steps - 1 - t, 1] = state[1]
        v, w = self.p["attend"].reshape(2, 1, h), self.p["out"].reshape(2, 1, h)
        weight = (states * v).sum((1, 3)) + np.where(windows == 0, np.float32(-1e4), np.float32(0))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tdbh->dbh", weight, states)
        return (pooled * w).sum((0, 2)) + self.p["out_bias"], (states, weight, pooled, trace)

    def run_all(self, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Logits of windows given one per row, a bounded number at a time."""
        return np.concatenate([self.run(gates, np.ascontiguousarray(windows[at:at + WINDOWS_AT_ONCE].T))[0]
                               for at in range(0, len(windows), WINDOWS_AT_ONCE)])

    def __getstate__(self):
        """What scoring needs; the history of the gradients stays where the network was trained."""
        return {"hidden": self.hidden, "p": self.p}

    def learn(self, features: WordFeatures, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of adaptive gradient descent on the log loss of a batch of windows."""
        rows = self.embed(features)
        logits, (states, weight, pooled, trace) = self.run(self.project(rows), windows, keep=True)
        steps, h, grad = len(windows), self.hidden, {}
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grad["out"], grad["out_bias"] = (pooled * error[:, None]).sum(1).ravel(), error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["out"].reshape(2, 1, h)
        match = np.einsum("dbh,tdbh->tb", to_pooled, states)
        score = weight * (match - (weight * match).sum(0))
        grad["attend"] = np.einsum("tb,tdbh->dh", score, states).ravel()
        to_states = weight[:, None, :, None] * to_pooled + score[:, None, :, None] * self.p["attend"].reshape(2, 1, h)
        grad["states"] = np.zeros_like(self.p["states"])
        outer = np.empty((steps, 2, len(error), 3 * h), np.float32)
        carried = np.zeros_like(trace[0][0])
        for t in reversed(range(steps)):
            state, update, reset, inner, fresh = trace[t]
            carried = carried + np.stack([to_states[t, 0], to_states[steps - 1 - t, 1]])
            to_fresh = carried * (1 - update) * (1 - fresh ** 2)
            to_update = carried * (state - fresh) * update * (1 - update)
            to_reset = to_fresh * inner * reset * (1 - reset)
            mixed = np.concatenate([to_update, to_reset, to_fresh * reset], 2)
            grad["states"] += state.transpose(0, 2, 1) @ mixed
            toward = np.concatenate([to_update, to_reset, to_fresh], 2)
            outer[t, 0], outer[steps - 1 - t, 1] = toward
            carried = carried * update + mixed @ self.p["states"].transpose(0, 2, 1)
        to_gates = _sum_rows(np.concatenate([outer[:, 0], outer[:, 1]], 2).reshape(-1, 6 * h), windows.ravel(), len(rows))
        grad["inputs"], grad["bias"] = rows.T @ to_gates, to_gates.sum(0)
        to_rows = (to_gates @ self.p["inputs"].T)[1:]
        width, count = self.p["word"].shape[1], features.count
        self._step_rows("word", features.word, to_rows[:, :width], rate)
        self._step_rows("gram", features.gram, np.repeat(to_rows[:, width:] / count[:, None], count, 0), rate)
        for name, value in grad.items():
            self.seen[name] += value ** 2
            self.p[name] -= rate * value / np.sqrt(self.seen[name])

    def _step_rows(self, name: str, rows: np.ndarray, values: np.ndarray, rate: float) -> None:
        own, at = np.unique(rows, return_inverse=True)
        total = _sum_rows(values, at, len(own))
        self.seen[name][own] += total ** 2
        self.p[name][own] -= rate * total / np.sqrt(self.seen[name][own])
        self.p[name][0] = 0


def _sum_rows(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` by their target row ``at``."""
    order = np.argsort(at, kind="stable")
    own, first = np.unique(at[order], return_index=True)
    total = np.zeros((size, values.shape[1]), np.float32)
    total[own] = np.add.reduceat(values[order], first)
    return total
