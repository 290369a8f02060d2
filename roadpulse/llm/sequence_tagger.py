"""A character tagger in numpy: a bidirectional LSTM under a linear-chain conditional random field."""

from __future__ import annotations

import numpy as np

#: Characters a window holds.
WINDOW = 64
HIDDEN = 16
_ALPHABET = 130


def encode(text: str) -> np.ndarray:
    """Character classes: ASCII as it is, letters and others beyond it as two classes."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(points < 128, points, 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, np.float32(60))))


def _tanh(x: np.ndarray) -> np.ndarray:
    """By the exponential function, which numpy works out several values at a time."""
    return 2 * _sigmoid(2 * x) - 1


def _read(p: dict[str, np.ndarray], side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one LSTM over a batch (rows, time), and what the backward pass needs."""
    h = c = np.zeros((len(x), HIDDEN), np.float32)
    states, kept = np.empty((*x.shape, HIDDEN), np.float32), []
    for t in range(x.shape[1]):
        z = p[side + "x"][x[:, t]] + h @ p[side + "h"]
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), _tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, c_before = h, c
        c = f * c_before + i * new
        out = _tanh(c)
        h = o * out
        states[:, t] = h
        kept.append((before, c_before, i, f, o, new, out))
    return states, kept


def _learn(p: dict, grads: dict, side: str, x: np.ndarray, kept: list, d_states: np.ndarray) -> None:
    dh = dc = np.zeros((len(x), HIDDEN), np.float32)
    d_input = np.empty((*x.shape, 4 * HIDDEN), np.float32)
    for t in range(x.shape[1] - 1, -1, -1):
        before, c_before, i, f, o, new, out = kept[t]
        dh = dh + d_states[:, t]
        dc = dc + dh * o * (1 - out * out)
        dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new * new)], axis=1)
        d_input[:, t] = dz
        grads[side + "h"] += before.T @ dz
        dh, dc = dz @ p[side + "h"].T, dc * f
    seen = np.zeros((x.size, _ALPHABET), np.float32)
    seen[np.arange(x.size), x.ravel()] = 1
    grads[side + "x"] += seen.T @ d_input.reshape(x.size, -1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def marginals(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each place (rows, time, tags), and the expected tag changes summed over all."""
    rows, steps, tags = emissions.shape
    ahead, back = np.zeros_like(emissions), np.zeros_like(emissions)
    ahead[:, 0] = emissions[:, 0]
    for t in range(1, steps):
        ahead[:, t] = emissions[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        back[:, t] = _log_sum(moves + (emissions[:, t + 1] + back[:, t + 1])[:, None, :], 2)
    whole = _log_sum(ahead[:, -1], 1)[:, None, None]
    changes = np.zeros((tags, tags))
    for t in range(1, steps):
        pair = ahead[:, t - 1, :, None] + moves + (emissions[:, t] + back[:, t])[:, None, :]
        changes += np.exp(pair - whole).sum(axis=0)
    return np.exp(ahead + back - whole), changes


class Tagger:
    """Tags characters; tag 0 is for all that is nothing."""

    def __init__(self, tags: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        shape = {"fx": (_ALPHABET, 4 * HIDDEN), "fh": (HIDDEN, 4 * HIDDEN), "bx": (_ALPHABET, 4 * HIDDEN), "bh": (HIDDEN, 4 * HIDDEN)}
        shape |= {"out": (2 * HIDDEN, tags), "bias": (tags,), "moves": (tags, tags)}
        self.p = {k: (rng.normal(0, 0.2, s) if k not in ("bias", "moves") else np.zeros(s)).astype(np.float32) for k, s in shape.items()}

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Scores of each tag at each place of encoded windows (rows, time)."""
        ahead, _ = _read(self.p, "f", x)
        back, _ = _read(self.p, "b", x[:, ::-1])
        return np.concatenate([ahead, back[:, ::-1]], axis=2) @ self.p["out"] + self.p["bias"]

    def fit(self, x: np.ndarray, y: np.ndarray, *, steps: int = 320, batch: int = 64, rate: float = 0.03) -> Tagger:
        """Learn from encoded windows and their tags by maximum likelihood (Adam, falling rate)."""
        rng = np.random.default_rng(5)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = rng.integers(0, len(x), batch)
            xs, ys = x[at], y[at]
            ahead, kept = _read(self.p, "f", xs)
            back, kept_back = _read(self.p, "b", xs[:, ::-1])
            states = np.concatenate([ahead, back[:, ::-1]], axis=2)
            chance, changes = marginals(states @ self.p["out"] + self.p["bias"], self.p["moves"])
            d = chance.astype(np.float32)
            np.subtract.at(d, (np.arange(batch)[:, None], np.arange(xs.shape[1]), ys), 1)
            np.subtract.at(changes, (ys[:, :-1], ys[:, 1:]), 1)
            grads = {k: np.zeros_like(v) for k, v in self.p.items()}
            grads["moves"] += changes.astype(np.float32)
            grads["bias"] += d.sum(axis=(0, 1))
            grads["out"] += np.tensordot(states, d, axes=((0, 1), (0, 1)))
            d_states = d @ self.p["out"].T
            _learn(self.p, grads, "f", xs, kept, d_states[:, :, :HIDDEN])
            _learn(self.p, grads, "b", xs[:, ::-1], kept_back, d_states[:, ::-1, HIDDEN:])
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values())) / batch
            for k, g in grads.items():
                g = g / batch / max(1.0, size / 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                now = rate * (1 - 0.9 * step / steps)
                self.p[k] = self.p[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def chances(self, texts: list[str]) -> list[np.ndarray]:
        """Probability of each tag at each character of each text.

        A text is read in windows that overlap by half; where two see a character, the one further from its edge weighs
        more.  The random field then runs over the whole text, so windows can't disagree.
        """
        half = WINDOW // 2
        near = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).astype(np.float32)[:, None] + 1
        cut = [(i, s) for i, t in enumerate(texts) for s in range(0, max(1, len(t) - half), half)]
        scores = [np.zeros((len(t) + WINDOW, len(self.p["bias"])), np.float32) for t in texts]
        weights = [np.zeros((len(t) + WINDOW, 1), np.float32) for t in texts]
        codes = [np.pad(encode(t), (0, WINDOW), constant_values=32) for t in texts]
        for at in range(0, len(cut), 2048):
            part = cut[at : at + 2048]
            for (i, s), e in zip(part, self.emissions(np.stack([codes[i][s : s + WINDOW] for i, s in part]))):
                scores[i][s : s + WINDOW] += e * near
                weights[i][s : s + WINDOW] += near
        found: list[np.ndarray] = [np.zeros((0, 0))] * len(texts)
        by_length = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        while by_length:
            # texts of like length together; what is beyond a text's end can't change it
            longest = len(texts[by_length[-1]])
            group = [by_length.pop() for _ in range(min(len(by_length), max(1, 200_000 // max(1, longest))))]
            padded = np.zeros((len(group), max(1, longest), len(self.p["bias"])))
            for row, i in enumerate(group):
                n = len(texts[i])
                padded[row, :n] = scores[i][:n] / np.maximum(weights[i][:n], 1)
                padded[row, n:, 0] = 50
            chance, _ = marginals(padded, self.p["moves"])
            for row, i in enumerate(group):
                found[i] = chance[row, : len(texts[i])]
        return found
