"""A small bidirectional gated recurrent network over bytes, in numpy.

It labels every byte of a stretch of text from what stands before and after it, and is trained by
backpropagation through time. Arrays are laid out (units, texts), so that a step over many
stretches is one small matrix product.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64  # bytes read as one stretch
PAD = 0  # fills a short stretch; its positions are not labelled


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of ``WINDOW`` bytes of ``data`` from each start, padded from its end on."""
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    rows[np.arange(WINDOW) >= (ends - starts)[:, None]] = PAD
    return rows


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=0))
    return x / x.sum(axis=0)


class ByteTagger:
    """The network: for each direction byte inputs ``e``, recurrent weights ``u`` and output weights ``w``."""

    def __init__(self, labels: int, units: int = 8, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.units, self.labels = units, labels
        self.weights = {}
        for side in "fb":
            self.weights["e" + side] = rng.normal(0, 0.3, (256, 3 * units)).astype("f4")
            self.weights["u" + side] = rng.normal(0, units**-0.5, (3 * units, units)).astype("f4")
            self.weights["w" + side] = rng.normal(0, units**-0.5, (labels, units)).astype("f4")

    def _step(self, side: str, codes: np.ndarray, h: np.ndarray) -> tuple:
        """Gates, candidate, recurrent part and state after reading one byte of each text."""
        n = self.units
        inputs = self.weights["e" + side].take(codes, axis=0).T
        recurrent = self.weights["u" + side] @ h
        gates = 0.5 * np.tanh(0.5 * (inputs[: 2 * n] + recurrent[: 2 * n])) + 0.5
        new = np.tanh(inputs[2 * n :] + gates[:n] * recurrent[2 * n :])
        return gates, new, recurrent[2 * n :], new + gates[n:] * (h - new)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the label probabilities of all bytes of each row: (rows, labels)."""
        codes, size = np.ascontiguousarray(rows.T), len(rows)
        logits = np.empty((WINDOW, self.labels, size), "f4")
        h = np.zeros((self.units, size), "f4")
        for t in range(WINDOW):
            h = self._step("f", codes[t], h)[3]
            np.matmul(self.weights["wf"], h, out=logits[t])
        total, h = np.zeros((self.labels, size), "f4"), np.zeros((self.units, size), "f4")
        for t in reversed(range(WINDOW)):
            h = self._step("b", codes[t], h)[3]
            total += _softmax(logits[t] + self.weights["wb"] @ h) * (codes[t] != PAD)
        return total.T

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the bytes of ``rows`` and its gradient for each weight."""
        codes, size, n = np.ascontiguousarray(rows.T), len(rows), self.units
        states = {}
        for side, order in (("f", range(WINDOW)), ("b", reversed(range(WINDOW)))):
            h, states[side] = np.zeros((n, size), "f4"), {}
            for t in order:
                states[side][t] = (h, *self._step(side, codes[t], h))
                h = states[side][t][4]
        real, loss, errors = codes != PAD, 0.0, {}
        scale = 1 / max(1, real.sum())
        for t in range(WINDOW):
            p = _softmax(sum(self.weights["w" + s] @ states[s][t][4] for s in "fb"))
            loss -= float((np.log(p[labels, np.arange(size)] + 1e-9) * real[t]).sum()) * scale
            p[labels, np.arange(size)] -= 1
            errors[t] = p * real[t] * scale
        out = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for side, order in (("f", reversed(range(WINDOW))), ("b", range(WINDOW))):
            u, back, inputs = self.weights["u" + side], np.zeros((n, size), "f4"), np.empty((WINDOW, size, 3 * n), "f4")
            for t in order:
                h, gates, new, recurrent, after = states[side][t]
                out["w" + side] += errors[t] @ after.T
                back = back + self.weights["w" + side].T @ errors[t]
                r, z = gates[:n], gates[n:]
                d_new = back * (1 - z) * (1 - new**2)
                d_r, d_z = d_new * recurrent * r * (1 - r), back * (h - new) * z * (1 - z)
                inputs[t] = np.concatenate([d_r, d_z, d_new]).T
                d_recurrent = np.concatenate([d_r, d_z, d_new * r])
                out["u" + side] += d_recurrent @ h.T
                back = back * z + u.T @ d_recurrent
            flat = codes.ravel()
            order = np.argsort(flat, kind="stable")
            present, first = np.unique(flat[order], return_index=True)
            out["e" + side][present] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first, axis=0)
        return loss, out

    def train(self, rows: np.ndarray, labels: np.ndarray, passes: int = 3, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over shuffled batches, at least 100; the same rows always give the same weights."""
        passes = max(passes, -(-100 * batch // max(1, len(rows))))
        rng, step = np.random.default_rng(1), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(passes):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), batch):
                chosen, step = order[at : at + batch], step + 1
                for k, g in self.gradients(rows[chosen], labels[chosen])[1].items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= np.float32(rate) * move
