"""A tagger of characters: a bidirectional LSTM with CRF transitions, in NumPy.

Each character of a window gets a tag: outside, or the first or a further character
of a span of some kind.  The LSTM reads the window in both directions and scores the
tags; the CRF learns which tag follows which and finds the best sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CHARS = 130
_PAD = 129
_HIDDEN = 24
_BATCH = 64
_FORBIDDEN = np.float32(-1e4)


def codes(texts: list[str], width: int) -> np.ndarray:
    """One column per text, ``width`` rows: ASCII as it is, other characters as one, then padding."""
    out = np.full((width, len(texts)), _PAD, np.int64)
    for i, text in enumerate(texts):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        out[:len(points), i] = np.minimum(points, 128)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction and what the backward pass needs."""
    h = c = np.zeros((x.shape[1], _HIDDEN), np.float32)
    states, kept = np.empty((*x.shape, _HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = w[x[t]] + h @ u
        ifo = _sigmoid(gates[:, :3 * _HIDDEN])
        i, f, o = np.split(ifo, 3, axis=1)
        g = np.tanh(gates[:, 3 * _HIDDEN:])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        kept.append((h, before, i, f, o, g, squashed))
        h = o * squashed
        states[t] = h
    return states, kept


def _lstm_gradients(x: np.ndarray, u: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_gates = np.empty((*x.shape, 4 * _HIDDEN), np.float32)
    dh = dc = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        _, before, i, f, o, g, squashed = kept[t]
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        d = d_gates[t]
        np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                        dc * i * (1 - g ** 2)], axis=1, out=d)
        dh, dc = d @ u.T, dc * f
    flat = d_gates.reshape(-1, 4 * _HIDDEN)
    seen = np.zeros((x.size, _CHARS), np.float32)
    seen[np.arange(x.size), x.ravel()] = 1
    return seen.T @ flat, np.concatenate([k[0] for k in kept]).T @ flat


@dataclass(frozen=True)
class Tagger:
    """``weights`` of both directions, the output layer and the transitions; tags are 0 outside,
    1 + 2k for the first and 2 + 2k for further characters of kind k."""
    weights: dict[str, np.ndarray]

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, list, list, np.ndarray]:
        w = self.weights
        ahead, kept_a = _lstm(x, w["w_ahead"], w["u_ahead"])
        back, kept_b = _lstm(x[::-1], w["w_back"], w["u_back"])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ w["out"] + w["bias"], kept_a, kept_b, both

    def tag(self, texts: list[str], width: int) -> np.ndarray:
        """The best tags, one column per text."""
        scores = self.scores(codes(texts, width))[0]
        moves = self.weights["moves"] + allowed_moves(scores.shape[2])
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[:2], np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(came[t], tags[t][:, None].astype(np.int64), 1)[:, 0]
        return tags


def allowed_moves(n_tags: int) -> np.ndarray:
    """0, or a prohibitive score where a span would go on that did not begin."""
    moves = np.zeros((n_tags, n_tags), np.float32)
    for further in range(2, n_tags, 2):
        moves[:, further] = _FORBIDDEN
        moves[[further - 1, further], further] = 0
    return moves


def _loss_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of the tags, and its gradients by scores and transitions."""
    n, batch, k = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, n):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(n - 2, -1, -1):
        back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + back - total[None, :, None])
    d_moves = np.zeros_like(moves)
    for t in range(1, n):
        d_moves += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + back[t])[:, None, :]
                          - total[:, None, None]).sum(axis=0)
    at, column = np.arange(n)[:, None], np.arange(batch)[None, :]
    right = scores[at, column, tags].sum() + moves[tags[:-1], tags[1:]].sum()
    d_scores[at, column, tags] -= 1
    np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
    return float(total.sum() - right) / batch, d_scores / batch, d_moves / batch


def train(texts: list[str], tags: np.ndarray, kinds: int, epochs: int = 8, seed: int = 7) -> Tagger:
    """Fit a tagger to texts and their tags (one column per text) by Adam; the same input gives the same tagger."""
    rng = np.random.default_rng(seed)
    n_tags = 1 + 2 * kinds
    small = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
    w = {"w_ahead": small(_CHARS, 4 * _HIDDEN), "u_ahead": small(_HIDDEN, 4 * _HIDDEN),
         "w_back": small(_CHARS, 4 * _HIDDEN), "u_back": small(_HIDDEN, 4 * _HIDDEN),
         "out": small(2 * _HIDDEN, n_tags), "bias": np.zeros(n_tags, np.float32), "moves": np.zeros((n_tags, n_tags), np.float32)}
    # Remember by default.
    w["w_ahead"][:, _HIDDEN:2 * _HIDDEN] += 1
    w["w_back"][:, _HIDDEN:2 * _HIDDEN] += 1
    tagger, barred = Tagger(w), allowed_moves(n_tags)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    x_all = codes(texts, len(tags))
    for epoch in range(epochs):
        rate = 0.012 * (1 - epoch / epochs) + 0.001
        order = rng.permutation(len(texts))
        for start in range(0, len(order), _BATCH):
            part = order[start:start + _BATCH]
            x = x_all[:, part]
            scores, kept_a, kept_b, both = tagger.scores(x)
            _, d_scores, d_moves = _loss_gradients(scores, w["moves"] + barred, tags[:, part].astype(np.int64))
            d_both = d_scores @ w["out"].T
            g = {"out": np.einsum("tbh,tbk->hk", both, d_scores, optimize=True), "bias": d_scores.sum(axis=(0, 1)),
                 "moves": d_moves}
            g["w_ahead"], g["u_ahead"] = _lstm_gradients(x, w["u_ahead"], kept_a, d_both[..., :_HIDDEN])
            g["w_back"], g["u_back"] = _lstm_gradients(x[::-1], w["u_back"], kept_b, d_both[::-1, :, _HIDDEN:])
            size = np.sqrt(sum(float((v ** 2).sum()) for v in g.values()))
            step += 1
            for k, v in g.items():
                v = v * min(1.0, 5.0 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.99 * square[k] + 0.01 * v ** 2
                w[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return tagger
