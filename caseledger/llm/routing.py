"""A partition of vectors learned from their neighbour graph, and the classifier that finds a vector's parts.

The graph of a bounded sample is halved again and again into parts of equal
size with few edges between them.  A small network then learns where a vector
and its neighbours lie, so that any other vector can be sent to the parts that
most probably hold its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _halve(nodes: np.ndarray, heads: np.ndarray, tails: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Which half each node lies in: equal halves with few edges between them.

    The median of the graph's second eigenvector gives the first cut; then
    nodes that would save edges on the other side change places in pairs.
    """
    n = len(nodes)
    degree = np.bincount(heads, minlength=n) + 1.0
    value = rng.standard_normal(n)
    for _ in range(60):
        value -= (value * degree).sum() / degree.sum()
        value = (value + (np.bincount(heads, value[tails], minlength=n) + value) / degree) / 2
        value /= np.abs(value).max() or 1.0
    side = np.zeros(n, dtype=bool)
    side[np.argsort(value, kind="stable")[n // 2 :]] = True
    for _ in range(20):
        across = side[heads] != side[tails]
        gain = np.bincount(heads, np.where(across, 1.0, -1.0), minlength=n) + rng.random(n) * 0.01
        left, right = (np.flatnonzero(side == s) for s in (False, True))
        left, right = left[np.argsort(-gain[left])], right[np.argsort(-gain[right])]
        m = min(len(left), len(right))
        better = int((gain[left[:m]] + gain[right[:m]] > 1).sum()) // 2
        if not better:
            break
        side[left[:better]], side[right[:better]] = True, False
    return side


def balanced_parts(n: int, heads: np.ndarray, tails: np.ndarray, halvings: int, seed: int = 0) -> np.ndarray:
    """Part of each of ``n`` graph nodes: 2**halvings parts whose sizes differ by one at most per halving."""
    rng = np.random.default_rng(seed)
    heads, tails = np.concatenate([heads, tails]), np.concatenate([tails, heads])
    part = np.zeros(n, dtype=np.int64)
    place = np.zeros(n, dtype=np.int64)
    for _ in range(halvings):
        inside = part[heads] == part[tails]
        heads, tails = heads[inside], tails[inside]
        order = np.argsort(part[heads], kind="stable")
        heads, tails = heads[order], tails[order]
        starts = np.searchsorted(part[heads], np.arange(part.max() + 2))
        halves = np.zeros(n, dtype=np.int64)
        for p in range(part.max() + 1):
            nodes = np.flatnonzero(part == p)
            place[nodes] = np.arange(len(nodes))
            own = slice(starts[p], starts[p + 1])
            if len(nodes):
                halves[nodes] = _halve(nodes, place[heads[own]], place[tails[own]], rng)
        part = 2 * part + halves
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's probability for a vector."""

    scale: float
    hidden: np.ndarray
    output: np.ndarray

    def _inner(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(np.c_[x * self.scale, np.ones(len(x))] @ self.hidden, 0)

    def scores(self, x: np.ndarray) -> np.ndarray:
        inner = self._inner(x)
        return np.c_[inner, np.ones(len(x))] @ self.output

    def order(self, x: np.ndarray) -> np.ndarray:
        """All parts for each row of ``x``, most probable first."""
        return np.argsort(-self.scores(x), axis=1, kind="stable")


def fit_router(x: np.ndarray, targets: np.ndarray, width: int = 256, epochs: int = 30, seed: int = 0) -> Router:
    """Learn the share of each vector's neighbours in each part (rows of ``targets``)."""
    rng = np.random.default_rng(seed)
    x = x.astype(np.float32)
    scale = float(1 / (x.std() or 1.0))
    (n, d), parts = x.shape, targets.shape[1]
    model = Router(
        scale,
        (rng.standard_normal((d + 1, width)) * (2 / (d + 1)) ** 0.5).astype(np.float32),
        np.zeros((width + 1, parts), dtype=np.float32),
    )
    weights = [model.hidden, model.output]
    means, squares = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    step, batch = 0, 256
    total = epochs * -(-n // batch)
    for _ in range(epochs):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            rows = order[at : at + batch]
            inner = model._inner(x[rows])
            scores = np.c_[inner, np.ones(len(rows), dtype=np.float32)] @ model.output
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - targets[rows]).astype(np.float32) / len(rows)
            back = (error @ model.output[:-1].T) * (inner > 0)
            slopes = [
                np.c_[x[rows] * scale, np.ones(len(rows), dtype=np.float32)].T @ back,
                np.c_[inner, np.ones(len(rows), dtype=np.float32)].T @ error,
            ]
            step += 1
            rate = 0.003 * (1 - step / (total + 1))
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model
