"""Exact search by inner product in a cover tree over norm-augmented vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

LEAF = 256                      # vectors that are compared without looking for structure among them
COLUMNS = 4096                  # vectors of a leaf that one comparison holds
SLACK = 1e-7                    # of the largest possible score: rounding never hides a vector


def augmented(x: np.ndarray, norm: float) -> np.ndarray:
    """``x`` with one more component that gives every vector the length ``norm``.

    With a 0 there, a query has the same inner products as before, and they depend on the angle alone.
    """
    return np.column_stack((x, np.sqrt(np.maximum(norm**2 - (x**2).sum(1), 0.0))))


def angles(scores: np.ndarray, lengths: np.ndarray | float, norm: float) -> np.ndarray:
    scale = np.maximum(lengths * norm, 1e-300)
    return np.arccos(np.clip(scores / scale, -1.0, 1.0))


def score_range(scores: np.ndarray, reach: np.ndarray | float, lengths: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product with vectors within the angle ``reach`` of ones that have ``scores``."""
    lengths = lengths[:, None]
    angle, slack = angles(scores, lengths, norm), SLACK * lengths * norm
    return (lengths * norm * np.cos(np.minimum(np.pi, angle + reach)) - slack,
            lengths * norm * np.cos(np.maximum(0.0, angle - reach)) + slack)


def spread_out(x: np.ndarray, first: int, norm: float, apart: float, most: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Vectors more than ``apart`` from each other, the one that each vector is nearest to, and its angle to it.

    The farthest vector is taken next until all are covered, or ``most`` are taken.
    """
    chosen, owner, far = [first], np.zeros(len(x), np.int64), angles(x @ x[first], norm, norm)
    while len(chosen) < most and far.max() > apart:
        chosen.append(int(far.argmax()))
        new = angles(x @ x[chosen[-1]], norm, norm)
        new[chosen[-1]] = 0.0
        owner[new < far] = len(chosen) - 1
        far = np.minimum(far, new)
    return chosen, owner, far


@dataclass
class Level:
    """A centre, the angle that covers all vectors under it, and its children or, in a leaf, its vectors."""

    centre: np.ndarray
    reach: float
    children: list[Level] = field(default_factory=list)
    members: np.ndarray | None = None


class CoverTree:
    """Vectors with ids and labels; ``x`` holds whole numbers, so that scores are exact."""

    def __init__(self, x: np.ndarray, label: np.ndarray, row: np.ndarray):
        self.x, self.label, self.row = x, label, row
        self.norm = float(np.sqrt((x**2).sum(1).max()))
        self.long = augmented(x, self.norm)
        self.root = self._build(np.arange(len(x)), 0)

    def _build(self, members: np.ndarray, centre: int) -> Level:
        """Each level halves the angle that its centres cover; a centre is also one of its children."""
        x = self.long[members]
        reach = float(angles(x @ x[centre], self.norm, self.norm).max())
        found = Level(x[centre], reach)
        if len(members) > LEAF and reach > 1e-6:
            most = len(members) // 32
            chosen, owner, far = spread_out(x, centre, self.norm, reach / 2, most)
            if far.max() <= reach / 2:
                for n in range(len(chosen)):
                    own = np.flatnonzero(owner == n)
                    found.children.append(self._build(members[own], int(np.searchsorted(own, chosen[n]))))
                return found
        found.members = members                                 # few vectors, or none that keep together
        return found

    def search(self, queries: np.ndarray, label: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
               same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The first ``k`` vectors in each window of scores of each query: query, window, place in the tree, score.

        Windows are columns of ``low`` and ``high``. The order is by score, then by place. Only
        vectors with the query's label count, or only others, and never its own row. The parts of
        the tree with the highest possible scores come first. A part is skipped for a query when its
        scores lie outside all of its windows, or below what those hold already.
        """
        windows = low.shape[1]
        least = low.copy()                                      # what a vector must reach to be among the first
        lengths = np.sqrt((queries**2).sum(1))
        padded = np.column_stack((queries, np.zeros(len(queries))))
        best = np.zeros((0, 3))                                 # query and window, score, place
        order = count()
        waiting: list = [(0.0, next(order), self.root, np.arange(len(queries)), None)]
        while waiting:
            _, _, level, who, span = heapq.heappop(waiting)
            if span is not None:
                needed = ((span[1][:, None] >= least[who]) & (span[0][:, None] <= high[who])).any(1)
                who = who[needed]
            if not len(who):
                continue
            if level.members is None:
                centres = np.array([c.centre for c in level.children])
                lowest, highest = score_range(padded[who] @ centres.T, np.array([c.reach for c in level.children]),
                                              lengths[who], self.norm)
                for n, child in enumerate(level.children):
                    heapq.heappush(waiting, (-float(highest[:, n].max()), next(order), child, who, (lowest[:, n], highest[:, n])))
                continue
            for start in range(0, len(level.members), COLUMNS):
                place = level.members[start:start + COLUMNS]
                scores = queries[who] @ self.x[place].T
                fit = ((label[who][:, None] == self.label[place]) == same_label) & (row[who][:, None] != self.row[place])
                found = [best]
                for w in range(windows):
                    own = np.where(fit & (scores >= least[who, w, None]) & (scores <= high[who, w, None]), scores, -np.inf)
                    if own.shape[1] > k:
                        own[own < np.partition(own, -k, axis=1)[:, -k, None]] = -np.inf
                    q, c = np.nonzero(own > -np.inf)
                    found.append(np.column_stack((who[q] * windows + w, own[q, c], place[c])))
                best, full = _first(np.concatenate(found), k)
                least.reshape(-1)[full[0]] = full[1]
        key = best[:, 0].astype(np.int64)
        return key // windows, key % windows, best[:, 2].astype(np.int64), best[:, 1]


def _first(found: np.ndarray, k: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The first ``k`` rows of each key by score and place; and the last score of the keys that have so many."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.flatnonzero(np.append(True, found[1:, 0] != found[:-1, 0])) if len(found) else np.zeros(0, np.int64)
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    last = found[rank == k - 1]
    return found[rank < k], (last[:, 0].astype(np.int64), last[:, 1])
