"""An R-tree over count vectors, searched for points that may overlap enough."""

from __future__ import annotations

import numpy as np

LEAF = 16


class CountTree:
    """Sets given as points: how many of their elements fall into each of some groups.

    Two sets cannot share more elements than the sum of the smaller counts over all groups.  A box keeps the largest
    count of each group and the smallest set size below it, which bounds that sum for all its points."""

    def __init__(self, points: np.ndarray, percent: int):
        self.points, self.percent, self.size = points, percent, points.sum(1, dtype=np.int64)
        parts, order = [np.arange(len(points))], []
        while parts:  # halve along the widest dimension until leaves are small
            part = parts.pop()
            if len(part) <= LEAF:
                order.append(part)
                continue
            widest = np.ptp(points[part], axis=0).argmax()
            part = part[np.argsort(points[part, widest], kind="stable")]
            parts += [part[: len(part) // 2], part[len(part) // 2:]]
        self.leaves = np.full((len(order), LEAF), -1, np.int64)
        for k, part in enumerate(order):
            self.leaves[k, : len(part)] = part
        top = np.stack([points[p].max(0) for p in order])
        small = np.array([self.size[p].min() for p in order])
        self.levels = [(top, small)]
        while len(top) > 1:  # boxes of up to LEAF boxes
            cuts = np.arange(0, len(top), LEAF)
            top, small = np.maximum.reduceat(top, cuts), np.minimum.reduceat(small, cuts)
            self.levels.append((top, small))

    def _may(self, queries, sizes, top, small) -> np.ndarray:
        """Whether overlap / union can reach the percentage, as overlap * (100 + percent) >= percent * both sizes."""
        return np.minimum(queries, top).sum(1, dtype=np.int64) * (100 + self.percent) >= self.percent * (sizes + small)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of query and point that can be similar enough."""
        sizes, found = queries.sum(1, dtype=np.int64), []
        step = max(1, 40_000 // len(self.points))  # bounds memory where every point may match
        for begin in range(0, len(queries), step):
            q = np.arange(begin, min(begin + step, len(queries)))
            node = np.zeros(len(q), np.int64)
            for level in range(len(self.levels) - 1, -1, -1):
                top, small = self.levels[level]
                keep = self._may(queries[q], sizes[q], top[node], small[node])
                q, node = q[keep], node[keep]
                if level:
                    below = len(self.levels[level - 1][0])
                    q, node = np.repeat(q, LEAF), (node[:, None] * LEAF + np.arange(LEAF)).ravel()
                    q, node = q[node < below], node[node < below]
            q, point = np.repeat(q, LEAF), self.leaves[node].ravel()
            q, point = q[point >= 0], point[point >= 0]
            keep = self._may(queries[q], sizes[q], self.points[point], self.size[point])
            found.append((q[keep], point[keep]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
