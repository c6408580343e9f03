"""A ball tree over sparse vectors that finds the greatest inner products exactly."""

from __future__ import annotations

import heapq

import numpy as np

_TURNS = 2  # of the line that halves a node towards the means of its halves


class BallTree:
    """Vectors of positive whole numbers, halved again and again.

    A node is halved along a line that starts between two far members and turns towards the means of the halves.

    ``owners``, ``terms`` and ``values`` list the entries of all vectors: owners are places in ``ids``, in order, none without an entry.
    ``scale`` holds a factor for each term; distances are measured in scaled vectors.
    Nodes are numbered from the root, 1, down: the halves of node i are 2i and 2i + 1.
    """

    def __init__(self, ids: np.ndarray, owners: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray, leaf_size: int = 64):
        count, width = len(ids), len(scale)
        self.scale, scaled = scale, values * scale[terms]
        squares = np.bincount(owners, scaled**2, count)
        levels = max(0, (count // leaf_size).bit_length() - 1)
        cuts = [np.arange(2**level + 1) * count // 2**level for level in range(levels + 1)]
        node = np.zeros(count, dtype=np.int64)

        def project(directions: np.ndarray) -> np.ndarray:
            return np.bincount(owners, scaled * directions[node[owners], terms], count)

        def farthest(centres: np.ndarray, level: int) -> np.ndarray:
            """In each node, the vector farthest from the node's centre, written out."""
            chosen = np.lexsort((squares - 2 * project(centres), node))[cuts[level][1:] - 1]
            written = np.zeros((2**level, width))
            entries = np.flatnonzero(np.isin(owners, chosen))
            written[node[owners[entries]], terms[entries]] = scaled[entries]
            return written

        for level in range(levels):
            one = farthest(self._means(node[owners], terms, scaled, np.diff(cuts[level]), width), level)
            line = farthest(one, level) - one
            for _ in range(_TURNS):
                halves = np.empty(count, dtype=np.int64)
                halves[np.lexsort((project(line), node))] = np.searchsorted(cuts[level + 1], np.arange(count), side="right") - 1
                means = self._means(halves[owners], terms, scaled, np.diff(cuts[level + 1]), width)
                line = means[1::2] - means[::2]
            node = halves

        self.leaves = 2**levels
        order = np.argsort(node, kind="stable")
        self.ids = np.split(ids[order], cuts[-1][1:-1])
        place = np.empty(count, dtype=np.int64)
        place[order] = np.arange(count)
        entries = np.argsort(place[owners], kind="stable")
        self.terms, self.values = terms[entries], values[entries]
        starts = np.searchsorted(place[owners][entries], np.arange(count + 1))
        self.starts = [starts[a : b + 1] for a, b in zip(cuts[-1][:-1], cuts[-1][1:])]

        self.centres = np.zeros((2 * self.leaves, width))
        for level in range(levels + 1):
            inner = node[owners] >> (levels - level)
            self.centres[2**level : 2 ** (level + 1)] = self._means(inner, terms, scaled, np.diff(cuts[level]), width)
        greatest = np.zeros_like(self.centres)
        np.maximum.at(greatest, (self.leaves + node[owners], terms), scaled)
        for i in range(self.leaves - 1, 0, -1):
            greatest[i] = np.maximum(greatest[2 * i], greatest[2 * i + 1])
        self.spread = np.maximum(greatest - self.centres, self.centres) ** 2  # no member is farther from the centre in a term

    @staticmethod
    def _means(nodes: np.ndarray, terms: np.ndarray, scaled: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(nodes * width + terms, scaled, len(sizes) * width).reshape(-1, width) / sizes[:, None]

    def bounds(self, terms: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """No vector of a node has a greater product with the scaled query than this: centre plus radius, within the query's terms.

        The sum is rounded up by far more than its floating-point error.
        """
        radius = np.sqrt(self.spread[:, terms].sum(axis=1))
        return (self.centres[:, terms] @ factors + radius * np.sqrt(factors @ factors)) * (1 + 1e-9) + 1

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Offer ``best`` every vector that may belong to it, from the most promising node on; returns the number of leaves read.

        ``weights`` (whole numbers) has an entry for each of the tree's terms, 0 for those outside the query.
        """
        bounds = self.bounds(terms, weights[terms] / self.scale[terms])
        waiting, read = [(-bounds[1], 1)], 0
        while waiting and -waiting[0][0] >= best.least:
            node = heapq.heappop(waiting)[1]
            if node < self.leaves:
                for half in (2 * node, 2 * node + 1):
                    heapq.heappush(waiting, (-bounds[half], half))
                continue
            starts, read = self.starts[node - self.leaves], read + 1
            inside = slice(starts[0], starts[-1])
            products = np.add.reduceat(weights[self.terms[inside]] * self.values[inside], starts[:-1] - starts[0])
            best.offer(products, self.ids[node - self.leaves])
        return read


class Best:
    """The ``size`` greatest scores above 0 so far; of equal scores those with the smallest ids."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            self.scores = np.concatenate((self.scores, scores[good]))
            self.ids = np.concatenate((self.ids, ids[good]))
            first = np.lexsort((self.ids, -self.scores))[: self.size]
            self.scores, self.ids = self.scores[first], self.ids[first]
            if len(first) == self.size:
                self.least = int(self.scores[-1])
