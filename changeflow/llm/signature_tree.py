"""Similar sets within one group, by dual traversal of a tree of token bitmaps."""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIR_WORDS = 1 << 21


class SignatureTree:
    """Sets as leaves, sorted by size; a node ORs its children's token bitmaps and spans their sizes.

    The tokens that two sets share fall on bits that both have. The common bits of two nodes, plus
    the tokens that share a bit with another of their own set, thus bound every overlap below.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort((np.array([s[0] for s in sets]), self.sizes))
        self.sets = [sets[i] for i in self.order]
        low = self.sizes = self.sizes[self.order]
        bits = 1 << int(np.clip(np.ceil(np.log2(32 * low.max())), 8, max(8, np.log2((1 << 29) / len(sets)))))
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, tokens in zip(maps, self.sets):
            flags = np.zeros(bits, bool)
            flags[tokens % np.uint64(bits)] = True
            row[:] = np.packbits(flags)
        maps = maps.view(np.uint64)
        spare = low - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, low, low, spare)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FANOUT)
            maps, low = np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at)
            high = np.maximum.reduceat(self.levels[-1][2], at)
            spare = np.maximum.reduceat(spare, at)
            self.levels.append((maps, low, high, spare))

    def may_link(self, level: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether node pairs can hold sets whose Jaccard similarity reaches ``percent``."""
        maps, low, high, spare = self.levels[level]
        most = np.minimum(high[i], high[j])
        ok = np.flatnonzero(100 * most >= percent * np.maximum(low[i], low[j]))
        i, j, most = i[ok], j[ok], most[ok]
        common = np.bitwise_count(maps[i] & maps[j]).sum(axis=1, dtype=np.int64)
        most = np.minimum(most, common + np.minimum(spare[i], spare[j]))
        return ok[(100 + percent) * most >= percent * (low[i] + low[j])]

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Enough of the linked pairs of sets to connect every component of links.

        Pairs whose sets are all in one component already are passed over.
        """
        n = len(self.sets)
        root = np.arange(n)
        found: list[tuple[int, int]] = []
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, i, j = stack.pop()
            size = max(1, PAIR_WORDS // self.levels[level][0].shape[1])
            if len(i) > size:
                stack += [(level, i[k:k + size], j[k:k + size]) for k in range(0, len(i), size)][::-1]
                continue
            at = np.arange(0, n, FANOUT**level)
            least, most = np.minimum.reduceat(root, at), np.maximum.reduceat(root, at)
            open_ = (np.minimum(least[i], least[j]) != np.maximum(most[i], most[j])) & ((level > 0) | (i != j))
            i, j = i[open_], j[open_]
            ok = self.may_link(level, i, j, percent)
            i, j = i[ok], j[ok]
            if level:
                step = np.arange(FANOUT)
                a = np.broadcast_to((i * FANOUT)[:, None, None] + step[:, None], (len(i), FANOUT, FANOUT)).ravel()
                b = np.broadcast_to((j * FANOUT)[:, None, None] + step, (len(i), FANOUT, FANOUT)).ravel()
                real = (a <= b) & (b < len(self.levels[level - 1][0]))
                if real.any():
                    stack.append((level - 1, a[real], b[real]))
                continue
            for x, y in zip(i.tolist(), j.tolist()):
                if root[x] == root[y]:
                    continue
                both = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
                if 100 * both >= percent * (self.sizes[x] + self.sizes[y] - both):
                    found.append((int(self.order[x]), int(self.order[y])))
                    root[root == root[y]] = root[x]
        return found
