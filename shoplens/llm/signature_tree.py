"""Joining sets by Jaccard similarity with a signature tree.

Every set has a bitmap with a bit for each of its members' hashes.  Sets of like
size and content lie side by side in the tree, and each node holds the bits of
all sets below it and the range of their sizes.  The join walks over pairs of
nodes and leaves out those where no set of one can share enough with a set of
the other.  It also leaves out nodes whose sets are all connected already, so a
group of near copies costs about one comparison a set.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
BLOCK = 64


def signature(members: np.ndarray) -> np.ndarray:
    """A bitmap with about four bits for each member of a set."""
    bits = 1 << max(6, int(4 * len(members) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(members & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks).view(np.uint64)


def possible_groups(signatures: list[bytes], sizes: list[int], percent: int) -> list[int]:
    """For each set of a group, a place that stands for all it may be linked with, judged by bitmaps and sizes.

    Sets in the order of their sizes form blocks with all their bits and the range
    of their sizes.  Pairs of blocks that can't hold a link are left out, and so are
    those whose sets are together already.  A block's bitmaps have one width, so
    long sets keep their wide ones beside short sets.
    """
    order = np.argsort(sizes, kind="stable")
    size = np.array(sizes, np.int64)[order]
    width = np.array([len(signatures[i]) // 8 for i in order], np.int64)
    changes = [0, *(np.flatnonzero(np.diff(width)) + 1), len(order)]
    blocks = [slice(a, min(a + BLOCK, end)) for start, end in zip(changes, changes[1:]) for a in range(start, end, BLOCK)]
    maps = [np.frombuffer(b"".join(signatures[i] for i in order[b]), np.uint64).reshape(-1, width[b.start]) for b in blocks]
    label = np.arange(len(order))
    for i, a in enumerate(blocks):
        left, left_more = maps[i], _sharing(maps[i], size[a])
        whole = np.bitwise_or.reduce(left, 0)
        for b, right in zip(blocks[i:], maps[i:]):
            if percent * size[b][0] > 100 * size[a][-1]:
                break
            if (label[a] == label[a][0]).all() and (label[b] == label[a][0]).all():
                continue
            # A wider bitmap is folded: members' lowest bits name their place.
            right = np.bitwise_or.reduce(right.reshape(len(right), -1, left.shape[1]), 1)
            more = _sharing(right, size[b])
            most = int(np.bitwise_count(whole & np.bitwise_or.reduce(right, 0)).sum()) + min(left_more.max(), more.max())
            if (100 + percent) * most < percent * (size[a][0] + size[b][0]):
                continue
            # Row by row, as the bitmaps of long sets take much room.
            common = np.stack([np.bitwise_count(row & right).sum(1, dtype=np.int64) for row in left]) + np.minimum(left_more[:, None], more)
            able = (100 + percent) * common >= percent * (size[a, None] + size[None, b])
            for x, y in np.argwhere(able) + (a.start, b.start):
                if label[x] != label[y]:
                    label[label == max(label[x], label[y])] = min(label[x], label[y])
    found = np.zeros(len(order), np.int64)
    found[order] = order[label]
    return found.tolist()


def _sharing(maps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many members of each set share a bit with another one."""
    return sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)


class SignatureTree:
    """The sets of one group; ``connected`` tells which are linked, directly or through others."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        # Like sets have like smallest hashes.
        order = sorted(range(len(sets)), key=lambda i: (sets[i][: 3].tolist(), len(sets[i])))
        self.order, self.sets = order, [sets[i] for i in order]
        self.root = list(range(len(sets)))
        sizes = np.array([len(s) for s in self.sets])
        bits = 1 << max(6, int(4 * sizes.mean()).bit_length())
        marks = np.zeros((len(sets), bits), bool)
        for row, s in zip(marks, self.sets):
            row[(s & np.uint64(bits - 1)).astype(np.int64)] = True
        bitmaps = np.packbits(marks, axis=1).view(np.uint64)
        # By level from the leaves up: bitmaps, smallest and largest size, and members that share a bit.
        shared = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, shared)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, more = self.levels[-1]
            cuts = np.arange(0, len(maps), FANOUT)
            parts = (np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(more, cuts))
            self.levels.append(parts)
        self.joined = [np.zeros(len(level[0]), bool) for level in self.levels]
        self.joined[0][:] = True

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def _may_link(self, level: int, a: int, b: int) -> bool:
        """Whether a set below ``a`` can share enough with one below ``b``."""
        maps, low, high, more = self.levels[level]
        if 100 * high[a] < self.percent * low[b] or 100 * high[b] < self.percent * low[a]:
            return False
        most = int(np.bitwise_count(maps[a] & maps[b]).sum()) + min(more[a], more[b])
        return (100 + self.percent) * most >= self.percent * (low[a] + low[b])

    def _linked(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        both = np.concatenate([x, y])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= self.percent * (len(both) - common)

    def _across(self, level: int, a: int, b: int) -> None:
        """Link the sets below two nodes with each other."""
        first = FANOUT**level
        if self.joined[level][a] and self.joined[level][b] and self.find(a * first) == self.find(b * first):
            return
        if not self._may_link(level, a, b):
            return
        if level == 0:
            if self._linked(a, b):
                x, y = self.find(a), self.find(b)
                self.root[max(x, y)] = min(x, y)
            return
        below = len(self.levels[level - 1][0])
        for i in range(a * FANOUT, min(below, (a + 1) * FANOUT)):
            for j in range(b * FANOUT, min(below, (b + 1) * FANOUT)):
                self._across(level - 1, i, j)

    def connected(self) -> np.ndarray:
        """For each set, in the order given, the place of one set that stands for all connected with it."""
        for level in range(1, len(self.levels)):
            below = len(self.levels[level - 1][0])
            for node in range(len(self.levels[level][0])):
                children = range(node * FANOUT, min(below, (node + 1) * FANOUT))
                for i in children:
                    for j in range(i + 1, children.stop):
                        self._across(level - 1, i, j)
                first = FANOUT ** (level - 1)
                self.joined[level][node] = all(self.joined[level - 1][i] for i in children) and len({self.find(i * first) for i in children}) == 1
        found = np.zeros(len(self.sets), np.int64)
        for i, place in enumerate(self.order):
            found[place] = self.order[self.find(i)]
        return found
