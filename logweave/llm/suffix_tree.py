"""Longest common extensions of a sequence by its suffix tree.

The tree is built by Ukkonen's algorithm.  Two suffixes agree as far as the
lowest common ancestor of their leaves reaches, which is the shallowest node
that an Euler tour passes between them.  Only leaves are ever asked for, so the
tour keeps just its shallowest point between each leaf and the next; a table of
minima over powers of two then answers any question in constant time.
"""

from __future__ import annotations

import numpy as np

OPEN = 1 << 60


class SuffixTree:
    """The suffix tree of whole numbers from 0 on.

    ``rank`` orders the suffixes from each position, the empty one last in
    position and first in rank; ``other_rank`` does so with the greatest number
    first.  It holds about 500 bytes a number while it is built, 100 afterwards.
    """

    def __init__(self, numbers: list[int]):
        self.size = len(numbers)
        symbols = [*numbers, -1]
        starts, ends, children = _ukkonen(symbols)
        order, shallow = _tour(len(symbols), starts, ends, children, 1)
        self.rank = np.empty(len(symbols), np.int64)
        self.rank[order] = np.arange(len(symbols))
        self.other_rank = np.empty(len(symbols), np.int64)
        self.other_rank[_tour(len(symbols), starts, ends, children, -1)[0]] = np.arange(len(symbols))
        self.minima = [np.array(shallow, np.int32)]
        step = 1
        while 2 * step <= len(symbols):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many numbers agree from positions ``one`` and ``two`` on, which differ."""
        a, b = self.rank[one], self.rank[two]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.minima[k]
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return found


def _ukkonen(symbols: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Where the edge into each node starts and ends in ``symbols``, and the inner nodes' children."""
    starts, ends, links = [0], [0], [0]
    children: list[dict[int, int] | None] = [{}]
    node = edge = length = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            down = children[node]
            child = down.get(symbols[edge])
            if child is None:
                down[symbols[edge]] = len(starts)
                starts.append(i)
                ends.append(OPEN)
                links.append(0)
                children.append(None)
                parent = node
            else:
                start = starts[child]
                span = min(ends[child], i + 1) - start
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if symbols[start + length] == symbol:
                    length += 1
                    if unlinked and node:
                        links[unlinked] = node
                    break
                parent = len(starts)
                down[symbols[edge]] = parent
                starts += start, i
                ends += start + length, OPEN
                links += 0, 0
                starts[child] = start + length
                children += {symbols[start + length]: child, symbol: parent + 1}, None
            if unlinked:
                links[unlinked] = parent
            unlinked = parent
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return starts, ends, children


def _tour(size: int, starts: list[int], ends: list[int], children: list[dict[int, int] | None],
          direction: int) -> tuple[list[int], list[int]]:
    """The leaves' suffixes in order, and how deep the tour stays between each and the one before.

    Children are visited by rising symbols, or falling ones if ``direction``
    is -1; the end of the sequence always comes first.
    """
    order, shallow = [], []
    stack = [(0, 0, 0)]
    while stack:
        node, depth, passed = stack.pop()
        down = children[node]
        if down is None:
            order.append(size - depth)
            shallow.append(passed)
            continue
        nodes = [down[s] for s in sorted(down, key=lambda s: (s >= 0, s * direction), reverse=True)]
        for child in nodes:
            stack.append((child, depth + min(ends[child], size) - starts[child], depth))
        child, below, _ = stack.pop()
        stack.append((child, below, passed))
    return order, shallow
