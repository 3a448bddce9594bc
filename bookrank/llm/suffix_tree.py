"""Longest common extensions of a sequence in constant time, from its suffix tree."""

from __future__ import annotations

from array import array

import numpy as np


class SuffixTree:
    """Ukkonen's tree of a sequence of non-negative integers.

    ``extension(i, j)`` is the number of equal elements that follow the two
    places: the depth of the lowest common ancestor of their leaves, read as the
    smallest depth between them on an Euler tour. The tree takes about 1 KB per element.
    """

    def __init__(self, sequence: list[int]):
        self.size = len(sequence)
        begin, end, children = _build([*sequence, -1])
        self._tour(begin, end, children)

    def _tour(self, begin: list[int], end: list[int], children: list[dict | None]) -> None:
        depths, self.first = [], array("i", bytes(4 * (self.size + 1)))
        stack = [(0, 0, iter(children[0].values()))]
        while stack:
            node, depth, rest = stack[-1]
            depths.append(depth)
            below = next(rest, None)
            if below is None:
                stack.pop()
                continue
            reach = depth + end[below] - begin[below]
            if children[below] is None:
                self.first[self.size + 1 - reach] = len(depths)
                depths.append(reach)
            else:
                stack.append((below, reach, iter(children[below].values())))
        # Row k holds the smallest depth of every 2**k neighbours.
        row = np.array(depths, np.int32)
        self.lowest = [array("i", row.tobytes())]
        step = 1
        while 2 * step <= len(depths):
            row = np.minimum(row[:-step], row[step:])
            self.lowest.append(array("i", row.tobytes()))
            step *= 2

    def extension(self, i: int, j: int) -> int:
        """Length of the longest common prefix of the suffixes at ``i`` and ``j``; 0 beyond the end."""
        if i == j:
            return self.size - i
        a, b = self.first[i], self.first[j]
        if a > b:
            a, b = b, a
        k = (b - a + 1).bit_length() - 1
        row = self.lowest[k]
        x, y = row[a], row[b + 1 - (1 << k)]
        return x if x < y else y


def _build(s: list[int]) -> tuple[list[int], list[int], list[dict | None]]:
    """Edges (``s[begin:end]`` above each node) and children; the last element of ``s`` occurs once."""
    n = len(s)
    begin, end, link, children = [0], [0], [0], [{}]

    def add(first: int, last: int, below: dict | None) -> int:
        begin.append(first)
        end.append(last)
        link.append(0)
        children.append(below)
        return len(begin) - 1

    node = edge = length = waiting = 0  # the active point and the suffixes not yet in the tree
    for i, symbol in enumerate(s):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            below = children[node].get(s[edge])
            if below is None:
                children[node][s[edge]] = add(i, n, None)
                made = node
            else:
                span = min(end[below], i + 1) - begin[below]
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                middle = begin[below] + length
                if s[middle] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                made = add(begin[below], middle, {s[middle]: below, symbol: add(i, n, None)})
                children[node][s[edge]] = made
                begin[below] = middle
            if unlinked:
                link[unlinked] = made
            unlinked = made if made != node else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return begin, end, children
