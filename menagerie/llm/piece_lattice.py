"""Lattices of many short texts at once: their best and their likely segmentations into pieces.

The pieces form a tree, character by character, kept in flat arrays, so that one array
operation takes a step in the lattices of all texts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


class PieceTree:
    """Flat form of a tree of pieces, whose entries are [weight, id, what may follow].

    From node ``n``, character ``c`` leads to node ``first[n] + kinds[c]``, if ``before``
    has ``n`` there. Node 0 is the root. ``weights`` is 0 where no piece ends.
    """

    def __init__(self, tree: dict[str, list]) -> None:
        levels = [[(0, tree)]]
        while levels[-1]:
            levels.append([(0, entry[2]) for _, branches in levels[-1] for entry in branches.values()])
        chars = sorted({char for level in levels for _, branches in level for char in branches})
        kinds = {char: kind for kind, char in enumerate(chars, 1)}
        room = 4 * sum(map(len, levels))
        self.kinds = np.zeros(0x110000, np.int64)
        self.kinds[[ord(char) for char in chars]] = range(1, len(chars) + 1)
        self.first, self.ids = (np.zeros(room + len(chars) + 1, np.int64) for _ in range(2))
        self.before = np.full(len(self.first), -1)
        self.weights = np.zeros(len(self.first))
        taken: set[int] = set()
        places = random.Random(0)
        level = [(0, tree)]
        while level:
            below = []
            for node, branches in sorted(level, key=lambda e: -len(e[1])):
                steps = [kinds[char] for char in branches]
                first = places.randrange(room)
                while not taken.isdisjoint([first + step for step in steps]):
                    first = places.randrange(room)
                self.first[node] = first
                for step, (weight, piece, after) in zip(steps, branches.values()):
                    new = first + step
                    taken.add(new)
                    self.before[new], self.weights[new], self.ids[new] = node, weight, piece
                    if after:
                        below.append((new, after))
            level = below

    def pieces_from(self, chars: np.ndarray, places: np.ndarray, stride: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces that start at ``places``, shortest first: index of the start, place after the piece, node.

        A character's successor in ``chars`` stands ``stride`` places before it.
        """
        at, nodes = np.arange(len(places)), np.zeros(len(places), np.int64)
        while len(at):
            after = self.first[nodes] + chars[places]
            on = np.flatnonzero(self.before[after] == nodes)
            at, nodes, places = at[on], after[on], places[on] - stride
            ended = np.flatnonzero(self.weights[nodes])
            yield at[ended], places[ended], nodes[ended]


@dataclass
class Paths:
    """Segmentations: index of the text, token ids padded with -1, and share of all the text's mass."""

    text: np.ndarray
    ids: np.ndarray
    share: np.ndarray


class Lattices:
    """The lattices of some texts, which come longest first.

    The place ``rest`` characters before the end of text ``i`` has number ``rest * len(texts) + i``.
    ``spelled`` tells which texts have a piece at every place; only these are segmented.
    """

    def __init__(self, tree: PieceTree, texts: list[str]) -> None:
        self.tree, self.stride = tree, len(texts)
        sizes = np.array([len(text) for text in texts])
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(sizes)
        self.longest = int(sizes[0])
        self.starts = sizes * self.stride + np.arange(self.stride)
        places = (self.longest + 1) * self.stride
        self.chars, self.next, self.ids = (np.zeros(places, np.int64) for _ in range(3))
        self.mass, self.ways, self.top = (np.zeros(places) for _ in range(3))
        for values in (self.mass, self.ways, self.top):
            values[: self.stride] = 1.0
        self.spelled = np.ones(self.stride, bool)
        for rest in range(1, self.longest + 1):
            count = int(np.searchsorted(-sizes, -rest, "right"))
            here = rest * self.stride + np.arange(count)
            self.chars[here] = tree.kinds[codes[ends[:count] - rest]]
            lost = np.zeros(count)
            for at, after, nodes in tree.pieces_from(self.chars, here, self.stride):
                start, weights = here[at], tree.weights[nodes]
                before, more = self.mass[start], weights * self.mass[after]
                self.mass[start] = total = before + more
                # What rounding lost is added last, as in sum(): segmentations of equal weight then keep one order.
                lost[at] += np.minimum(before, more) - (total - np.maximum(before, more))
                self.ways[start] += self.ways[after]
                one = weights * self.top[after]
                better = np.flatnonzero(one > self.top[start])
                start = start[better]
                self.top[start], self.next[start], self.ids[start] = one[better], after[better], tree.ids[nodes[better]]
            self.mass[here] += lost
            self.spelled[:count] &= self.ways[here] > 0

    def best(self) -> tuple[Paths, np.ndarray]:
        """The best segmentation of each spelled text, and where it cuts: one bit per place."""
        text = np.flatnonzero(self.spelled)
        ids, cuts = np.full((len(text), self.longest), -1, np.int32), np.zeros(len(text), np.int64)
        places, live = self.starts[text], np.arange(len(text))
        for column in range(self.longest):
            ids[live, column] = self.ids[places[live]]
            places[live] = self.next[places[live]]
            cuts[live] |= 1 << places[live] // self.stride
            live = live[places[live] >= self.stride]
        starts = self.starts[text]
        return Paths(text, ids, self.top[starts] / self.mass[starts]), cuts

    def likely(self, least: float) -> Paths:
        """Every segmentation but the best with at least ``least`` of its text's mass, and perhaps more.

        They come by text, the likeliest first.
        """
        best, best_cuts = self.best()
        text, places = best.text, self.starts[best.text]
        weights, cuts, ids = np.ones(len(text)), np.zeros(len(text), np.int64), np.full_like(best.ids, -1)
        whole = self.mass[self.starts]
        found = [(text[:0], weights[:0], cuts[:0], ids[:0])]
        for column in range(self.longest):
            steps = []
            for at, after, nodes in self.tree.pieces_from(self.chars, places, self.stride):
                kept = weights[at] * (self.tree.weights[nodes] * self.mass[after]) >= least * whole[text[at]]
                steps.append((at[kept], after[kept], nodes[kept]))
            if not steps:
                break
            at, places, nodes = map(np.concatenate, zip(*steps))
            text, weights, ids = text[at], weights[at] * self.tree.weights[nodes], ids[at]
            cuts = cuts[at] | 1 << places // self.stride
            ids[:, column] = self.tree.ids[nodes]
            ended = places < self.stride
            found.append((text[ended], weights[ended], cuts[ended], ids[ended]))
            text, weights, cuts, ids, places = (values[~ended] for values in (text, weights, cuts, ids, places))
        text, weights, cuts, ids = map(np.concatenate, zip(*found))
        cuts_of_best = np.zeros(self.stride, np.int64)
        cuts_of_best[best.text] = best_cuts
        share = weights / whole[text]
        order = np.lexsort((cuts, -share, text))
        order = order[cuts[order] != cuts_of_best[text[order]]]
        return Paths(text[order], ids[order], share[order])
