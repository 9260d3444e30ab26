"""Segmentations of words into pieces of a vocabulary, many words at once.

Distinct words share their prefixes in a trie. What is known about a prefix
(its best segmentation, or the probability of all of them) is computed once, at
its node, from the nodes where its last piece can begin.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np

from almanac.llm.texts import Spans

#: Bytes of the longest piece used in words.
LONGEST = 16
#: Bytes of a word treated at once; a longer word is a sequence of such parts.
PART = 256


class Pieces:
    """The pieces of a vocabulary that can be part of a word: at most `LONGEST`
    bytes, with no white space but a first space; or with `every`, all of them.
    All single bytes are pieces, so every word has a segmentation."""

    def __init__(self, ranks: dict[bytes, int], every: bool = False) -> None:
        single = [bytes([b]) for b in range(256)]
        usable = {x: r for x, r in ranks.items() if every or len(x) <= LONGEST and not any(b in b" \t\n\v\f\r" for b in x[1:])}
        self.pieces = sorted({*usable, *single}, key=lambda x: (usable.get(x, len(ranks)), x))
        self.lengths = sorted({len(x) for x in self.pieces})
        data = b"".join(self.pieces)
        ends = np.cumsum([len(x) for x in self.pieces])
        hashes = Spans(np.frombuffer(data, np.uint8)).hashes(np.concatenate([[0], ends[:-1]]), ends)
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[hashes & np.uint64((1 << 20) - 1)] = True

    def zipf(self) -> np.ndarray:
        """Log-probabilities that fall with the rank: vocabularies list their
        pieces from frequent to rare."""
        weights = 1 / np.arange(10, len(self.pieces) + 10)
        return np.log(weights / weights.sum())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `hashes` that are pieces, and which ones."""
        at = np.flatnonzero(self._maybe[hashes & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self._hashes, hashes[at]), len(self._hashes) - 1)
        hit = self._hashes[place] == hashes[at]
        return at[hit], self._order[place[hit]]


class Trie:
    """Trie of distinct, non-empty words of at most `PART` bytes.

    Node 0 is the root. `levels` holds, for each depth, the pieces that end
    there: (first node, nodes, node before the piece, node after it, piece)."""

    def __init__(self, words: Sequence[bytes], pieces: Pieces) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        data = b"".join([words[i] for i in order])
        spans = Spans(np.frombuffer(data, np.uint8))
        sizes = np.fromiter((len(words[i]) for i in order), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        kept = pieces.lengths[-1] + 1  # depths that a piece can begin at
        path = np.zeros((kept, len(words)), np.int64)
        terminal = np.zeros(len(words), np.int64)
        self.levels: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 1
        active = np.arange(len(words))
        for depth in range(1, int(sizes.max(initial=0)) + 1):
            active = active[sizes[active] >= depth]
            prefix = spans.hashes(starts[active], starts[active] + depth)
            new = np.append(True, prefix[1:] != prefix[:-1])
            path[depth % kept, active] = self.size + np.cumsum(new) - 1
            first = active[new]  # a word for each new node
            found = []
            for length in pieces.lengths[:bisect_right(pieces.lengths, depth)]:
                at, piece = pieces.find(spans.hashes(starts[first] + depth - length, starts[first] + depth))
                found.append((path[(depth - length) % kept, first[at]], self.size + at, piece))
            self.levels.append((self.size, len(first), *(np.concatenate(x) for x in zip(*found))))
            ending = active[sizes[active] == depth]
            terminal[ending] = path[depth % kept, ending]
            self.size += len(first)
        self.terminal = np.zeros(len(words), np.int64)
        self.terminal[order] = terminal

    def best_counts(self, scores: np.ndarray) -> np.ndarray:
        """Pieces of each word's best segmentation; the fewest among equals."""
        best, counts = np.zeros(self.size), np.zeros(self.size, np.int64)
        for first, nodes, before, after, piece in self.levels:
            total, count = best[before] + scores[piece], counts[before] + 1
            order = np.lexsort((count, -total, after))
            top = order[np.flatnonzero(np.diff(after[order], prepend=-1))]
            best[first:first + nodes], counts[first:first + nodes] = total[top], count[top]
        return counts[self.terminal]

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        total = np.zeros(self.size)
        for first, nodes, before, after, piece in self.levels:
            ways = total[before] + scores[piece]
            most = np.full(nodes, -np.inf)
            np.maximum.at(most, after - first, ways)
            sums = np.bincount(after - first, np.exp(ways - most[after - first]), nodes)
            total[first:first + nodes] = most + np.log(sums)
        return total

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word."""
        return self._forward(scores)[self.terminal]

    def expected_pieces(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of times that each piece occurs in the words, which
        occur `counts` times."""
        total = self._forward(scores)
        passing = np.bincount(self.terminal, counts, self.size)
        expected = np.zeros(len(scores))
        for _, _, before, after, piece in reversed(self.levels):
            flow = np.exp(total[before] + scores[piece] - total[after]) * passing[after]
            expected += np.bincount(piece, flow, len(scores))
            passing += np.bincount(before, flow, self.size)
        return expected


def parts(words: Sequence[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words cut into parts of at most `PART` bytes, and each part's word."""
    if all(len(w) <= PART for w in words):
        return list(words), np.arange(len(words))
    found = [(w[a:a + PART], i) for i, w in enumerate(words) for a in range(0, len(w), PART)]
    return [x for x, _ in found], np.array([i for _, i in found])
