"""Token ids of many texts at once.

A byte-level vocabulary splits text before merging, and never inside a word
with the space before it. So each distinct word of a task is tokenized once and
its ids are gathered wherever it occurs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from almanac.llm.texts import Spans

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a task.
MOST_WORDS = 1 << 20
#: Bytes before a space, and after it, where a word may be cut off: no white
#: space, and no first byte of white space outside ASCII.
_WHITE = [0x20, *range(0x09, 0x0E)]
_BEFORE, _AFTER = np.ones(256, bool), np.ones(256, bool)
_BEFORE[_WHITE] = False
_AFTER[[*_WHITE, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def read_vocabulary(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks of a byte-level vocabulary, one `base64 rank` pair a line."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            lines = file.read().split(b"\n")
    else:
        lines = [r.value.encode() for r in spark.read.text(path).collect()]
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x)}


def cut_apart(texts: Sequence[bytes | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Spans of `texts` (UTF-8) that the vocabulary treats for themselves: the
    joined texts, the first and last byte of each span, and each text's spans."""
    data = b" ".join([t or b"" for t in texts]) + b" "
    buffer = np.frombuffer(data, np.uint8)
    stops = np.cumsum([len(t or b"") + 1 for t in texts]) - 1  # of the spaces between texts
    cut = np.zeros(len(buffer) + 1, bool)
    cut[1:-2] = (buffer[1:-1] == 0x20) & _BEFORE[buffer[:-2]] & _AFTER[buffer[2:]]
    cut[0] = cut[stops] = cut[stops + 1] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    own = ~np.isin(starts, stops, assume_unique=True)
    starts, ends = starts[own], ends[own]
    return data, starts, ends, np.searchsorted(starts, np.concatenate([[0], stops + 1]))


class WordCoder:
    """Encodes texts with a byte-level vocabulary; special tokens are text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(x) for x in ranks]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Words that end and start as inside a text are encoded in one call;
        the lengths of their tokens tell them apart."""
        buffer = np.frombuffer(data, np.uint8)
        after = buffer[np.minimum(starts + 1, len(buffer) - 1)]
        plain = (ends - starts > 1) & (buffer[starts] == 0x20) & _AFTER[after] & _BEFORE[buffer[ends - 1]]
        order = np.argsort(~plain, kind="stable")
        spans = list(zip(starts[order].tolist(), ends[order].tolist()))
        n = int(plain.sum())
        ids = np.array(self._coder.encode_ordinary(b"".join([data[a:b] for a, b in spans[:n]]).decode("utf-8", "replace")), np.int32)
        stops = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum((ends - starts)[order[:n]])) + 1
        rest = [self._coder.encode_ordinary(data[a:b].decode("utf-8", "replace")) for a, b in spans[n:]]
        stops = np.concatenate([stops, len(ids) + np.cumsum([len(x) for x in rest])]).astype(np.int64)
        self._known.update(zip(hashes[order].tolist(), range(len(self._starts) - 1, len(self._starts) - 1 + len(order))))
        self._ids = np.concatenate([self._ids, ids, np.fromiter((i for x in rest for i in x), np.int32)])
        self._starts = np.concatenate([self._starts, self._starts[-1] + stops])

    def encode(self, texts: Sequence[bytes | None]) -> list[np.ndarray]:
        """Ids of each text (UTF-8); none for null."""
        if len(self._known) > MOST_WORDS:
            self._forget()
        data, starts, ends, spans = cut_apart(texts)
        distinct, first, which = np.unique(Spans(np.frombuffer(data, np.uint8)).hashes(starts, ends), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self._known]
        if new:
            self._learn(distinct[new], data, starts[first[new]], ends[first[new]])
        word = np.fromiter(map(self._known.__getitem__, keys), np.int64, len(keys))[which]
        begins = self._starts[word]
        sizes = self._starts[word + 1] - begins
        after = np.cumsum(sizes)
        ids = self._ids[np.arange(after[-1] if len(after) else 0) + np.repeat(begins - after + sizes, sizes)]
        bounds = np.concatenate([[0], after])[spans]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]
