"""Words of many texts at once, as arrays of 64-bit hashes.

A batch of texts is joined into one buffer and cut with array operations, so
the cost per word does not depend on Python objects. A word's hash depends on
its bytes alone: it is the same in every task, run and machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text cut at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and every ASCII character that is neither a letter nor a digit.
_NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = _powers(_BASE, 1 << 10)
    down = _powers(pow(_BASE, -1, 1 << 64), 1 << 10)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up = _powers(_BASE, size)
            cls.down = _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Spans:
    """Hashes of any byte spans of a buffer, in constant time for each."""

    def __init__(self, buffer: np.ndarray) -> None:
        up, self._down = _Powers.of(len(buffer) + 1)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum((buffer.astype(np.uint64) + np.uint64(1)) * up[:len(buffer)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


@dataclass
class Words:
    """Words of consecutive texts. Text i has words `bounds[i]:bounds[i+1]`."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buffer: np.ndarray
    data: bytes

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]]

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def cut_words(texts: Sequence[bytes | None], alphanumeric: bool = False) -> Words:
    """Words of `texts` (UTF-8), with A-Z in lower case.

    Words are runs without ASCII white space; with `alphanumeric`, every ASCII
    character other than letters and digits separates words too.
    """
    data = b"\n".join([t or b"" for t in texts]).lower() + b"\n"
    buffer = np.frombuffer(data, np.uint8)
    inside = ~(_NOT_ALNUM if alphanumeric else _WHITE)[buffer]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = Spans(buffer).hashes(starts, ends)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(bounds, hashes, starts, ends, buffer, data)


def chunks(frame: pd.DataFrame, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """Consecutive rows of `frame` holding about `size` bytes of text each."""
    sizes = np.fromiter((len(t or b"") + 1 for t in frame[column]), np.int64, len(frame))
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(frame)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield frame.iloc[a:b]


def add_columns(docs: DataFrame, keep: Sequence[str], text: Column, found: Callable[[pd.Series], pd.DataFrame], schema: str) -> DataFrame:
    """The `keep` columns of `docs`, which stay in the JVM, and the columns of
    `schema` that `found` gives for chunks of `text`, a row for each text."""
    @F.pandas_udf(schema)
    def every(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [found(x["text"].reset_index(drop=True)) for x in chunks(batch.to_frame("text"))]
            yield pd.concat(parts, ignore_index=True) if parts else found(batch)

    return docs.select(*keep, every(text).alias("_found")).select(*keep, "_found.*")


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for texts without words."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[bounds[1:]] - total[bounds[:-1]]
