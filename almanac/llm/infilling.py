"""Fill-in-the-middle training texts.

Two cuts between lines split a text into prefix, middle and suffix, and the
middle moves to the end, so that a model learns to fill a gap from both sides.
A text is cut into blocks of fixed length. A Fenwick tree holds the line ends
and code points of the blocks; a descent in it finds the block of a cut, and
only that block is searched for the place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.tables import ship_package

#: Marks before the prefix, suffix and middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a block.
BLOCK = 1 << 10
_MARKS = tuple(x.encode() for x in (PREFIX, SUFFIX, MIDDLE))


def _starts(data: np.ndarray) -> np.ndarray:
    """Bytes that begin a code point."""
    return (data & 0xC0) != 0x80


class Lines:
    """Places of the line ends of a text (UTF-8)."""

    def __init__(self, text: bytes) -> None:
        self._data = np.frombuffer(text, np.uint8)
        first = np.arange(0, len(text), BLOCK)
        counts = [np.add.reduceat(x, first, dtype=np.int64) if text else np.zeros(0, np.int64) for x in (self._data == 10, _starts(self._data))]
        total = np.zeros((len(first) + 1, 2), np.int64)
        np.cumsum(np.stack(counts, axis=1), axis=0, out=total[1:])
        block = np.arange(1, len(first) + 1)
        self._tree = (total[block] - total[block - (block & -block)]).tolist()
        #: Lines; the last one needs no line break.
        self.count = int(total[-1, 0]) + int(bool(text) and text[-1] != 10)

    def end(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the first `lines` lines."""
        if not lines:
            return 0, 0
        block, points = 0, 0
        step = 1 << len(self._tree).bit_length()
        while step := step >> 1:
            if block + step <= len(self._tree) and self._tree[block + step - 1][0] < lines:
                block += step
                lines -= self._tree[block - 1][0]
                points += self._tree[block - 1][1]
        start = min(block * BLOCK, len(self._data))
        here = self._data[start:start + BLOCK]
        ends = np.flatnonzero(here == 10)
        length = int(ends[lines - 1]) + 1 if lines <= len(ends) else len(here)
        return start + length, points + int(np.count_nonzero(_starts(here[:length])))


def rearrange(text: bytes, draws: tuple[int, int, int, int], share: int, suffix_first: int) -> tuple:
    """Lines, form, code points of prefix and middle, and the new text."""
    lines = Lines(text)
    if not text or any(x in text for x in _MARKS) or draws[2] % 100 >= share:
        return lines.count, "plain", None, None, text
    (a, before), (b, upto) = (lines.end(x) for x in sorted(x % (lines.count + 1) for x in draws[:2]))
    parts = [_MARKS[0], text[:a], _MARKS[1], text[b:]]
    form = "psm"
    if draws[3] % 100 < suffix_first:
        form, parts = "spm", parts[2:] + parts[:2]
    return lines.count, form, before, upto - before, b"".join([*parts, _MARKS[2], text[a:b]])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Texts of `docs` (`key`, text) with a middle part moved to the end.

    Returns a row for each row: `key`, n_lines, form, prefix_chars and
    middle_chars (code points) and output. The cuts follow from `seed` and the
    key alone, so equal keys are cut by equal draws and reruns agree. `share`
    percent of the texts are rearranged, `suffix_first` percent of them as spm
    (suffix, prefix, middle) and the others as psm (prefix, suffix, middle).
    All others have the form plain, no lengths and their own text: a null or
    empty text (the output is empty), and one that holds a mark. A null key
    counts as an empty one. Other columns are left out, whatever their names.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_lines long, form string, prefix_chars long, middle_chars long, output binary")
    def moved(text: pd.Series, draws: pd.DataFrame) -> pd.DataFrame:
        rows = [rearrange(x or b"", own, share, suffix_first) for x, own in zip(text, draws.itertuples(index=False, name=None))]
        out = pd.DataFrame(rows, columns=["n_lines", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"n_lines": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.struct(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)])
    made = docs.select(F.col(key), moved(F.col("text").cast("binary"), draws).alias("_made"))
    return made.select(key, "_made.n_lines", "_made.form", "_made.prefix_chars", "_made.middle_chars",
                       F.col("_made.output").cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made an output from."""
    def before(x: Column, mark: str) -> Column:
        return F.substring_index(x, mark, 1)

    def after(x: Column, mark: str) -> Column:
        return F.substring_index(x, mark, -1)

    head, middle = before(output, MIDDLE), after(output, MIDDLE)
    return (F.when(form == "psm", F.concat(after(before(head, SUFFIX), PREFIX), middle, after(head, SUFFIX)))
            .when(form == "spm", F.concat(after(head, PREFIX), middle, after(before(head, PREFIX), SUFFIX)))
            .otherwise(output))


def infilling_digests(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and checksums of every document's fill-in-the-middle text
    and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
