"""Packing of documents into fixed-length token sequences.

Documents keep their order. Sequences are windows over the stream of all
tokens of an input partition; dynamic programming chooses where to cut, so that
padding plus the penalties for cutting a document or a sentence is least. A
window holds at most `capacity` tokens, so the best start of each window comes
from a monotone queue and the plan costs a constant time per possible cut.

An input partition is packed by one task without a shuffle, in bounded blocks,
and gives the same sequences whenever its task is run again.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.texts import chunks
from almanac.llm.tokens import WordCoder, read_vocabulary
from almanac.tables import ship_package

#: Id after the last token of every document.
END = 1
#: Tokens planned at once.
BLOCK = 1 << 19
#: Padding tokens that a cut is worth: between sentences, and inside one.
SENTENCE_COST, INSIDE_COST = 1.0, 8.0
#: Tokens between possible cuts inside a sentence.
STEP = 16


def plan_cuts(ends: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """Ends of the windows that cover positions 0 to `ends[-1]`.

    `ends` are the possible cuts, ascending and at most `capacity` apart;
    `costs` what each costs. Minimises the sum of costs and padding.
    """
    best, before = [0.0], [0]
    at = [0, *ends.tolist()]
    queue = deque([(0.0, 0)])  # (best + position, index), the first is least
    for j, cost in enumerate(costs.tolist(), 1):
        here = at[j]
        while at[queue[0][1]] < here - capacity:
            queue.popleft()
        least, i = queue[0]
        total = least + capacity - here + cost
        best.append(total)
        before.append(i)
        total += here
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j))
    cuts, j = [], len(ends)
    while j:
        cuts.append(at[j])
        j = before[j]
    return np.array(cuts[::-1], np.int64)


def _possible_cuts(stream: np.ndarray, documents: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts and their costs: at every `STEP` tokens, sentence end and document end."""
    costs = np.full(len(stream) + 1, np.inf)
    costs[STEP::STEP] = INSIDE_COST
    costs[1:][sentence_end[stream]] = SENTENCE_COST
    costs[documents] = 0
    ends = np.flatnonzero(costs < np.inf)
    return ends, costs[ends]


@dataclass
class _Packer:
    """Packs one partition. Holds the documents that are not packed yet."""

    capacity: int
    sentence_end: np.ndarray
    first_id: int
    ids: list[np.ndarray] = field(default_factory=list)
    rows: list[tuple[int, int, int]] = field(default_factory=list)  # key, tokens already packed, tokens of the document
    held: int = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.rows.append((key, 0, len(ids)))
        self.held += len(ids)

    def pack(self, last: bool = False) -> pd.DataFrame:
        """Pieces of all finished windows; the rest waits, unless it is the last."""
        stream = np.concatenate(self.ids)
        documents = np.cumsum([len(x) for x in self.ids])
        cuts = plan_cuts(*_possible_cuts(stream, documents, self.sentence_end), self.capacity)
        if last:  # a power of two needs no padding
            start = cuts[-2] if len(cuts) > 1 else 0
            bits = [1 << b for b in range(self.capacity.bit_length() - 1, -1, -1) if (cuts[-1] - start) >> b & 1]
            cuts = np.concatenate([cuts[:-1], start + np.cumsum(bits)])
        else:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        ends = np.union1d(cuts, documents[documents <= done])
        starts = np.concatenate([[0], ends])[:-1]
        owner = np.searchsorted(documents, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        begins = documents - [len(x) for x in self.ids]
        keys, packed, totals = (np.array(x) for x in zip(*self.rows))
        data = stream.astype("<u4")
        out = pd.DataFrame({
            "_key": keys[owner], "start": starts - begins[owner] + packed[owner], "length": ends - starts,
            "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)], "doc_tokens": totals[owner],
            "sequence_id": self.first_id + window, "offset": starts - np.concatenate([[0], cuts])[window]})
        self.first_id += len(cuts)
        rest = int(np.searchsorted(documents, done, side="right"))
        if rest < len(self.ids):
            used = max(done - int(begins[rest]), 0)
            key, before, total = self.rows[rest]
            self.ids = [self.ids[rest][used:], *self.ids[rest + 1:]]
            self.rows = [(key, before + used, total), *self.rows[rest + 1:]]
        else:
            self.ids, self.rows = [], []
        self.held -= done
        return out


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """Pieces of `docs` (`key`, text) in sequences of at most `capacity` tokens.

    A document is the tokens of its text and then `END`; a null text counts as
    empty, and repeated rows are packed each for itself. Returns one row per
    piece: `key`, start (its document's tokens before it), length, ids_crc32,
    doc_tokens, sequence_id, and offset in the sequence.
    `capacity` is a power of two, `vocabulary` the path of a rank file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = WordCoder(ranks.value)
        sentence_end = np.zeros(max(ranks.value.values()) + 2, bool)
        sentence_end[[i for x, i in ranks.value.items() if x.strip() and x[-1] in b".!?" or x == b"\n"]] = True
        packer = _Packer(capacity, sentence_end, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in chunks(batch, "_text"):
                for own, ids in zip(part["_key"], coder.encode(part["_text"])):
                    packer.add(own, np.append(ids, np.int32(END)))
                    if packer.held >= BLOCK:
                        yield packer.pack()
        if packer.held:
            yield packer.pack(last=True)

    pieces = docs.select(F.col(key).cast("long").alias("_key"), F.col("text").cast("binary").alias("_text")).mapInPandas(
        pack, "_key long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("_key", key)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
