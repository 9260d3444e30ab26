"""Number of vocabulary tokens of each document.

Texts are split as the vocabulary splits them, with case and white space kept.
The distinct parts of many texts form a trie, and the best segmentation of a
prefix is found once for all parts that share it; the token counts stored at
the parts' ends are then summed for each document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.lattice import Pieces, Trie, parts
from almanac.llm.texts import Spans, chunks, cut_words, sums_by_text
from almanac.llm.tokens import SPLIT, cut_apart, read_vocabulary
from almanac.tables import ship_package

#: Bytes of text whose distinct parts share a trie.
BLOCK = 1 << 22


def count_tokens(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds n_words and n_tokens to the `keep` columns of `docs` (text).

    Words are runs without ASCII white space. Tokens cover the whole text: they
    are the likeliest pieces of `vocabulary`, a rank file, whose scores follow
    from the ranks. A text that is null or empty has none. Every row is counted
    for itself.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = spark.sparkContext.broadcast(Pieces(read_vocabulary(spark, vocabulary), every=True))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, split = pieces.value.zipf(), regex.compile(SPLIT)
        for batch in batches:
            for part in chunks(batch, "_text", BLOCK):
                data, starts, ends, bounds = cut_apart(part["_text"])
                _, first, which = np.unique(Spans(np.frombuffer(data, np.uint8)).hashes(starts, ends), return_index=True, return_inverse=True)
                found = [split.findall(data[a:b].decode("utf-8", "replace")) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                number: dict[str, int] = {}
                held = np.array([number.setdefault(x, len(number)) for own in found for x in own], np.int64)
                spans, owner = parts([x.encode() for x in number])
                tokens = np.bincount(owner, Trie(spans, pieces.value).best_counts(scores), len(number)) if spans else np.zeros(0)
                sizes = np.bincount(np.repeat(np.arange(len(first)), [len(x) for x in found]), tokens[held], len(first))
                yield part.drop(columns="_text").assign(
                    n_words=np.diff(cut_words(part["_text"]).bounds), n_tokens=sums_by_text(sizes[which].astype(np.int64), bounds))

    rows = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInPandas(count, f"{schema}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
