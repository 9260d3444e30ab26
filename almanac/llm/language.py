"""Language identification for documents that may mix languages.

Each language is a distribution over hashed byte 4-grams. A document is a
sequence of short spans, each written in one unknown language; expectation-
maximisation estimates the share of each language, and a penalised likelihood
(BIC) decides how many of the languages the document really holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.sampling import at_most, fold
from almanac.llm.texts import add_columns, chunks
from almanac.tables import ship_package

#: Cells that byte 4-grams are hashed into.
CELLS = 1 << 17
#: Bytes of a span, the unit that has one language.
SPAN = 64
UNDETERMINED = "und"


def _cells(data: bytes) -> np.ndarray:
    """Cell of the 4-gram that starts at each byte; the buffer is padded."""
    b = np.frombuffer(data + b"   ", np.uint8).astype(np.uint32)
    grams = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return (grams * np.uint32(2654435761)) >> np.uint32(15)


def fit_languages(labelled: DataFrame, max_documents: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Language names and log-probabilities, shape (CELLS, languages), from
    `labelled` (doc_id, text, lang). At most about `max_documents` documents
    are read; null texts and languages are skipped."""
    ship_package(labelled.sparkSession)
    rows = at_most(labelled.where("text is not null and lang is not null"), "doc_id", max_documents)
    rows = rows.select("lang", F.lower("text").cast("binary").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for part in chunks(own):
                    grams = np.bincount(_cells(b" ".join(part["text"])), minlength=CELLS)
                    totals[lang] = totals.get(lang, 0) + grams
        for lang, grams in totals.items():
            cells = np.flatnonzero(grams)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": grams[cells]})

    counts = (rows.coalesce(8).mapInPandas(count, "lang string, cell long, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(names)), 0.1)
    table[counts["cell"].to_numpy(int), counts["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int)] += \
        counts["n"].to_numpy(float)
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(like: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares (documents, languages) and log-likelihood of each document, from
    span likelihoods scaled to a largest value of 1; languages outside
    `allowed` keep a share of 0. Every document has spans."""
    counts = np.diff(bounds)[:, None]
    owner = np.repeat(np.arange(len(counts)), counts[:, 0])
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = like * shares[owner]
        joint /= joint.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(joint, bounds[:-1], axis=0) / counts
    total = np.log((like * shares[owner]).sum(axis=1) + 1e-300)
    return shares, np.add.reduceat(total, bounds[:-1])


def mixtures(texts: list[bytes], table: np.ndarray, max_languages: int = 3, rounds: int = 8) -> np.ndarray:
    """Share of each language in each text, shape (texts, languages)."""
    data = b" ".join(texts) + b" "
    scores = table[_cells(data)]
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    spans = -(-sizes // SPAN)
    bounds = np.concatenate([[0], np.cumsum(spans)])
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], spans)
    logs = np.add.reduceat(scores, np.repeat(starts[:-1], spans) + within * SPAN, axis=0).astype(np.float64)
    logs -= logs.max(axis=1, keepdims=True)
    like = np.exp(np.maximum(logs, -300))
    n, k = len(texts), table.shape[1]
    full, _ = _mixture(like, bounds, np.ones((n, k)), rounds)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, cost = np.zeros((n, k)), np.full(n, np.inf)
    for size in range(1, min(max_languages, k) + 1):
        shares, total = _mixture(like, bounds, (rank < size).astype(float), rounds if size > 1 else 1)
        penalised = -total + 0.5 * (size - 1) * np.log(sizes)
        better = penalised < cost
        best[better], cost[better] = shares[better], penalised[better]
    return best


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Language of every text of `docs`.

    Adds to the `keep` columns: lang_pred (the language of the largest share;
    `und` if the text is null, has no letter, or no language is known), score
    (that share, 0 for `und`), languages and shares (the selected languages,
    largest share first; empty for `und`).
    """
    ship_package(docs.sparkSession)
    names, table = model
    model = docs.sparkSession.sparkContext.broadcast(table)

    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [([], [])] * len(texts)
        rows = np.flatnonzero(texts.notna().to_numpy()) if names else []
        if len(rows):
            for row, own in zip(rows, mixtures(list(texts.iloc[rows]), model.value)):
                order = [i for i in np.argsort(-own, kind="stable") if own[i] > 0]
                found[row] = ([names[i] for i in order], [float(min(own[i], 1)) for i in order])
        return pd.DataFrame({"lang_pred": [x[0][0] if x[0] else UNDETERMINED for x in found], "score": [x[1][0] if x[1] else 0.0 for x in found],
                             "languages": [x[0] for x in found], "shares": [x[1] for x in found]})

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text").cast("binary"))
    return add_columns(docs, keep, letters, identify, "lang_pred string, score double, languages array<string>, shares array<double>")


def document_languages(spark, root: str) -> DataFrame:
    """Predicted language of every document. Documents with crc32(doc_id) % 3
    equal to 1 are held out: the languages are learned from the others."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 3) != 1))
    held = fold("doc_id", 3) == 1
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages", "shares")
