"""Toxicity of documents and of their sentences, learned from document labels.

Only whole documents are labelled, so this is multiple-instance learning: each
sentence gets a probability from a logistic model over its words, and the
document's probability is the noisy-or of its sentences (toxic if any sentence
is). The gradient of the document loss flows back to the sentences, which then
locate the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.sampling import at_most, fold
from almanac.llm.texts import Words, add_columns, chunks, cut_words, mix
from almanac.tables import ship_package

#: Cells that words are hashed into.
CELLS = 1 << 18
#: Number of sentences at which what sentences without any evidence add to a
#: document reaches half of its most, so that a text is not toxic for its length.
HALF_LENGTH = 200
_ENDS = np.zeros(256, bool)
_ENDS[[0x0A, *b".!?"]] = True


@dataclass
class ToxicityModel:
    """Weight of each hashed word and word stem, and the bias of every sentence."""

    weights: np.ndarray
    bias: float


def _features(words: Words) -> np.ndarray:
    """Two cells for each word, of the word itself and of its first four
    bytes, so that unseen endings of a known stem count too."""
    padded = np.append(words.buffer, np.zeros(4, np.uint8)).astype(np.uint64)
    stem = np.zeros(len(words.starts), np.uint64)
    for i in range(4):
        stem = stem << np.uint64(8) | np.where(words.starts + i < words.ends, padded[words.starts + i], 0).astype(np.uint64)
    cells = np.stack([words.hashes, mix(stem + np.uint64(1))], axis=1) >> np.uint64(46)
    return cells.astype(np.int32)


def _sentences(words: Words) -> np.ndarray:
    """First word of each sentence. A sentence ends at . ! ? or a line break
    and never spans two texts."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    seen = np.cumsum(_ENDS[words.buffer])
    return np.flatnonzero(np.diff(seen[words.starts], prepend=-1) > 0)


def _noisy_or(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """-log(1 - p) of each document from its sentences' logits."""
    total = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, logits))])
    return total[bounds[1:]] - total[bounds[:-1]]


def fit_toxicity(labelled: DataFrame, min_association: float = 4.0,
                 rounds: int = 150, decay: float = 1e-4, seed_bias: float = -6.0) -> ToxicityModel:
    """Fit on `labelled` (doc_id, text, toxic); rows with a null text or label
    are skipped, and `labelled` is bounded (see `labelled_texts`). Only words
    whose number of toxic documents lies `min_association` standard deviations
    or more from chance carry weight, so that rare words are not learned by
    heart."""
    ship_package(labelled.sparkSession)
    rows = labelled.where("text is not null and toxic is not null")

    rows = rows.select("doc_id", F.col("toxic").cast("int"), F.col("text").cast("binary").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch):
                words = cut_words(part["text"], alphanumeric=True)
                seen = np.unique(np.repeat(words.owners(), 2) * CELLS + _features(words).ravel())
                label = part["toxic"].to_numpy(float)[seen // CELLS]
                within, toxic = np.bincount(seen % CELLS, minlength=CELLS), np.bincount(seen % CELLS, label, CELLS)
                cells = np.flatnonzero(within)
                yield pd.DataFrame({"cell": cells, "n": within[cells], "toxic": toxic[cells].astype(int)})

    counts = rows.mapInPandas(count, "cell long, n long, toxic long").groupBy("cell").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    away = F.abs(F.col("toxic") - F.lit(share) * F.col("n"))
    used = np.array(sorted(r.cell for r in counts.where(away > min_association * F.sqrt(F.lit(share * (1 - share)) * F.col("n"))).select("cell").collect()), int)
    number = np.full(CELLS, -1, np.int32)
    number[used] = np.arange(len(used))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The used words of each sentence; a word counts once in a sentence."""
        for batch in batches:
            for part in chunks(batch):
                words = cut_words(part["text"], alphanumeric=True)
                firsts = _sentences(words)
                owner = np.repeat(np.arange(len(firsts)), 2 * np.diff(np.append(firsts, len(words.starts))))
                known = number[_features(words).ravel()]
                pairs = np.unique(owner[known >= 0] * CELLS + known[known >= 0])
                bounds = np.searchsorted(firsts, words.bounds)
                cuts = np.searchsorted(pairs, bounds * CELLS)
                yield pd.DataFrame({"doc_id": part["doc_id"], "toxic": part["toxic"], "sentences": np.diff(bounds),
                                    "pairs": [pairs[i:j] - at * CELLS for i, j, at in zip(cuts, cuts[1:], bounds)]})

    sample = rows.mapInPandas(features, "doc_id long, toxic int, sentences int, pairs array<long>").where("sentences > 0").toPandas()
    if not len(sample):
        return ToxicityModel(np.zeros(CELLS), seed_bias)
    sample = sample.sort_values("doc_id")
    label = sample["toxic"].to_numpy(float)
    bounds = np.concatenate([[0], np.cumsum(sample["sentences"])])
    pairs = np.concatenate(sample["pairs"].to_numpy()).astype(np.int64)
    sentence = pairs // CELLS + np.repeat(bounds[:-1], sample["pairs"].map(len))
    word = pairs % CELLS
    document = np.repeat(np.arange(len(sample)), np.diff(bounds))
    theta = np.zeros(len(used) + 1)
    theta[-1] = seed_bias
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):  # Adam over the whole sample
        logits = theta[-1] + np.bincount(sentence, theta[word], bounds[-1])
        miss = _noisy_or(logits, bounds)
        # d loss / d(-log(1-p)) is 1 for a clean document and -(1-p)/p for a toxic one.
        slope = np.where(label > 0, -1 / np.expm1(np.clip(miss, 1e-9, 500)), 1.0)[document] / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(word, slope[sentence], len(used)), slope.sum()) / len(sample)
        gradient[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        theta -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    weights = np.zeros(CELLS)
    weights[used] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text of `docs`.

    Adds to the `keep` columns: score (0 to 1; 0 for a null text or one
    without words), predicted (1 if score >= 0.5) and sentences, the texts of
    all sentences that are toxic by themselves, worst first; a document
    predicted toxic has at least its worst one.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(model)

    def score(part: pd.Series) -> pd.DataFrame:
        words = cut_words(part, alphanumeric=True)
        firsts = _sentences(words)
        # A feature counts once in a sentence, as in training.
        owner = np.repeat(np.arange(len(firsts)), 2 * np.diff(np.append(firsts, len(words.starts))))
        cells = _features(words).ravel()
        weight = model.value.weights[cells]
        rows = np.flatnonzero(weight)
        _, once = np.unique(owner[rows] * CELLS + cells[rows], return_index=True)
        logits = model.value.bias + np.bincount(owner[rows[once]], weight[rows[once]], len(firsts))
        bounds = np.searchsorted(firsts, words.bounds)
        empty, count = np.logaddexp(0, model.value.bias), np.diff(bounds)
        scores = np.clip(-np.expm1(-(_noisy_or(logits, bounds) - empty * count * count / (count + HALF_LENGTH))), 0, 1)
        found: list[list[tuple[int, int]]] = [[] for _ in range(len(part))]
        # Sentences that are toxic only together are named by the worst of them.
        worst = [a + logits[a:b].argmax() for a, b, s in zip(bounds, bounds[1:], scores) if s >= 0.5]
        toxic = np.union1d(np.flatnonzero(logits >= 0), worst).astype(np.int64)
        for i in toxic[np.argsort(-logits[toxic], kind="stable")]:
            last = firsts[i + 1] if i + 1 < len(firsts) else len(words.starts)
            found[np.searchsorted(bounds, i, side="right") - 1].append((int(words.starts[firsts[i]]), int(words.ends[last - 1])))
        sizes = np.concatenate([[0], np.cumsum([len(t or b"") + 1 for t in part])])
        texts = [[t[a - at:b - at].decode("utf-8", "replace") for a, b in own] for own, t, at in zip(found, part, sizes)]
        return pd.DataFrame({"score": scores, "predicted": (scores >= 0.5).astype(np.int32), "sentences": texts})

    return add_columns(docs, keep, F.col("text").cast("binary"), score, "score double, predicted int, sentences array<string>")


def labelled_texts(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Texts of `docs` with their toxic label. About `max_documents` labels are
    used at most, so few that they can be broadcast."""
    known = at_most(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", max_documents)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. Documents whose crc32(doc_id) is divisible
    by 5 are held out: the model learns from the labels of the others."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(labelled_texts(docs, labels.where(fold("doc_id", 5) != 0)))
    held = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held.alias("held_out"), "score", "predicted", "sentences")
