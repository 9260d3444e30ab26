"""Probability of documents under a subword language model.

A word's probability is the sum over all its segmentations into pieces of an
existing vocabulary. The pieces' scores start from the vocabulary's ranks and
are fitted to the corpus by expectation-maximisation. A word seen in training
is one more piece, of its own. Documents come from a few groups, such as
languages, with word probabilities of their own: a document's probability is
the sum over the groups it could come from.

Corpus counts cover all documents. Words with a share of at least one in
`FREQUENT` tokens are so few that they can be broadcast; all others are counted
by document and joined with the counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.lattice import Pieces, Trie, parts
from almanac.llm.sampling import fold
from almanac.llm.texts import chunks, cut_words, mix
from almanac.llm.tokens import read_vocabulary
from almanac.tables import materialize, ship_package

#: At most so many words can have a share of one in so many tokens.
FREQUENT = 1 << 17
#: Bytes of text treated at once.
BLOCK = 1 << 22
#: Share of a group's words that come from all groups.
FOREIGN = 0.02


def _counts(docs: DataFrame, groups: int) -> DataFrame:
    """Distinct words of `docs` (_text, _group): hash, word, and by, their
    number in each group; rows without a group only name their words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "_text", BLOCK):
                words = cut_words(part["_text"])
                hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                group = part["_group"].to_numpy()[words.owners()]
                own = np.bincount(which * (groups + 1) + group, minlength=len(hashes) * (groups + 1)).reshape(-1, groups + 1)
                yield pd.DataFrame({"hash": hashes.view(np.int64), "word": [words.word(i) for i in first],
                                    **{f"c{g}": own[:, g] for g in range(groups)}})

    names = [f"c{g}" for g in range(groups)]
    return (docs.mapInPandas(count, "hash long, word binary, " + ", ".join(f"{x} long" for x in names))
            .groupBy("hash").agg(F.first("word").alias("word"), *[F.sum(x).alias(x) for x in names])
            .withColumn("c", sum(map(F.col, names), F.lit(0))))


def _pieces_of(words: pd.Series) -> tuple[list[bytes], np.ndarray]:
    return parts([b" " + w for w in words])


def fit_pieces(counts: DataFrame, pieces, start: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Log-probabilities of the pieces after some rounds of expectation-
    maximisation over the words (word) that occur once: they are most like the
    words that don't occur at all. `pieces` is broadcast."""
    scores = start
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], scores: np.ndarray = scores) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(scores))
            for batch in batches:
                spans, _ = _pieces_of(batch["word"])
                distinct = {x: i for i, x in enumerate(dict.fromkeys(spans))}
                times = np.bincount([distinct[x] for x in spans], minlength=len(distinct))
                total += Trie(list(distinct), pieces.value).expected_pieces(scores, times)
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "n": total[used]})

        found = counts.where("c = 1").select("word").mapInPandas(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        expected = np.full(len(scores), 1e-3)
        expected[found["piece"].to_numpy(int)] += found["n"].to_numpy(float)
        scores = np.log(expected / expected.sum())
    return scores


def score_texts(docs: DataFrame, vocabulary: str, learn_from: Column | None = None, group: str | None = None,
                most_groups: int = 8, key: str = "doc_id") -> DataFrame:
    """Scores every whole text of `docs` (`key`, text).

    The model learns from the rows for which `learn_from` is true (all rows by
    default). The column `group` tells their groups; those beyond the largest
    `most_groups` - 1, and null, are one group. It isn't read from other rows.
    Returns `key`, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 of add-one unigram
    probabilities) and score (log10 of the model's probability of the text). A
    null text counts as empty. Rows that share a key are scored as one document
    with several ends.
    """
    spark = docs.sparkSession
    ship_package(spark)
    learn = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    sizes = docs.where(learn).groupBy((F.col(group) if group else F.lit("")).cast("string").alias("name")).count()
    ends = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    largest = sizes.where("name is not null").orderBy(F.desc("count"), "name").limit(most_groups - 1).collect()
    groups = len(largest) + 1
    own = F.array_position(F.array(*[F.lit(r.name) for r in largest]).cast("array<string>"), F.col(group).cast("string") if group else F.lit(""))
    own = F.when(~learn, groups).when(F.coalesce(own, F.lit(0)) > 0, own - 1).otherwise(groups - 1).cast("int")
    rows = docs.select(F.col(key).cast("long").alias("_key"), F.col("text").cast("binary").alias("_text"), own.alias("_group"))
    documents = np.array([*(r["count"] for r in largest), 0], float)
    documents[-1] = ends - documents.sum()

    pieces = spark.sparkContext.broadcast(Pieces(read_vocabulary(spark, vocabulary)))
    counts = materialize(_counts(rows.select("_text", "_group"), groups), "word-counts")
    names = [f"c{g}" for g in range(groups)]
    totals = counts.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in names], F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1)).first()
    words, (distinct, once) = np.array(totals[:groups], float), totals[groups:]
    tokens = int(words.sum()) + ends
    base_total = tokens + distinct + (ends > 0) + 1
    new = min(max(once, 1) / max(words.sum(), 2), 0.5)  # share of words not seen before
    scores = fit_pieces(counts, pieces, pieces.value.zipf())

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Log-probability of each word in each group. A group also has a few
        words of the others."""
        for batch in batches:
            spans, owner = _pieces_of(batch["word"])
            distinct = {x: i for i, x in enumerate(dict.fromkeys(spans))}
            logs = Trie(list(distinct), pieces.value).log_probabilities(scores)
            lattice = np.exp(np.maximum(np.bincount(owner, logs[[distinct[x] for x in spans]], len(batch)), -650))
            every = batch["c"] / max(words.sum(), 1)
            yield batch[["hash", "c"]].assign(**{f"w{g}": np.log(
                (1 - new) * ((1 - FOREIGN) * batch[f"c{g}"] / max(words[g], 1) + FOREIGN * every) + new * lattice) for g in range(groups)})

    logs = [f"w{g}" for g in range(groups)]
    weights = materialize(counts.mapInPandas(weigh, "hash long, c long, " + ", ".join(f"{x} double" for x in logs)), "word-weights")
    common = F.col("c") * FREQUENT >= max(int(words.sum()), 1)
    few = weights.where(common).toPandas().sort_values("hash")
    few = spark.sparkContext.broadcast((few["hash"].to_numpy(), few["c"].to_numpy(), few[logs].to_numpy()))
    going, ending = np.log1p(-(ends + 1) / (tokens + 2)), np.log((ends + 1) / (tokens + 2))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each text with what its frequent words give, and a row for
        each of its other words."""
        hashes, numbers, weights = few.value
        for batch in batches:
            for part in chunks(batch, "_text", BLOCK):
                found = cut_words(part["_text"])
                own, owner = found.hashes.view(np.int64), found.owners()
                place = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                known = hashes[place] == own if len(hashes) else np.zeros(len(own), bool)
                at, doc = place[known], owner[known]
                keys = part["_key"].to_numpy()
                sizes = np.diff(found.bounds)
                yield pd.DataFrame({
                    "_key": keys, "hash": mix(keys.astype(np.uint64)).view(np.int64), "n": 0, "n_tokens": sizes + 1,
                    "n_known": np.bincount(doc, minlength=len(part)) + (ends > 0),
                    "base": np.bincount(doc, np.log10((numbers[at] + 1) / base_total), len(part)) + np.log10((ends + 1) / base_total),
                    **{x: np.bincount(doc, weights[at, g], len(part)) + sizes * going + ending for g, x in enumerate(logs)}})
                yield pd.DataFrame({"_key": keys[owner[~known]], "hash": own[~known], "n": 1, "n_tokens": 0, "n_known": 0,
                                    "base": 0.0, **dict.fromkeys(logs, 0.0)})

    parts_of = rows.select("_key", "_text").mapInPandas(
        split, "_key long, hash long, n int, n_tokens long, n_known long, base double, " + ", ".join(f"{x} double" for x in logs)).alias("p")
    joined = parts_of.join(weights.where(~common).alias("w"), "hash", "left")
    word = F.col("n") > 0
    sums = joined.groupBy("_key").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(word, (F.col("c") > 0).cast("int")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(word, F.log10((F.col("c") + 1) / F.lit(float(base_total)))).otherwise(F.col("base"))).alias("base_score"),
        *[F.sum(F.when(word, F.col(f"w.{x}")).otherwise(F.col(f"p.{x}"))).alias(x) for x in logs])
    share = np.log((documents + 0.5) / (documents + 0.5).sum()).tolist()
    each = [F.col(x) + share[g] for g, x in enumerate(logs)]
    most = F.greatest(*each) if groups > 1 else each[0]
    score = (most + F.log(sum((F.exp(x - most) for x in each), F.lit(0.0)))) / float(np.log(10))
    return sums.select(F.col("_key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                       "base_score", score.alias("score"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document. Documents whose crc32(doc_id) leaves
    2 when divided by 7 are held out: the model learns from the others."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = fold("doc_id", 7) == 2
    scored = score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), learn_from=~held, group="lang")
    return scored.select("doc_id", held.alias("held_out"), *scored.columns[1:])
