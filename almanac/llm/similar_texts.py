"""Documents whose sets of word shingles are nearly equal.

PartEnum signatures find the candidates. Two sets of similar size with a
Jaccard similarity of at least 0.8 differ in at most k elements. Cut the domain
of shingles into more than k parts, and the sets agree on one of them at least.
So the signatures of a set are its parts, and similar sets share a signature.
Sizes fall into bands; a set near the next band gets that band's signatures too.

Equal sets are one node from the start. A few nodes with one signature are
compared pair by pair. Of many, each is first compared with one that shares the
most signatures, and only pairs that this leaves unconnected are looked at
again. A bound from small histograms of the sets rules out most pairs before
their texts are read, and every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.links import components
from almanac.llm.texts import chunks, cut_words, mix
from almanac.tables import materialize, ship_package

#: Words of a shingle.
WIDTH = 5
#: Largest size over smallest size in a band.
BAND = 1.6
#: Least number of cells of the histogram of a set. Larger sets have a cell or more for each element.
CELLS = 64
#: Nodes of a signature that are compared pair by pair.
FEW = 8
#: Nodes of a block of a crowded signature, and of the blocks that a task compares at once, about.
CROWD, COMPARED = 1000, 20_000
#: Signatures that a task gathers at once, about.
GATHERED = 1 << 20


def shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their bounds. A text
    with fewer words than a shingle has one, of all its words."""
    words = cut_words(texts)
    sizes = np.diff(words.bounds)
    count = np.where(sizes >= WIDTH, sizes - WIDTH + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + words.bounds[owner]
    hashes = np.zeros(len(owner), np.uint64)
    for i in range(WIDTH):
        there = i < sizes[owner]
        step = np.where(there, words.hashes[np.minimum(at + i, max(len(words.hashes) - 1, 0))], 0) if len(words.hashes) else hashes
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + step.astype(np.uint64) + np.uint64(1))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(sizes) + 1))


@lru_cache(maxsize=None)
def _parts(band: int) -> tuple[int, int]:
    """Most differences of two similar sets in a band, and the number of parts:
    so many that hardly any set fills no more parts than that."""
    least, most = np.ceil(0.8 * BAND ** band), np.floor(BAND ** (band + 1))
    differences = int(2 * most / 9)
    parts = differences + 1
    while True:
        empty = np.exp(-least / parts)
        if parts * (1 - empty) - 4 * np.sqrt(parts * empty * (1 - empty)) > differences or parts > 8 * most:
            return differences, parts
        parts += max(1, parts // 64)


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One id for each set; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return np.where(np.diff(bounds) > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]]), np.uint64(0))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets, and the set of each."""
    sizes = np.diff(bounds)
    bands = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND) + 1e-9).astype(int)
    found, owners = [], []
    values = mix(hashes + np.uint64(0x2545F4914F6CDD1D))
    for ahead in (0, 1):
        band = bands + ahead
        own = np.flatnonzero((sizes > 0) & ((ahead == 0) | (sizes >= 0.8 * BAND ** band - 1e-6)))
        if not len(own):
            continue
        differences, parts = np.array([_parts(int(b)) for b in band[own]]).T
        first = np.cumsum(parts) - parts
        element = np.repeat(bounds[own], sizes[own]) + np.arange(sizes[own].sum()) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
        part = ((hashes[element] >> np.uint64(32)) * np.repeat(parts, sizes[own]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, np.repeat(first, sizes[own]) + part, values[element])
        owner = np.repeat(np.arange(len(own)), parts)
        filled = sums != 0
        weak = np.bincount(owner, filled, len(own)) <= differences  # can agree with another on empty parts alone
        used = np.flatnonzero(filled | weak[owner])
        within = (used - first[owner[used]]).astype(np.uint64)
        found.append(mix(sums[used] + mix(within * np.uint64(1 << 16) + band[own][owner[used]].astype(np.uint64) + np.uint64(1))))
        owners.append(own[owner[used]])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def histograms(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Elements of each set in each cell, at most 15, two cells in a byte. The
    number of cells is a power of two and grows with the set, so that the
    histograms of different sets differ at every size."""
    sizes = np.diff(bounds)
    cells = np.maximum(CELLS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(cells)])
    own = np.repeat(first[:-1], sizes) + (hashes & np.repeat(cells - 1, sizes).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(own, minlength=first[-1]), 15).astype(np.uint8)
    halves = [(a, (a + b) // 2, b) for a, b in zip(first.tolist(), first[1:].tolist())]
    return [(counts[a:m] | counts[m:b] << 4).tobytes() for a, m, b in halves]


def _stacked(blobs: pd.Series, cells: int) -> np.ndarray:
    """Histograms with `cells` cells, from ones with as many or more."""
    out = np.empty((len(blobs), cells), np.uint8)
    lengths = blobs.str.len().to_numpy()
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        packed = np.frombuffer(b"".join(blobs.iloc[at]), np.uint8).reshape(len(at), length)
        out[at] = _folded(np.concatenate([packed & 15, packed >> 4], axis=1), cells)
    return out


def _folded(histogram: np.ndarray, cells: int) -> np.ndarray:
    """The same histograms with fewer cells, of at most 255 elements each."""
    if histogram.shape[1] <= cells:
        return histogram
    return np.minimum(histogram.reshape(len(histogram), -1, cells).sum(axis=1, dtype=np.uint16), 255).astype(np.uint8)


def _near(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with these histograms, `sizes` elements together, may be similar."""
    return 9 * (np.maximum(a, b) - np.minimum(a, b)).sum(axis=-1, dtype=np.int32) <= sizes


def _may_be_similar(a: pd.Series, b: pd.Series, sizes: np.ndarray) -> np.ndarray:
    """The same for pairs of whole histograms."""
    found, halves = np.zeros(len(a), bool), np.minimum(a.str.len().to_numpy(), b.str.len().to_numpy())
    for half in np.unique(halves).tolist():
        for at in np.array_split(np.flatnonzero(halves == half), 1 + len(a) * half // (1 << 23)):
            found[at] = _near(_stacked(a.iloc[at], 2 * half), _stacked(b.iloc[at], 2 * half), sizes[at])
    return found


def _shared(blobs: pd.DataFrame) -> pd.DataFrame:
    """Nodes that share a signature, of one bucket of signatures."""
    marks = np.frombuffer(b"".join(blobs["marks"]), np.uint32)
    nodes = np.frombuffer(b"".join(blobs["nodes"]), np.int64)
    order = np.lexsort((nodes, marks))
    marks, nodes = marks[order], nodes[order]
    new = np.append(True, (marks[1:] != marks[:-1]) | (nodes[1:] != nodes[:-1]))
    marks, nodes = marks[new], nodes[new]
    first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    sizes = np.diff(np.append(first, len(marks)))
    pairs = [np.zeros((0, 2), np.int64)]
    for n in range(2, FEW + 1):
        at = first[sizes == n]
        pairs += [np.stack([nodes[at + i], nodes[at + j]], axis=1) for i in range(n) for j in range(i + 1, n)]
    pairs = np.unique(np.concatenate(pairs), axis=0)
    many = np.repeat(sizes > FEW, sizes)
    group = marks[many].astype(np.int64) | np.int64(int(blobs["bucket"].iloc[0]) << 32)
    return pd.DataFrame({"a": np.concatenate([pairs[:, 0], nodes[many]]), "b": np.concatenate([pairs[:, 1], np.zeros(len(group), np.int64)]),
                         "signature": np.concatenate([np.full(len(pairs), -1), group])})


def _confirm(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The `pairs` (a, b) of nodes that are similar."""
    sketches = nodes.select("node", "size", "cells")
    near = (pairs.join(sketches.toDF("a", "size_a", "cells_a"), "a").join(sketches.toDF("b", "size_b", "cells_b"), "b"))

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield x.loc[_may_be_similar(x["cells_a"], x["cells_b"], (x["size_a"] + x["size_b"]).to_numpy()), ["a", "b"]]

    near = materialize(near.mapInPandas(bound, "a long, b long"), "near-pairs")
    asked = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = docs.join(nodes.join(asked, "node").select(F.col("key").alias("_key"), "node"), "_key").select("node", "_text")

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                hashes, bounds = shingle_sets(list(part["_text"]))
                yield pd.DataFrame({"node": part["node"], "elements": [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]})

    sets = materialize(texts.mapInPandas(gather, "node long, elements binary"), "sets")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            kept = np.zeros(len(x), bool)
            for i, (a, b) in enumerate(zip(x["elements_a"], x["elements_b"])):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept[i] = 100 * both >= 80 * (len(a) + len(b) - both)
            yield x.loc[kept, ["a", "b"]]

    return materialize(near.join(sets.toDF("a", "elements_a"), "a").join(sets.toDF("b", "elements_b"), "b")
                       .mapInPandas(compare, "a long, b long"), "links")


def _left_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs within each pair of blocks (signature, low, high) that are not
    connected yet and may be similar."""
    rows = rows.sort_values(["signature", "low", "high"], ignore_index=True)
    groups = rows[["signature", "low", "high"]].to_numpy()
    cuts = np.append(np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]).any(axis=1))), len(rows))
    sizes, label, nodes, block = (rows[c].to_numpy() for c in ("size", "component", "node", "block"))
    fine = _stacked(rows["cells"], CELLS)
    coarse = _folded(fine, CELLS // 4)  # most pairs differ in a coarse view already
    found = [np.zeros((0, 2), np.int64)]
    for first, last in zip(cuts.tolist(), cuts[1:].tolist()):
        across = groups[first, 1] != groups[first, 2]
        step = max(1, (1 << 18) // (last - first))
        for a in range(first, last, step):
            own, rest = np.arange(a, min(a + step, last))[:, None], np.arange(a, last)[None]
            both = sizes[own] + sizes[rest]
            open_ = (rest > own) & (label[own] != label[rest]) & (9 * np.abs(sizes[own] - sizes[rest]) <= both)
            if across:
                open_ &= block[own] != block[rest]
            i, j = np.nonzero(open_)
            i, j = i + a, j + a
            for view in (coarse, fine):
                near = _near(view[i], view[j], sizes[i] + sizes[j])
                i, j = i[near], j[near]
            near = _may_be_similar(rows["cells"].iloc[i], rows["cells"].iloc[j], sizes[i] + sizes[j]) if len(i) else np.zeros(0, bool)
            found.append(np.stack([nodes[i[near]], nodes[j[near]]], axis=1))
    return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])


def similar_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Groups of `docs` (`key`, text) that are linked by similar texts.

    Returns `key`, n_shingles (the size of its set) and component_id, the
    smallest key that it reaches by links, itself included. Texts that are null
    or have no word have no shingles and no links. Keys are unique longs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(key).cast("long").alias("_key"), F.col("text").cast("binary").alias("_text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                hashes, bounds = shingle_sets(list(part["_text"]))
                yield pd.DataFrame({"_key": part["_key"], "node": _nodes(hashes, bounds).view(np.int64), "size": np.diff(bounds),
                                    "cells": histograms(hashes, bounds)})

    rows = materialize(docs.mapInPandas(describe, "_key long, node long, size long, cells binary"), "sets-described")
    nodes = materialize(rows.where("size > 0").groupBy("node").agg(
        F.min("_key").alias("key"), F.first("size").alias("size"), F.first("cells").alias("cells")), "nodes")
    total = nodes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = max(16, total // (2 * GATHERED))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def blobs() -> pd.DataFrame:
            marks, own = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            bucket = (marks % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            short, own = (marks // np.uint64(buckets)).astype(np.uint32)[order], own[order]
            used = np.flatnonzero(np.diff(cuts))
            return pd.DataFrame({"bucket": used, "marks": [short[cuts[i]:cuts[i + 1]].tobytes() for i in used],
                                 "nodes": [own[cuts[i]:cuts[i + 1]].tobytes() for i in used]})

        for batch in batches:
            for part in chunks(batch, "_text"):
                hashes, bounds = shingle_sets(list(part["_text"]))
                marks, owner = signatures(hashes, bounds)
                waiting.append((marks, _nodes(hashes, bounds)[owner].view(np.int64)))
                if sum(len(x) for x, _ in waiting) >= 4 * GATHERED:
                    yield blobs()
        if waiting:
            yield blobs()

    shared = materialize(docs.mapInPandas(sign, "bucket long, marks binary, nodes binary").groupBy("bucket")
                         .applyInPandas(_shared, "a long, b long, signature long"), "shared")
    many = shared.where("signature >= 0").select("signature", F.col("a").alias("node"))
    degrees = many.groupBy("node").agg(F.count("*").alias("degree"))
    # The node with the most shared signatures stands in the middle of its group.
    center = many.join(degrees, "node").groupBy("signature").agg(F.max(F.struct("degree", "node")).alias("top"))
    stars = many.join(center, "signature").select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b"))
    links = _confirm(shared.where("signature < 0").select("a", "b").union(stars.where("a != b")).distinct(), nodes, docs)
    found = components(links).withColumnRenamed("id", "node")
    labelled = many.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_groups = labelled.groupBy("signature").agg(F.ceil(F.count("*") / CROWD).alias("blocks"), (F.min("component") != F.max("component")).alias("open"))
    # Every pair of blocks is a group of its own, so that a crowded signature spreads over many tasks.
    blocks = labelled.join(open_groups.where("open"), "signature").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    tasks = max(16, many.count() // COMPARED)
    left = (blocks.join(nodes.drop("key"), "node").groupBy(F.pmod(F.xxhash64("signature", "low", "high"), F.lit(tasks)).alias("task"))
            .applyInPandas(_left_pairs, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.union(_confirm(left, nodes, docs))

    groups = components(links).withColumnRenamed("id", "node")
    member = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = member.where("size > 0").groupBy("component").agg(F.min("_key").alias("first"))
    return member.join(first, "component", "left").select(
        F.col("_key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("_key")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
