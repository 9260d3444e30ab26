"""Vectors of the same label that are nearly parallel.

Equal vectors are one node. Nodes go to the shard of their nearest pivot, and
each shard builds a flat neighbour graph with robust pruning: a neighbour is
dropped if another one leads to it. Every node is then searched for in its
shard: a greedy walk from the medoid, which widens to everything in range. Some
nodes of each shard are also compared with all others; if the graph missed
links of theirs, or if most nodes are linked, the whole shard is compared.

Links between shards are found by comparing blocks of shards in pairs. A node
goes to every block that could hold a partner, by its distance to the planes
between its pivot and the others. So each pair in range meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.links import components
from almanac.tables import materialize, ship_package

#: Nodes for each pivot; a label with fewer is one shard.
SHARD = 1500
#: Numbers in the vectors of a block, about.
BLOCK = 1 << 20
#: Nodes of a shard whose links are counted to audit its graph, and the share of
#: the links that the graph must find.
AUDITED, RECALL = 64, 0.95
#: Most pivots; they are broadcast.
PIVOTS = 4096
#: Neighbours looked at, and kept, for each node.
CANDIDATES, DEGREE = 64, 24
#: How much longer the way round may be for a neighbour to be dropped.
ALPHA = 1.2
#: The search goes on through nodes that miss the range by so much.
SLACK = 0.03


def _matrix(vectors: pd.Series, kind: type = np.float32) -> np.ndarray:
    found = np.stack([np.frombuffer(v, np.float64) for v in vectors])
    return (found / np.linalg.norm(found, axis=1, keepdims=True)).astype(kind)


def robust_neighbours(unit: np.ndarray) -> np.ndarray:
    """Neighbours of each row, -1 where there are fewer than `DEGREE`."""
    n = len(unit)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    k = min(CANDIDATES, n - 1)
    if k < 1:
        return np.full((n, 1), -1)
    found = np.argpartition(-near, k - 1, axis=1)[:, :k]
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)
    far = 1 - np.take_along_axis(near, found, 1)
    alive = np.ones((n, k), bool)
    out = np.full((n, min(DEGREE, k)), -1)
    for step in range(out.shape[1]):
        first = alive.argmax(axis=1)
        some = alive.any(axis=1)
        chosen = found[np.arange(n), first]
        out[some, step] = chosen[some]
        between = 1 - near[chosen[:, None], found]
        alive &= ALPHA ** 2 * between > far  # squared lengths
        alive[np.arange(n), first] = False
    return out


def range_search(unit: np.ndarray, first: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Pairs (row, row) found with a cosine of about `least` or more, both ways.
    The neighbours of row i are `other[first[i]:first[i + 1]]`."""
    n, degree = len(unit), np.diff(first)
    column = np.arange(2 * DEGREE)  # the walk needs a few neighbours only
    graph = np.where(column < degree[:, None], other[np.minimum(first[:-1, None] + column, max(len(other) - 1, 0))] if len(other) else -1, -1)
    at = np.full(n, int((unit @ unit.mean(axis=0)).argmax()))  # the medoid
    best = np.einsum("ij,ij->i", unit, unit[at])
    moving = np.arange(n)
    while len(moving):
        steps = graph[at[moving]]
        cosine = np.where(steps >= 0, np.einsum("ij,ikj->ik", unit[moving], unit[steps]), -2)
        top = cosine.argmax(axis=1)
        value = cosine[np.arange(len(moving)), top]
        better = value > best[moving] + 1e-7
        moving = moving[better]
        at[moving], best[moving] = steps[better, top[better]], value[better]
    seen = np.zeros((n, n), bool)
    pairs = np.unique(np.concatenate([np.arange(n) * n + at, np.arange(n) * (n + 1)]))
    found = []
    while len(pairs):
        seen.flat[pairs] = True
        rows, columns = pairs // n, pairs % n
        cosine = np.concatenate([np.einsum("ij,ij->i", unit[rows[i:i + (1 << 18)]], unit[columns[i:i + (1 << 18)]]) for i in range(0, len(pairs), 1 << 18)])
        found.append(pairs[cosine >= least - 1e-5])
        go = cosine >= least - SLACK
        rows, columns, ahead = rows[go], columns[go], [np.zeros(0, np.int64)]
        parts = np.cumsum(degree[columns]) >> 21
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(parts)) + 1):
            sizes = degree[columns[part]]
            step = np.arange(sizes.sum()) + np.repeat(first[columns[part]] - np.cumsum(sizes) + sizes, sizes)
            reached = np.repeat(rows[part] * n, sizes) + other[step]
            ahead.append(np.unique(reached[~seen.flat[reached]]))
            seen.flat[ahead[-1]] = True
        pairs = np.concatenate(ahead)
    found = np.concatenate(found)
    found = np.unique(np.concatenate([found, found % n * n + found // n]))
    return np.stack([found // n, found % n], axis=1)[found // n != found % n]


def _roots(pairs: np.ndarray, n: int) -> np.ndarray:
    """Smallest row that each row reaches."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, pairs[:, 0], root[pairs[:, 1]])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def compare(unit: np.ndarray, copies: np.ndarray, shard: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Copies linked to each row, and the smallest row that it reaches, from all
    pairs of a `left` and a `right` row of different shards. The two are the same
    rows, or have none in common."""
    n, same = len(unit), np.array_equal(left, right)
    links, root = np.zeros(n), np.arange(n)
    if not len(left) or not len(right):
        return links, root
    for part in np.array_split(left, len(left) // 256 + 1):
        hits = (unit[part] @ unit[right].T >= least) & (shard[part][:, None] != shard[right])
        links[part] += hits @ copies[right]
        if not same:
            links[right] += copies[part] @ hits
        # Rows that are already connected count as one, so that dense groups have few pairs.
        order = right[np.argsort(root[right], kind="stable")]
        begins = np.flatnonzero(np.diff(root[order], prepend=-1))
        place = np.zeros(n, np.int64)
        place[right] = np.arange(len(right))
        i, j = np.nonzero(np.logical_or.reduceat(hits[:, place[order]], begins, axis=1))
        pairs = np.concatenate([np.stack([np.arange(n), root], axis=1), np.stack([part[i], order[begins[j]]], axis=1)])
        root = _roots(np.concatenate([pairs, pairs[:, ::-1]]), n)
    return links, root


def _search(least: float):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        nodes, copies, n = rows["node"].to_numpy(), rows["copies"].to_numpy(float), len(rows)
        exact = _matrix(rows["vector"], np.float64)
        asked = np.unique(np.linspace(0, n - 1, AUDITED).astype(int))
        true = (exact[asked] @ exact.T >= least).sum() - len(asked)
        whole = true > len(asked) * n / 8
        if not whole:
            unit = exact.astype(np.float32)
            graph = robust_neighbours(unit)
            owner, place = np.repeat(np.arange(n), graph.shape[1])[graph.ravel() >= 0], graph[graph >= 0]
            edges = np.unique(np.concatenate([owner * n + place, place * n + owner]))
            pairs = range_search(unit, np.searchsorted(edges // n, np.arange(n + 1)), edges % n, least)
            cosine = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", exact[x[:, 0]], exact[x[:, 1]]) for x in np.array_split(pairs, len(pairs) // (1 << 18) + 1))])
            pairs = pairs[cosine >= least]
            links, root = np.bincount(pairs[:, 0], copies[pairs[:, 1]], n), _roots(pairs, n)
            whole = np.isin(pairs[:, 0], asked).sum() < RECALL * true
        if whole:
            every = np.arange(n)
            links, root = compare(exact, copies, every, every, every, least)
        return pd.DataFrame({"a": nodes, "b": nodes[root], "links": links.astype(np.int64)})
    return search


def _between(least: float):
    def between(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        nodes, block = rows["node"].to_numpy(), rows["block"].to_numpy()
        left, right = (np.flatnonzero(block == rows[x].iloc[0]) for x in ("low", "high"))
        links, root = compare(_matrix(rows["vector"], np.float64), rows["copies"].to_numpy(float), rows["shard"].to_numpy(), left, right, least)
        return pd.DataFrame({"a": nodes, "b": nodes[root], "links": links.astype(np.int64)})[links > 0]
    return between


@dataclass
class Cells:
    """How the nodes of one large label are dealt: each pivot has one shard or
    more, and consecutive shards are a block."""

    centers: np.ndarray
    first: np.ndarray
    shards: np.ndarray
    block: np.ndarray

    @classmethod
    def plan(cls, centers: np.ndarray, sizes: np.ndarray, length: int) -> Cells:
        shards = sizes // (2 * SHARD) + 1
        order = np.argsort(centers @ centers[0], kind="stable")  # pivots near each other share blocks
        first = np.zeros(len(shards), np.int64)
        first[order] = np.cumsum(shards[order]) - shards[order]
        nodes = np.repeat((sizes / shards)[order], shards[order])
        return cls(centers, first, shards, ((np.cumsum(nodes) - nodes) * length // BLOCK).astype(np.int64))

    def deal(self, unit: np.ndarray, nodes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Shard of each node, and whether each block could hold a partner. A
        partner is at most `chord` away, so it is beyond the plane between two
        pivots only if the node is no further than that from the plane."""
        near = unit @ self.centers.T
        home = near.argmax(axis=1)
        chord = np.sqrt(max(2 - 2 * least, 0))
        apart = np.sqrt(np.maximum(2 - 2 * self.centers @ self.centers.T, 0))
        reached = near[np.arange(len(near)), home][:, None] - near <= chord * apart[home] + 1e-5
        holds = np.zeros((len(self.centers), self.block[-1] + 1), np.float32)
        holds[np.repeat(np.arange(len(self.first)), self.shards), self.block[np.concatenate([a + np.arange(k) for a, k in zip(self.first, self.shards)])]] = 1
        return self.first[home] + nodes % self.shards[home], reached.astype(np.float32) @ holds > 0


def similar_vector_groups(vectors: DataFrame, least: float = 0.98, key: str = "vec_id",
                          vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between `vectors` of equal labels with a cosine of `least` or more.

    Returns `key`, n_links (other vectors linked directly), component_id (the
    smallest key reached by links, itself included) and kept (whether that is
    its own). A vector links with nothing if its label is null, or if it is
    null, empty or zero or holds a null or a number that isn't finite. Vectors
    of different length have different shards. Keys are unique longs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    values = F.col(vector).cast("array<double>")
    size = F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col(label).isNotNull() & (F.size(values) > 0) & (size > 0) & (size < float("inf")) & ~F.isnan(size)
    rows = vectors.select(F.col(key).cast("long").alias("_key"), F.struct(F.size(values).alias("n"), F.col(label).cast("string").alias("label")).alias("set"),
                          F.when(F.coalesce(usable, F.lit(False)), values).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("set", "vector")))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield x.assign(vector=[np.asarray(v, np.float64).tobytes() for v in x["vector"]])

    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("_key").alias("first"), F.first(F.xxhash64("set")).alias("kind"), F.first("vector").alias("vector"))
    nodes = materialize(nodes.mapInPandas(pack, "node long, copies long, first long, kind long, vector binary"), "vectors")
    sizes = nodes.groupBy("kind").count().where(F.col("count") > SHARD)
    every = max(SHARD, (sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]) // PIVOTS)
    pivots = nodes.join(sizes, "kind").where(F.pmod(F.xxhash64(F.lit("pivot"), "node"), F.lit(every)) == 0).select("kind", "node", "vector").toPandas()
    centers = spark.sparkContext.broadcast({k: _matrix(x["vector"]) for k, x in pivots.sort_values("node").groupby("kind")})

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, own in batch.groupby("kind"):
                unit = _matrix(own["vector"])
                near = (unit @ centers.value[kind].T).argmax(axis=1) if kind in centers.value else 0
                yield pd.DataFrame({"kind": own["kind"], "pivot": near, "length": unit.shape[1]})

    counts = nodes.join(F.broadcast(sizes.select("kind")), "kind").select("kind", "vector").mapInPandas(home, "kind long, pivot long, length long")
    plans = {}
    for kind, own in counts.groupBy("kind", "pivot", "length").count().toPandas().groupby("kind"):
        length = int(own["length"].iloc[0])
        middle = centers.value.get(kind, np.eye(1, length, dtype=np.float32))
        plans[kind] = Cells.plan(middle, np.bincount(own["pivot"], own["count"], len(middle)).astype(np.int64), length)
    plans = spark.sparkContext.broadcast(plans)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, own in batch.groupby("kind"):
                if kind not in plans.value:
                    yield own.assign(shard=0, block=0, blocks=[[]] * len(own))
                    continue
                cells = plans.value[kind]
                shard, reached = cells.deal(_matrix(own["vector"]), own["node"].to_numpy(), least)
                yield own.assign(shard=shard, block=cells.block[shard], blocks=[np.flatnonzero(x) for x in reached])

    placed = materialize(nodes.select("kind", "node", "copies", "vector").mapInPandas(
        deal, "kind long, node long, copies long, vector binary, shard long, block long, blocks array<long>"), "placed")
    inside = placed.select("kind", "shard", "node", "copies", "vector").groupBy("kind", "shard").applyInPandas(_search(least), "a long, b long, links long")
    met = placed.withColumn("other", F.explode("blocks")).drop("blocks").withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    across = met.groupBy("kind", "low", "high").applyInPandas(_between(least), "a long, b long, links long")
    found = materialize(inside.union(across), "found")
    groups = components(found.select("a", "b")).toDF("node", "component")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labelled = (nodes.select("node", "copies", "first").join(counts, "node").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    first = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = labelled.join(first, "component").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("_key", "node").join(labelled, "node", "left").select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "_key").alias("component_id"),
        (F.coalesce("component_id", "_key") == F.col("_key")).alias("kept"))


def audit_recall(vectors: DataFrame, groups: DataFrame, least: float = 0.98, sample: int = 256, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> float:
    """Share of the links of about `sample` linked vectors that `groups` has,
    by comparing these with all rows; 1.0 if they have none."""
    linked = groups.where("n_links > 0")
    share = max(1, linked.count() // sample)
    asked = vectors.join(groups.select(key, "n_links"), key).where(F.pmod(F.xxhash64(F.lit("audit"), key), F.lit(share * 2)) == 0)
    asked = asked.where(F.col(label).isNotNull()).select(key, label, vector, "n_links").orderBy(F.desc("n_links"), key).limit(4 * sample).toPandas()
    if not len(asked):
        return 1.0
    queries = vectors.sparkSession.sparkContext.broadcast(asked)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def usable(v: object) -> bool:
            return v is not None and len(v) > 0 and np.isfinite(np.asarray(v, float)).all() and np.any(np.asarray(v, float))

        wanted = queries.value[queries.value[vector].map(usable)]
        for batch in batches:
            batch = batch[batch[vector].map(usable) & batch[label].notna()]
            for name, own in batch.groupby(label):
                asked = wanted[wanted[label] == name]
                for length, part in own.groupby(own[vector].map(len)):
                    same = asked[asked[vector].map(len) == length]
                    if len(same):
                        a, b = (np.stack([np.asarray(v, np.float64) for v in x[vector]]) for x in (same, part))
                        a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
                        hits = (a @ b.T >= least) & (same[key].to_numpy()[:, None] != part[key].to_numpy())
                        yield pd.DataFrame({"n": [int(hits.sum())]})

    true = vectors.select(key, label, vector).mapInPandas(count, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return float(asked["n_links"].sum() / true) if true else 1.0


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of 0.98 or more."""
    return similar_vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
