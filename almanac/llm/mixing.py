"""Mixing of sources to target weights.

Every source gets a target number of words and is taken as often as that needs:
each document as many whole times as all of them can be, and some once more.
The documents of a source are permuted into blocks by hash. Output shards get
exact numbers of blocks from each source: a splitting tree halves the shards
again and again, and each split draws the blocks of its left half without
replacement, which is a multivariate hypergeometric draw. Every shard walks its
own path of the tree, with one seed per node, so no task needs the whole tree.
Each shard then takes the next blocks of every source, and is shuffled locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.tables import materialize, ship_package

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """Target of each source of `sizes` (source, source_size): its share of all
    words by weight, `most_repeats` times its size at most. What a source can't
    take is shared among the others by weight. Sources are ordered by code
    point, null last, and take the `weights` in turn."""
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")).cast("double")
    sources = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    level = 0.0
    while True:  # raises the level until no more sources are full
        full = F.col("most") <= F.col("weight") * level
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        if not open_weight or (total - taken) / open_weight <= level:
            break
        level = (total - taken) / open_weight
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _shard_quotas(spark: SparkSession, blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each shard and source, the range [first, last) of the source's taken
    blocks; `blocks` has (source_id, n), one row per source."""
    totals = blocks.orderBy("source_id").toPandas()
    counts = spark.sparkContext.broadcast(totals["n"].to_numpy(np.int64))
    names = spark.sparkContext.broadcast(totals["source_id"].to_numpy(np.int64))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                low, high, first, own = 0, shards, np.zeros_like(counts.value), counts.value
                while high - low > 1:
                    middle = (low + high) // 2
                    chance = np.random.default_rng([seed, low, high])
                    left, rest = np.zeros_like(own), int(own.sum())
                    draws = rest * (middle - low) // (high - low)
                    for i, n in enumerate(own.tolist()):
                        rest -= n
                        left[i] = draws if not rest else chance.hypergeometric(n, rest, draws) if n and draws else 0
                        draws -= int(left[i])
                    if shard < middle:
                        own, high = left, middle
                    else:
                        first, own, low = first + left, own - left, middle
                yield pd.DataFrame({"shard": shard, "source_id": names.value, "first": first, "last": first + own}).query("last > first")

    return spark.range(shards).mapInPandas(walk, "shard long, source_id long, first long, last long")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, shards: int = 64,
             block_words: int = 1 << 18, seed: int = 0, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """How to mix `docs` (`key`, text, source).

    Returns two tables. `taken`: `key`, size, source, source_size, target,
    block and copies, one row per document; `copies` is 0 to `most_repeats`.
    `places`: source_id, block, copy and the shard that gets this copy.
    A null text has size 0 and is taken as often as its neighbours. Repeated
    rows count each for itself but are taken alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sizes = materialize(docs.select(F.col(key).alias("_key"), "source", F.xxhash64("source").alias("source_id"),
                                    word_count("text").alias("size")), "sizes")
    targets = materialize(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
                          .withColumn("source_id", F.xxhash64("source")), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("whole", F.floor(ratio + F.lit(1e-12)).cast("int"))
               .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))))
    chance = F.xxhash64(F.lit(seed), "_key")
    rows = (sizes.join(targets.drop("source"), "source_id")
            .withColumn("block", F.pmod(chance, F.col("n_blocks"))))
    # The first blocks of a source are taken once more, until the next one would be too much.
    blocks = rows.groupBy("source_id", "block").agg(F.sum("size").alias("words"), F.first("extra").alias("extra"),
                                                    F.first("whole").alias("whole"))
    before = F.sum("words").over(Window.partitionBy("source_id").orderBy("block")) - F.col("words")
    blocks = materialize(blocks.withColumn("room", F.col("extra") - before).drop("extra"), "blocks")
    rows = rows.join(blocks.select("source_id", "block", "words", "room"), ["source_id", "block"])
    edge = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    filled = rows.where(edge).select("source_id", "block", "_key", "size", "room").groupBy("source_id", "block").applyInPandas(
        _fill, "_key long, more boolean").groupBy("_key").agg(F.max("more").alias("more"))
    more = F.when(edge, F.coalesce("more", F.lit(False))).otherwise(F.col("room") >= F.col("words")) & (F.col("room") > 0)
    taken = rows.join(filled, "_key", "left").select(
        F.col("_key").alias(key), "size", "source", "source_size", "target", "source_id", "block",
        (F.col("whole") + more.cast("int")).alias("copies"))
    # Each copy of a block is a block of its own, in an order that depends on the seed alone.
    copies = blocks.select("source_id", "block", F.explode(F.sequence(F.lit(1), F.col("whole") + (F.col("room") > 0).cast("int"))).alias("copy")) \
        .where("copy <= whole or room > 0")
    place = F.row_number().over(Window.partitionBy("source_id").orderBy("copy", F.xxhash64(F.lit(seed), "block"), "block")) - 1
    copies = copies.withColumn("place", place.cast("long"))
    quotas = _shard_quotas(spark, copies.groupBy("source_id").agg(F.count("*").alias("n")), shards, seed)
    quotas = quotas.select("source_id", "shard", F.explode(F.sequence("first", F.col("last") - 1)).alias("place"))
    return taken, copies.join(quotas, ["source_id", "place"]).select("source_id", "block", "copy", "shard")


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Chooses documents of one block, the largest that still fits first, so
    that they come near the room that is left."""
    rows = rows.sort_values(["size", "_key"], ascending=[False, True])
    room, more = float(rows["room"].iloc[0]), []
    for size in rows["size"]:
        more.append(size <= room)
        room -= size * more[-1]
    return pd.DataFrame({"_key": rows["_key"], "more": more})


def mix_documents(docs: DataFrame, seed: int = 0, key: str = "doc_id", **options) -> DataFrame:
    """The mixed `docs`: same columns, each row as often as `plan_mix` takes it.
    Partitions hold whole shards, each in a random order that reruns repeat."""
    taken, places = plan_mix(docs, seed=seed, key=key, **options)
    taken = taken.where("copies > 0").select(F.col(key).alias("_key"), "source_id", "block", "copies").distinct()
    placed = (taken.join(places, ["source_id", "block"]).where("copy <= copies")
              .select("_key", "copy", F.col("shard").alias("_shard"), F.xxhash64(F.lit(seed), "_key", "copy").alias("_order")))
    return (docs.join(placed, docs[key] == placed["_key"]).repartition("_shard").sortWithinPartitions("_shard", "_order")
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights
    5, 2 and 1 in turn and no document more than three times. They are counted
    from the copies dealt to `shards`, the output shards of each copy."""
    taken, places = plan_mix(spark.read.parquet(f"{root}/documents.parquet"))
    # A block has few copies; each document goes where those of its block do.
    dealt = places.groupBy("source_id", "block").agg(F.collect_list(F.struct("copy", "shard")).alias("dealt"))
    own = F.filter(F.coalesce("dealt", F.array()), lambda x: x["copy"] <= F.col("copies"))
    mixed = taken.join(dealt, ["source_id", "block"], "left").withColumn("shards", F.array_sort(F.transform(own, lambda x: x["shard"])))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")
