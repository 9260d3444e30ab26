"""Phrases whose words stand together more often than their parts suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.phrase_counts import frequent_sequences


def mine_collocations(docs: DataFrame, group: str = "lang", longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` collocations of each group of `docs` (`group`, text).

    Candidates are phrases of 2 to `longest` words with a >= `least`
    occurrences. A cut of a phrase has l and r occurrences of its two parts and
    the score floor(2000000 * a / (l + r)); the cut with the lowest score counts,
    of equal ones the first. A candidate drops out if a longer one that holds it
    has at least `covered` percent of its occurrences.

    Returns `group`, rank, phrase, a, l, r, n (words of the group) and score, by
    score and a descending, then by phrase. See `frequent_sequences` for words,
    nulls and repeated rows.
    """
    groups, found = frequent_sequences(docs, group, longest, least)
    phrases = found.select("group", F.array_join("words", " ").alias("phrase"), "words", F.size("words").alias("size"), "f")
    counts = phrases.select("group", F.col("phrase").alias("part"), "f")
    longer = phrases.where("size > 1")

    cuts = longer.select("group", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("group", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                       F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("right"))
    cuts = (cuts.join(counts.toDF("group", "left", "l"), ["group", "left"]).join(counts.toDF("group", "right", "r"), ["group", "right"])
            .withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")))
    best = cuts.groupBy("group", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.where("size > 2").select("group", "f", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.select("group", "f", F.expr("explode(transform(sequence(1, size - length + 1), i -> array_join(slice(words, i, length), ' ')))").alias("phrase"))
    inner = inner.groupBy("group", "phrase").agg(F.max("f").alias("longer"))
    enough = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {covered} * CAST(a AS DECIMAL(20, 0))")
    kept = best.join(inner, ["group", "phrase"], "left").where(F.coalesce(~enough, F.lit(True)))

    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(groups, "group").select(
        F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return mine_collocations(spark.read.parquet(f"{root}/documents.parquet"))
