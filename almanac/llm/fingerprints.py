"""Fingerprints of documents by consistent weighted sampling.

The terms of a text are its phrases, weighted by the UTF-8 bytes they cover.
Where a phrase ends depends on the characters beside that place alone, so an
edit changes few phrases; every script has such places, also without spaces. For
every position of the fingerprint, each term draws three numbers that depend on
the term alone: r and c from the gamma distribution of shape 2, and b from 0 to
1. With the weight w they give

    t = floor(ln w / r + b)    ln a = ln c - r (t - b + 1)

and the term with the least a, with its t, is the sample. Two texts have the
same sample with a probability equal to their generalised Jaccard similarity,
the sum of the lesser weights over the sum of the greater ones.

Everything is built from DataFrame functions; r and ln c come from tables of
equally likely values.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.tables import materialize

#: Ends of phrases, in a text whose UTF-8 bytes are read as characters: white
#: space after punctuation or an f, n or v, or before a k or s; one in eight
#: characters beyond ASCII; and some letters and digits in words of over 24 bytes.
PHRASE_END = (r"(?<=[fnv.,;:!?])[\x20\x09-\x0D]+|(?<![\x20\x09-\x0D])[\x20\x09-\x0D]++(?=[ks])"
              r"|(?<=[\x87\x8F\x97\x9F\xA7\xAF\xB7\xBF])(?![\x80-\xBF])"
              r"|(?<=[cfknsv27])(?<=[\x21-\x7E]{24})")
#: Samples of a fingerprint: so many are drawn from a row, for so many rows of
#: each term. Longer rows would need methods too large for the JVM to compile.
DRAWS, LANES = 4, 8
SAMPLES = DRAWS * LANES
#: Entries of the tables of gamma values.
STEPS = 4096


@lru_cache(maxsize=None)
def gamma_values() -> np.ndarray:
    """`STEPS` equally likely values of the gamma distribution of shape 2: the
    roots x of 1 - (1 + x) exp(-x) = p, by bisection."""
    p = (np.arange(STEPS) + 0.5) / STEPS
    low, high = np.zeros(STEPS), np.full(STEPS, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < p
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


def _sample(draw: int) -> Column:
    """ln a of a term, in the high bits, and a mark of the term and its t."""
    chance = F.xxhash64("term", "lane", F.lit(draw))
    r, log_c = (F.lit(values.tolist())[F.shiftrightunsigned(chance, at).bitwiseAND(F.lit(STEPS - 1)).cast("int")]
                for values, at in ((gamma_values(), 0), (np.log(gamma_values()), 12)))
    b = F.shiftrightunsigned(chance, 32) * F.lit(2.0 ** -32)
    t = F.floor(F.col("log_weight") / r + b)
    log_a = log_c - r * (t - b + F.lit(1.0))
    mark = F.col("term").bitwiseXOR(t * F.lit(40503)).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(((log_a + F.lit(64.0)) * F.lit(float(1 << 24))).cast("long"), 32).bitwiseOR(mark)


def sample_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprints of `texts` (`keys`, text): `keys` and samples, an array.

    A null text counts as empty, and all empty texts are equal. If `texts` is
    partitioned by some of `keys`, nothing is shuffled. Repeated keys count as
    one text; no columns but `keys` are kept, so other names cannot clash.
    """
    by_byte = F.decode(F.encode(F.lower(F.coalesce("text", F.lit(""))), "UTF-8"), "ISO-8859-1")
    terms = texts.select(*keys, F.explode(F.split(by_byte, PHRASE_END)).alias("phrase"))
    weighted = (terms.select(*keys, F.xxhash64("phrase").alias("term"), (F.char_length("phrase") + 1).alias("size"))
                .groupBy(*keys, "term").agg(F.sum("size").alias("weight")))
    lanes = weighted.select(*keys, "term", F.log("weight").alias("log_weight"), F.explode(F.array(*map(F.lit, range(LANES)))).alias("lane"))
    least = lanes.groupBy(*keys, "lane").agg(*[F.min(_sample(i)).alias(f"s{i}") for i in range(DRAWS)])
    marks = F.array(*[F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(DRAWS)])
    ordered = F.array_sort(F.collect_list(F.struct("lane", marks.alias("marks"))))
    return least.groupBy(*keys).agg(F.flatten(ordered["marks"]).alias("samples"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprints."""
    return sum((F.col(a)[i] == F.col(b)[i]).cast("int") for i in range(SAMPLES)) / F.lit(float(SAMPLES))


def as_text(samples: str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def next_keys(rows: DataFrame, key: str) -> DataFrame:
    """Adds next, the next greater `key` (after the last: the first), to `rows`.
    Only ranges of keys are ordered, each in a task of its own."""
    ranged = materialize(rows.repartitionByRange(key).withColumn("range", F.spark_partition_id()), "key-ranges")
    heads = ranged.groupBy("range").agg(F.min(key).alias("head"))
    following = F.lead("head").over(Window.orderBy("range"))
    heads = heads.select("range", F.coalesce(following, F.min("head").over(Window.partitionBy())).alias("following"))
    own = F.lead(key).over(Window.partitionBy("range").orderBy(key))
    return ranged.withColumn("next", own).join(F.broadcast(heads), "range").select(
        *rows.columns, F.coalesce("next", "following").alias("next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half
    is replaced by the beginning of the next document, and how alike they are."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = next_keys(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars")), "doc_id")
    order = materialize(order, "key-order")
    # More partitions than a plain join has: each also counts its terms.
    docs = docs.repartition(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    asked = order.select(F.col("doc_id").alias("asker"), F.col("next").alias("doc_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))
    added = docs.join(asked, "doc_id").select(F.col("asker").alias("doc_id"), "half", F.substring("text", F.lit(1), F.col("half")).alias("added"))
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - F.col("half")), F.col("added"))
    pairs = docs.join(added, "doc_id").select("doc_id", "text", edited.alias("edited"))
    both = pairs.select("doc_id", F.explode(F.array(
        F.struct(F.lit("").alias("edited_sha256"), F.col("text")),
        F.struct(F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), F.col("edited").alias("text")))).alias("x")).select("doc_id", "x.*")
    found = sample_texts(both, ["doc_id", "edited_sha256"]).groupBy("doc_id").agg(
        F.max("edited_sha256").alias("edited_sha256"), F.min_by("samples", "edited_sha256").alias("own"), F.max_by("samples", "edited_sha256").alias("edited"))
    found = materialize(found, "fingerprints")
    following = found.select(F.col("doc_id").alias("next"), F.col("own").alias("following"))
    return found.join(order, "doc_id").join(following, "next").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "following").alias("near_next"))
