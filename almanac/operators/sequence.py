"""Earlier rows of each row within its key, for keys that may hold a large share
of all rows.

A plain `lag` over `Window.partitionBy(key)` sends every row of a key to one
task. Here rows are first split by key and a coarse bucket of the order (a
day of fetch time, say): the lag runs inside each (key, bucket) group, and
only the first row of a group looks further back, to the last row of the
key's previous non-empty bucket. That last row comes from a map-side
combined aggregate with one row per (key, bucket), so the only per-key
ordering left runs over buckets, whose number is set by the time span, not by
the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      carry: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add `prefix + c` for each column c of `carry`: its value on the row
    before this one among the rows of the same `keys` ordered by `order`
    (ascending, nulls first); null on a key's first row.

    `bucket` must not decrease along `order` (for example the date of the
    first order column), and the `order` tuple must be unique within a key.
    The result equals `lag(c).over(partitionBy(keys).orderBy(order))`.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = "_seq_bucket"
    rows = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    first_in_bucket = F.row_number().over(inner) == 1
    local = rows.withColumns({
        "_seq_first": first_in_bucket,
        **{f"_seq_l_{c}": F.lag(c).over(inner) for c in carry},
    })
    tails = rows.groupBy(*keys, b).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy(b)
    before = tails.select(*[F.col(k).alias(f"_seq_k_{k}") for k in [*keys, b]],
                          F.lag("_tail").over(across).alias("_before"))
    # Null keys and a null bucket are groups of their own, as in the windows.
    cond = [local[k].eqNullSafe(before[f"_seq_k_{k}"]) for k in [*keys, b]]
    joined = local.join(before, cond, "left").drop(*[f"_seq_k_{k}" for k in [*keys, b]])
    prev = {f"{prefix}{c}": F.when(F.col("_seq_first"), F.col(f"_before.{c}")).otherwise(F.col(f"_seq_l_{c}"))
            for c in carry}
    return joined.withColumns(prev).drop(b, "_seq_first", "_before", *[f"_seq_l_{c}" for c in carry])


def with_rows_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, bucket: Column) -> DataFrame:
    """Cuts each key's rows into slices and puts the `n` rows before a slice in
    front of it, so that a window of up to n + 1 rows can run slice by slice.

    Adds `_slice` and `_before` (true on the rows put in front, which the caller
    drops after the window). `bucket` must not decrease along `order`, as in
    `previous_in_order`. Only the last n rows of each slice are copied.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn("_slice", bucket)
    backwards = Window.partitionBy(*keys, "_slice").orderBy(*[F.col(c).desc() for c in order])
    row = F.struct(*order, *[c for c in df.columns if c not in order])
    ends = rows.withColumn("_nth", F.row_number().over(backwards)).where(F.col("_nth") <= n).groupBy(*keys, "_slice").agg(
        F.collect_list(row).alias("_rows"))
    # A slice has a row at least, so the n slices before it hold the n rows before it.
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-n, -1)
    gathered = F.flatten(F.collect_list("_rows").over(earlier))
    front = ends.select("_slice", F.slice(F.sort_array(gathered, asc=False), 1, n).alias("_rows"))
    front = front.select("_slice", F.explode("_rows").alias("_row")).select("_row.*", "_slice", F.lit(True).alias("_before"))
    return rows.withColumn("_before", F.lit(False)).unionByName(front)
