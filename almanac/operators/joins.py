"""Joins: the nearest-period as-of join, the as-of merge of long ordered series,
the N-way outer alignment and stacking of panels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_intervals(right: DataFrame, on: str = "year") -> DataFrame:
    """For each right key r_i, the closed range [lo, hi] of left keys whose
    nearest right key is r_i: exact match first, then the smallest distance in
    either direction, ties to the earlier key. Open ends are null.

    The right side is a table with one row per period (annual rates), so the
    unpartitioned ordering below is bounded by the number of periods.
    """
    w = Window.orderBy(on)
    prev, nxt = F.lag(on).over(w), F.lead(on).over(w)
    return right.withColumns({
        "_lo": F.floor((prev + F.col(on)) / 2) + 1,
        "_hi": F.floor((F.col(on) + nxt) / 2),
    })


def nearest_join(left: DataFrame, right: DataFrame, on: str = "year",
                 values: Sequence[str] = ("rate_usd_to_eur_avg",),
                 matched: str = "rate_year") -> DataFrame:
    """Left as-of join to the nearest right period, in either direction.

    Every left row appears exactly once. The right side has one row per
    period; it is expanded to one row for every period between its first and
    last, and a left period outside these is moved to the nearer end, so this is
    an equi-join. With an empty right side, or a null period, the values are null.
    """
    ranges = nearest_intervals(right.select(on, *values), on)
    low, high = F.coalesce("_lo", on).cast("int"), F.coalesce("_hi", on).cast("int")
    periods = ranges.where(low <= high).select(
        F.explode(F.sequence(low, high)).alias("_period"), F.col(on).alias(matched), *values)
    ends = right.agg(F.min(on).alias("_first"), F.max(on).alias("_last"))
    moved = F.when(F.col(on).isNotNull(), F.greatest("_first", F.least(on, "_last")))
    placed = left.crossJoin(F.broadcast(ends)).withColumn("_period", moved.cast("int"))
    return placed.join(F.broadcast(periods), "_period", "left").drop("_period", "_first", "_last")


def nearest_merge(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
                  carry: Sequence[str], bucket: Callable[[Column], Column]) -> DataFrame:
    """Left as-of merge to the nearest right row of the same `by` keys, in either
    direction, for keys of any ordered type with a distance, such as timestamps.

    Adds `right_on` and the `carry` columns of the match. On equal distance the
    earlier row is taken, and of right rows with one key the one with the
    smallest `carry`. Every left row appears once; without a match, or with a
    null key, the added columns are null.

    `bucket` maps a key to a range and must not decrease with it (the date of a
    timestamp, say). Rows are merged within ranges; the last match before a range
    and the first one after it come from a table with one row per range. So no
    task orders all rows of a series, however long it is, and rows that share a
    key are matched once.
    """
    by = list(by)
    match = F.struct(F.col(right_on).alias("_at"), *carry)
    wanted = left.select(*by, F.col(left_on).alias("_at")).where(F.col("_at").isNotNull()).distinct()
    offered = right.where(F.col(right_on).isNotNull()).groupBy(*by, right_on).agg(F.min(match).alias("_match"))
    rows = offered.select(*by, F.col(right_on).alias("_at"), "_match").unionByName(wanted, allowMissingColumns=True)
    rows = rows.withColumn("_range", bucket(F.col("_at")))

    # A match with the same key comes first, so that it counts as one before.
    order = Window.partitionBy(*by, "_range").orderBy("_at", F.col("_match").isNull())
    inside = rows.withColumns({
        "_before": F.last("_match", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_after": F.first("_match", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    }).where(F.col("_match").isNull())
    ranges = Window.partitionBy(*by).orderBy("_range")
    ends = rows.groupBy(*by, "_range").agg(F.min("_match").alias("_first"), F.max("_match").alias("_last")).select(
        *by, "_range",
        F.last("_last", ignorenulls=True).over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", ignorenulls=True).over(ranges.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    before, after = F.coalesce("_before", "_earlier"), F.coalesce("_after", "_later")
    found = inside.join(ends, [*by, "_range"]).select(*by, "_at", before.alias("_before"), after.alias("_after"))
    earlier = F.col("_after").isNull() | (F.col("_at") - F.col("_before._at") <= F.col("_after._at") - F.col("_at"))
    found = found.select(*by, F.col("_at").alias(left_on), F.when(earlier, F.col("_before")).otherwise(F.coalesce("_after", "_before")).alias("_found"))
    added = {right_on: F.col("_found._at"), **{c: F.col(f"_found.{c}") for c in carry}}
    return left.join(found, [*by, left_on], "left").withColumns(added).drop("_found")


def align_outer(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join of several frames on `keys`, where null equals
    null; duplicate keys multiply. Key columns are coalesced."""
    keys = list(keys)
    out = frames[0]
    for i, other in enumerate(frames[1:]):
        renamed = other.select(*[F.col(k).alias(f"_r{i}_{k}") for k in keys],
                               *[c for c in other.columns if c not in keys])
        cond = None
        for k in keys:
            term = out[k].eqNullSafe(renamed[f"_r{i}_{k}"])
            cond = term if cond is None else cond & term
        joined = out.join(renamed, cond, "full")
        out = joined.select(
            *[F.coalesce(out[k], renamed[f"_r{i}_{k}"]).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith(f"_r{i}_")])
    return out


def union_panels(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack panels by column name, keeping duplicates; missing columns are null."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
