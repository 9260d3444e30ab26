"""Yearly series of many entities: inner gaps filled, prices of one year,
values far from their neighbours, and growth carried into later years.

A series has one row per entity and year, so its length is bounded by the
calendar; windows run within an entity, and forecasts need no window at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(df: DataFrame, entity: str, period: str, measures: Sequence[str]) -> DataFrame:
    """One row per year from an entity's first to its last, with missing values
    between two known ones on the straight line from one to the other.

    Adds `<measure>_estimated`, true where the value was interpolated. Before a
    measure's first value and after its last it stays null.
    """
    forwards = Window.partitionBy(entity).orderBy(period)
    backwards = Window.partitionBy(entity).orderBy(F.col(period).desc())
    known = {m: F.when(F.col(m).isNotNull(), F.struct(F.col(period).alias("at"), F.col(m).alias("value"))) for m in measures}
    # Last values while reading on or back: both windows grow by a row at a time.
    rows = df.select(entity, F.col(period).alias("_row"), F.coalesce(F.lead(period).over(forwards) - 1, F.col(period)).alias("_until"), *[
        column for m in measures for column in (
            F.last(known[m], ignorenulls=True).over(forwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"_{m}_a"),
            F.last(known[m], ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{m}_b"))])
    years = rows.select("*", F.explode(F.sequence("_row", "_until")).alias(period))

    def value(m: str) -> tuple[Column, Column]:
        a, b = F.col(f"_{m}_a"), F.col(f"_{m}_b")
        line = a["value"] + (b["value"] - a["value"]) * (F.col(period) - a["at"]) / (b["at"] - a["at"])
        own = F.coalesce(a["at"] == F.col(period), F.lit(False))
        return F.when(own, a["value"]).otherwise(line).alias(m), (~own & line.isNotNull()).alias(f"{m}_estimated")

    return years.select(entity, period, *[column for m in measures for column in value(m)])


def constant_prices(df: DataFrame, entity: str, period: str, total: str, growth: str, base: int) -> DataFrame:
    """`total` in prices of the year `base`, as (entity, period, real).

    From the base year on, real follows the yearly percent `growth`, forwards
    and backwards, until a year's growth is missing or not above -100. Entities
    without a positive total in the base year are left out.
    """
    later = F.col(period) > base
    steps = df.where(F.col(growth) > -100).select(
        entity, later.alias("_later"), F.when(later, F.col(period)).otherwise(F.col(period) - 1).alias(period),
        (1 + F.col(growth) / 100).alias("_factor"))
    steps = steps.withColumn("_distance", F.abs(F.col(period) - base))
    outwards = Window.partitionBy(entity, "_later").orderBy("_distance")
    # Without a gap, the nth step from the base year is n years away from it.
    chain = steps.select(entity, period, "_later", "_distance", F.row_number().over(outwards).alias("_nth"),
                         F.product("_factor").over(outwards).alias("_index")).where("_nth = _distance")
    bases = df.where((F.col(period) == base) & (F.col(total) > 0)).select(entity, F.col(total).alias("_base"))
    real = F.when(F.col("_later"), F.col("_base") * F.col("_index")).otherwise(F.col("_base") / F.col("_index"))
    reached = chain.join(bases, entity).select(entity, period, real.alias("real"))
    return reached.unionByName(bases.select(entity, F.lit(base).alias(period), F.col("_base").alias("real")))


def _median(ordered: Column) -> Column:
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def suspect_values(df: DataFrame, keys: Sequence[str], period: str, value: str = "value", reach: int = 5, limit: float = 8.0) -> DataFrame:
    """Rows of `df` whose value lies more than `limit` times the spread from the
    typical value of its neighbourhood: itself, and up to `reach` values on
    either side in the same series.

    Adds typical_value, the neighbourhood's median, and spread, the median
    distance from it. Both ignore how large an outlier is, so a slipped decimal
    point can't hide itself. `df` has no null values.
    """
    around = Window.partitionBy(*keys).orderBy(period).rowsBetween(-reach, reach)
    near = df.withColumn("_near", F.collect_list(value).over(around))
    typical = near.withColumn("typical_value", _median(F.array_sort("_near")))
    distances = F.transform("_near", lambda x: F.abs(x - F.col("typical_value")))
    found = typical.withColumn("spread", _median(F.array_sort(distances))).drop("_near")
    return found.where(F.abs(F.col(value) - F.col("typical_value")) > limit * F.col("spread"))


def growth_forecast(df: DataFrame, entity: str, period: str, measures: Sequence[str], last: int, horizon: int,
                    min_values: int = 10) -> DataFrame:
    """Each measure of each entity for the `horizon` years after `last`, from
    the positive values up to `last`, of which there must be `min_values`.

    The latest value grows on at the series' own rate, the slope of its
    logarithms over the years, so a missing year changes little. Adds what came
    (actual) and the latest value, to judge the forecast by. One aggregate per
    series finds all of it, combined before the shuffle.
    """
    values = df.unpivot([entity, period], list(measures), "measure", "value").where(F.col("value") > 0)
    past = F.col(period) <= last
    came = [F.struct(F.lit(last + i).alias(period), F.max(F.when(F.col(period) == last + i, F.col("value"))).alias("actual"))
            for i in range(1, horizon + 1)]
    series = values.groupBy(entity, "measure").agg(
        F.count(F.when(past, 1)).alias("_n"), F.max(F.when(past, F.col(period))).alias("_latest"),
        F.max_by("value", F.when(past, F.col(period))).alias("last_value"),
        F.regr_slope(F.when(past, F.ln("value")), F.col(period).cast("double")).alias("_rate"), F.array(*came).alias("_came"))
    years = series.where(F.col("_n") >= min_values).select("*", F.inline("_came"))
    log = F.ln("last_value") + F.col("_rate") * (F.col(period) - F.col("_latest"))
    finite = F.greatest(F.lit(-700.0), F.least(F.lit(709.0), log))  # what a double can hold
    return years.select(entity, "measure", period, F.exp(finite).alias("forecast"), "actual", "last_value")
