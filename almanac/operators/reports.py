"""Report queries over a KPI panel: series views, currency views, latest
values, leaders per period, cross-sections and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entity_series(df: DataFrame, entity: str, entities: DataFrame | list, period: str = "year",
                  start: int | None = None, end: int | None = None) -> DataFrame:
    """Rows of the chosen entities within [start, end]. Apply it after the KPIs:
    the filter then cannot change a window value."""
    if isinstance(entities, DataFrame):
        out = df.join(entities.select(F.col(entities.columns[0]).alias(entity)).distinct(), entity, "left_semi")
    else:
        out = df.where(F.col(entity).isin(list(entities)))
    if start is not None:
        out = out.where(F.col(period) >= start)
    if end is not None:
        out = out.where(F.col(period) <= end)
    return out


CURRENCY_COLUMNS = {
    "USD": {"gdp_per_capita": "gdp_per_capita_usd", "gdp_total": "gdp_total_usd",
            "gdp_pc_abs_change": "gdp_pc_abs_change_usd"},
    "EUR": {"gdp_per_capita": "gdp_per_capita_eur", "gdp_total": "gdp_total_eur",
            "gdp_pc_abs_change": "gdp_pc_abs_change_eur"},
}


def select_currency(df: DataFrame, keys: Sequence[str], currency: str = "EUR",
                    column_map: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """The money measures in one currency under currency-neutral names."""
    mapping = (column_map or CURRENCY_COLUMNS)[currency]
    return df.select(*keys, F.lit(currency).alias("currency"),
                     *[F.col(src).alias(out) for out, src in mapping.items()])


def latest_snapshot(df: DataFrame, entity: str, period: str, measures: Sequence[str]) -> DataFrame:
    """Per entity and measure: the value in the latest period where it is not
    null, and that period. Measures may come from different periods."""
    aggs: list[Column] = []
    for m in measures:
        when_present = F.when(F.col(m).isNotNull(), F.col(period))
        aggs += [F.max_by(m, when_present).alias(m), F.max(when_present).alias(f"{m}_{period}")]
    return df.groupBy(entity).agg(*aggs)


def period_leaders(df: DataFrame, entity: str, period: str, measures: Sequence[str], k: int = 1,
                   last_n: int | None = None) -> DataFrame:
    """Per period and measure, the entities with the k greatest non-null
    values; ties are kept. With last_n only the latest last_n periods count.

    Values are counted first, and the greatest of them are chosen within the
    partitions before a period's candidates meet. So one task ranks k values for
    each partition at most, and ties don't add to them.
    """
    long = df.unpivot([entity, period], list(measures), "measure", "value").where(
        F.col("value").isNotNull())
    if last_n is not None:
        periods = df.select(period).distinct()
        recent = periods.withColumn("_r", F.row_number().over(Window.orderBy(F.col(period).desc())))
        long = long.join(recent.where(F.col("_r") <= last_n).select(period), period, "left_semi")
    if k == 1:
        least = long.groupBy(period, "measure").agg(F.max("value").alias("_least"))
    else:
        order = Window.partitionBy(period, "measure").orderBy(F.col("value").desc())
        counts = long.groupBy(period, "measure", "value").agg(F.count(F.lit(1)).alias("_n"))
        best = counts.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k)
        greater = F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        least = best.withColumn("_greater", greater).where(F.col("_greater") < k).groupBy(period, "measure").agg(
            F.min("value").alias("_least"))
    out = long.join(least, [period, "measure"]).where(F.col("value") >= F.col("_least"))
    return out.select(period, "measure", entity, "value")


def cross_section(df: DataFrame, entity: str, period: str, measure: str, at: int | None = None) -> DataFrame:
    """Entities with a non-null measure in one period: `at`, or by default
    the latest period in which any entity has the measure."""
    present = df.where(F.col(measure).isNotNull())
    if at is not None:
        return present.where(F.col(period) == at)
    latest = present.agg(F.max(period).alias(period))
    return present.join(F.broadcast(latest), period, "left_semi")


def top_k(df: DataFrame, value: str, k: int = 10, rank_out: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly greater value) is at
    most k; all rows tied at the boundary are kept.

    A global ranking cannot be partitioned, so the rank is computed on the
    per-value counts: rows are first reduced to distinct values with counts
    (map-side combined), and only the greatest values, a set no larger than k
    rows' worth, reach the final ordering.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    top_values = counts.orderBy(F.col(value).desc()).limit(k)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.withColumn(rank_out, (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int"))
    kept = ranked.where(F.col(rank_out) <= k).select(value, rank_out)
    return df.join(F.broadcast(kept), value)


def quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of `value` per group (relative rank error about
    1/accuracy) with the exact count; a mergeable sketch, so no group is
    gathered whole."""
    present = df.where(F.col(value).isNotNull())
    names = list(probs)
    pct = F.percentile_approx(value, [probs[n] for n in names], accuracy)
    out = present.groupBy(group).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
