"""Comparisons among the members of a group, such as the regions of a country:
who drives the group's growth, how unequal its members are, and which entities
resemble each other.

A group may hold a large share of all rows. Its totals are therefore aggregates
that combine before the shuffle, and where order matters the group is first
cut into ranges of values.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def growth_contributions(df: DataFrame, entity: str, period: str, group: str, size: str, rate: str, total: str) -> DataFrame:
    """Percentage points that each entity adds to the yearly growth of its
    group's `total`, split into the part of its `size` (at the mean rate of both
    years) and the rest, which comes from its `rate`.

    An entity takes part in a year if it has a total in that year and the one
    before. Null is a group of its own.
    """
    order = Window.partitionBy(entity).orderBy(period)
    before = df.where(F.col(total).isNotNull()).select(
        group, entity, period, size, rate, total, F.lag(F.struct(period, size, rate, total)).over(order).alias("_before"))
    part = before.where(F.col("_before")[period] == F.col(period) - 1).select(
        group, entity, period, F.col("_before")[total].alias("_base"), (F.col(total) - F.col("_before")[total]).alias("_change"),
        ((F.col(size) - F.col("_before")[size]) * (F.col(rate) + F.col("_before")[rate]) / 2).alias("_by_size"))
    groups = part.groupBy(F.col(group).alias("_group"), F.col(period).alias("_period")).agg(
        F.sum("_base").alias("_total"), F.sum("_change").alias("_growth")).where(F.col("_total") > 0)
    joined = part.join(groups, F.col(group).eqNullSafe(F.col("_group")) & (F.col(period) == F.col("_period")))
    whole, own = (100 * F.col(c) / F.col("_total") for c in ("_change", "_by_size"))
    return joined.select(group, entity, period, whole.alias("contribution_pp"), own.alias("population_pp"),
                         (whole - own).alias("per_capita_pp"), (100 * F.col("_growth") / F.col("_total")).alias("group_growth_pct"))


def disparities(df: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Per group of `keys`: n_entities, the least and greatest value, the mean by
    weight, and the Gini coefficient by weight (null unless the mean is above 0).

    Ordered by value, the weighted distances between all pairs are sums over
    the rows before each row. They are taken within ranges of values first and
    then between the ranges, so no task orders a whole group.
    """
    x, p = F.col(value), F.col(weight)
    # Eight ranges for each factor of e; a greater value never has a smaller range.
    ranged = df.withColumn("_range", F.floor(8 * F.signum(x) * F.log1p(F.abs(x))))
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    near = ranged.withColumn("_near", F.coalesce(p * (x * F.sum(p).over(inside) - F.sum(p * x).over(inside)), F.lit(0.0)))
    ranges = near.groupBy(*keys, "_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min(x).alias("_least"), F.max(x).alias("_greatest"),
        F.sum(p).alias("_p"), F.sum(p * x).alias("_px"), F.sum("_near").alias("_near"))
    below = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    far = F.coalesce(F.col("_px") * F.sum("_p").over(below) - F.col("_p") * F.sum("_px").over(below), F.lit(0.0))
    groups = ranges.withColumn("_far", far).groupBy(*keys).agg(
        F.sum("_n").alias("n_entities"), F.min("_least").alias(f"min_{value}"), F.max("_greatest").alias(f"max_{value}"),
        F.sum("_p").alias("_p"), (F.sum("_px") / F.sum("_p")).alias(f"mean_{value}"), F.sum(F.col("_near") + F.col("_far")).alias("_apart"))
    gini = F.when(F.col(f"mean_{value}") > 0, F.col("_apart") / (F.col(f"mean_{value}") * F.col("_p") * F.col("_p")))
    return groups.select(*keys, "n_entities", f"min_{value}", f"max_{value}", f"mean_{value}", gini.alias("gini"))


def similar_entities(df: DataFrame, entity: str, coordinates: list[str], k: int = 4, starts: int = 5) -> DataFrame:
    """Puts entities into `k` groups by k-means over the logarithms of positive
    `coordinates`, each scaled to mean 0 and standard deviation 1.

    Returns entity, group_id and the distance to the mean of its group. The
    best of several starts counts. Equal points count as one with their number
    as weight, so they share a group; fewer than k points are a group each. An
    empty table gives no groups.
    """
    logs = df.select(entity, *[F.ln(c).alias(c) for c in coordinates])
    stats = logs.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}_{c}") for c in coordinates for name, f in (
        ("mean", F.avg), ("sd", F.stddev_samp), ("least", F.min), ("greatest", F.max))]).first()
    if not stats.n:
        return logs.select(entity, F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"))
    scaled = logs.select(entity, F.array(*[
        (F.col(c) - stats[f"mean_{c}"]) / stats[f"sd_{c}"] if stats[f"least_{c}"] < stats[f"greatest_{c}"] else F.lit(0.0)
        for c in coordinates]).alias("_at"))
    points = scaled.groupBy("_at").agg(F.count(F.lit(1)).cast("double").alias("_weight")).persist()
    try:
        if points.count() <= k:
            few = points.select("_at", (F.row_number().over(Window.orderBy("_at")) - 1).alias("group_id"))
            grouped = scaled.join(few, "_at")
        else:
            vector = array_to_vector("_at").alias("_vector")
            # A random start takes k different points; k-means|| may take fewer from a small table.
            fits = [KMeans(k=k, featuresCol="_vector", predictionCol="group_id", weightCol="_weight", initMode="random", seed=seed,
                           maxIter=100, tol=1e-6).fit(points.select(vector, "_weight")) for seed in range(starts)]
            model = min(fits, key=lambda fit: (-sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost))
            grouped = model.transform(scaled.select("*", vector)).drop("_vector")
    finally:
        points.unpersist()
    means = grouped.groupBy("group_id").agg(F.array(*[F.avg(F.col("_at")[i]) for i in range(len(coordinates))]).alias("_mean"))
    squares = sum((F.col("_at")[i] - F.col("_mean")[i]) ** 2 for i in range(len(coordinates)))
    return grouped.join(F.broadcast(means), "group_id").select(entity, "group_id", F.sqrt(squares).alias("distance"))  # k rows
