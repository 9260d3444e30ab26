"""Exchange rates: annual means, horizons and conversion of money columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.parse import finite_or_null


def annual_mean(quotes: DataFrame) -> DataFrame:
    """Mean rate per calendar year of the quote dates, repeated dates counted
    each time."""
    return (quotes.groupBy(F.year("date").alias("year"))
            .agg(F.avg("rate").alias("rate_usd_to_eur_avg"),
                 F.count("rate").alias("n_quotes"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def latest_n_periods(quotes: DataFrame, n, as_of_year: int = 2027, floor_year: int = 1960) -> DataFrame:
    """The `n` most recent request years, from as_of_year down to floor_year,
    that gave at least one quote; years without quotes do not count.

    `n` may be an int or a one-row DataFrame column name pair (df, column),
    for a horizon that is itself computed by Spark.
    """
    per_year = (quotes.where(F.col("request_year").between(floor_year, as_of_year))
                .groupBy("request_year").agg(F.count(F.lit(1)).alias("n_quotes")))
    # One row per calendar year: the table is bounded by the year range, so the
    # unpartitioned ranking below stays tiny at any data size.
    ranked = per_year.withColumn(
        "_rank", F.row_number().over(_desc_years()))
    if isinstance(n, int):
        return ranked.where(F.col("_rank") <= n).drop("_rank")
    horizon, column = n
    limited = ranked.join(F.broadcast(horizon.select(F.col(column).alias("_n"))),
                          F.col("_rank") <= F.col("_n"), "inner")
    return limited.drop("_rank", "_n")


def _desc_years():
    from pyspark.sql import Window
    return Window.orderBy(F.col("request_year").desc())


def rate_horizon(panel: DataFrame, as_of_year: int = 2027, period: str = "year") -> DataFrame:
    """One row: the earliest panel year and the number of rate years to ask
    for back from `as_of_year`; both null for an empty panel."""
    first = F.min(period)
    return panel.agg(first.cast("int").alias("first_year"),
                     (F.lit(as_of_year) - first + 1).cast("int").alias("n_years"))


def convert_currency(df: DataFrame, rate: str, column_map: dict[str, str]) -> DataFrame:
    """out = source * rate for every (source -> out) pair; null if either is null."""
    return df.withColumns({out: finite_or_null(F.col(src) * F.col(rate)) for src, out in column_map.items()})


EUR_COLUMNS = {
    "gdp_per_capita_usd": "gdp_per_capita_eur",
    "gdp_total_usd": "gdp_total_eur",
    "gdp_pc_abs_change_usd": "gdp_pc_abs_change_eur",
}
