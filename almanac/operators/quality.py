"""Data-quality tables over panels, page feeds and exchange-rate quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.schemas import REPORT_MEASURES


def series_gaps(df: DataFrame, entity: str = "entity_code", period: str = "year") -> DataFrame:
    """Rows whose previous row of the entity is more than one period earlier."""
    w = Window.partitionBy(entity).orderBy(period)
    prev = df.select(entity, period, F.lag(period).over(w).alias("prev_year"))
    gaps = prev.where(F.col(period) - F.col("prev_year") > 1)
    return gaps.withColumn("missing_years", (F.col(period) - F.col("prev_year") - 1).cast("int"))


def duplicate_keys(panel_rows: DataFrame, keys=("entity_code", "year"), measures=REPORT_MEASURES) -> DataFrame:
    """Keys delivered more than once, with file count and whether the copies
    disagree in any measure (null equals null, NaN equals NaN).

    Distinct measure tuples are counted with a map-side combined aggregate,
    so a key repeated in every file does not gather its rows in one task.
    """
    keys = list(keys)
    # Spark's equality on doubles treats NaN as equal to NaN, and grouping
    # treats nulls as one value, as the comparison rule asks.
    variants = panel_rows.groupBy(*keys, *measures).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*keys).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_variants"))
    files = panel_rows.groupBy(*keys).agg(F.countDistinct("source_file").alias("n_files"))
    dup = per_key.where(F.col("n_rows") > 1).join(files, keys)
    return dup.select(*keys, F.col("n_rows").cast("long").alias("n_rows"), "n_files",
                      (F.col("_variants") > 1).alias("conflicting"))


def name_variants(panel_rows: DataFrame, entity: str = "entity_code", name: str = "entity_name") -> DataFrame:
    """Entities written with more than one distinct name (exact comparison)."""
    names = panel_rows.where(F.col(name).isNotNull()).select(entity, name).distinct()
    folded = F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+$", ""))
    per = names.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list(name)).alias("names"),
        F.countDistinct(folded).alias("_folded"))
    return per.where(F.col("n_variants") > 1).select(entity, "n_variants", "names",
                                                     (F.col("_folded") == 1).alias("same_folded"))


def year_coverage(df: DataFrame, period: str = "year") -> DataFrame:
    """Per period: rows, rows with each measure, and rows with all three."""
    p, g, i = (F.col(m) for m in REPORT_MEASURES)
    return df.groupBy(period).agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.count(p).alias("n_population"),
        F.count(g).alias("n_gdp_per_capita"),
        F.count(i).alias("n_inflation"),
        F.count(F.when(p.isNotNull() & g.isNotNull() & i.isNotNull(), 1)).alias("n_complete"))


def delay_seconds(later: str, earlier: str):
    """later - earlier in seconds, with microseconds, in any session time zone."""
    delay = F.col(later).cast("timestamp_ntz") - F.col(earlier).cast("timestamp_ntz")
    parts = (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
    return sum(F.extract(F.lit(unit), delay).cast("double") * seconds for unit, seconds in parts)


def late_arrivals(pages: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Per indicator and fetch day: rows, rows landing more than threshold_s
    after fetch, their share and the greatest delay."""
    d = pages.select("indicator_code", F.to_date("fetched_at").alias("day"),
                     delay_seconds("landed_at", "fetched_at").alias("_delay"))
    out = d.groupBy("indicator_code", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > threshold_s, 1)).alias("n_late"),
        F.max("_delay").alias("max_delay_s"))
    return out.select("indicator_code", "day", "n_rows", "n_late",
                      (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_delay_s")


def fetch_failure_rates(meta: DataFrame) -> DataFrame:
    """Per indicator and fetch day: rows, rows that are not good, their share.
    `meta` is the page-level view with a `good` flag."""
    out = meta.groupBy("indicator_code", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(~F.col("good"), 1)).alias("n_bad"))
    return out.withColumn("bad_share", F.col("n_bad") / F.col("n_rows"))


def retry_outcomes(meta: DataFrame) -> DataFrame:
    """Per (fetch_id, page) with a failed attempt: attempts, failures, the
    first failure time, whether a later attempt recovered, and the last status.

    One aggregate per request, with min/max over (fetched_at, page_id)
    structs instead of a window, so attempts are combined map-side.
    """
    order = F.struct("fetched_at", "page_id")
    failed_order = F.when(~F.col("good"), order)
    grouped = meta.groupBy("fetch_id", "page").agg(
        F.first("request_code").alias("request_code"),
        F.first("indicator_code").alias("indicator_code"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(~F.col("good"), 1)).alias("n_failed"),
        F.min(failed_order).alias("_first_fail"),
        F.max(F.when(F.col("good"), order)).alias("_last_good"),
        F.max_by("http_status", order).alias("last_status"))
    out = grouped.where(F.col("n_failed") > 0)
    recovered = F.coalesce(F.col("_last_good") > F.col("_first_fail"), F.lit(False))
    return out.select("fetch_id", "page", "request_code", "indicator_code", "n_attempts", "n_failed",
                      F.col("_first_fail.fetched_at").alias("first_failure_at"),
                      recovered.alias("recovered"), "last_status")


def fx_coverage(parsed_fx: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per request year: rows, whether any response was good, quote count and
    the first and last quote dates."""
    rows = parsed_fx.groupBy("request_year").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.max(F.col("good").cast("int")).alias("_good"))
    q = quotes.groupBy("request_year").agg(F.count(F.lit(1)).alias("n_quotes"),
                                           F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    out = rows.join(q, "request_year", "left")
    return out.select("request_year", "n_rows", (F.col("_good") == 1).alias("good"),
                      F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), "first_date", "last_date")


def missing_quote_days(quotes: DataFrame) -> DataFrame:
    """Weekdays between the first and last quote date without any quote.

    The calendar is generated per year, spread over tasks by year, and
    anti-joined with the distinct quote dates.
    """
    bounds = quotes.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    years = bounds.select("lo", "hi", F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("year"))
    years = years.repartition("year")
    start = F.greatest(F.col("lo"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    stop = F.least(F.col("hi"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    days = years.select(F.explode(F.sequence(start, stop)).alias("date"))
    weekdays = days.withColumn("weekday", F.weekday("date") + 1).where(F.col("weekday") <= 5)
    have = quotes.select("date").distinct()
    missing = weekdays.join(have, "date", "left_anti")
    return missing.select("date", F.year("date").alias("year"), F.col("weekday").cast("int").alias("weekday"))
