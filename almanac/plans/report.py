"""The indicator report: pages and exchange-rate pages to the 19-column
entity-year table with KPIs and euro values, and its run bookkeeping."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from almanac.operators.currency import EUR_COLUMNS, annual_mean, convert_currency, latest_n_periods, rate_horizon
from almanac.operators.joins import nearest_join
from almanac.operators.kpis import KPI_COLUMNS, panel_kpis
from almanac.plans.feed import PANEL_KEYS, FeedSeries, build_panel, report_catalog
from almanac.schemas import REPORT_MEASURES
from almanac.sources import fx
from almanac.sources.sinks import write_single_csv
from almanac.tables import materialize

REPORT_ENTITY = ("country", "countryiso3code")
REPORT_COLUMNS = (*PANEL_KEYS, *REPORT_MEASURES, *KPI_COLUMNS, "rate_usd_to_eur_avg",
                  *EUR_COLUMNS.values())


def annual_rates(fx_pages: DataFrame) -> DataFrame:
    """Mean USD to EUR rate per calendar year of the quote dates, over all
    request years."""
    quotes = fx.clean_rates(fx.fx_flatten(fx_pages))
    return annual_mean(quotes).select("year", "rate_usd_to_eur_avg")


def report_rates(fx_pages: DataFrame, panel: DataFrame, as_of_year: int = 2027,
                 floor_year: int = 1960) -> DataFrame:
    """Annual rates from the N newest request years that gave a quote, where
    N = as_of_year - earliest panel year + 1."""
    quotes = fx.clean_rates(fx.fx_flatten(fx_pages))
    horizon = rate_horizon(panel, as_of_year)
    years = latest_n_periods(quotes, (horizon, "n_years"), as_of_year, floor_year)
    used = quotes.join(F.broadcast(years.select("request_year")), "request_year", "left_semi")
    return annual_mean(used).select("year", "rate_usd_to_eur_avg")


def attach_rates(kpis: DataFrame, rates: DataFrame) -> DataFrame:
    """Nearest-year rate and the three euro columns."""
    joined = nearest_join(kpis, rates, "year", ["rate_usd_to_eur_avg"], "rate_year")
    present = {src: out for src, out in EUR_COLUMNS.items() if src in kpis.columns}
    return convert_currency(joined, "rate_usd_to_eur_avg", present)


def indicator_report(pages: DataFrame, catalog: DataFrame, fx_pages: DataFrame,
                     as_of_year: int = 2027, feed: FeedSeries | None = None) -> DataFrame:
    """The whole job as one lazy plan, 19 columns in report order."""
    panel = materialize(build_panel(pages, catalog, feed))
    kpis = panel_kpis(panel, list(REPORT_ENTITY))
    rates = report_rates(fx_pages, panel, as_of_year)
    return attach_rates(kpis, rates).select(*REPORT_COLUMNS)


@dataclass
class RunResult:
    """What a report run did: whether it wrote `path`, the report's rows and
    entities, the saved report and the coverage of its series."""

    written: bool
    n_rows: int
    n_entities: int
    path: str
    report: DataFrame
    coverage: DataFrame


def run_indicator_report(pages: DataFrame, catalog: DataFrame, fx_pages: DataFrame, out_path: str,
                         as_of_year: int = 2027, feed: FeedSeries | None = None) -> RunResult:
    """Compute the report and write it as one CSV sorted by country then year,
    replacing earlier output. Nothing is written when no entity survives.

    Rows and entities are counted while the report is saved, and the coverage of
    every report series goes to `out_path` with the ending `_coverage`.
    """
    feed = feed or FeedSeries(pages, report_catalog(catalog))
    counted = Observation("report")
    first = F.lag("year").over(Window.partitionBy(*REPORT_ENTITY).orderBy("year")).isNull()
    report = indicator_report(pages, catalog, fx_pages, as_of_year, feed).withColumn("_first", first)
    saved = materialize(report.observe(counted, F.count(F.lit(1)).alias("rows"), F.count_if("_first").alias("entities")), "report").drop("_first")
    counts = counted.get
    coverage = materialize(feed.coverage(catalog), "coverage")
    result = RunResult(counts["rows"] > 0, counts["rows"], counts["entities"], out_path, saved, coverage)
    if result.written:
        write_single_csv(saved, out_path, ["country", "year", "countryiso3code"])
        write_single_csv(coverage, f"{out_path}_coverage", ["request_code", "indicator_code"])
    logging.getLogger(__name__).info("%s: %d rows of %d entities", out_path if result.written else "nothing written", result.n_rows, result.n_entities)
    return result


def run_summary(run: RunResult, dropped: DataFrame, rates: DataFrame) -> DataFrame:
    """One row: report rows, distinct entities, dropped entities, rate years
    and whether the run produced nothing."""
    counts = dropped.agg(F.count(F.lit(1)).alias("n_dropped")).crossJoin(rates.agg(F.count(F.lit(1)).alias("n_rate_years")))
    return counts.select(F.lit(run.n_rows).cast("long").alias("n_rows"), F.lit(run.n_entities).cast("long").alias("n_entities"),
                         "n_dropped", "n_rate_years", F.lit(not run.written).alias("empty"))


def eur_latest_snapshot(report: DataFrame) -> DataFrame:
    """Per reported entity with any euro total: the latest such year and its
    euro total, dollar total and rate."""
    present = report.where(F.col("gdp_total_eur").isNotNull())
    row = F.struct("gdp_total_eur", "gdp_total_usd", "rate_usd_to_eur_avg")
    latest = present.groupBy(*REPORT_ENTITY).agg(F.max("year").alias("year"),
                                                 F.max_by(row, F.col("year")).alias("_r"))
    return latest.select(*REPORT_ENTITY, "year", "_r.gdp_total_eur", "_r.gdp_total_usd",
                         "_r.rate_usd_to_eur_avg")


def report_changes(old: DataFrame, new: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Every value that was added, removed or changed from the `old` report to
    the `new` one, one row per country, code, year and measure. Values within
    `rel_tol` of each other are equal, and so are nulls, in keys too."""
    measures = [c for c in REPORT_COLUMNS if c not in PANEL_KEYS]
    sides = [df.select(*PANEL_KEYS, *[F.col(m).alias(f"{side}_{m}") for m in measures]) for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*PANEL_KEYS).agg(
        *[F.max(f"{side}_{m}").alias(f"{side}_{m}") for side in ("old", "new") for m in measures])
    values = both.select(*PANEL_KEYS, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").alias("old_value"), F.col(f"new_{m}").alias("new_value")) for m in measures])))
    a, b = F.col("old_value"), F.col("new_value")
    change = (F.when(a.isNull() & b.isNotNull(), "added").when(a.isNotNull() & b.isNull(), "removed")
              .when(F.abs(a - b) > rel_tol * F.greatest(F.abs(a), F.abs(b)), "changed"))
    return values.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *PANEL_KEYS, "measure", "change", "old_value", "new_value")
