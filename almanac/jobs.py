"""Ready-made jobs: each function takes a SparkSession and the folder holding
the raw tables and returns the result DataFrame of one query, lazily.

These are the entry points a scheduler or notebook calls; each one states in
its docstring what it returns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac import tables
from almanac.operators import clean, currency, joins, kpis, quality, regions, reports, series
from almanac.operators.currency import EUR_COLUMNS
from almanac.plans import feed as feedplan
from almanac.plans import landing
from almanac.plans import report as reportplan
from almanac.schemas import REPORT_MEASURES
from almanac.sources import fx, pages as P, sinks

ENTITY = "entity_code"
KPI_OUTPUT = ("entity_code", "entity_name", "year", *REPORT_MEASURES, *kpis.KPI_COLUMNS)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def _clean(spark, root) -> DataFrame:
    return clean.clean_panel(_t(spark, root, "panel_rows"))


def _kpi_panel(spark, root) -> DataFrame:
    return kpis.panel_kpis(_clean(spark, root), ENTITY).select(*KPI_OUTPUT)


def _non_aggregate(spark, root) -> DataFrame:
    return _t(spark, root, "entities").where(F.col("kind") != "aggregate").select("entity_code", "entity_name")


def _quotes(spark, root) -> DataFrame:
    return fx.clean_rates(fx.fx_flatten(_t(spark, root, "fx_pages")))


def _pages(spark, root) -> DataFrame:
    return _t(spark, root, "indicator_pages")


def _catalog(spark, root) -> DataFrame:
    return _t(spark, root, "indicator_catalog")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint
    folder; a local temporary folder only when the session names none."""
    base = tables.checkpoint_dir(spark)
    if not base:
        import tempfile
        base = tempfile.mkdtemp(prefix="almanac-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


# ---- bulk panel -----------------------------------------------------------

def clean_panel(spark, root):
    """One row per entity and year of the bulk panel: newest file wins, NaN
    and infinities null, rows without any measure dropped."""
    return _clean(spark, root)


def drop_empty_rows(spark, root):
    """Bulk panel rows that have at least one measure (NaN counts as missing)."""
    return clean.drop_empty_rows(_t(spark, root, "panel_rows"))


def null_non_finite(spark, root):
    """Bulk panel rows with NaN and infinities replaced by null."""
    return clean.null_non_finite(_t(spark, root, "panel_rows"))


def derive_total(spark, root):
    """Total output per clean panel row."""
    out = kpis.derive_total(_clean(spark, root))
    return out.select(ENTITY, "year", "population", "gdp_per_capita_usd", "gdp_total_usd")


def panel_kpis(spark, root):
    """The clean panel with the nine KPIs, per entity_code."""
    return _kpi_panel(spark, root)


def abs_change(spark, root):
    """Change of population and output per resident from the previous row."""
    df = kpis.abs_change(_clean(spark, root), ENTITY, "year", "population", "pop_abs_change")
    df = kpis.abs_change(df, ENTITY, "year", "gdp_per_capita_usd", "gdp_pc_abs_change_usd")
    return df.select(ENTITY, "year", "pop_abs_change", "gdp_pc_abs_change_usd")


def _pct(spark, root, fill):
    df = kpis.pct_change(_clean(spark, root), ENTITY, "year", "population", "pop_pct_change", fill)
    df = kpis.pct_change(df, ENTITY, "year", "gdp_per_capita_usd", "gdp_pc_pct_change", fill)
    return df.select(ENTITY, "year", "pop_pct_change", "gdp_pc_pct_change")


def pct_change(spark, root):
    """Percent change from the previous row, carrying values over nulls."""
    return _pct(spark, root, "forward")


def pct_change_no_fill(spark, root):
    """Percent change from the previous row without carrying values."""
    return _pct(spark, root, None)


def cagr_summary(spark, root):
    """One trailing 25-value growth rate per entity and measure, with counts."""
    return kpis.cagr_summary(
        _clean(spark, root), ENTITY, "year",
        {"population": "pop_cagr_25y", "gdp_per_capita_usd": "gdp_pc_cagr_25y"},
        counts={"population": "n_pop", "gdp_per_capita_usd": "n_gdp_pc"},
    ).select(ENTITY, "pop_cagr_25y", "gdp_pc_cagr_25y", "n_pop", "n_gdp_pc")


def cagr_attach(spark, root):
    """Each entity's trailing growth repeated on all its rows."""
    df = kpis.cagr_attach(_clean(spark, root), ENTITY, "year", "population", "pop_cagr_25y")
    df = kpis.cagr_attach(df, ENTITY, "year", "gdp_per_capita_usd", "gdp_pc_cagr_25y")
    return df.select(ENTITY, "year", "pop_cagr_25y", "gdp_pc_cagr_25y")


def rolling_mean(spark, root):
    """Five-row trailing mean of inflation."""
    df = kpis.rolling_mean(_clean(spark, root), ENTITY, "year", "inflation_pct", "inflation_ma_5y")
    return df.select(ENTITY, "year", "inflation_ma_5y")


def rolling_compound(spark, root):
    """Inflation compounded over the last five rows."""
    df = kpis.rolling_compound(_clean(spark, root), ENTITY, "year", "inflation_pct", "inflation_cum_5y")
    return df.select(ENTITY, "year", "inflation_cum_5y")


def kpis_by_name(spark, root):
    """The nine KPIs grouped by the entity name as written."""
    df = _clean(spark, root).where(F.col("entity_name").isNotNull())
    out = kpis.panel_kpis(df, "entity_name", ["year", ENTITY])
    return out.select("entity_name", ENTITY, "year", *kpis.KPI_COLUMNS)


def series_gaps(spark, root):
    """Rows whose previous row is more than one year earlier."""
    return quality.series_gaps(_clean(spark, root))


def duplicate_keys(spark, root):
    """Entity-years delivered more than once and whether the copies disagree."""
    return quality.duplicate_keys(_t(spark, root, "panel_rows"))


def name_variants(spark, root):
    """Entities whose name is written in more than one way."""
    return quality.name_variants(_t(spark, root, "panel_rows"))


def year_coverage(spark, root):
    """Entities reporting each measure per year of the clean panel."""
    return quality.year_coverage(_clean(spark, root))


def panel_bulk_merge(spark, root):
    """The bulk files merged into a stored panel keyed by entity and year, newest
    file winning, values as stored."""
    store = landing.bulk_panel_store(spark, work_dir(spark, "bulk_panel"))
    landing.load_bulk_panel(spark.read.parquet(tables.table_path(root, "panel_rows")), store)
    return store.read()


def sort_panel(spark, root):
    """The KPI panel in entity_code then year order."""
    return _kpi_panel(spark, root).orderBy(ENTITY, "year")


def csv_sink(spark, root):
    """The KPI panel written as one sorted CSV file and read back."""
    df = _kpi_panel(spark, root)
    path = work_dir(spark, "kpi_panel_csv")
    sinks.write_single_csv(df, path, [ENTITY, "year"])
    return sinks.read_csv(spark, path, df.schema)


def latest_snapshot(spark, root):
    """Latest value and its year of each headline measure per entity."""
    df = kpis.derive_total(_clean(spark, root))
    out = reports.latest_snapshot(df, ENTITY, "year",
                                  ["population", "gdp_total_usd", "gdp_per_capita_usd", "inflation_pct"])
    return out.select(ENTITY, "population", "population_year", "gdp_total_usd", "gdp_total_usd_year",
                      "gdp_per_capita_usd", "gdp_per_capita_usd_year", "inflation_pct", "inflation_pct_year")


def _leader_input(spark, root):
    df = kpis.derive_total(_clean(spark, root))
    return df.join(_non_aggregate(spark, root).select(ENTITY), ENTITY, "left_semi")


LEADER_MEASURES = ["population", "gdp_total_usd", "gdp_per_capita_usd", "inflation_pct"]


def period_leaders(spark, root):
    """Per year and measure, the non-aggregate entities with the greatest value."""
    return reports.period_leaders(_leader_input(spark, root), ENTITY, "year", LEADER_MEASURES)


def leaders_last_n(spark, root):
    """Yearly leaders limited to the five latest years of the panel."""
    return reports.period_leaders(_leader_input(spark, root), ENTITY, "year", LEADER_MEASURES, last_n=5)


def cross_section(spark, root):
    """Output per resident of every non-aggregate entity in the latest year with data."""
    ents = _non_aggregate(spark, root)
    df = _clean(spark, root).drop("entity_name").join(ents, ENTITY)
    out = reports.cross_section(df, ENTITY, "year", "gdp_per_capita_usd")
    return out.select(ENTITY, "entity_name", "year", "gdp_per_capita_usd")


def growth_top_k(spark, root):
    """The ten non-aggregate entities with the fastest long-run growth of output
    per resident, ties at the boundary included."""
    summary = cagr_summary(spark, root).where(F.col("gdp_pc_cagr_25y").isNotNull())
    kept = summary.join(_non_aggregate(spark, root).select(ENTITY), ENTITY, "left_semi")
    out = reports.top_k(kept, "gdp_pc_cagr_25y", 10)
    return out.select(ENTITY, "gdp_pc_cagr_25y", "n_gdp_pc", "rank")


def entity_series(spark, root):
    """KPI rows of the aggregate entities for 2000 to 2020."""
    aggregates = _t(spark, root, "entities").where(F.col("kind") == "aggregate").select(ENTITY)
    return reports.entity_series(_kpi_panel(spark, root), ENTITY, aggregates, "year", 2000, 2020)


def cross_section_quantiles(spark, root):
    """Approximate quartiles of output per resident across entities per year."""
    return reports.quantiles(_clean(spark, root), "year", "gdp_per_capita_usd",
                             {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def continuous_panel(spark, root):
    """The clean panel with a row for every year and inner gaps interpolated."""
    return series.fill_gaps(_clean(spark, root), ENTITY, "year", REPORT_MEASURES)


def growth_forecast(spark, root, last_year: int = 2020, horizon: int = 5):
    """Population and output per resident after `last_year`, from earlier values alone."""
    return series.growth_forecast(_clean(spark, root), ENTITY, "year", ["population", "gdp_per_capita_usd"], last_year, horizon)


def _grouped(spark, root, df):
    """Rows of `df` of countries and regions, with the country of each region."""
    members = _t(spark, root, "entities").where(F.col("kind") != "aggregate").select(ENTITY, "parent_code")
    return df.join(members, ENTITY)


def growth_contributions(spark, root):
    """What each region adds to its country's growth in output, and each country to that of all."""
    rows = _grouped(spark, root, kpis.derive_total(_clean(spark, root)))
    return regions.growth_contributions(rows, ENTITY, "year", "parent_code", "population", "gdp_per_capita_usd", "gdp_total_usd")


def regional_disparities(spark, root):
    """How unequal output per resident is among a country's regions, and among countries, by year."""
    rows = _clean(spark, root).where(F.col("gdp_per_capita_usd").isNotNull() & (F.col("population") > 0))
    return regions.disparities(_grouped(spark, root, rows), ["parent_code", "year"], "gdp_per_capita_usd", "population")


def structural_groups(spark, root, k: int = 4):
    """Countries and regions grouped by their latest total output and output per resident."""
    latest = latest_snapshot(spark, root).where((F.col("gdp_total_usd") > 0) & (F.col("gdp_per_capita_usd") > 0))
    return regions.similar_entities(_grouped(spark, root, latest), ENTITY, ["gdp_total_usd", "gdp_per_capita_usd"], k)


# ---- exchange rates --------------------------------------------------------

def fx_flatten(spark, root):
    """One row per rates entry of every good exchange-rate response."""
    return fx.fx_flatten(_t(spark, root, "fx_pages"))


def clean_rates(spark, root):
    """Typed daily quotes with a usable EUR rate."""
    return _quotes(spark, root).drop("rate_text")


def fx_quote_ingest(spark, root):
    """Daily quotes landed from the exchange-rate responses as a table, beside the
    quarantine of unusable responses and entries."""
    path = work_dir(spark, "quotes")
    landing.land_quotes(_t(spark, root, "fx_pages"), path)
    return spark.read.parquet(f"{path}/quotes")


def annual_mean(spark, root):
    """Mean rate, quote count and date range per calendar year."""
    return currency.annual_mean(_quotes(spark, root))


def annual_rates(spark, root):
    """Mean USD to EUR rate per calendar year."""
    return reportplan.annual_rates(_t(spark, root, "fx_pages"))


def fx_quarantine(spark, root):
    """Exchange-rate responses and entries that give no quote, with the reason."""
    return fx.fx_quarantine(_t(spark, root, "fx_pages"))


def fx_coverage(spark, root):
    """Per request year: rows, whether usable, quotes and their date range."""
    fxp = _t(spark, root, "fx_pages")
    return quality.fx_coverage(fx.parse_fx_pages(fxp), fx.clean_rates(fx.fx_flatten(fxp)))


def latest_n_periods(spark, root):
    """The ten latest request years that returned quotes."""
    return currency.latest_n_periods(_quotes(spark, root), 10, 2027)


def missing_quote_days(spark, root):
    """Weekdays in the quoted period without a usable quote."""
    return quality.missing_quote_days(_quotes(spark, root))


def nearest_join(spark, root):
    """Each clean panel row with the rate of its year or the nearest year."""
    rates = annual_rates(spark, root)
    out = joins.nearest_join(_clean(spark, root), rates)
    return out.select(ENTITY, "year", "rate_year", "rate_usd_to_eur_avg")


def convert_currency(spark, root):
    """Output per resident, total output and its change in euros."""
    out = reportplan.attach_rates(_kpi_panel(spark, root), annual_rates(spark, root))
    return out.select(ENTITY, "year", "rate_usd_to_eur_avg", *EUR_COLUMNS.values())


def missing_rates(spark, root, kept_fx_page_ids: list[int] | None = None):
    """Clean panel rows with euro values; all rows stay, with nulls, when the
    chosen exchange-rate responses give no rate."""
    fxp = _t(spark, root, "fx_pages")
    if kept_fx_page_ids is not None:
        fxp = fxp.where(F.col("fx_page_id").isin(kept_fx_page_ids))
    panel = kpis.derive_total(_clean(spark, root))
    out = reportplan.attach_rates(panel, reportplan.annual_rates(fxp))
    return out.select(ENTITY, "year", "gdp_per_capita_usd", "gdp_total_usd", "rate_usd_to_eur_avg",
                      "gdp_per_capita_eur", "gdp_total_eur")


# ---- indicator pages -------------------------------------------------------

def request_grid(spark, root):
    """Every entity paired with every report indicator."""
    return feedplan.request_grid(_t(spark, root, "entities"), _catalog(spark, root))


def observation_ingest(spark, root):
    """Typed observations of the kept pages of every fetch, landed as a table
    beside the quarantine of what can't be read."""
    path = work_dir(spark, "observations")
    landing.land_observations(_pages(spark, root), path)
    return spark.read.parquet(f"{path}/observations")


def page_unwrap(spark, root):
    """Record items of every good page as compact JSON."""
    return P.page_unwrap(_pages(spark, root))


def record_flatten(spark, root):
    """The four report fields of every record object, as text."""
    return P.record_flatten(_pages(spark, root))


def parse_period(spark, root):
    """Records whose date is a whole year, with the year."""
    return P.parse_period(P.record_flatten(_pages(spark, root)))


def coerce_numeric(spark, root):
    """Every record's value text and its plain-number reading."""
    return P.coerce_numeric(P.record_flatten(_pages(spark, root)))


def page_quarantine(spark, root):
    """Unusable page responses with the reason."""
    return P.page_quarantine(_pages(spark, root))


def record_quarantine(spark, root):
    """Record items of good pages that give no observation, with the reason."""
    return P.record_quarantine(_pages(spark, root))


def dedupe_by_key(spark, root):
    """First observation per fetch and year."""
    feed = feedplan.FeedSeries(_pages(spark, root))
    return feed.deduped().select("fetch_id", "year", "page_id", "position", "value")


def build_panel(spark, root):
    """The clean wide panel of the three report measures built from pages."""
    return feedplan.build_panel(_pages(spark, root), _catalog(spark, root))


def failed_series(spark, root):
    """Expected report series without usable data, with the reason."""
    return feedplan.failed_series_report(_pages(spark, root), _catalog(spark, root), _t(spark, root, "entities"))


def drop_failed_entities(spark, root):
    """Entities left out of the report and their failed indicators."""
    return feedplan.drop_failed_entities(_pages(spark, root), _catalog(spark, root), _t(spark, root, "entities"))


def coverage(spark, root):
    """First year, last year and value count per report series."""
    catalog = _catalog(spark, root)
    return feedplan.FeedSeries(_pages(spark, root), feedplan.report_catalog(catalog)).coverage(catalog)


def align_outer(spark, root):
    """The three report series of each entity, full outer joined, duplicates multiplying."""
    return feedplan.align_outer_series(_pages(spark, root), _catalog(spark, root))


def catalog_panel(spark, root):
    """Wide panel of every catalog indicator per entity and year."""
    catalog = _catalog(spark, root)
    # The catalog is a fixed list of indicators; its column names are control
    # values that shape the output schema.
    columns = [r["column_name"] for r in catalog.select("column_name").collect()]
    return feedplan.catalog_panel(_pages(spark, root), catalog, columns)


def series_growth_long(spark, root):
    """Changes and trailing growth of every series of every indicator."""
    return feedplan.series_growth_long(_pages(spark, root))


def suspect_values(spark, root):
    """Values of the feed far outside their own series, such as a slipped decimal point."""
    keys = list(feedplan.SERIES)
    values = feedplan.FeedSeries(_pages(spark, root)).chosen_observations().where(F.col("value").isNotNull())
    return series.suspect_values(values.select(*keys, "year", "value"), keys, "year")


def constant_price_output(spark, root, base_year: int = 2015):
    """Total output in prices of one year, per resident too, and the price level against that year."""
    catalog = _catalog(spark, root).where(F.col("column_name").isin("population", "gdp_per_capita_usd", "gdp_growth_pct"))
    panel = feedplan.catalog_panel(_pages(spark, root), catalog, ["population", "gdp_per_capita_usd", "gdp_growth_pct"])
    panel = tables.materialize(kpis.derive_total(panel, out="nominal_usd").drop("country"), "panel")
    real = series.constant_prices(panel, "request_code", "year", "nominal_usd", "gdp_growth_pct", base_year)
    out = real.withColumnRenamed("real", "real_usd").join(panel, ["request_code", "year"], "left")
    return out.select("request_code", "year", "nominal_usd", "real_usd",
                      F.try_divide("real_usd", "population").alias("real_per_capita_usd"),
                      F.try_divide(100 * F.col("nominal_usd"), F.col("real_usd")).alias("price_level"))


def combined_panel(spark, root):
    """One panel from the feed and the bulk files, with the source of each value."""
    return feedplan.combined_panel(_pages(spark, root), _catalog(spark, root), _clean(spark, root), _t(spark, root, "entities"))


def resume_requests(spark, root):
    """Pages still to be requested for report series that are missing or were cut off."""
    return feedplan.resume_requests(_pages(spark, root), _catalog(spark, root), _t(spark, root, "entities"))


def value_revisions(spark, root):
    """Values changed between consecutive fetches of a series."""
    return feedplan.value_revisions(_pages(spark, root))


def page_completeness(spark, root):
    """Announced and kept pages per fetch."""
    return feedplan.page_completeness(_pages(spark, root))


def late_arrivals(spark, root):
    """How late pages land after fetch, per indicator and fetch day."""
    return quality.late_arrivals(_pages(spark, root))


def fetch_failure_rates(spark, root):
    """Daily share of unusable page responses per indicator."""
    return quality.fetch_failure_rates(P.page_meta(_pages(spark, root)))


def retry_outcomes(spark, root):
    """Per page request that failed at least once: attempts and recovery."""
    return quality.retry_outcomes(P.page_meta(_pages(spark, root)))


def approx_reporters_per_year(spark, root):
    """Distinct reporting entities per indicator and year."""
    obs = P.observations(P.observation_rows(_pages(spark, root))).where(F.col("value").isNotNull())
    return obs.groupBy("indicator_code", "year").agg(
        F.count_distinct("request_code").alias("reporters"))


def rate_horizon(spark, root):
    """Earliest panel year and the number of rate years to ask for."""
    return currency.rate_horizon(build_panel(spark, root), 2027)


def union_panels(spark, root):
    """The page-built and bulk panels stacked, each row tagged with its source."""
    feed_rows = build_panel(spark, root).select(
        F.lit("pages").alias("source"), F.col("countryiso3code").alias(ENTITY),
        F.col("country").alias("entity_name"), "year", *REPORT_MEASURES)
    bulk = _clean(spark, root).withColumn("source", F.lit("bulk"))
    return joins.union_panels([feed_rows, bulk]).select(
        "source", ENTITY, "entity_name", "year", *REPORT_MEASURES)


def source_reconcile(spark, root, rel_tol: float = 1e-6):
    """Feed and bulk values per entity and year, with the count of measures
    that disagree."""
    feed_rows = build_panel(spark, root).select(
        F.col("countryiso3code").alias("_f_code"), F.col("year").alias("_f_year"), "country",
        *[F.col(m).alias(f"feed_{m}") for m in REPORT_MEASURES], F.lit(True).alias("_f"))
    bulk = _clean(spark, root).select(
        F.col(ENTITY).alias("_b_code"), F.col("year").alias("_b_year"),
        *[F.col(m).alias(f"bulk_{m}") for m in REPORT_MEASURES], F.lit(True).alias("_b"))
    cond = (feed_rows["_f_code"] == bulk["_b_code"]) & (feed_rows["_f_year"] == bulk["_b_year"])
    both = feed_rows.join(bulk, cond, "full")
    side = (F.when(F.col("_f") & F.col("_b"), "both").when(F.col("_f"), "feed").otherwise("bulk"))

    def differs(m):
        a, b = F.col(f"feed_{m}"), F.col(f"bulk_{m}")
        close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
        agree = (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)
        return F.when(F.coalesce(agree, F.lit(False)), 0).otherwise(1)

    n_diff = differs(REPORT_MEASURES[0]) + differs(REPORT_MEASURES[1]) + differs(REPORT_MEASURES[2])
    out = both.select(
        F.coalesce("_f_code", "_b_code").alias(ENTITY), F.coalesce("_f_year", "_b_year").alias("year"),
        "country", side.alias("side"), *[F.col(f"{s}_{m}") for m in REPORT_MEASURES for s in ("feed", "bulk")],
        n_diff.alias("_n"))
    return out.select(ENTITY, "year", "country", "side",
                      F.when(F.col("side") == "both", F.col("_n")).cast("int").alias("n_diff"),
                      *[f"{s}_{m}" for m in REPORT_MEASURES for s in ("feed", "bulk")])


# ---- the report ------------------------------------------------------------

def _report(spark, root):
    return reportplan.indicator_report(_pages(spark, root), _catalog(spark, root), _t(spark, root, "fx_pages"))


def _report_run(spark, root, feed=None):
    return reportplan.run_indicator_report(_pages(spark, root), _catalog(spark, root), _t(spark, root, "fx_pages"),
                                           work_dir(spark, "indicator_report"), feed=feed)


def indicator_report(spark, root):
    """The 19-column entity-year report with KPIs and euro values, also written
    as one CSV together with the coverage of its series."""
    return _report_run(spark, root).report


def report_changes(spark, root, since: str = "2026-12-01 00:00:00"):
    """What the report of all pages changes in the one of the pages landed before `since`."""
    pages, catalog, rates = _pages(spark, root), _catalog(spark, root), _t(spark, root, "fx_pages")
    published = reportplan.indicator_report(pages.where(F.col("landed_at") < F.lit(since).cast("timestamp_ntz")), catalog, rates)
    return reportplan.report_changes(published, reportplan.indicator_report(pages, catalog, rates))


def select_currency(spark, root, currency_code: str = "EUR"):
    """The report's money measures in one currency under neutral names."""
    return reports.select_currency(_report(spark, root), ["country", "countryiso3code", "year"], currency_code)


def eur_latest_snapshot(spark, root):
    """Latest euro total output per reported entity with its dollar value."""
    return reportplan.eur_latest_snapshot(_report(spark, root))


def run_summary(spark, root):
    """Row, entity, dropped-entity and rate-year counts of a report run, from
    one parse of the feed."""
    feed = feedplan.FeedSeries(_pages(spark, root), feedplan.report_catalog(_catalog(spark, root)))
    dropped = feedplan.drop_failed_entities(_pages(spark, root), _catalog(spark, root), _t(spark, root, "entities"), feed)
    return reportplan.run_summary(_report_run(spark, root, feed), dropped, annual_rates(spark, root))


def vintage_reconcile(spark, root):
    """Bulk values beside the feed as it was fetched nearest to their load time."""
    return feedplan.vintage_reconcile(_t(spark, root, "panel_rows"), _pages(spark, root), _catalog(spark, root))


def observation_upsert(spark, root):
    """The kept store of the newest value per entity, indicator and year,
    after merging every fetch into it."""
    from almanac.streaming import feeds
    feed = feedplan.FeedSeries(_pages(spark, root))
    obs = feed.deduped().join(
        feed.fetch_table.select("fetch_id", F.col("p1_fetched_at").alias("fetch_time")), "fetch_id")
    store = feeds.observation_store(spark, work_dir(spark, "observation_store"))
    store.upsert(feeds.upsert_candidates(obs))
    return feeds.upserted(store)
