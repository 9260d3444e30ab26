"""From indicator pages to series, panels and feed diagnostics.

A series is (request_code, indicator_code). It may be fetched many times; the
chosen fetch is the one with a good page 1 that has the greatest page-1
fetched_at (ties: greatest fetch_id). Within a fetch the first observation per
year, by page then position, wins.

Shuffle plan: record rows are hash-partitioned once by fetch_id, which is
skew-free (a fetch is one entity, one indicator, one run, at most a few pages).
Page flags, per-fetch dedupe and the join to chosen fetches all reuse that
partitioning. Fetch choice runs on a one-row-per-fetch table with map-side
aggregation, so the hot all-areas entity, polled in every run, never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.clean import dedupe_first, drop_empty_rows, null_non_finite
from almanac.operators.joins import align_outer, nearest_merge
from almanac.operators.kpis import abs_change, cagr_attach, pct_change
from almanac.operators.quality import delay_seconds
from almanac.operators.sequence import previous_in_order
from almanac.schemas import REPORT_MEASURES
from almanac.sources import pages as P
from almanac.tables import materialize

SERIES = ("request_code", "indicator_code")
PANEL_KEYS = ("country", "countryiso3code", "year")


def report_catalog(catalog: DataFrame) -> DataFrame:
    """The report indicators: indicator_code and column_name."""
    return catalog.where(F.col("in_report")).select("indicator_code", "column_name")


def request_grid(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every series the report must read: each entity with each report indicator.

    The catalog side is the fixed list of report indicators (three rows), so
    broadcasting it is bounded; the output is the grid itself.
    """
    codes = entities.select(F.col("entity_code").alias("request_code"))
    return codes.crossJoin(F.broadcast(report_catalog(catalog)))


def fetches(rows: DataFrame) -> DataFrame:
    """One row per fetch with a good page 1: its series and page-1 fetched_at."""
    first = rows.where(F.col("page") == 1)
    return first.groupBy("fetch_id").agg(
        F.first("request_code").alias("request_code"),
        F.first("indicator_code").alias("indicator_code"),
        F.min("fetched_at").alias("p1_fetched_at"))


def chosen_fetches(fetch_table: DataFrame) -> DataFrame:
    """Per series, the fetch with the greatest (page-1 fetched_at, fetch_id)."""
    order = F.struct("p1_fetched_at", "fetch_id")
    return fetch_table.groupBy(*SERIES).agg(
        F.max_by("fetch_id", order).alias("fetch_id"),
        F.max("p1_fetched_at").alias("p1_fetched_at"))


def first_per_year(obs: DataFrame) -> DataFrame:
    """Per (fetch_id, year), the observation with the smallest (page, position).

    `obs` must carry `page`; rows stay clustered by fetch_id, so this
    aggregate adds no exchange.
    """
    return dedupe_first(obs, ["fetch_id", "year"], ["page", "position"])


class FeedSeries:
    """Shared intermediate frames of the feed, built lazily from a page table.

    All frames derive from one scan and parse of the pages: the parsed record
    rows, clustered by fetch_id, are saved once to the checkpoint folder and
    every branch (fetch choice, observations, failures) reads that copy. With
    `indicators` (indicator_code), only the pages of these are parsed.
    """

    def __init__(self, pages: DataFrame, indicators: DataFrame | None = None):
        self.pages = pages
        if indicators is not None:  # a fixed catalog
            pages = pages.join(F.broadcast(indicators.select("indicator_code")), "indicator_code", "left_semi")
        self.rows = materialize(P.observation_rows(pages))
        kept = self.rows.where(F.col("kept") & F.col("is_object") & F.col("year").isNotNull())
        self.obs = kept.select(*P.OBSERVATION_COLUMNS, "page")
        self.fetch_table = fetches(self.rows)
        self.chosen = chosen_fetches(self.fetch_table)

    def observations(self) -> DataFrame:
        return self.obs.select(*P.OBSERVATION_COLUMNS)

    def deduped(self) -> DataFrame:
        """First observation per (fetch_id, year) of every fetch."""
        return first_per_year(self.obs)

    def chosen_observations(self, deduped: bool = True) -> DataFrame:
        """Observations of each series' chosen fetch."""
        obs = self.deduped() if deduped else self.obs
        picked = self.chosen.select("fetch_id")
        return obs.join(picked, "fetch_id", "left_semi")

    def failed_series(self, catalog: DataFrame) -> DataFrame:
        """Report series without a chosen fetch or without observations, for
        every request_code seen in the pages."""
        requested = self.pages.select("request_code").distinct()
        expected = requested.crossJoin(F.broadcast(report_catalog(catalog).select("indicator_code")))
        with_obs = self.chosen_observations(deduped=False).select(*SERIES).distinct()
        return expected.join(with_obs, list(SERIES), "left_anti")

    def coverage(self, catalog: DataFrame) -> DataFrame:
        """First and last year with a value, and the count of such years, per
        report series with a chosen fetch (failed entities included)."""
        chosen = self.chosen.join(F.broadcast(report_catalog(catalog).select("indicator_code")),
                                  "indicator_code", "left_semi")
        obs = self.chosen_observations().where(F.col("value").isNotNull())
        stats = obs.groupBy(*SERIES).agg(F.min("year").alias("first_year"),
                                         F.max("year").alias("last_year"),
                                         F.count(F.lit(1)).alias("n_obs"))
        out = chosen.select(*SERIES).join(stats, list(SERIES), "left")
        return out.select(*SERIES, "first_year", "last_year",
                          F.coalesce("n_obs", F.lit(0)).alias("n_obs"))


def pivot_series(series_obs: DataFrame, columns, keys) -> DataFrame:
    """Wide panel from long observations with `column_name`: one measure column
    per name. With at most one row per series and key this is the full outer
    join of the series on `keys`, null keys matching, in a single aggregate."""
    aggs = [F.max(F.when(F.col("column_name") == name, F.col("value"))).alias(name) for name in columns]
    return series_obs.groupBy(*keys).agg(*aggs)


def build_panel(pages: DataFrame, catalog: DataFrame, feed: FeedSeries | None = None,
                on_missing: str = "drop_entity", keep_request_code: bool = False) -> DataFrame:
    """Pages to the clean wide panel of the three report measures, one row per
    (country, countryiso3code, year).

    With on_missing='drop_entity' an entity with any failed report series is
    left out entirely; with 'keep' a failed series only leaves its column null.
    """
    feed = feed or FeedSeries(pages, report_catalog(catalog))
    report = F.broadcast(report_catalog(catalog))
    obs = feed.chosen_observations().join(report, "indicator_code")
    if on_missing == "drop_entity":
        dropped = feed.failed_series(catalog).select("request_code").distinct()
        obs = obs.join(dropped, "request_code", "left_anti")
    elif on_missing != "keep":
        raise ValueError(f"unknown on_missing {on_missing!r}")
    wide = pivot_series(obs, REPORT_MEASURES, ["request_code", *PANEL_KEYS])
    wide = wide.where(F.col("country").isNotNull())
    extra = ["request_code"] if keep_request_code else []
    return drop_empty_rows(wide).select(*extra, *PANEL_KEYS, *REPORT_MEASURES)


def align_outer_series(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The three report series of each entity, full outer joined on
    (request_code, country, countryiso3code, year) with null matching null and
    repeated years multiplying; failed entities included, all-null rows kept."""
    feed = FeedSeries(pages, report_catalog(catalog))
    report = F.broadcast(report_catalog(catalog))
    obs = feed.chosen_observations(deduped=False).join(report, "indicator_code")
    keys = ["request_code", *PANEL_KEYS]
    frames = [obs.where(F.col("column_name") == m).select(*keys, F.col("value").alias(m))
              for m in REPORT_MEASURES]
    return align_outer(frames, keys).select(*keys, *REPORT_MEASURES)


def catalog_panel(pages: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Wide panel of every catalog indicator per (request_code, year); no
    entity is dropped. country is that of the first series in catalog order
    with a non-null country. `columns` are the catalog column names in order."""
    feed = FeedSeries(pages, catalog)
    ordered = catalog.select("indicator_code", "column_name",
                             F.monotonically_increasing_id().alias("_ord"))
    obs = feed.chosen_observations().join(F.broadcast(ordered), "indicator_code")
    aggs = [F.max(F.when(F.col("column_name") == name, F.col("value"))).alias(name) for name in columns]
    first_country = F.min(F.when(F.col("country").isNotNull(), F.struct("_ord", "country")))
    wide = obs.groupBy("request_code", "year").agg(first_country["country"].alias("country"), *aggs)
    return drop_empty_rows(wide, columns).select("request_code", "country", "year", *columns)


def combined_panel(pages: DataFrame, catalog: DataFrame, bulk: DataFrame, entities: DataFrame) -> DataFrame:
    """One panel from the feed and the clean `bulk` panel. Each report measure
    has the feed's value or else the bulk one, and `<measure>_source` tells
    which, so a failed series costs an entity nothing that the files know."""
    feed = catalog_panel(pages, catalog.where(F.col("column_name").isin(*REPORT_MEASURES)), list(REPORT_MEASURES))
    sides = [df.select(F.col(code).alias("entity_code"), "year", *[F.col(m).alias(f"_{side}_{m}") for m in REPORT_MEASURES])
             for side, df, code in (("feed", feed, "request_code"), ("bulk", bulk, "entity_code"))]
    # Either side has one row per entity and year at most.
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("entity_code", "year").agg(
        *[F.max(f"_{side}_{m}").alias(f"_{side}_{m}") for side in ("feed", "bulk") for m in REPORT_MEASURES])
    measures = [column for m in REPORT_MEASURES for column in (
        F.coalesce(f"_feed_{m}", f"_bulk_{m}").alias(m),
        F.when(F.col(f"_feed_{m}").isNotNull(), "feed").when(F.col(f"_bulk_{m}").isNotNull(), "bulk").alias(f"{m}_source"))]
    named = both.join(entities.select("entity_code", "entity_name"), "entity_code", "left")
    return drop_empty_rows(named.select("entity_code", "entity_name", "year", *measures))


def resume_requests(pages: DataFrame, catalog: DataFrame, entities: DataFrame, per_page: int = 1000) -> DataFrame:
    """What the next feed run has to request, one row per report series that is
    missing or was cut off.

    A series without usable data is read anew, from page 1 to an unknown last
    page. One whose chosen fetch misses announced pages goes on after the last
    kept page, with that fetch's page size, as another one would shift its records.
    """
    feed = FeedSeries(pages, report_catalog(catalog))
    first, usable = F.col("page") == 1, F.col("kept") & F.col("is_object") & F.col("year").isNotNull()
    state = feed.rows.groupBy("fetch_id").agg(
        F.first("request_code").alias("request_code"), F.first("indicator_code").alias("indicator_code"),
        F.min(F.when(first, F.col("fetched_at"))).alias("at"), F.min(F.when(first, F.col("page_id"))).alias("page_id"),
        F.coalesce(F.max(F.when(F.col("kept"), F.col("page"))), F.lit(0)).alias("kept"), F.max("announced").alias("announced"),
        F.coalesce(F.bool_or(usable), F.lit(False)).alias("usable")).where(F.col("at").isNotNull())
    latest = F.max_by(F.struct("fetch_id", "page_id", "kept", "announced", "usable"), F.struct("at", "fetch_id"))
    chosen = state.groupBy(*SERIES).agg(latest.alias("_last")).select(*SERIES, "_last.*").where("usable")
    sizes = pages.select("page_id", F.col("per_page").alias("_size"))
    known = request_grid(entities, catalog).select(*SERIES).join(chosen, list(SERIES), "left").join(sizes, "page_id", "left")
    again = F.col("fetch_id").isNull()
    return known.where(again | (F.col("kept") < F.col("announced"))).select(
        *SERIES, "fetch_id", F.when(again, 1).otherwise(F.col("kept") + 1).alias("from_page"), F.col("announced").alias("to_page"),
        F.when(again, per_page).otherwise(F.col("_size")).alias("per_page"))


def series_growth_long(pages: DataFrame, window: int = 25) -> DataFrame:
    """Per series of every indicator: the chosen fetch's yearly values (first
    per year, nulls dropped) with change, percent change and trailing growth."""
    feed = FeedSeries(pages)
    obs = feed.chosen_observations().where(F.col("value").isNotNull()).select(*SERIES, "year", "value")
    out = abs_change(obs, list(SERIES), "year", "value", "abs_change")
    out = pct_change(out, list(SERIES), "year", "value", "pct_change", fill=None)
    out = cagr_attach(out, list(SERIES), "year", "value", "cagr_25y", window)
    return out.select(*SERIES, "year", "value", "abs_change", "pct_change", "cagr_25y")


def value_revisions(pages: DataFrame) -> DataFrame:
    """Values that changed between consecutive fetches (by page-1 fetched_at,
    then fetch_id) of the same series; null equals null but not a number."""
    feed = FeedSeries(pages)
    # The all-areas series is fetched in every run, so the previous fetch is
    # found per series and day of page-1 fetch time, not per series alone.
    pairs = previous_in_order(feed.fetch_table, SERIES, ["p1_fetched_at", "fetch_id"], ["fetch_id"],
                              F.to_date("p1_fetched_at")).where(F.col("prev_fetch_id").isNotNull())
    dedup = feed.deduped().select("fetch_id", "year", "value")
    new = dedup.join(pairs.select("fetch_id", "prev_fetch_id", *SERIES), "fetch_id")
    old = dedup.select(F.col("fetch_id").alias("prev_fetch_id"), "year", F.col("value").alias("old_value"))
    both = new.join(old, ["prev_fetch_id", "year"])
    changed = both.where(~F.col("value").eqNullSafe(F.col("old_value")))
    return changed.select(*SERIES, "year", "fetch_id", "old_value", F.col("value").alias("new_value"))


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per fetch: rows, announced pages, kept pages and whether it is complete."""
    meta = P.page_meta(pages)
    good = meta.where("good").select("page_id", "fetch_id", "page", "pages_announced")
    flagged = P.kept_page_flags(good)
    per_fetch_pages = flagged.groupBy("fetch_id").agg(
        F.first("_announced").alias("pages_expected"),
        F.count(F.when(F.col("kept"), 1)).cast("int").alias("_kept"))
    totals = meta.groupBy("fetch_id").agg(
        F.first("request_code").alias("request_code"),
        F.first("indicator_code").alias("indicator_code"),
        F.min("fetched_at").alias("fetch_time"),
        F.count(F.lit(1)).alias("n_rows"))
    out = totals.join(per_fetch_pages, "fetch_id", "left")
    kept = F.when(F.col("pages_expected").isNull(), F.lit(0)).otherwise(F.coalesce("_kept", F.lit(0)))
    return out.select("fetch_id", "request_code", "indicator_code", "fetch_time", "n_rows",
                      "pages_expected", kept.alias("pages_kept"),
                      (kept == F.col("pages_expected")).alias("_complete")).select(
        "fetch_id", "request_code", "indicator_code", "fetch_time", "n_rows", "pages_expected",
        "pages_kept", F.coalesce("_complete", F.lit(False)).alias("complete"))


def failed_series_report(pages: DataFrame, catalog: DataFrame, entities: DataFrame, feed: FeedSeries | None = None) -> DataFrame:
    """Every expected report series that yielded no usable data, with the
    reason and the number of distinct fetches seen for it."""
    grid = request_grid(entities, catalog).select(*SERIES)
    seen = pages.groupBy(*SERIES).agg(F.countDistinct("fetch_id").alias("n_fetches"))
    feed = feed or FeedSeries(pages, report_catalog(catalog))
    chosen = feed.chosen.select(*SERIES, F.lit(True).alias("_has_fetch"))
    with_obs = feed.chosen_observations(deduped=False).select(*SERIES).distinct().withColumn(
        "_has_obs", F.lit(True))
    out = grid.join(seen, list(SERIES), "left").join(chosen, list(SERIES), "left").join(
        with_obs, list(SERIES), "left")
    reason = (F.when(F.col("n_fetches").isNull(), "not_fetched")
              .when(F.col("_has_fetch").isNull(), "no_good_first_page")
              .when(F.col("_has_obs").isNull(), "no_observation"))
    return out.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *SERIES, "reason", F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"))


def drop_failed_entities(pages: DataFrame, catalog: DataFrame, entities: DataFrame, feed: FeedSeries | None = None) -> DataFrame:
    """Entities with at least one failed report series and the sorted codes of
    those series (at most one per report indicator)."""
    failed = failed_series_report(pages, catalog, entities, feed)
    return failed.groupBy("request_code").agg(
        F.array_sort(F.collect_set("indicator_code")).alias("failed_indicators"))


def vintage_reconcile(panel_rows: DataFrame, pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each bulk value beside the feed's value in the fetch nearest to the time
    its file was loaded, so that later revisions don't pass for disagreements.

    One row per finite value of a report measure, file, entity and year.
    Candidates are all fetches of the series with a good page 1, by the time of
    that page; on equal distance the earlier one, then the smaller fetch_id.
    rel_diff is relative to the greater of the two values.
    """
    bulk = null_non_finite(panel_rows).dropDuplicates(["entity_code", "source_file", "year"])
    values = bulk.unpivot(["entity_code", "source_file", "loaded_at", "year"], list(REPORT_MEASURES), "measure", "bulk_value").where(
        F.col("bulk_value").isNotNull())
    measures = catalog.where(F.col("column_name").isin(*REPORT_MEASURES)).select("indicator_code", F.col("column_name").alias("measure"))
    feed = FeedSeries(pages, measures)
    fetched = feed.fetch_table.join(F.broadcast(measures), "indicator_code").select(
        F.col("request_code").alias("entity_code"), "measure", F.col("p1_fetched_at").alias("fetched_at"), "fetch_id")
    matched = nearest_merge(values, fetched, ["entity_code", "measure"], "loaded_at", "fetched_at", ["fetch_id"], F.to_date)
    found = matched.join(feed.deduped().select("fetch_id", "year", F.col("value").alias("feed_value")), ["fetch_id", "year"], "left")
    a, b = F.col("bulk_value"), F.col("feed_value")
    greater = F.greatest(F.abs(a), F.abs(b))
    return found.select("entity_code", "source_file", "year", "measure", "bulk_value", "fetch_id",
                        delay_seconds("fetched_at", "loaded_at").alias("gap_s"), "feed_value",
                        F.when(b.isNotNull(), F.when(greater == 0, 0.0).otherwise(F.abs(a - b) / greater)).alias("rel_diff"))
