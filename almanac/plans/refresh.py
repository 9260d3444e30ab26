"""Incremental refresh of the indicator report as new pages land.

Pages are processed in landing order (landed_at, then page_id). Each refresh
logs the newly landed pages, rebuilds only the entities they touch from all
pages landed so far, and replaces those entities' rows in the stored report.
A new year changes an entity's growth and rolling values, so an entity is
always replaced whole. The rates depend on the earliest panel year, so when
the rate table changes every row gets the new rates; rows of untouched
entities keep their stored values and KPIs, so their pages are not read again. The landing point reached is
saved after each refresh; a refresh that stops midway is simply repeated,
since each step overwrites what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.kpis import panel_kpis
from almanac.plans.feed import build_panel
from almanac.operators.currency import EUR_COLUMNS
from almanac.plans.report import REPORT_COLUMNS, REPORT_ENTITY, attach_rates, report_rates
from almanac.plans.store import KeyedStore, _exists
from almanac.schemas import INDICATOR_PAGES
from almanac.tables import materialize


class ReportRefresher:
    def __init__(self, spark: SparkSession, base: str, catalog: DataFrame, fx_pages: DataFrame,
                 as_of_year: int = 2027):
        self.spark = spark
        self.catalog = catalog
        self.fx_pages = fx_pages
        self.as_of_year = as_of_year
        self.landed = os.path.join(base, "landed_pages")
        self.point_path = os.path.join(base, "landing_point")
        self.rates_path = os.path.join(base, "rates")
        self.store = KeyedStore(spark, os.path.join(base, "report"), ["country", "countryiso3code", "year"],
                                [], bucket_by=["request_code"])

    def landing_point(self) -> tuple | None:
        """The (landed_at, page_id) of the last processed page, or None."""
        if not _exists(self.spark, os.path.join(self.point_path, "_SUCCESS")):
            return None
        row = self.spark.read.parquet(self.point_path).first()
        return None if row is None or row["page_id"] is None else (row["landed_at"], row["page_id"])

    def _after_point(self, pages: DataFrame) -> DataFrame:
        point = self.landing_point()
        if point is None:
            return pages
        at, pid = point
        return pages.where((F.col("landed_at") > F.lit(at)) |
                           ((F.col("landed_at") == F.lit(at)) & (F.col("page_id") > F.lit(pid))))

    def refresh(self, pages: DataFrame, upto: tuple | None = None) -> int:
        """Process the pages of `pages` landed after the saved point and up to
        `upto` (inclusive, or all). Returns the number of pages processed."""
        new = self._after_point(pages)
        if upto is not None:
            at, pid = upto
            new = new.where((F.col("landed_at") < F.lit(at)) |
                            ((F.col("landed_at") == F.lit(at)) & (F.col("page_id") <= F.lit(pid))))
        new = new.select(*INDICATOR_PAGES.fieldNames())
        point = new.agg(F.max_by(F.struct("landed_at", "page_id"), F.struct("landed_at", "page_id")).alias("p"),
                        F.count(F.lit(1)).alias("n")).first()
        if point["n"] == 0:
            return 0
        batch = f"{point['p']['landed_at'].isoformat()}-{point['p']['page_id']}".replace(":", "")
        new.write.mode("overwrite").parquet(os.path.join(self.landed, f"batch={batch}"))
        all_pages = self.spark.read.schema(INDICATOR_PAGES).parquet(self.landed)
        touched = new.select("request_code").distinct()
        self._update(all_pages, touched)
        self.spark.createDataFrame([(point["p"]["landed_at"], point["p"]["page_id"])],
                                   "landed_at timestamp_ntz, page_id bigint").write.mode("overwrite").parquet(
            self.point_path)
        return point["n"]

    @staticmethod
    def _rows(panel: DataFrame, rates: DataFrame) -> DataFrame:
        kpis = panel_kpis(panel, list(REPORT_ENTITY))
        return attach_rates(kpis, rates).select("request_code", *REPORT_COLUMNS)

    @staticmethod
    def _repriced(stored: DataFrame, rates: DataFrame) -> DataFrame:
        """Stored rows with new rates: panel values and KPIs do not depend on
        the rates, so only the rate and euro columns are computed again."""
        unpriced = stored.drop("rate_usd_to_eur_avg", *EUR_COLUMNS.values())
        return attach_rates(unpriced, rates).select("request_code", *REPORT_COLUMNS)

    def _update(self, all_pages: DataFrame, touched: DataFrame) -> None:
        touched_pages = all_pages.join(touched, "request_code", "left_semi")
        # Parsed once per refresh: the rate horizon and the new rows read it.
        partial = materialize(build_panel(touched_pages, self.catalog, keep_request_code=True),
                              "refresh_panel")
        kept = None
        if self.store.exists():
            kept = self.store.read().join(touched, "request_code", "left_anti")
            years = kept.select("year").unionByName(partial.select("year"))
        else:
            years = partial.select("year")
        rates = report_rates(self.fx_pages, years, self.as_of_year)
        rates_changed = True
        if _exists(self.spark, os.path.join(self.rates_path, "_SUCCESS")):
            old = self.spark.read.parquet(self.rates_path)
            rates_changed = old.exceptAll(rates).count() > 0 or rates.exceptAll(old).count() > 0
        if rates_changed:
            # The rates read the stored report, which is about to be replaced:
            # stage them first. Untouched entities keep their stored values
            # and KPIs and only get the new rates.
            staged = self.rates_path + "_next"
            rates.write.mode("overwrite").parquet(staged)
            rates = self.spark.read.parquet(staged)
            rows = self._rows(partial, rates)
            if kept is not None:
                rows = rows.unionByName(self._repriced(kept, rates))
            self.store.overwrite(rows)
            rates.write.mode("overwrite").parquet(self.rates_path)
        else:
            self.store.replace_groups(self._rows(partial, rates), ["request_code"], touched)

    def report(self) -> DataFrame:
        return self.store.read().select(*REPORT_COLUMNS)
