"""Reference SQL (DuckDB dialect) for the report and the queries built on
it, over the raw tables registered as views under their names."""

from almanac.oracles_base import CLEAN_PANEL_SQL, CLEAN_RATES_SQL, KPI_SELECT, kpi_sql
from almanac.plans.feed_sql import BUILD_PANEL_SQL, CHOSEN_SQL, DEDUPED_SQL, OBSERVATIONS_SQL

# Annual rates from the N newest request years with a quote, N counted back
# from 2027 to the earliest panel year.
REPORT_RATES_SQL = f"""
WITH q AS ({CLEAN_RATES_SQL}),
y AS (SELECT request_year FROM q WHERE request_year BETWEEN 1960 AND 2027 GROUP BY request_year),
r AS (SELECT request_year, row_number() OVER (ORDER BY request_year DESC) AS rk FROM y),
h AS (SELECT 2027 - min(year) + 1 AS n FROM ({BUILD_PANEL_SQL}))
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(rate_dec) AS DOUBLE) / count(*) AS rate_usd_to_eur_avg
FROM q WHERE request_year IN (SELECT request_year FROM r, h WHERE rk <= h.n)
GROUP BY 1
"""

INDICATOR_REPORT_SQL = f"""
WITH k AS (
  SELECT country, countryiso3code, year, population, gdp_per_capita_usd, inflation_pct, {KPI_SELECT}
  FROM ({kpi_sql("country, countryiso3code", "year", BUILD_PANEL_SQL)})),
r AS ({REPORT_RATES_SQL}),
m AS (SELECT k.country, k.countryiso3code, k.year, arg_min(r.year, (abs(k.year - r.year), r.year)) AS rate_year
      FROM k LEFT JOIN r ON true GROUP BY 1, 2, 3)
SELECT k.*, r.rate_usd_to_eur_avg,
       k.gdp_per_capita_usd * r.rate_usd_to_eur_avg AS gdp_per_capita_eur,
       k.gdp_total_usd * r.rate_usd_to_eur_avg AS gdp_total_eur,
       k.gdp_pc_abs_change_usd * r.rate_usd_to_eur_avg AS gdp_pc_abs_change_eur
FROM k JOIN m ON k.country = m.country AND k.countryiso3code = m.countryiso3code AND k.year = m.year
LEFT JOIN r ON m.rate_year = r.year
"""

SELECT_CURRENCY_SQL = f"""
SELECT country, countryiso3code, year, 'EUR' AS currency, gdp_per_capita_eur AS gdp_per_capita,
       gdp_total_eur AS gdp_total, gdp_pc_abs_change_eur AS gdp_pc_abs_change
FROM ({INDICATOR_REPORT_SQL})
"""

EUR_LATEST_SNAPSHOT_SQL = f"""
SELECT country, countryiso3code, year, gdp_total_eur, gdp_total_usd, rate_usd_to_eur_avg
FROM (SELECT *, row_number() OVER (PARTITION BY country, countryiso3code ORDER BY year DESC) AS rk
      FROM ({INDICATOR_REPORT_SQL}) WHERE gdp_total_eur IS NOT NULL)
WHERE rk = 1
"""

UNION_PANELS_SQL = f"""
SELECT 'pages' AS source, countryiso3code AS entity_code, country AS entity_name, year,
       population, gdp_per_capita_usd, inflation_pct FROM ({BUILD_PANEL_SQL})
UNION ALL
SELECT 'bulk', entity_code, entity_name, year, population, gdp_per_capita_usd, inflation_pct FROM ({CLEAN_PANEL_SQL})
"""

SOURCE_RECONCILE_SQL = f"""
WITH f AS ({BUILD_PANEL_SQL}), b AS ({CLEAN_PANEL_SQL}),
j AS (SELECT coalesce(f.countryiso3code, b.entity_code) AS entity_code, coalesce(f.year, b.year) AS year,
             f.country, CASE WHEN f.year IS NOT NULL AND b.year IS NOT NULL THEN 'both'
                             WHEN f.year IS NOT NULL THEN 'feed' ELSE 'bulk' END AS side,
             f.population AS feed_population, b.population AS bulk_population,
             f.gdp_per_capita_usd AS feed_gdp_per_capita_usd, b.gdp_per_capita_usd AS bulk_gdp_per_capita_usd,
             f.inflation_pct AS feed_inflation_pct, b.inflation_pct AS bulk_inflation_pct
      FROM f FULL JOIN b ON f.countryiso3code = b.entity_code AND f.year = b.year)
SELECT entity_code, year, country, side,
  CASE WHEN side = 'both' THEN CAST(
    (CASE WHEN (feed_population IS NULL AND bulk_population IS NULL) OR
               abs(feed_population - bulk_population) <= 1e-6 * greatest(abs(feed_population), abs(bulk_population))
          THEN 0 ELSE 1 END) +
    (CASE WHEN (feed_gdp_per_capita_usd IS NULL AND bulk_gdp_per_capita_usd IS NULL) OR
               abs(feed_gdp_per_capita_usd - bulk_gdp_per_capita_usd)
                 <= 1e-6 * greatest(abs(feed_gdp_per_capita_usd), abs(bulk_gdp_per_capita_usd))
          THEN 0 ELSE 1 END) +
    (CASE WHEN (feed_inflation_pct IS NULL AND bulk_inflation_pct IS NULL) OR
               abs(feed_inflation_pct - bulk_inflation_pct) <= 1e-6 * greatest(abs(feed_inflation_pct), abs(bulk_inflation_pct))
          THEN 0 ELSE 1 END) AS INTEGER) END AS n_diff,
  feed_population, bulk_population, feed_gdp_per_capita_usd, bulk_gdp_per_capita_usd,
  feed_inflation_pct, bulk_inflation_pct
FROM j
"""

ALIGN_OUTER_SQL = f"""
WITH o AS (
  SELECT o.request_code, o.country, o.countryiso3code, o.year, o.value, c.column_name
  FROM ({OBSERVATIONS_SQL}) o JOIN indicator_catalog c ON o.indicator_code = c.indicator_code AND c.in_report
  WHERE o.fetch_id IN (SELECT fetch_id FROM ({CHOSEN_SQL}))),
p AS (SELECT request_code, country, countryiso3code, year, value AS population FROM o WHERE column_name = 'population'),
g AS (SELECT request_code, country, countryiso3code, year, value AS gdp_per_capita_usd FROM o
      WHERE column_name = 'gdp_per_capita_usd'),
i AS (SELECT request_code, country, countryiso3code, year, value AS inflation_pct FROM o WHERE column_name = 'inflation_pct'),
pg AS (SELECT coalesce(p.request_code, g.request_code) AS request_code, coalesce(p.country, g.country) AS country,
              coalesce(p.countryiso3code, g.countryiso3code) AS countryiso3code, coalesce(p.year, g.year) AS year,
              p.population, g.gdp_per_capita_usd
       FROM p FULL JOIN g ON p.request_code IS NOT DISTINCT FROM g.request_code
         AND p.country IS NOT DISTINCT FROM g.country AND p.countryiso3code IS NOT DISTINCT FROM g.countryiso3code
         AND p.year IS NOT DISTINCT FROM g.year)
SELECT coalesce(pg.request_code, i.request_code) AS request_code, coalesce(pg.country, i.country) AS country,
       coalesce(pg.countryiso3code, i.countryiso3code) AS countryiso3code, coalesce(pg.year, i.year) AS year,
       pg.population, pg.gdp_per_capita_usd, i.inflation_pct
FROM pg FULL JOIN i ON pg.request_code IS NOT DISTINCT FROM i.request_code
  AND pg.country IS NOT DISTINCT FROM i.country AND pg.countryiso3code IS NOT DISTINCT FROM i.countryiso3code
  AND pg.year IS NOT DISTINCT FROM i.year
"""

RUN_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({INDICATOR_REPORT_SQL})) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT country, countryiso3code FROM ({INDICATOR_REPORT_SQL}))) AS n_entities,
       (SELECT count(DISTINCT request_code) FROM (
          SELECT e.entity_code AS request_code, c.indicator_code FROM entities e, indicator_catalog c WHERE c.in_report
          EXCEPT
          SELECT DISTINCT d.request_code, d.indicator_code FROM ({DEDUPED_SQL}) d
          WHERE d.fetch_id IN (SELECT fetch_id FROM ({CHOSEN_SQL})))) AS n_dropped,
       (SELECT count(*) FROM (SELECT DISTINCT CAST(year(date) AS INTEGER) FROM ({CLEAN_RATES_SQL}))) AS n_rate_years,
       (SELECT count(*) FROM ({INDICATOR_REPORT_SQL})) = 0 AS empty
"""

REPORT_ORACLE_SQL = {
    "indicator_report": INDICATOR_REPORT_SQL,
    "select_currency": SELECT_CURRENCY_SQL,
    "eur_latest_snapshot": EUR_LATEST_SNAPSHOT_SQL,
    "union_panels": UNION_PANELS_SQL,
    "source_reconcile": SOURCE_RECONCILE_SQL,
    "align_outer": ALIGN_OUTER_SQL,
    "run_summary": RUN_SUMMARY_SQL,
}
