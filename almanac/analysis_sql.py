"""Reference SQL (DuckDB dialect) for the analyses of yearly series, regions and
feed runs, over the raw tables registered as views under their names."""

from almanac.oracles_base import CLEAN_PANEL_SQL
from almanac.plans.feed_sql import (CHOSEN_OBS_SQL, CHOSEN_SQL, FAILED_SERIES_SQL, KEPT_PAGES_SQL, PAGE_COMPLETENESS_SQL,
                                    PAGE_QUARANTINE_SQL, RECORD_QUARANTINE_SQL, REPORT_SERIES_SQL)
from almanac.plans.report_sql import INDICATOR_REPORT_SQL

MEASURES = ("population", "gdp_per_capita_usd", "inflation_pct")

# Feed values per entity and year, no entity dropped.
FEED_PANEL_SQL = f"""
SELECT request_code, year, {", ".join(f"max(value) FILTER (WHERE column_name = '{m}') AS {m}" for m in (*MEASURES, "gdp_growth_pct"))}
FROM ({CHOSEN_OBS_SQL}) JOIN indicator_catalog USING (indicator_code) GROUP BY request_code, year
"""

COMBINED_PANEL_SQL = f"""
SELECT coalesce(f.request_code, b.entity_code) AS entity_code, e.entity_name, coalesce(f.year, b.year) AS year,
  {", ".join(f"coalesce(f.{m}, b.{m}) AS {m}, CASE WHEN f.{m} IS NOT NULL THEN 'feed' WHEN b.{m} IS NOT NULL THEN 'bulk' END AS {m}_source"
             for m in MEASURES)}
FROM ({FEED_PANEL_SQL}) f FULL JOIN ({CLEAN_PANEL_SQL}) b ON f.request_code = b.entity_code AND f.year = b.year
LEFT JOIN entities e ON e.entity_code = coalesce(f.request_code, b.entity_code)
WHERE coalesce({", ".join(f"f.{m}, b.{m}" for m in MEASURES)}) IS NOT NULL
"""

# Year by year from the base year, forwards (f) and backwards (b).
CONSTANT_PRICE_OUTPUT_SQL = f"""
WITH RECURSIVE p AS MATERIALIZED (
  SELECT *, CASE WHEN isfinite(population * gdp_per_capita_usd) THEN population * gdp_per_capita_usd END AS nominal FROM ({FEED_PANEL_SQL})),
f AS (SELECT request_code, year, nominal AS real FROM p WHERE year = 2015 AND nominal > 0
      UNION ALL SELECT f.request_code, p.year, f.real * (1 + p.gdp_growth_pct / 100)
      FROM f JOIN p ON p.request_code = f.request_code AND p.year = f.year + 1 WHERE p.gdp_growth_pct > -100),
b AS (SELECT request_code, year, nominal AS real FROM p WHERE year = 2015 AND nominal > 0
      UNION ALL SELECT b.request_code, b.year - 1, b.real / (1 + p.gdp_growth_pct / 100)
      FROM b JOIN p ON p.request_code = b.request_code AND p.year = b.year WHERE p.gdp_growth_pct > -100),
r AS (SELECT * FROM f UNION ALL SELECT * FROM b WHERE year < 2015)
SELECT r.request_code, r.year, p.nominal AS nominal_usd, r.real AS real_usd,
       CASE WHEN p.population <> 0 THEN r.real / p.population END AS real_per_capita_usd, 100 * p.nominal / r.real AS price_level
FROM r LEFT JOIN p ON p.request_code = r.request_code AND p.year = r.year
"""


def _between(m: str) -> str:
    """A measure of year y and whether it was interpolated, from the nearest values around it."""
    a = f"(SELECT max((year, {m})) FROM c WHERE c.entity_code = y.entity_code AND c.year <= y.year AND {m} IS NOT NULL)"
    b = f"(SELECT min((year, {m})) FROM c WHERE c.entity_code = y.entity_code AND c.year >= y.year AND {m} IS NOT NULL)"
    return f"{a} AS a_{m}, {b} AS b_{m}"


def _line(m: str) -> str:
    a, b = f"a_{m}", f"b_{m}"
    return f"""CASE WHEN {a}[1] = year THEN {a}[2] ELSE {a}[2] + ({b}[2] - {a}[2]) * (year - {a}[1]) / ({b}[1] - {a}[1]) END AS {m},
  coalesce({a}[1] < year AND {b}[1] > year, false) AS {m}_estimated"""


CONTINUOUS_PANEL_SQL = f"""
WITH c AS MATERIALIZED ({CLEAN_PANEL_SQL}),
y AS (SELECT entity_code, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM c GROUP BY entity_code),
n AS (SELECT y.*, {", ".join(_between(m) for m in MEASURES)} FROM y)
SELECT entity_code, year, {", ".join(_line(m) for m in MEASURES)} FROM n
"""

_MEMBERS_SQL = f"""
SELECT c.*, e.parent_code, coalesce(e.parent_code, '') AS g FROM ({CLEAN_PANEL_SQL}) c JOIN entities e USING (entity_code) WHERE e.kind <> 'aggregate'
"""

GROWTH_CONTRIBUTIONS_SQL = f"""
WITH m AS MATERIALIZED (SELECT *, population AS p, gdp_per_capita_usd AS x, population * gdp_per_capita_usd AS t
                        FROM ({_MEMBERS_SQL}) WHERE isfinite(population * gdp_per_capita_usd)),
d AS (SELECT b.parent_code, b.g, b.entity_code, b.year, a.t AS t0, b.t - a.t AS dt, (b.p - a.p) * (a.x + b.x) / 2 AS dp
      FROM m a JOIN m b ON a.entity_code = b.entity_code AND b.year = a.year + 1),
s AS (SELECT *, sum(t0) OVER w AS total, sum(dt) OVER w AS growth FROM d WINDOW w AS (PARTITION BY g, year))
SELECT parent_code, entity_code, year, 100 * dt / total AS contribution_pp, 100 * dp / total AS population_pp,
       100 * dt / total - 100 * dp / total AS per_capita_pp, 100 * growth / total AS group_growth_pct
FROM s WHERE total > 0
"""

# The Gini coefficient as its definition has it, over all ordered pairs.
REGIONAL_DISPARITIES_SQL = f"""
WITH m AS MATERIALIZED (SELECT *, population AS p, gdp_per_capita_usd AS x FROM ({_MEMBERS_SQL}) WHERE population > 0 AND gdp_per_capita_usd IS NOT NULL),
a AS (SELECT g, year, sum(m.p * n.p * abs(m.x - n.x)) AS apart FROM m JOIN m n USING (g, year) GROUP BY g, year),
s AS (SELECT g, year, any_value(parent_code) AS parent_code, count(*) AS n_entities, min(x) AS least, max(x) AS greatest,
             sum(p * x) / sum(p) AS mean, sum(p) AS p FROM m GROUP BY g, year)
SELECT parent_code, year, n_entities, least AS min_gdp_per_capita_usd, greatest AS max_gdp_per_capita_usd, mean AS mean_gdp_per_capita_usd,
       CASE WHEN mean > 0 THEN apart / (2 * mean * p * p) END AS gini
FROM s JOIN a USING (g, year)
"""

SUSPECT_VALUES_SQL = f"""
WITH n AS (SELECT request_code, indicator_code, year, value,
                  list(value) OVER (PARTITION BY request_code, indicator_code ORDER BY year ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near
           FROM ({CHOSEN_OBS_SQL}) WHERE value IS NOT NULL),
t AS (SELECT *, list_aggregate(near, 'median') AS typical_value FROM n),
s AS (SELECT *, list_aggregate(list_transform(near, lambda x: abs(x - typical_value)), 'median') AS spread FROM t)
SELECT request_code, indicator_code, year, value, typical_value, spread FROM s WHERE abs(value - typical_value) > 8 * spread
"""

RESUME_REQUESTS_SQL = f"""
WITH failed AS ({FAILED_SERIES_SQL})
SELECT request_code, indicator_code, NULL AS fetch_id, 1 AS from_page, NULL AS to_page, 1000 AS per_page FROM failed
UNION ALL
SELECT c.request_code, c.indicator_code, c.fetch_id, p.pages_kept + 1, p.pages_expected, i.per_page
FROM ({CHOSEN_SQL}) c JOIN ({PAGE_COMPLETENESS_SQL}) p USING (fetch_id)
JOIN ({KEPT_PAGES_SQL}) k ON k.fetch_id = c.fetch_id AND k.page = 1
JOIN indicator_pages i ON i.page_id = k.page_id
WHERE p.pages_kept < p.pages_expected AND c.indicator_code IN (SELECT indicator_code FROM ({REPORT_SERIES_SQL}))
  AND c.request_code IN (SELECT entity_code FROM entities)
  AND NOT EXISTS (SELECT 1 FROM failed f WHERE f.request_code = c.request_code AND f.indicator_code = c.indicator_code)
"""

_SINCE = "(SELECT * FROM indicator_pages WHERE landed_at < TIMESTAMP '2026-12-01 00:00:00')"
_VALUES = ("population, gdp_per_capita_usd, inflation_pct, gdp_total_usd, pop_abs_change, pop_pct_change, gdp_pc_abs_change_usd, "
           "gdp_pc_pct_change, pop_cagr_25y, gdp_pc_cagr_25y, inflation_ma_5y, inflation_cum_5y, rate_usd_to_eur_avg, "
           "gdp_per_capita_eur, gdp_total_eur, gdp_pc_abs_change_eur")

REPORT_CHANGES_SQL = f"""
WITH o AS (SELECT * FROM ({INDICATOR_REPORT_SQL.replace("indicator_pages", _SINCE)}) UNPIVOT (value FOR measure IN ({_VALUES}))),
n AS (SELECT * FROM ({INDICATOR_REPORT_SQL}) UNPIVOT (value FOR measure IN ({_VALUES})))
SELECT country, countryiso3code, year, measure,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM o FULL JOIN n USING (country, countryiso3code, year, measure)
WHERE o.value IS NULL OR n.value IS NULL OR abs(o.value - n.value) > 1e-9 * greatest(abs(o.value), abs(n.value))
"""

# Unreadable responses and records with the landing data of their page.
QUARANTINE_ROWS_SQL = f"""
SELECT q.page_id, q.position, p.fetch_id, p.request_code, p.indicator_code, p.landed_at, p.http_status, q.reason, q.date
FROM (SELECT page_id, NULL AS position, reason, NULL AS date FROM ({PAGE_QUARANTINE_SQL})
      UNION ALL SELECT page_id, position, reason, date FROM ({RECORD_QUARANTINE_SQL})) q
JOIN indicator_pages p USING (page_id)
"""

ANALYSIS_SQL = {
    "combined_panel": COMBINED_PANEL_SQL,
    "constant_price_output": CONSTANT_PRICE_OUTPUT_SQL,
    "continuous_panel": CONTINUOUS_PANEL_SQL,
    "growth_contributions": GROWTH_CONTRIBUTIONS_SQL,
    "regional_disparities": REGIONAL_DISPARITIES_SQL,
    "suspect_values": SUSPECT_VALUES_SQL,
    "resume_requests": RESUME_REQUESTS_SQL,
    "report_changes": REPORT_CHANGES_SQL,
}
