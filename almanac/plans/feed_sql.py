"""Reference SQL (DuckDB dialect) for the feed queries, over the raw tables
registered as views under their names; the tests compare the Spark queries
with it. Built from shared blocks: good pages, record items, kept pages,
observations and chosen fetches."""

# Every response with its parsed body, the good flag and the announced pages.
PAGE_STATUS_SQL = """
SELECT p.*,
  coalesce(http_status = 200 AND j IS NOT NULL AND json_type(j) = 'ARRAY'
           AND json_array_length(j) >= 2 AND json_type(j -> 1) = 'ARRAY', false) AS good,
  CASE WHEN json_type(j -> 0 -> 'pages') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(j -> 0 ->> 'pages' AS INTEGER) END AS pages_member,
  j
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM indicator_pages) p
"""

PAGE_QUARANTINE_SQL = f"""
SELECT page_id, fetch_id, http_status,
  CASE WHEN http_status IS NULL THEN 'timeout'
       WHEN http_status <> 200 THEN 'http_error'
       WHEN j IS NULL THEN 'not_json'
       ELSE 'bad_shape' END AS reason
FROM ({PAGE_STATUS_SQL}) WHERE NOT good
"""

# One row per record item of every good page.
ITEMS_SQL = f"""
WITH g AS (SELECT *, CAST(j -> 1 AS JSON[]) AS recs FROM ({PAGE_STATUS_SQL}) WHERE good),
u AS (SELECT page_id, fetch_id, request_code, indicator_code, page, fetched_at,
             coalesce(pages_member, 1) AS pages,
             unnest(recs) AS item, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS position
      FROM g)
SELECT *,
  coalesce(json_type(item) = 'OBJECT', false) AS is_object,
  CASE WHEN json_type(item) = 'OBJECT' THEN item -> 'country' ->> 'value' END AS country,
  CASE WHEN json_type(item) = 'OBJECT' THEN item ->> 'countryiso3code' END AS countryiso3code,
  CASE WHEN json_type(item) = 'OBJECT' THEN item ->> 'date' END AS date,
  CASE WHEN json_type(item) = 'OBJECT' THEN item ->> 'value' END AS value_text
FROM u
"""

_YEAR = """CASE WHEN regexp_full_match(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
     THEN TRY_CAST(regexp_replace(date, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"""

_VALUE = """CASE WHEN regexp_full_match(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g'),
                              '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE))
     THEN TRY_CAST(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""

RECORD_QUARANTINE_SQL = f"""
SELECT page_id, position,
  CASE WHEN NOT is_object THEN 'not_object' ELSE 'bad_date' END AS reason,
  CASE WHEN is_object THEN date END AS date
FROM ({ITEMS_SQL})
WHERE NOT is_object OR ({_YEAR}) IS NULL
"""

PARSE_PERIOD_SQL = f"""
SELECT page_id, position, {_YEAR} AS year FROM ({ITEMS_SQL})
WHERE is_object AND ({_YEAR}) IS NOT NULL
"""

COERCE_NUMERIC_SQL = f"""
SELECT page_id, position, value_text AS value, {_VALUE} AS value_num FROM ({ITEMS_SQL}) WHERE is_object
"""

# Kept pages: per fetch and page number the good row with the smallest
# page_id; pages 1..k in a run from 1, at most the count announced by page 1.
KEPT_PAGES_SQL = f"""
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, page ORDER BY page_id) AS rn
                 FROM ({PAGE_STATUS_SQL}) WHERE good) WHERE rn = 1),
r AS (
  SELECT *, dense_rank() OVER (PARTITION BY fetch_id ORDER BY page) AS dr,
         max(CASE WHEN page = 1 THEN coalesce(pages_member, 1) END) OVER (PARTITION BY fetch_id) AS announced
  FROM f)
SELECT page_id, fetch_id, page, announced, fetched_at, request_code, indicator_code,
       (page = dr AND page <= announced) AS kept
FROM r
"""

OBSERVATIONS_SQL = f"""
SELECT i.page_id, i.position, i.fetch_id, i.request_code, i.indicator_code, i.fetched_at,
       i.country, i.countryiso3code, {_YEAR.replace('date', 'i.date')} AS year,
       {_VALUE.replace('value_text', 'i.value_text')} AS value, i.page
FROM ({ITEMS_SQL}) i JOIN ({KEPT_PAGES_SQL}) k ON i.page_id = k.page_id
WHERE k.kept AND i.is_object AND ({_YEAR.replace('date', 'i.date')}) IS NOT NULL
"""

OBSERVATION_INGEST_SQL = f"""
SELECT page_id, position, fetch_id, request_code, indicator_code, fetched_at, country, countryiso3code, year, value
FROM ({OBSERVATIONS_SQL})
"""

DEDUPED_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, year ORDER BY page, position) AS rn
               FROM ({OBSERVATIONS_SQL})) WHERE rn = 1
"""

DEDUPE_BY_KEY_SQL = f"SELECT fetch_id, year, page_id, position, value FROM ({DEDUPED_SQL})"

# Fetches with a good page 1 and the chosen (latest) fetch of each series.
FETCHES_SQL = f"""
SELECT fetch_id, any_value(request_code) AS request_code, any_value(indicator_code) AS indicator_code,
       min(fetched_at) AS p1_fetched_at
FROM ({KEPT_PAGES_SQL}) WHERE page = 1 GROUP BY fetch_id
"""

CHOSEN_SQL = f"""
SELECT request_code, indicator_code, arg_max(fetch_id, (p1_fetched_at, fetch_id)) AS fetch_id
FROM ({FETCHES_SQL}) GROUP BY request_code, indicator_code
"""

CHOSEN_OBS_SQL = f"""
SELECT d.* FROM ({DEDUPED_SQL}) d WHERE d.fetch_id IN (SELECT fetch_id FROM ({CHOSEN_SQL}))
"""

REPORT_SERIES_SQL = """SELECT indicator_code, column_name FROM indicator_catalog WHERE in_report"""

FAILED_SQL = f"""
WITH req AS (SELECT DISTINCT request_code FROM indicator_pages),
exp AS (SELECT request_code, indicator_code FROM req, ({REPORT_SERIES_SQL}) c),
ok AS (SELECT DISTINCT request_code, indicator_code FROM ({CHOSEN_OBS_SQL}))
SELECT * FROM exp WHERE (request_code, indicator_code) NOT IN (SELECT (request_code, indicator_code) FROM ok)
"""

BUILD_PANEL_SQL = f"""
WITH o AS (
  SELECT o.*, c.column_name FROM ({CHOSEN_OBS_SQL}) o JOIN ({REPORT_SERIES_SQL}) c USING (indicator_code)
  WHERE o.request_code NOT IN (SELECT request_code FROM ({FAILED_SQL}))),
w AS (
  SELECT request_code, country, countryiso3code, year,
         max(value) FILTER (WHERE column_name = 'population') AS population,
         max(value) FILTER (WHERE column_name = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
         max(value) FILTER (WHERE column_name = 'inflation_pct') AS inflation_pct
  FROM o GROUP BY request_code, country, countryiso3code, year)
SELECT country, countryiso3code, year, population, gdp_per_capita_usd, inflation_pct FROM w
WHERE country IS NOT NULL
  AND NOT (population IS NULL AND gdp_per_capita_usd IS NULL AND inflation_pct IS NULL)
"""

COVERAGE_SQL = f"""
WITH ch AS (SELECT * FROM ({CHOSEN_SQL}) WHERE indicator_code IN (SELECT indicator_code FROM ({REPORT_SERIES_SQL}))),
s AS (SELECT request_code, indicator_code, min(year) AS first_year, max(year) AS last_year, count(*) AS n_obs
      FROM ({CHOSEN_OBS_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT ch.request_code, ch.indicator_code, s.first_year, s.last_year, coalesce(s.n_obs, 0) AS n_obs
FROM ch LEFT JOIN s USING (request_code, indicator_code)
"""

FAILED_SERIES_SQL = f"""
WITH grid AS (SELECT e.entity_code AS request_code, c.indicator_code FROM entities e, ({REPORT_SERIES_SQL}) c),
seen AS (SELECT request_code, indicator_code, count(DISTINCT fetch_id) AS n_fetches FROM indicator_pages GROUP BY 1, 2),
ch AS (SELECT request_code, indicator_code FROM ({CHOSEN_SQL})),
ok AS (SELECT DISTINCT request_code, indicator_code FROM ({CHOSEN_OBS_SQL}))
SELECT g.request_code, g.indicator_code,
  CASE WHEN s.n_fetches IS NULL THEN 'not_fetched'
       WHEN ch.request_code IS NULL THEN 'no_good_first_page'
       ELSE 'no_observation' END AS reason,
  coalesce(s.n_fetches, 0) AS n_fetches
FROM grid g
LEFT JOIN seen s USING (request_code, indicator_code)
LEFT JOIN ch USING (request_code, indicator_code)
LEFT JOIN ok USING (request_code, indicator_code)
WHERE ok.request_code IS NULL
"""

DROP_FAILED_ENTITIES_SQL = f"""
SELECT request_code, list_sort(list(DISTINCT indicator_code)) AS failed_indicators
FROM ({FAILED_SERIES_SQL}) GROUP BY request_code
"""

PAGE_COMPLETENESS_SQL = f"""
WITH t AS (SELECT fetch_id, any_value(request_code) AS request_code, any_value(indicator_code) AS indicator_code,
                  min(fetched_at) AS fetch_time, count(*) AS n_rows FROM indicator_pages GROUP BY fetch_id),
k AS (SELECT fetch_id, max(CASE WHEN page = 1 THEN announced END) AS pages_expected,
             CAST(count(*) FILTER (WHERE kept) AS INTEGER) AS kept FROM ({KEPT_PAGES_SQL}) GROUP BY fetch_id)
SELECT t.fetch_id, t.request_code, t.indicator_code, t.fetch_time, t.n_rows, k.pages_expected,
       CASE WHEN k.pages_expected IS NULL THEN 0 ELSE k.kept END AS pages_kept,
       coalesce(k.pages_expected = (CASE WHEN k.pages_expected IS NULL THEN 0 ELSE k.kept END), false) AS complete
FROM t LEFT JOIN k USING (fetch_id)
"""

FETCH_FAILURE_RATES_SQL = f"""
SELECT indicator_code, CAST(fetched_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT good) AS n_bad, count(*) FILTER (WHERE NOT good) / count(*) AS bad_share
FROM ({PAGE_STATUS_SQL}) GROUP BY 1, 2
"""

RETRY_OUTCOMES_SQL = f"""
WITH s AS (SELECT * FROM ({PAGE_STATUS_SQL})),
a AS (SELECT fetch_id, page, any_value(request_code) AS request_code, any_value(indicator_code) AS indicator_code,
             count(*) AS n_attempts, count(*) FILTER (WHERE NOT good) AS n_failed,
             arg_min(fetched_at, (fetched_at, page_id)) FILTER (WHERE NOT good) AS first_failure_at,
             min((fetched_at, page_id)) FILTER (WHERE NOT good) AS first_fail,
             max((fetched_at, page_id)) FILTER (WHERE good) AS last_good,
             -- wrapped in a struct so that a timeout (null status) on the last attempt is kept
             arg_max({{'s': http_status}}, (fetched_at, page_id)).s AS last_status
      FROM s GROUP BY fetch_id, page)
SELECT fetch_id, page, request_code, indicator_code, n_attempts, n_failed, first_failure_at,
       coalesce(last_good > first_fail, false) AS recovered, last_status
FROM a WHERE n_failed > 0
"""

SERIES_GROWTH_LONG_SQL = f"""
WITH o AS (SELECT request_code, indicator_code, year, value FROM ({CHOSEN_OBS_SQL}) WHERE value IS NOT NULL),
a AS (SELECT *,
        lag(value) OVER w AS prev,
        count(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i,
        count(value) OVER (PARTITION BY request_code, indicator_code) AS n
      FROM o WINDOW w AS (PARTITION BY request_code, indicator_code ORDER BY year)),
b AS (SELECT *,
        max(CASE WHEN i = n - least(n, 25) + 1 THEN value END) OVER (PARTITION BY request_code, indicator_code) AS fv,
        max(CASE WHEN i = n THEN value END) OVER (PARTITION BY request_code, indicator_code) AS lv
      FROM a)
SELECT request_code, indicator_code, year, value,
  CASE WHEN isfinite(value - prev) THEN value - prev END AS abs_change,
  CASE WHEN prev <> 0 AND isfinite((value / prev - 1) * 100) THEN (value / prev - 1) * 100 END AS pct_change,
  CASE WHEN least(n, 25) >= 2 AND fv <> 0 AND NOT (lv / fv < 0 AND least(n, 25) > 2)
            AND isfinite((pow(lv / fv, 1.0 / (least(n, 25) - 1)) - 1) * 100)
       THEN (pow(lv / fv, 1.0 / (least(n, 25) - 1)) - 1) * 100 END AS cagr_25y
FROM b
"""

VALUE_REVISIONS_SQL = f"""
WITH f AS (SELECT *, lag(fetch_id) OVER (PARTITION BY request_code, indicator_code
                                         ORDER BY p1_fetched_at, fetch_id) AS prev_fetch_id FROM ({FETCHES_SQL})),
d AS (SELECT fetch_id, year, value FROM ({DEDUPED_SQL}))
SELECT f.request_code, f.indicator_code, b.year, f.fetch_id, a.value AS old_value, b.value AS new_value
FROM f JOIN d b ON b.fetch_id = f.fetch_id JOIN d a ON a.fetch_id = f.prev_fetch_id AND a.year = b.year
WHERE f.prev_fetch_id IS NOT NULL AND a.value IS DISTINCT FROM b.value
"""

OBSERVATION_UPSERT_SQL = f"""
WITH d AS (SELECT d.*, f.p1_fetched_at FROM ({DEDUPED_SQL}) d JOIN ({FETCHES_SQL}) f USING (fetch_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_code, indicator_code, year
                                   ORDER BY p1_fetched_at DESC, fetch_id DESC) AS rk FROM d)
SELECT request_code, indicator_code, year, value, fetch_id, p1_fetched_at AS fetched_at FROM r WHERE rk = 1
"""

RATE_HORIZON_SQL = f"""
SELECT CAST(min(year) AS INTEGER) AS first_year, CAST(2027 - min(year) + 1 AS INTEGER) AS n_years
FROM ({BUILD_PANEL_SQL})
"""

# Bulk values beside the fetch nearest to their load time.
VINTAGE_RECONCILE_SQL = f"""
WITH p AS (SELECT DISTINCT ON (entity_code, source_file, year) * FROM panel_rows),
v AS (
  SELECT * FROM (
    SELECT entity_code, source_file, loaded_at, year, unnest(['population', 'gdp_per_capita_usd', 'inflation_pct']) AS measure,
           unnest([population, gdp_per_capita_usd, inflation_pct]) AS bulk_value FROM p)
  WHERE isfinite(bulk_value)),
f AS (SELECT f.*, c.column_name AS measure FROM ({FETCHES_SQL}) f JOIN indicator_catalog c USING (indicator_code)),
k AS (SELECT DISTINCT entity_code, measure, loaded_at FROM v),
m AS (
  SELECT k.*, f.fetch_id, f.p1_fetched_at,
         row_number() OVER (PARTITION BY k.entity_code, k.measure, k.loaded_at
                            ORDER BY abs(epoch_us(f.p1_fetched_at) - epoch_us(k.loaded_at)), f.p1_fetched_at, f.fetch_id) AS rn
  FROM k LEFT JOIN f ON f.request_code = k.entity_code AND f.measure = k.measure)
SELECT v.entity_code, v.source_file, v.year, v.measure, v.bulk_value, m.fetch_id,
       (epoch_us(m.p1_fetched_at) - epoch_us(v.loaded_at)) / 1e6 AS gap_s, d.value AS feed_value,
       CASE WHEN d.value IS NULL THEN NULL WHEN d.value = 0 AND bulk_value = 0 THEN 0
            ELSE abs(bulk_value - d.value) / greatest(abs(bulk_value), abs(d.value)) END AS rel_diff
FROM v JOIN m ON m.rn = 1 AND m.entity_code = v.entity_code AND m.measure = v.measure AND m.loaded_at = v.loaded_at
LEFT JOIN ({DEDUPED_SQL}) d ON d.fetch_id = m.fetch_id AND d.year = v.year
"""

FEED_ORACLE_SQL = {
    "vintage_reconcile": VINTAGE_RECONCILE_SQL,
    "page_quarantine": PAGE_QUARANTINE_SQL,
    "record_quarantine": RECORD_QUARANTINE_SQL,
    "parse_period": PARSE_PERIOD_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "observation_ingest": OBSERVATION_INGEST_SQL,
    "dedupe_by_key": DEDUPE_BY_KEY_SQL,
    "build_panel": BUILD_PANEL_SQL,
    "coverage": COVERAGE_SQL,
    "failed_series": FAILED_SERIES_SQL,
    "drop_failed_entities": DROP_FAILED_ENTITIES_SQL,
    "page_completeness": PAGE_COMPLETENESS_SQL,
    "fetch_failure_rates": FETCH_FAILURE_RATES_SQL,
    "retry_outcomes": RETRY_OUTCOMES_SQL,
    "series_growth_long": SERIES_GROWTH_LONG_SQL,
    "value_revisions": VALUE_REVISIONS_SQL,
    "observation_upsert": OBSERVATION_UPSERT_SQL,
    "rate_horizon": RATE_HORIZON_SQL,
}
