"""Reference SQL (DuckDB dialect) stating what the panel and exchange-rate
queries return, over the raw tables registered as views under their names.
The tests run each statement in DuckDB and compare it with the Spark query.

The statements share a few building blocks, written once below.
"""

# Bulk panel with NaN and infinities null, newest file per entity and year,
# rows without any measure dropped.
CLEAN_PANEL_SQL = """
WITH n AS (
  SELECT entity_code, entity_name, year,
         CASE WHEN isfinite(population) THEN population END AS population,
         CASE WHEN isfinite(gdp_per_capita_usd) THEN gdp_per_capita_usd END AS gdp_per_capita_usd,
         CASE WHEN isfinite(inflation_pct) THEN inflation_pct END AS inflation_pct,
         source_file, loaded_at
  FROM panel_rows),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_code, year
                               ORDER BY loaded_at DESC, source_file DESC) AS rn
  FROM n)
SELECT entity_code, entity_name, year, population, gdp_per_capita_usd, inflation_pct
FROM r
WHERE rn = 1
  AND NOT (population IS NULL AND gdp_per_capita_usd IS NULL AND inflation_pct IS NULL)
"""

DROP_EMPTY_ROWS_SQL = """
SELECT * FROM panel_rows
WHERE NOT ((population IS NULL OR isnan(population))
       AND (gdp_per_capita_usd IS NULL OR isnan(gdp_per_capita_usd))
       AND (inflation_pct IS NULL OR isnan(inflation_pct)))
"""

NULL_NON_FINITE_SQL = """
SELECT entity_code, entity_name, year,
       CASE WHEN isfinite(population) THEN population END AS population,
       CASE WHEN isfinite(gdp_per_capita_usd) THEN gdp_per_capita_usd END AS gdp_per_capita_usd,
       CASE WHEN isfinite(inflation_pct) THEN inflation_pct END AS inflation_pct,
       source_file, loaded_at
FROM panel_rows
"""

PANEL_BULK_MERGE_SQL = """
SELECT entity_code, entity_name, year, population, gdp_per_capita_usd, inflation_pct, source_file, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY entity_code, year
                                   ORDER BY loaded_at DESC, source_file DESC) AS rn
      FROM panel_rows)
WHERE rn = 1
"""


def kpi_sql(entity: str, order: str, source: str) -> str:
    """The nine KPIs over `source`, windows per `entity` in `order`."""
    w = f"PARTITION BY {entity} ORDER BY {order}"
    run = f"({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    whole = f"({w} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    five = f"({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
    return f"""
WITH p AS ({source}),
a AS (
  SELECT *,
    CASE WHEN isfinite(population * gdp_per_capita_usd) THEN population * gdp_per_capita_usd END AS gdp_total_usd,
    population - lag(population) OVER ({w}) AS pop_abs_change,
    gdp_per_capita_usd - lag(gdp_per_capita_usd) OVER ({w}) AS gdp_pc_abs_change_usd,
    last_value(population IGNORE NULLS) OVER {run} AS f_pop,
    last_value(gdp_per_capita_usd IGNORE NULLS) OVER {run} AS f_gdp,
    count(population) OVER {run} AS i_pop,
    count(population) OVER {whole} AS n_pop,
    count(gdp_per_capita_usd) OVER {run} AS i_gdp,
    count(gdp_per_capita_usd) OVER {whole} AS n_gdp,
    CASE WHEN count(inflation_pct) OVER {five} >= 1 THEN avg(inflation_pct) OVER {five} END AS ma,
    CASE WHEN count(inflation_pct) OVER {five} >= 1
         THEN (product(1 + inflation_pct / 100) OVER {five} - 1) * 100 END AS cum
  FROM p),
b AS (
  SELECT *,
    lag(f_pop) OVER ({w}) AS fp_pop, lag(f_gdp) OVER ({w}) AS fp_gdp,
    max(CASE WHEN population IS NOT NULL AND i_pop = n_pop - least(n_pop, 25) + 1 THEN population END)
      OVER {whole} AS first_pop,
    last_value(population IGNORE NULLS) OVER {whole} AS last_pop,
    max(CASE WHEN gdp_per_capita_usd IS NOT NULL AND i_gdp = n_gdp - least(n_gdp, 25) + 1
             THEN gdp_per_capita_usd END) OVER {whole} AS first_gdp,
    last_value(gdp_per_capita_usd IGNORE NULLS) OVER {whole} AS last_gdp
  FROM a),
c AS (
  SELECT *,
    CASE WHEN fp_pop <> 0 THEN (f_pop / fp_pop - 1) * 100 END AS pop_pct_change,
    CASE WHEN fp_gdp <> 0 THEN (f_gdp / fp_gdp - 1) * 100 END AS gdp_pc_pct_change,
    CASE WHEN least(n_pop, 25) >= 2 AND first_pop <> 0
              AND NOT (last_pop / first_pop < 0 AND least(n_pop, 25) > 2)
         THEN (pow(last_pop / first_pop, 1.0 / (least(n_pop, 25) - 1)) - 1) * 100 END AS pop_cagr_25y,
    CASE WHEN least(n_gdp, 25) >= 2 AND first_gdp <> 0
              AND NOT (last_gdp / first_gdp < 0 AND least(n_gdp, 25) > 2)
         THEN (pow(last_gdp / first_gdp, 1.0 / (least(n_gdp, 25) - 1)) - 1) * 100 END AS gdp_pc_cagr_25y
  FROM b)
SELECT *,
  CASE WHEN isfinite(pop_abs_change) THEN pop_abs_change END AS pop_abs_change_f,
  CASE WHEN isfinite(gdp_pc_abs_change_usd) THEN gdp_pc_abs_change_usd END AS gdp_pc_abs_change_usd_f,
  CASE WHEN isfinite(pop_pct_change) THEN pop_pct_change END AS pop_pct_change_f,
  CASE WHEN isfinite(gdp_pc_pct_change) THEN gdp_pc_pct_change END AS gdp_pc_pct_change_f,
  CASE WHEN isfinite(pop_cagr_25y) THEN pop_cagr_25y END AS pop_cagr_25y_f,
  CASE WHEN isfinite(gdp_pc_cagr_25y) THEN gdp_pc_cagr_25y END AS gdp_pc_cagr_25y_f,
  CASE WHEN isfinite(ma) THEN ma END AS inflation_ma_5y,
  CASE WHEN isfinite(cum) THEN cum END AS inflation_cum_5y
FROM c
"""


KPI_SELECT = """gdp_total_usd, pop_abs_change_f AS pop_abs_change, pop_pct_change_f AS pop_pct_change,
  gdp_pc_abs_change_usd_f AS gdp_pc_abs_change_usd, gdp_pc_pct_change_f AS gdp_pc_pct_change,
  pop_cagr_25y_f AS pop_cagr_25y, gdp_pc_cagr_25y_f AS gdp_pc_cagr_25y, inflation_ma_5y, inflation_cum_5y"""

PANEL_KPIS_SQL = f"""
SELECT entity_code, entity_name, year, population, gdp_per_capita_usd, inflation_pct, {KPI_SELECT}
FROM ({kpi_sql("entity_code", "year", CLEAN_PANEL_SQL)})
"""

SORT_PANEL_SQL = PANEL_KPIS_SQL + "\nORDER BY entity_code, year"

KPIS_BY_NAME_SQL = f"""
SELECT entity_name, entity_code, year, {KPI_SELECT}
FROM ({kpi_sql("entity_name", "year, entity_code",
                "SELECT * FROM (" + CLEAN_PANEL_SQL + ") WHERE entity_name IS NOT NULL")})
"""

DERIVE_TOTAL_SQL = f"""
SELECT entity_code, year, population, gdp_per_capita_usd,
       CASE WHEN isfinite(population * gdp_per_capita_usd) THEN population * gdp_per_capita_usd END AS gdp_total_usd
FROM ({CLEAN_PANEL_SQL})
"""

ABS_CHANGE_SQL = f"SELECT entity_code, year, pop_abs_change, gdp_pc_abs_change_usd FROM ({PANEL_KPIS_SQL})"
PCT_CHANGE_SQL = f"SELECT entity_code, year, pop_pct_change, gdp_pc_pct_change FROM ({PANEL_KPIS_SQL})"
CAGR_ATTACH_SQL = f"SELECT entity_code, year, pop_cagr_25y, gdp_pc_cagr_25y FROM ({PANEL_KPIS_SQL})"
ROLLING_MEAN_SQL = f"SELECT entity_code, year, inflation_ma_5y FROM ({PANEL_KPIS_SQL})"
ROLLING_COMPOUND_SQL = f"SELECT entity_code, year, inflation_cum_5y FROM ({PANEL_KPIS_SQL})"

PCT_CHANGE_NO_FILL_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL}),
l AS (SELECT entity_code, year, population, gdp_per_capita_usd,
             lag(population) OVER (PARTITION BY entity_code ORDER BY year) AS pp,
             lag(gdp_per_capita_usd) OVER (PARTITION BY entity_code ORDER BY year) AS gp
      FROM p)
SELECT entity_code, year,
       CASE WHEN pp <> 0 AND isfinite((population / pp - 1) * 100) THEN (population / pp - 1) * 100 END
         AS pop_pct_change,
       CASE WHEN gp <> 0 AND isfinite((gdp_per_capita_usd / gp - 1) * 100) THEN (gdp_per_capita_usd / gp - 1) * 100 END
         AS gdp_pc_pct_change
FROM l
"""

CAGR_SUMMARY_SQL = f"""
SELECT entity_code, any_value(pop_cagr_25y_f) AS pop_cagr_25y, any_value(gdp_pc_cagr_25y_f) AS gdp_pc_cagr_25y,
       max(n_pop) AS n_pop, max(n_gdp) AS n_gdp_pc
FROM ({kpi_sql("entity_code", "year", CLEAN_PANEL_SQL)})
GROUP BY entity_code
"""

SERIES_GAPS_SQL = f"""
SELECT entity_code, year, prev_year, CAST(year - prev_year - 1 AS INTEGER) AS missing_years
FROM (SELECT entity_code, year, lag(year) OVER (PARTITION BY entity_code ORDER BY year) AS prev_year
      FROM ({CLEAN_PANEL_SQL}))
WHERE year - prev_year > 1
"""

DUPLICATE_KEYS_SQL = """
SELECT entity_code, year, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT (coalesce(CAST(population AS VARCHAR), '~'), coalesce(CAST(gdp_per_capita_usd AS VARCHAR), '~'),
                       coalesce(CAST(inflation_pct AS VARCHAR), '~'))) > 1 AS conflicting
FROM panel_rows
GROUP BY entity_code, year
HAVING count(*) > 1
"""

NAME_VARIANTS_SQL = """
SELECT entity_code, count(*) AS n_variants, list_sort(list(entity_name)) AS names,
       count(DISTINCT lower(trim(entity_name, E' \\t\\n\\r\\x0B\\f'))) = 1 AS same_folded
FROM (SELECT DISTINCT entity_code, entity_name FROM panel_rows WHERE entity_name IS NOT NULL)
GROUP BY entity_code
HAVING count(*) > 1
"""

YEAR_COVERAGE_SQL = f"""
SELECT year, count(*) AS n_entities, count(population) AS n_population,
       count(gdp_per_capita_usd) AS n_gdp_per_capita, count(inflation_pct) AS n_inflation,
       count(*) FILTER (WHERE population IS NOT NULL AND gdp_per_capita_usd IS NOT NULL
                        AND inflation_pct IS NOT NULL) AS n_complete
FROM ({CLEAN_PANEL_SQL})
GROUP BY year
"""

LATEST_SNAPSHOT_SQL = f"""
WITH p AS ({DERIVE_TOTAL_SQL.replace("SELECT entity_code, year, population, gdp_per_capita_usd,",
                                     "SELECT entity_code, year, population, gdp_per_capita_usd, inflation_pct,")})
SELECT entity_code,
  arg_max(population, year) FILTER (WHERE population IS NOT NULL) AS population,
  max(year) FILTER (WHERE population IS NOT NULL) AS population_year,
  arg_max(gdp_total_usd, year) FILTER (WHERE gdp_total_usd IS NOT NULL) AS gdp_total_usd,
  max(year) FILTER (WHERE gdp_total_usd IS NOT NULL) AS gdp_total_usd_year,
  arg_max(gdp_per_capita_usd, year) FILTER (WHERE gdp_per_capita_usd IS NOT NULL) AS gdp_per_capita_usd,
  max(year) FILTER (WHERE gdp_per_capita_usd IS NOT NULL) AS gdp_per_capita_usd_year,
  arg_max(inflation_pct, year) FILTER (WHERE inflation_pct IS NOT NULL) AS inflation_pct,
  max(year) FILTER (WHERE inflation_pct IS NOT NULL) AS inflation_pct_year
FROM p GROUP BY entity_code
"""

_LEADER_INPUT = f"""
SELECT p.entity_code, p.year, p.population, p.gdp_per_capita_usd, p.inflation_pct,
       CASE WHEN isfinite(p.population * p.gdp_per_capita_usd) THEN p.population * p.gdp_per_capita_usd END
         AS gdp_total_usd
FROM ({CLEAN_PANEL_SQL}) p
WHERE p.entity_code IN (SELECT entity_code FROM entities WHERE kind <> 'aggregate')
"""

_LEADERS = f"""
WITH l AS (
  SELECT entity_code, year, measure, value FROM ({_LEADER_INPUT})
  UNPIVOT (value FOR measure IN (population, gdp_total_usd, gdp_per_capita_usd, inflation_pct)))
SELECT year, measure, entity_code, value
FROM (SELECT *, max(value) OVER (PARTITION BY year, measure) AS best FROM l WHERE value IS NOT NULL)
WHERE value = best
"""

PERIOD_LEADERS_SQL = _LEADERS

LEADERS_LAST_N_SQL = f"""
SELECT * FROM ({_LEADERS})
WHERE year IN (SELECT DISTINCT year FROM ({_LEADER_INPUT}) ORDER BY year DESC LIMIT 5)
"""

CROSS_SECTION_SQL = f"""
WITH p AS (
  SELECT c.entity_code, e.entity_name, c.year, c.gdp_per_capita_usd
  FROM ({CLEAN_PANEL_SQL}) c JOIN entities e ON c.entity_code = e.entity_code
  WHERE e.kind <> 'aggregate' AND c.gdp_per_capita_usd IS NOT NULL)
SELECT * FROM p WHERE year = (SELECT max(year) FROM p)
"""

GROWTH_TOP_K_SQL = f"""
WITH s AS (
  SELECT entity_code, gdp_pc_cagr_25y, n_gdp_pc FROM ({CAGR_SUMMARY_SQL})
  WHERE gdp_pc_cagr_25y IS NOT NULL
    AND entity_code IN (SELECT entity_code FROM entities WHERE kind <> 'aggregate'))
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY gdp_pc_cagr_25y DESC) AS INTEGER) AS rank FROM s)
WHERE rank <= 10
"""

ENTITY_SERIES_SQL = f"""
SELECT * FROM ({PANEL_KPIS_SQL})
WHERE entity_code IN (SELECT entity_code FROM entities WHERE kind = 'aggregate') AND year BETWEEN 2000 AND 2020
"""

LATE_ARRIVALS_SQL = """
SELECT indicator_code, CAST(fetched_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) / count(*) AS late_share,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS max_delay_s
FROM indicator_pages GROUP BY 1, 2
"""

REQUEST_GRID_SQL = """
SELECT e.entity_code AS request_code, c.indicator_code, c.column_name
FROM entities e, indicator_catalog c WHERE c.in_report
"""

# Exchange-rate quotes: entries of good responses with a valid date key and a
# plain decimal rate.
CLEAN_RATES_SQL = r"""
WITH g AS (
  SELECT fx_page_id, request_year, CASE WHEN json_valid(body) THEN body::JSON -> 'rates' END AS rates
  FROM fx_pages
  WHERE http_status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT'
                                        AND json_type(body::JSON -> 'rates') = 'OBJECT' ELSE false END),
e AS (SELECT fx_page_id, request_year, unnest(map_entries(CAST(rates AS MAP(VARCHAR, JSON)))) AS kv FROM g),
v AS (
  SELECT fx_page_id, request_year, kv.key AS date_key,
         CASE WHEN json_type(kv.value) = 'OBJECT' THEN kv.value -> 'EUR' END AS eur_json
  FROM e),
t AS (
  SELECT fx_page_id, request_year, date_key,
         CASE WHEN json_type(eur_json) IN ('VARCHAR') THEN trim(eur_json ->> '$')
              WHEN json_type(eur_json) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(eur_json AS VARCHAR) END AS eur
  FROM v)
SELECT fx_page_id, request_year, CAST(date_key AS DATE) AS date, CAST(eur AS DOUBLE) AS rate,
       CAST(eur AS DECIMAL(38, 18)) AS rate_dec
FROM t
WHERE regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_key AS DATE) IS NOT NULL
  AND regexp_full_match(eur, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(eur AS DOUBLE))
"""

ANNUAL_RATES_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(rate_dec) AS DOUBLE) / count(*) AS rate_usd_to_eur_avg
FROM ({CLEAN_RATES_SQL}) GROUP BY 1
"""

ANNUAL_MEAN_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(rate_dec) AS DOUBLE) / count(*) AS rate_usd_to_eur_avg,
       count(*) AS n_quotes, min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_RATES_SQL}) GROUP BY 1
"""

LATEST_N_PERIODS_SQL = f"""
SELECT request_year, count(*) AS n_quotes FROM ({CLEAN_RATES_SQL})
WHERE request_year BETWEEN 1960 AND 2027
GROUP BY request_year ORDER BY request_year DESC LIMIT 10
"""

MISSING_QUOTE_DAYS_SQL = f"""
WITH q AS ({CLEAN_RATES_SQL}),
d AS (SELECT CAST(unnest(generate_series((SELECT min(date) FROM q), (SELECT max(date) FROM q), INTERVAL 1 DAY))
                 AS DATE) AS date)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(isodow(date) AS INTEGER) AS weekday
FROM d WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM q)
"""

FX_COVERAGE_SQL = f"""
WITH q AS ({CLEAN_RATES_SQL}),
g AS (SELECT request_year, count(*) AS n_rows,
             bool_or(http_status = 200
                     AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT'
                                   AND json_type(body::JSON -> 'rates') = 'OBJECT' ELSE false END) AS good
      FROM fx_pages GROUP BY 1)
SELECT g.request_year, g.n_rows, coalesce(g.good, false) AS good, count(q.date) AS n_quotes,
       min(q.date) AS first_date, max(q.date) AS last_date
FROM g LEFT JOIN q ON g.request_year = q.request_year
GROUP BY g.request_year, g.n_rows, g.good
"""

NEAREST_JOIN_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL}), r AS ({ANNUAL_RATES_SQL}),
m AS (SELECT p.entity_code, p.year,
             arg_min(r.year, (abs(p.year - r.year), r.year)) AS rate_year
      FROM p LEFT JOIN r ON true GROUP BY p.entity_code, p.year)
SELECT m.entity_code, m.year, m.rate_year, r.rate_usd_to_eur_avg
FROM m LEFT JOIN r ON m.rate_year = r.year
"""

CONVERT_CURRENCY_SQL = f"""
WITH k AS ({PANEL_KPIS_SQL}), n AS ({NEAREST_JOIN_SQL})
SELECT k.entity_code, k.year, n.rate_usd_to_eur_avg,
       k.gdp_per_capita_usd * n.rate_usd_to_eur_avg AS gdp_per_capita_eur,
       k.gdp_total_usd * n.rate_usd_to_eur_avg AS gdp_total_eur,
       k.gdp_pc_abs_change_usd * n.rate_usd_to_eur_avg AS gdp_pc_abs_change_eur
FROM k JOIN n ON k.entity_code = n.entity_code AND k.year = n.year
"""

MISSING_RATES_SQL = f"""
WITH d AS ({DERIVE_TOTAL_SQL}), n AS ({NEAREST_JOIN_SQL})
SELECT d.entity_code, d.year, d.gdp_per_capita_usd, d.gdp_total_usd, n.rate_usd_to_eur_avg,
       d.gdp_per_capita_usd * n.rate_usd_to_eur_avg AS gdp_per_capita_eur,
       d.gdp_total_usd * n.rate_usd_to_eur_avg AS gdp_total_eur
FROM d JOIN n ON d.entity_code = n.entity_code AND d.year = n.year
"""

# Entries of every good exchange-rate response, with the quote as JSON text or the content of a string.
FX_FLATTEN_SQL = """
SELECT fx_page_id, request_year, kv.key AS date_key,
       CASE json_type(kv.value -> 'EUR') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN kv.value ->> 'EUR'
            ELSE CAST(kv.value -> 'EUR' AS VARCHAR) END AS eur
FROM (
  SELECT fx_page_id, request_year, unnest(map_entries(CAST(body::JSON -> 'rates' AS MAP(VARCHAR, JSON)))) AS kv
  FROM fx_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON -> 'rates') = 'OBJECT' ELSE false END)
"""

# Responses without rates, and entries that give no quote.
FX_QUARANTINE_SQL = f"""
SELECT fx_page_id, request_year, http_status, NULL AS date_key, NULL AS eur,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json' ELSE 'bad_shape' END AS reason
FROM fx_pages
WHERE NOT coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON -> 'rates') = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT fx_page_id, request_year, 200, date_key, eur,
       CASE WHEN NOT regexp_full_match(date_key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST(date_key AS DATE) IS NULL THEN 'bad_date'
            WHEN eur IS NULL THEN 'no_eur' ELSE 'bad_rate' END
FROM ({FX_FLATTEN_SQL}) f
WHERE NOT EXISTS (SELECT * FROM ({CLEAN_RATES_SQL}) q WHERE q.fx_page_id = f.fx_page_id AND CAST(q.date AS VARCHAR) = f.date_key)
"""
