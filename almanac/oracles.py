"""Reference SQL (DuckDB dialect) stating what queries return, keyed by
query name, over the raw tables registered as views under their names."""

from almanac import oracles_base as B
from almanac.analysis_sql import ANALYSIS_SQL
from almanac.plans.feed_sql import FEED_ORACLE_SQL
from almanac.plans.report_sql import REPORT_ORACLE_SQL

ORACLE_SQL: dict[str, str] = {
    **FEED_ORACLE_SQL,
    **REPORT_ORACLE_SQL,
    **ANALYSIS_SQL,
    "clean_panel": B.CLEAN_PANEL_SQL,
    "drop_empty_rows": B.DROP_EMPTY_ROWS_SQL,
    "null_non_finite": B.NULL_NON_FINITE_SQL,
    "panel_bulk_merge": B.PANEL_BULK_MERGE_SQL,
    "panel_kpis": B.PANEL_KPIS_SQL,
    "sort_panel": B.SORT_PANEL_SQL,
    "csv_sink": B.SORT_PANEL_SQL,
    "kpis_by_name": B.KPIS_BY_NAME_SQL,
    "derive_total": B.DERIVE_TOTAL_SQL,
    "abs_change": B.ABS_CHANGE_SQL,
    "pct_change": B.PCT_CHANGE_SQL,
    "pct_change_no_fill": B.PCT_CHANGE_NO_FILL_SQL,
    "cagr_summary": B.CAGR_SUMMARY_SQL,
    "cagr_attach": B.CAGR_ATTACH_SQL,
    "rolling_mean": B.ROLLING_MEAN_SQL,
    "rolling_compound": B.ROLLING_COMPOUND_SQL,
    "series_gaps": B.SERIES_GAPS_SQL,
    "duplicate_keys": B.DUPLICATE_KEYS_SQL,
    "name_variants": B.NAME_VARIANTS_SQL,
    "year_coverage": B.YEAR_COVERAGE_SQL,
    "latest_snapshot": B.LATEST_SNAPSHOT_SQL,
    "period_leaders": B.PERIOD_LEADERS_SQL,
    "leaders_last_n": B.LEADERS_LAST_N_SQL,
    "cross_section": B.CROSS_SECTION_SQL,
    "growth_top_k": B.GROWTH_TOP_K_SQL,
    "entity_series": B.ENTITY_SERIES_SQL,
    "late_arrivals": B.LATE_ARRIVALS_SQL,
    "request_grid": B.REQUEST_GRID_SQL,
    "clean_rates": f"SELECT fx_page_id, request_year, date, rate FROM ({B.CLEAN_RATES_SQL})",
    "fx_quote_ingest": f"SELECT fx_page_id, request_year, date, rate FROM ({B.CLEAN_RATES_SQL})",
    "fx_flatten": B.FX_FLATTEN_SQL,
    "fx_quarantine": B.FX_QUARANTINE_SQL,
    "annual_rates": B.ANNUAL_RATES_SQL,
    "annual_mean": B.ANNUAL_MEAN_SQL,
    "latest_n_periods": B.LATEST_N_PERIODS_SQL,
    "missing_quote_days": B.MISSING_QUOTE_DAYS_SQL,
    "fx_coverage": B.FX_COVERAGE_SQL,
    "nearest_join": B.NEAREST_JOIN_SQL,
    "convert_currency": B.CONVERT_CURRENCY_SQL,
    "missing_rates": B.MISSING_RATES_SQL,
}
