"""Declared schemas of the raw tables and of the JSON bodies they carry."""

from pyspark.sql import types as T

INDICATOR_CATALOG = T.StructType([
    T.StructField("indicator_code", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("in_report", T.BooleanType()),
])

ENTITIES = T.StructType([
    T.StructField("entity_code", T.StringType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("parent_code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("currency_code", T.StringType()),
])

INDICATOR_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_code", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

FX_PAGES = T.StructType([
    T.StructField("fx_page_id", T.LongType()),
    T.StructField("request_year", T.IntegerType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

PANEL_ROWS = T.StructType([
    T.StructField("entity_code", T.StringType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("gdp_per_capita_usd", T.DoubleType()),
    T.StructField("inflation_pct", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RAW_TABLES = {
    "indicator_catalog": INDICATOR_CATALOG,
    "entities": ENTITIES,
    "indicator_pages": INDICATOR_PAGES,
    "fx_pages": FX_PAGES,
    "panel_rows": PANEL_ROWS,
}

# An indicator page body is a JSON array `[meta, records]`. Items are kept as
# VARIANT so that each record keeps its own JSON type: a bad item then spoils
# only itself, and the type of every item can be tested exactly.
PAGE_BODY = "array<variant>"

# An exchange-rate body: {"amount", "base", "start_date", "end_date",
# "rates": {"YYYY-MM-DD": {"EUR": rate, ...}}}. Each day is kept as its own JSON
# text, so that numbers stay as they were written.
FX_BODY = ("struct<amount:double, base:string, start_date:string, end_date:string, "
           "rates:map<string,string>>")

# The three measures of the indicator report, in output order.
REPORT_MEASURES = ("population", "gdp_per_capita_usd", "inflation_pct")
