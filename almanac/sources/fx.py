"""Exchange-rate pages: one JSON response of daily USD to EUR quotes per
requested calendar year, parsed into typed daily quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.parse import DECIMAL_PATTERN, is_finite, strict_date, trim_ws
from almanac.schemas import FX_BODY


def parse_fx_pages(fx_pages: DataFrame, quote: str = "EUR") -> DataFrame:
    """Add `rates` (date key -> currency object) and `good` to each response.

    A response is good when its status is 200 and its body is a JSON object
    whose `rates` member is an object.
    """
    body = F.from_json("body", FX_BODY)
    parsed = fx_pages.withColumn("_body", body)
    good = (F.col("http_status") == 200) & F.col("_body.rates").isNotNull()
    return parsed.withColumns({"good": F.coalesce(good, F.lit(False)),
                               "rates": F.col("_body.rates")}).drop("_body")


def fx_flatten(fx_pages: DataFrame, quote: str = "EUR") -> DataFrame:
    """One row per rates entry of each good response: date_key as written and
    the quote member as text (null when null or absent). Nothing is filtered."""
    parsed = parse_fx_pages(fx_pages, quote).where("good")
    entries = parsed.select("fx_page_id", "request_year", F.explode("rates").alias("date_key", "_v"))
    eur = F.from_json("_v", f"`{quote}` string")[quote]
    return entries.select("fx_page_id", "request_year", "date_key", eur.alias("eur"))


def quote_issue(date_key, eur):
    """Why a rates entry gives no quote, or null when it is usable."""
    t = trim_ws(eur)
    rate = t.try_cast("double")
    return (F.when(strict_date(date_key).isNull(), F.lit("bad_date"))
            .when(eur.isNull(), F.lit("no_eur"))
            .when(~t.rlike(DECIMAL_PATTERN), F.lit("bad_rate"))
            .when(~is_finite(rate), F.lit("bad_rate")))


def clean_rates(flat: DataFrame) -> DataFrame:
    """Typed daily quotes: entries with a valid YYYY-MM-DD key and a finite
    plain-number rate. Repeated dates across responses stay."""
    usable = flat.where(quote_issue(F.col("date_key"), F.col("eur")).isNull())
    return usable.select(
        "fx_page_id", "request_year",
        strict_date(F.col("date_key")).alias("date"),
        trim_ws(F.col("eur")).try_cast("double").alias("rate"),
        trim_ws(F.col("eur")).alias("rate_text"),
    )


def fx_quarantine(fx_pages: DataFrame, quote: str = "EUR") -> DataFrame:
    """Unusable responses and entries that give no quote, each with a reason:
    timeout, http_error, not_json or bad_shape for a response, and bad_date,
    no_eur or bad_rate for an entry. Every entry is either a quote or here."""
    parsed = parse_fx_pages(fx_pages, quote)
    text = F.lit(None).cast("string")
    bad_pages = parsed.where(~F.col("good")).select(
        "fx_page_id", "request_year", "http_status", text.alias("date_key"), text.alias("eur"),
        F.when(F.col("http_status").isNull(), "timeout")
         .when(F.col("http_status") != 200, "http_error")
         .when(F.col("body").isNull() | F.try_parse_json("body").isNull(), "not_json")
         .otherwise("bad_shape").alias("reason"))
    # The status of a good response is 200.
    bad_quotes = fx_flatten(fx_pages, quote).select(
        "fx_page_id", "request_year", F.lit(200).alias("http_status"), "date_key", "eur",
        quote_issue(F.col("date_key"), F.col("eur")).alias("reason")).where(F.col("reason").isNotNull())
    return bad_pages.unionByName(bad_quotes)
