"""Indicator pages: saved HTTP responses of a paged JSON indicator feed.

Each row of the page table is one response to `{entity}/indicator/{code}
?page=N`. A good response is HTTP 200 with a body that is a JSON array of at
least two items whose second item is the array of records. The functions here
turn a page table into page metadata, record items and typed observations.

Bodies are parsed once against the declared page schema (an array of
VARIANT items), so every record keeps its JSON type, a bad record spoils only
itself, and all of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.parse import strict_double, strict_year
from almanac.schemas import PAGE_BODY

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# The record fields the panel uses, extracted in one cast of each item.
_RECORD = "struct<date:variant, value:variant, countryiso3code:variant, country:variant>"


def _v(expr: str) -> Column:
    return F.expr(expr)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `good`, `pages_announced` and `records` (array<variant>) to each response.

    `pages_announced` is the integer `pages` member of the metadata, 1 when it
    is absent or not an integer; it is null for rows that are not good.
    """
    parsed = pages.withColumn("_arr", F.from_json(F.col("body"), PAGE_BODY))
    # The records are taken out in a step of their own, as taking them out again
    # for each column that asks for them costs as much as reading the body.
    usable = (F.col("http_status") == 200) & (F.size("_arr") >= 2)
    parsed = parsed.withColumns({
        "_meta": F.get(F.col("_arr"), 0), "_second": F.get(F.col("_arr"), 1),
    }).withColumn("_records", F.when(usable, _v("try_variant_get(_second, '$', 'array<variant>')")))
    pages_member = _v("try_variant_get(_meta, '$.pages', 'variant')")
    announced = F.when(F.schema_of_variant(pages_member).isin(*_INT_TYPES),
                       _v("try_variant_get(_meta, '$.pages', 'int')"))
    good = F.col("_records").isNotNull()
    out = parsed.withColumns({
        "good": good,
        "pages_announced": F.when(good, F.coalesce(announced, F.lit(1))),
        "records": F.col("_records"),
    })
    return out.drop("_arr", "_meta", "_second", "_records")


def page_issue(parsed: DataFrame) -> Column:
    """Why a parsed response is unusable: timeout, http_error, not_json,
    bad_shape; null for a good response."""
    return (F.when(F.col("good"), F.lit(None).cast("string"))
            .when(F.col("http_status").isNull(), "timeout")
            .when(F.col("http_status") != 200, "http_error")
            .when(F.col("body").isNull() | F.try_parse_json(F.col("body")).isNull(), "not_json")
            .otherwise("bad_shape"))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Every response that cannot be used, with its reason."""
    parsed = parse_pages(pages)
    return (parsed.where(~F.col("good"))
            .select("page_id", "fetch_id", "http_status", page_issue(parsed).alias("reason")))


def page_items(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per record item of every good page, with its 0-based position.

    With keep_empty, a good page with no records still gives one row with null
    position, so that page-level logic downstream sees every good page.
    """
    parsed = parse_pages(pages)
    cols = [c for c in ("page_id", "fetch_id", "request_code", "indicator_code", "page",
                        "pages_announced", "fetched_at") if c in parsed.columns]
    # The rows are chosen by their position as well: a filter on `good` alone
    # would move below the generator and parse each body once more.
    rows = parsed.select(*cols, "good", F.posexplode_outer("records").alias("position", "item"))
    chosen = F.col("position").isNotNull()
    return rows.where(chosen | F.col("good") if keep_empty else chosen).drop("good")


def _json_text(path: str) -> Column:
    """A JSON scalar as text: a string's content, a number's digits. A
    fractional number keeps a decimal point (11.0 stays 11.0, not 11); a
    number written with an exponent is rendered from its double value."""
    kind = F.schema_of_variant(F.expr(path))
    text = _v(f"try_variant_get({path}, '$', 'string')")
    as_double = _v(f"try_variant_get({path}, '$', 'double')").cast("string")
    return (F.when(kind.startswith("DECIMAL") & ~text.contains("."), F.concat(text, F.lit(".0")))
            .when(kind.isin("DOUBLE", "FLOAT"), as_double)
            .otherwise(text))


def with_record_fields(items: DataFrame) -> DataFrame:
    """Add the report's record fields as raw text, plus `is_object`.

    country is `country.value`; a JSON string gives its content unchanged,
    a number its JSON text, null or absent gives null.
    """
    rec = _v(f"try_variant_get(item, '$', '{_RECORD}')")
    out = items.withColumn("_rec", rec)
    return out.withColumns({
        "is_object": F.col("_rec").isNotNull(),
        "country": _v("try_variant_get(_rec.country, '$.value', 'string')"),
        "countryiso3code": _v("try_variant_get(_rec.countryiso3code, '$', 'string')"),
        "date": _json_text("_rec.date"),
        "value": _json_text("_rec.value"),
    }).drop("_rec")


def page_unwrap(pages: DataFrame) -> DataFrame:
    """Good pages to one row per record item, re-serialised as compact JSON."""
    items = page_items(pages)
    return items.select("page_id", "fetch_id", "page", F.col("pages_announced").alias("pages"),
                        "position", F.coalesce(F.to_json("item"), F.lit("null")).alias("item"))


def record_flatten(pages: DataFrame) -> DataFrame:
    """The four report fields of every record object of every good page, as text."""
    rows = with_record_fields(page_items(pages)).where("is_object")
    return rows.select("page_id", "position", "country", "countryiso3code", "date", "value")


def parse_period(flat: DataFrame) -> DataFrame:
    """Records whose date is a whole year, with that year."""
    return (flat.select("page_id", "position", strict_year(F.col("date")).alias("year"))
            .where(F.col("year").isNotNull()))


def coerce_numeric(flat: DataFrame) -> DataFrame:
    """Every record with its value text read as a plain number (else null)."""
    return flat.select("page_id", "position", "value", strict_double(F.col("value")).alias("value_num"))


def record_quarantine(pages: DataFrame) -> DataFrame:
    """Record items of good pages that give no observation, with the reason."""
    rows = with_record_fields(page_items(pages))
    reason = (F.when(~F.col("is_object"), "not_object")
              .when(strict_year(F.col("date")).isNull(), "bad_date"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("page_id", "position", "reason",
                    F.when(F.col("is_object"), F.col("date")).alias("date")))


def quarantine_rows(pages: DataFrame) -> DataFrame:
    """What `page_quarantine` and `record_quarantine` set aside, in one parse and
    without a shuffle: a row with null position for an unusable response, and
    one for each record of a good page that gives no observation. Each response
    counts by itself, so this runs on a stream as on a table."""
    parsed = parse_pages(pages)
    rows = with_record_fields(parsed.select(
        "page_id", "fetch_id", "request_code", "indicator_code", "landed_at", "http_status", page_issue(parsed).alias("_issue"),
        F.posexplode_outer("records").alias("position", "item")))
    record = F.when(F.col("position").isNotNull(), F.when(~F.col("is_object"), "not_object")
                    .when(strict_year(F.col("date")).isNull(), "bad_date"))
    return rows.withColumn("reason", F.coalesce("_issue", record)).where(F.col("reason").isNotNull()).select(
        "page_id", "position", "fetch_id", "request_code", "indicator_code", "landed_at", "http_status", "reason",
        F.when(F.col("is_object"), F.col("date")).alias("date"))


def kept_page_flags(rows: DataFrame) -> DataFrame:
    """Mark the kept pages of each fetch on rows carrying (page_id, fetch_id,
    page, pages_announced) of good pages.

    Within a fetch each page number counts once, from its good row with the
    smallest page_id; the fetch keeps pages 1..k where k + 1 is the first page
    number, up to the announced count of page 1, without a good row. The rows
    are expected to be clustered by fetch_id; every window here partitions by
    fetch_id (or a superset of it), so they share one exchange.
    """
    by_page = Window.partitionBy("fetch_id", "page")
    by_fetch = Window.partitionBy("fetch_id")
    ordered = Window.partitionBy("fetch_id").orderBy("page")
    first_row = rows.withColumn("_first_id", F.min("page_id").over(by_page)).where(
        F.col("page_id") == F.col("_first_id")).drop("_first_id")
    flagged = first_row.withColumns({
        "_announced": F.max(F.when(F.col("page") == 1, F.col("pages_announced"))).over(by_fetch),
        "_rank": F.dense_rank().over(ordered),
    })
    kept = ((F.col("page") == F.col("_rank")) & (F.col("page") <= F.col("_announced")))
    return flagged.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_rank")


def _typed(items: DataFrame) -> DataFrame:
    """Record rows with the typed fields of the panel and why a record gives no
    observation (`issue`), without the JSON."""
    year = strict_year(F.col("date"))
    return with_record_fields(items).select(
        "page_id", "fetch_id", "request_code", "indicator_code", "page", "pages_announced",
        "fetched_at", F.col("position").cast("int").alias("position"), "is_object", "country",
        "countryiso3code", year.alias("year"), strict_double(F.col("value")).alias("value"),
        *[c for c in ("page_issue", "date") if c in items.columns or c == "date"])


def observation_rows(pages: DataFrame) -> DataFrame:
    """Typed record rows of the counted good pages of every fetch, clustered
    by fetch_id, with the `kept` page flag.

    A good page without records gives one row with null position, so that
    page 1 of every fetch is visible. `announced` is the page count of the
    fetch's page 1. `observations` keeps the rows that are observations.
    """
    rows = _typed(page_items(pages, keep_empty=True)).drop("date")
    return kept_page_flags(rows.repartition("fetch_id")).withColumnRenamed("_announced", "announced")


def landed_rows(pages: DataFrame) -> DataFrame:
    """Every response in typed rows: one per record of a good page, and one with
    null position for a page without records or with a `page_issue`."""
    parsed = parse_pages(pages)
    return _typed(parsed.select("page_id", "fetch_id", "request_code", "indicator_code", "page", "pages_announced", "fetched_at",
                                page_issue(parsed).alias("page_issue"), F.posexplode_outer("records").alias("position", "item")))


def landed_issue() -> Column:
    """Why a row of `landed_rows` gives no observation: its `page_issue`,
    not_object or bad_date; null for an observation and for an empty page."""
    return F.coalesce("page_issue", F.when(F.col("position").isNull(), F.lit(None).cast("string"))
                      .when(~F.col("is_object"), "not_object").when(F.col("year").isNull(), "bad_date"))


OBSERVATION_COLUMNS = ("page_id", "position", "fetch_id", "request_code", "indicator_code",
                       "fetched_at", "country", "countryiso3code", "year", "value")


def observations(rows: DataFrame) -> DataFrame:
    """Observation table columns from `observation_rows`."""
    usable = F.col("kept") & F.col("is_object") & F.col("year").isNotNull()
    return rows.where(usable).select(*OBSERVATION_COLUMNS)


def page_meta(pages: DataFrame) -> DataFrame:
    """Page-level view without records: good flag, announced pages and reason."""
    parsed = parse_pages(pages)
    return parsed.select("page_id", "fetch_id", "request_code", "indicator_code", "page",
                         "fetched_at", "landed_at", "http_status", "good", "pages_announced",
                         page_issue(parsed).alias("reason"))
