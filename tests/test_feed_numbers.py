"""Large quotes, time zones, null codes and how often page bodies are parsed."""

import datetime as dt

from pyspark.sql import functions as F

from almanac.operators import currency, joins, quality
from almanac.sources import pages as P


def test_annual_mean_keeps_large_quotes(spark):
    quotes = spark.createDataFrame([(dt.date(2020, 1, 2), 1.0), (dt.date(2020, 1, 3), 3e20)], "date date, rate double")
    row = currency.annual_mean(quotes).first()
    assert row.n_quotes == 2 and abs(row.rate_usd_to_eur_avg - 1.5e20) < 1e6


def test_delays_do_not_depend_on_the_time_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 10, 25, 1, 0), dt.datetime(2026, 10, 25, 3, 30, 0, 500000))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows.select(quality.delay_seconds("b", "a")).first()[0] == 9000.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_page_items_parse_each_body_once(spark):
    body = '[{"pages": 1}, [{"date": "2020"}, 5]]'
    rows = [(1, 1, 1, 200, body), (2, 1, 2, 200, '[{"pages": 1}, []]'), (3, 1, 3, 500, body), (4, 1, 4, 200, "[1")]
    pages = spark.createDataFrame(rows, "page_id long, fetch_id long, page int, http_status int, body string")
    assert [r.position for r in P.page_items(pages).orderBy("position").collect()] == [0, 1]
    assert sorted(r.page_id for r in P.page_items(pages, keep_empty=True).collect()) == [1, 1, 2]
    filters = [x for x in P.page_items(pages)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not any("from_json" in x for x in filters)


def test_nearest_period_is_an_equi_join(spark):
    left = spark.createDataFrame([(y,) for y in (1990, 2001, 2002, 2003, 2050, None)], "year int")
    rates = spark.createDataFrame([(2000, 1.0), (2004, 2.0)], "year int, rate_usd_to_eur_avg double")
    found = {r.year: r.rate_year for r in joins.nearest_join(left, rates).collect()}
    assert found == {1990: 2000, 2001: 2000, 2002: 2000, 2003: 2004, 2050: 2004, None: None}
    assert joins.nearest_join(left, rates.where(F.lit(False))).where("rate_year is null").count() == 6
