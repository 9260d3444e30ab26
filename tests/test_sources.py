"""Parsing of invented page and rate responses, stores, sinks and readers."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from almanac import schemas
from almanac.plans import feed as feedplan
from almanac.plans.store import KeyedStore
from almanac.sources import fx, pages as P, sinks

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)

CATALOG = [("POP", "population", "n", "u", "t", True), ("GDP", "gdp_per_capita_usd", "n", "u", "t", True),
           ("CPI", "inflation_pct", "n", "u", "t", True), ("OTH", "other", "n", "u", "t", False)]


def rec(date, value, country="Alpha", code="AAA"):
    return {"date": date, "country": {"value": country}, "countryiso3code": code, "value": value}


def body(records, pages=1):
    return json.dumps([{"page": 1, "pages": pages}, records])


def page_rows(spark, rows):
    """rows: (page_id, fetch_id, request_code, indicator_code, page, status, body)."""
    data = [(pid, fid, rc, ic, pg, 1000, T0 + dt.timedelta(seconds=pid), T0 + dt.timedelta(seconds=pid + 1),
             st, b, None) for pid, fid, rc, ic, pg, st, b in rows]
    return spark.createDataFrame(data, schemas.INDICATOR_PAGES)


def test_page_records_are_typed_one_by_one(spark):
    # Invented page: a good record, null and text values, a quarter date and a non-object item.
    items = [rec("2001", 110), rec("2002", None), rec("2003", "n/a"), rec("2003Q1", 5), 7,
             rec(" 2004 ", "1e3"), rec("2005", " 1,5"), rec("2006", "NaN"), rec("2007", "12")]
    pages = page_rows(spark, [(1, 1, "AAA", "POP", 1, 200, body(items))])
    obs = P.observations(P.observation_rows(pages))
    got = sorted((r["year"], r["value"]) for r in obs.collect())
    assert got == [(2001, 110.0), (2002, None), (2003, None), (2004, 1000.0), (2005, None), (2006, None),
                   (2007, 12.0)]
    quarantined = {(r["position"], r["reason"]) for r in P.record_quarantine(pages).collect()}
    assert quarantined == {(3, "bad_date"), (4, "not_object")}


def test_bad_pages_and_reasons(spark):
    pages = page_rows(spark, [
        (1, 1, "AAA", "POP", 1, 200, '[{"message": []}]'),
        (2, 2, "AAA", "POP", 1, 200, '[{"pages": 1}, null]'),
        (3, 3, "AAA", "POP", 1, 200, "<html>"),
        (4, 4, "AAA", "POP", 1, 503, None),
        (5, 5, "AAA", "POP", 1, None, None),
        (6, 6, "AAA", "POP", 1, 200, '[{"pages": 1}, [{"date": "2001"'),
    ])
    got = {r["page_id"]: r["reason"] for r in P.page_quarantine(pages).collect()}
    assert got == {1: "bad_shape", 2: "bad_shape", 3: "not_json", 4: "http_error", 5: "timeout", 6: "not_json"}


def test_kept_pages_stop_at_first_missing_page(spark):
    pages = page_rows(spark, [
        (1, 1, "AAA", "POP", 1, 200, body([rec("2001", 1)], pages=3)),
        (2, 1, "AAA", "POP", 2, 500, None),
        (3, 1, "AAA", "POP", 3, 200, body([rec("2003", 3)], pages=3)),
        (4, 2, "AAA", "GDP", 1, 503, None),
        (5, 2, "AAA", "GDP", 1, 200, json.dumps([{"page": 1}, [rec("2001", 9)]])),
    ])
    got = sorted((r["fetch_id"], r["year"]) for r in P.observations(P.observation_rows(pages)).collect())
    assert got == [(1, 2001), (2, 2001)]
    complete = {r["fetch_id"]: (r["pages_expected"], r["pages_kept"], r["complete"])
                for r in feedplan.page_completeness(pages).collect()}
    assert complete == {1: (3, 1, False), 2: (1, 1, True)}


def test_build_panel_drops_entity_with_failed_series(spark):
    good = "AAA"
    pages = page_rows(spark, [
        (1, 1, good, "POP", 1, 200, body([rec("2000", 100), rec("2001", 110)])),
        (2, 2, good, "GDP", 1, 200, body([rec("2001", 20), rec("2002", 30)])),
        (3, 3, good, "CPI", 1, 200, body([rec("2000", None)])),
        (4, 4, "BBB", "POP", 1, 200, body([rec("2000", 1, "Beta", "BBB")])),
        (5, 5, "BBB", "GDP", 1, 200, body([rec("2000", 2, "Beta", "BBB")])),
        (6, 6, "BBB", "CPI", 1, 200, '[{"message": []}]'),
    ])
    catalog = spark.createDataFrame(CATALOG, schemas.INDICATOR_CATALOG)
    panel = feedplan.build_panel(pages, catalog).orderBy("year").collect()
    assert [(r["countryiso3code"], r["year"], r["population"], r["gdp_per_capita_usd"]) for r in panel] == [
        (good, 2000, 100.0, None), (good, 2001, 110.0, 20.0), (good, 2002, None, 30.0)]
    cov = {r["indicator_code"]: r["n_obs"] for r in feedplan.FeedSeries(pages).coverage(catalog).collect()
           if r["request_code"] == good}
    assert cov == {"POP": 2, "GDP": 2, "CPI": 0}
    entities = spark.createDataFrame([(good, "Alpha", None, "country", "EUR"), ("BBB", "Beta", None, "country", "EUR"),
                                      ("CCC", "Gamma", None, "country", "EUR")], schemas.ENTITIES)
    failed = {(r["request_code"], r["indicator_code"], r["reason"]) for r in
              feedplan.failed_series_report(pages, catalog, entities).collect()}
    assert failed == {("BBB", "CPI", "no_good_first_page"), ("CCC", "POP", "not_fetched"),
                      ("CCC", "GDP", "not_fetched"), ("CCC", "CPI", "not_fetched")}


def test_latest_fetch_wins_and_first_record_per_year(spark):
    pages = page_rows(spark, [
        (1, 1, "AAA", "POP", 1, 200, body([rec("2000", 1)])),
        (2, 2, "AAA", "POP", 1, 200, body([rec("2000", 2), rec("2000", 3)])),
    ])
    feed = feedplan.FeedSeries(pages)
    got = [(r["fetch_id"], r["value"]) for r in feed.chosen_observations().collect()]
    assert got == [(2, 2.0)]


def test_rate_pages(spark):
    # Invented rate responses: a null quote, another currency, a decimal comma and a text rate.
    b = json.dumps({"rates": {"2001-01-02": {"EUR": 1.0}, "2001-01-03": {"EUR": 1.2}, "2001-01-04": {"EUR": None},
                              "2001-01-05": {"GBP": 0.7}, "2001-01-08": {"EUR": "0,9"}, "2001-01-09": {"EUR": "1.1"},
                              "2001-02-30": {"EUR": 1.0}}})
    rows = [(1, 2001, "USD", "EUR", T0, 200, b, None), (2, 1998, "USD", "EUR", T0, 404, None, "HTTP 404")]
    fxp = spark.createDataFrame(rows, schemas.FX_PAGES)
    quotes = fx.clean_rates(fx.fx_flatten(fxp))
    assert sorted((str(r["date"]), r["rate"]) for r in quotes.collect()) == [
        ("2001-01-02", 1.0), ("2001-01-03", 1.2), ("2001-01-09", 1.1)]
    reasons = sorted(r["reason"] for r in fx.fx_quarantine(fxp).collect())
    assert reasons == ["bad_date", "bad_rate", "http_error", "no_eur", "no_eur"]


def test_csv_round_trip_keeps_text(spark):
    rows = [("a,b", ' "quoted" ', 1, 1.05e7, None), ("plain", "  spaces  ", 2, -0.5, 3.0), ("c", "", 1, None, None), ("d", None, 1, 0.1, 1e-300),
            ("e", 'two\nlines, "three"\r\nfour\r', 1, 1.0, 1.0), ("f", "\\", 1, 1.0, 1.0), ("g", "#\t", 1, 1.0, 1.0), ("h", " ", 1, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "k string, name string, year int, x double, y double")
    path = os.path.join(tempfile.mkdtemp(prefix="almanac-csv-"), "out")
    sinks.write_single_csv(df, path, ["k", "year"])
    sinks.write_single_csv(df, path, ["k", "year"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = sinks.read_csv(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: (r[0], r[2]))


def test_csv_is_written_and_read_by_many_tasks(spark, tmp_path, monkeypatch):
    # Names are made up; some run over lines, and some lines look like records.
    names = ["plain", 'two\nlines', '"\n"', "a\n1,b,2\n\nc", "", None, 'say "x"', "\r\n"]
    rows = [(i, names[i * i % 8] if i % 3 else "plain", i / 7) for i in range(400)]
    split = {"spark.sql.files.maxPartitionBytes": "900b", "spark.sql.files.openCostInBytes": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, join, parts = {k: spark.conf.get(k) for k in split}, sinks._join_files, []
    monkeypatch.setattr(sinks, "_join_files", lambda spark, head, folder: (parts.append(len([f for f in os.listdir(folder) if f.endswith(".csv")])), join(spark, head, folder)))
    try:
        for k, v in split.items():
            spark.conf.set(k, v)
        for kept in (rows, [r for r in rows if r[1] == "plain"], rows[:1], []):
            df = spark.createDataFrame(kept[::-1], "k int, name string, x double").repartition(5)
            path = str(tmp_path / "out")
            sinks.write_single_csv(df, path, ["k"])
            assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1 and os.listdir(tmp_path) == ["out"]
            back = sinks.read_csv(spark, path, df.schema)
            assert [tuple(r) for r in back.collect()] == kept
            if len(kept) > 100:
                assert parts[-1] > 4 and back.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_keyed_store_merge_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="almanac-store-"), "store")
    store = KeyedStore(spark, path, ["k"], ["t"], buckets=4)
    first = spark.createDataFrame([("a", 1, 10.0), ("b", 1, 20.0)], "k string, t int, v double")
    second = spark.createDataFrame([("a", 2, None), ("c", 1, 30.0), ("b", 0, 99.0)], "k string, t int, v double")
    store.upsert(first)
    store.upsert(second)
    once = sorted(tuple(r) for r in store.read().collect())
    store.upsert(second)
    store.upsert(first)
    assert sorted(tuple(r) for r in store.read().collect()) == once == [
        ("a", 2, None), ("b", 1, 20.0), ("c", 1, 30.0)]
