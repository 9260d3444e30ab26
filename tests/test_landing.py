"""Landed tables of made-up responses and files."""

import datetime as dt
import json

import pytest

from almanac import schemas
from almanac.plans.landing import bulk_panel_store, land_observations, land_quotes, load_bulk_panel
from tests.test_sources import body, page_rows, rec

T0 = dt.datetime(2026, 10, 1)


def test_every_response_and_record_is_landed_or_set_aside(spark, tmp_path):
    pages = page_rows(spark, [
        (1, 1, "AAA", "POP", 1, 200, body([rec("2001", 1), 7, rec("2003Q1", 5), rec(2004.0, 5), rec(2005, "-0.0")], pages=2)),
        (2, 1, "AAA", "POP", 2, 503, None), (3, 1, "AAA", "POP", 2, None, None), (4, 1, "AAA", "POP", 2, 200, body([], pages=2)),
        (5, 2, "AAA", "GDP", 1, 200, "[1"), (6, 3, "AAA", "CPI", 1, 200, '[{"pages": 1}, null]')])
    for _ in range(2):  # the second run replaces the first
        land_observations(pages, str(tmp_path))
    observed = spark.read.parquet(str(tmp_path / "observations")).collect()
    assert sorted((r.page_id, r.position, r.year, r.value) for r in observed) == [(1, 0, 2001, 1.0), (1, 4, 2005, 0.0)]
    aside = {(r.page_id, r.position, r.reason, r.date) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert aside == {(1, 1, "not_object", None), (1, 2, "bad_date", "2003Q1"), (1, 3, "bad_date", "2004.0"), (2, None, "http_error", None),
                     (3, None, "timeout", None), (5, None, "not_json", None), (6, None, "bad_shape", None)}


def test_quotes_and_their_quarantine(spark, tmp_path):
    rates = json.dumps({"rates": {"2001-01-02": {"EUR": 1.0}, "2001-01-03": {"GBP": 1}, "2001-01-04": 5}})
    rows = [(1, 2001, "USD", "EUR", T0, 200, rates, None), (2, 1998, "USD", "EUR", T0, 404, None, "HTTP 404")]
    land_quotes(spark.createDataFrame(rows, schemas.FX_PAGES), str(tmp_path))
    assert [(str(r.date), r.rate) for r in spark.read.parquet(str(tmp_path / "quotes")).collect()] == [("2001-01-02", 1.0)]
    aside = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.fx_page_id, r.date_key or "", r.reason) for r in aside) == [(1, "2001-01-03", "no_eur"), (1, "2001-01-04", "no_eur"), (2, "", "http_error")]


def test_bulk_files_merge_by_key_and_are_checked(spark, tmp_path):
    def file(name, day, rows):
        return spark.createDataFrame([(e, None, y, float(p), None, None, name, T0 + dt.timedelta(days=day)) for e, y, p in rows], schemas.PANEL_ROWS)

    first, second = file("a", 1, [("A", 2000, 1), ("B", 2000, 2)]), file("b", 2, [("A", 2000, 3), ("A", 2001, "nan")])
    store = bulk_panel_store(spark, str(tmp_path / "panel"), buckets=4)
    for files in (second, first, second):  # late and repeated files change nothing
        load_bulk_panel(files, store)
    assert sorted((r.entity_code, r.year, str(r.population), r.source_file) for r in store.read().collect()) == [
        ("A", 2000, "3.0", "b"), ("A", 2001, "nan", "b"), ("B", 2000, "2.0", "a")]
    with pytest.raises(ValueError, match="year: string, not int; loaded_at: missing"):
        load_bulk_panel(first.withColumn("year", first.year.cast("string")).drop("loaded_at"), store)
