"""Hand-worked KPI, rate and report cases on small invented panels."""

import math

import pytest
from pyspark.sql import functions as F

from almanac.operators import kpis, joins, currency, reports
from almanac.operators.currency import EUR_COLUMNS

PANEL = "entity string, year int, population double, gdp_per_capita_usd double, inflation_pct double"

# One entity, with a dropped empty year (2003), nulls, a zero and a last value.
ALPHA = [
    ("A", 2000, 100.0, 10.0, 10.0),
    ("A", 2001, 110.0, 20.0, None),
    ("A", 2002, None, 0.0, -10.0),
    ("A", 2004, 121.0, 40.0, 20.0),
    ("A", 2005, 121.0, 160.0, 0.0),
    ("A", 2006, 242.0, None, 50.0),
]

EXPECTED = {
    2000: (1000, None, None, None, None, 24.725094, 100, 10, 10),
    2001: (2200, 10, 10, 10, 100, 24.725094, 100, 10, 10),
    2002: (None, None, 0, -20, -100, 24.725094, 100, 0, -1),
    2004: (4840, None, 10, 40, None, 24.725094, 100, 6.666667, 18.8),
    2005: (19360, 0, 0, 120, 300, 24.725094, 100, 5, 18.8),
    2006: (None, 121, 100, None, 0, 24.725094, 100, 15, 62),
}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_panel_kpis_one_entity(spark):
    df = spark.createDataFrame(ALPHA, PANEL)
    out = kpis.panel_kpis(df, "entity").orderBy("year").collect()
    for row in out:
        got = tuple(row[c] for c in kpis.KPI_COLUMNS)
        assert all(close(g, e) for g, e in zip(got, EXPECTED[row["year"]])), (row["year"], got)


def test_pct_change_without_fill(spark):
    df = spark.createDataFrame(ALPHA, PANEL)
    out = kpis.pct_change(df, "entity", "year", "population", "p", fill=None)
    out = kpis.pct_change(out, "entity", "year", "gdp_per_capita_usd", "g", fill=None)
    rows = {r["year"]: (r["p"], r["g"]) for r in out.collect()}
    assert rows[2002][0] is None and rows[2004][0] is None and rows[2006][1] is None
    assert close(rows[2005][1], 300)


def test_currency_conversion_nearest_year(spark):
    df = kpis.panel_kpis(spark.createDataFrame(ALPHA, PANEL), "entity")
    rates = spark.createDataFrame([(2001, 1.1), (2003, 0.9), (2005, 0.8)], "year int, rate_usd_to_eur_avg double")
    out = currency.convert_currency(joins.nearest_join(df, rates), "rate_usd_to_eur_avg", EUR_COLUMNS)
    got = {r["year"]: (r["rate_usd_to_eur_avg"], r["gdp_per_capita_eur"], r["gdp_total_eur"],
                       r["gdp_pc_abs_change_eur"]) for r in out.collect()}
    expected = {2000: (1.1, 11, 1100, None), 2001: (1.1, 22, 2420, 11), 2002: (1.1, 0, None, -22),
                2004: (0.9, 36, 4356, 36), 2005: (0.8, 128, 15488, 96), 2006: (0.8, None, None, None)}
    for y, e in expected.items():
        assert all(close(a, b) for a, b in zip(got[y], e)), (y, got[y])


def test_nearest_join_without_rates_keeps_rows(spark):
    df = spark.createDataFrame(ALPHA, PANEL)
    empty = spark.createDataFrame([], "year int, rate_usd_to_eur_avg double")
    out = joins.nearest_join(df, empty).collect()
    assert len(out) == len(ALPHA) and all(r["rate_usd_to_eur_avg"] is None for r in out)


CAGR_CASES = [
    ([5.0], None),
    ([None, None], None),
    ([0.0, 5.0, 10.0], None),
    ([4.0, 2.0, 0.0], -100.0),
    ([1.0, None, None, 4.0], 300.0),
    ([1.0, -2.0], -300.0),
    ([1.0, 3.0, -4.0], None),
    ([-1.0, -2.0, -4.0], 100.0),
    ([2.0 ** i for i in range(25)], 100.0),
    ([999.0] * 5 + [2.0 ** i for i in range(25)], 100.0),
]


@pytest.mark.parametrize("values,expected", CAGR_CASES)
def test_cagr_cases(spark, values, expected):
    rows = [("E", 2000 + i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "entity string, period int, value double")
    summary = kpis.cagr_summary(df, "entity", "period", {"value": "g"}).collect()
    attached = kpis.cagr_attach(df, "entity", "period", "value", "g").collect()
    assert close(summary[0]["g"], expected)
    assert all(close(r["g"], expected) for r in attached)


@pytest.mark.parametrize("rates,mean,compound", [
    ([10.0, -100.0, 10.0], [10, -45, -26.666667], [10, -100, -100]),
    ([-150.0, 10.0], [-150, -70], [-150, -155]),
    ([10.0, None, None, None, None, None], [10, 10, 10, 10, 10, None], [10, 10, 10, 10, 10, None]),
])
def test_rolling_windows(spark, rates, mean, compound):
    df = spark.createDataFrame([("E", i, r) for i, r in enumerate(rates)], "entity string, period int, value double")
    out = kpis.rolling_mean(df, "entity", "period", "value", "m")
    out = kpis.rolling_compound(out, "entity", "period", "value", "c").orderBy("period").collect()
    assert all(close(r["m"], m) for r, m in zip(out, mean))
    assert all(close(r["c"], c) for r, c in zip(out, compound))


LEADER_ROWS = [
    ("A", 2020, 10.0, 50.0, 2.0), ("B", 2020, 30.0, 20.0, 2.0), ("C", 2020, 5.0, 90.0, None),
    ("A", 2021, 11.0, 60.0, -1.0), ("B", 2021, 30.0, 21.0, -3.0), ("C", 2021, 6.0, None, None),
    ("A", 2022, None, None, 4.0),
]


def test_period_leaders_and_latest(spark):
    df = kpis.derive_total(spark.createDataFrame(LEADER_ROWS, PANEL))
    measures = ["population", "gdp_total_usd", "gdp_per_capita_usd", "inflation_pct"]
    got = {(r["year"], r["measure"], r["entity"]) for r in
           reports.period_leaders(df, "entity", "year", measures).collect()}
    assert got == {
        (2020, "population", "B"), (2020, "gdp_total_usd", "B"), (2020, "gdp_per_capita_usd", "C"),
        (2020, "inflation_pct", "A"), (2020, "inflation_pct", "B"),
        (2021, "population", "B"), (2021, "gdp_total_usd", "A"), (2021, "gdp_per_capita_usd", "A"),
        (2021, "inflation_pct", "A"), (2022, "inflation_pct", "A")}
    latest = {r["entity"]: (r["gdp_total_usd"], r["gdp_total_usd_year"]) for r in
              reports.latest_snapshot(df, "entity", "year", ["gdp_total_usd"]).collect()}
    assert latest == {"A": (660.0, 2021), "B": (630.0, 2021), "C": (450.0, 2020)}
    last2 = reports.period_leaders(df, "entity", "year", measures, last_n=2).select("year").distinct().collect()
    assert {r["year"] for r in last2} == {2021, 2022}


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 4.0), ("c", 4.0), ("d", 1.0), ("e", None)], "k string, v double")
    got = {(r["k"], r["rank"]) for r in reports.top_k(df, "v", 2).collect()}
    assert got == {("a", 1), ("b", 2), ("c", 2)}


def test_annual_mean_counts_repeated_dates(spark):
    quotes = spark.createDataFrame([(1, 2002, "2001-12-31", "1.0"), (2, 2001, "2001-12-31", "1.0"),
                                    (2, 2001, "2001-06-01", "1.3")],
                                   "fx_page_id long, request_year int, d string, rate_text string")
    quotes = quotes.select("fx_page_id", "request_year", F.to_date("d").alias("date"),
                           F.col("rate_text").cast("double").alias("rate"), "rate_text")
    row = currency.annual_mean(quotes).collect()[0]
    assert row["year"] == 2001 and row["n_quotes"] == 3 and close(row["rate_usd_to_eur_avg"], 1.1)


def test_latest_n_periods_skips_empty_years(spark):
    quotes = spark.createDataFrame([(2001,), (2003,), (2005,)], "request_year int")
    got = [r["request_year"] for r in currency.latest_n_periods(quotes, 2, as_of_year=2006).collect()]
    assert sorted(got) == [2003, 2005]


def test_align_outer_multiplies_and_matches_nulls(spark):
    a = spark.createDataFrame([(None, 2000, 1.0), (None, 2000, 2.0), ("x", 2001, 3.0)], "k string, y int, a double")
    b = spark.createDataFrame([(None, 2000, 10.0), (None, 2000, 20.0), ("x", 2002, 30.0)], "k string, y int, b double")
    out = joins.align_outer([a, b], ["k", "y"]).collect()
    assert len(out) == 6
    assert sum(1 for r in out if r["k"] is None and r["y"] == 2000) == 4
