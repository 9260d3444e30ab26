"""Forecasts, groups of similar entities, disparities and the quarantine on small tables and on the raw ones."""

import math
import os

import pytest
from pyspark.sql import functions as F

from almanac import jobs, tables
from almanac.analysis_sql import QUARANTINE_ROWS_SQL
from almanac.operators import regions, series
from almanac.sources.pages import quarantine_rows
from tests.compare import assert_same_rows
from tests.conftest import data_root


def forecast(spark, rows):
    df = spark.createDataFrame(rows, "e string, y int, v double")
    return {(r.e, r.y): r for r in series.growth_forecast(df, "e", "y", ["v"], 2020, 5).collect()}


def test_constant_growth_goes_on(spark):
    grows = [("a", y, 7.0 * 1.03 ** (y - 1990)) for y in range(1990, 2019) if y % 4]
    short = [("b", y, 5.0) for y in range(2012, 2021)] + [("b", 2000, 0.0), ("b", 2001, -1.0), ("b", 2002, None)]
    steep = [("c", y, 10.0 ** (30 * (y - 2010))) for y in range(2001, 2021)]
    found = forecast(spark, [*grows, *short, *steep])
    assert {e for e, _ in found} == {"a", "c"}
    for y in range(2021, 2026):
        assert found["a", y].forecast == pytest.approx(7.0 * 1.03 ** (y - 1990), rel=1e-9)
        assert found["a", y].actual is None and found["a", y].last_value == grows[-1][2]
        assert 0 < found["c", y].forecast < math.inf
    later = forecast(spark, [*grows, ("a", 2022, 1e9)])
    assert later["a", 2022].actual == 1e9
    assert later["a", 2023].forecast == pytest.approx(found["a", 2023].forecast, rel=1e-9)


def test_forecast_beats_the_last_value(spark):
    rows = jobs.growth_forecast(spark, os.path.join(data_root(), "sf0.01")).where(F.col("actual").isNotNull())
    miss = [F.avg(F.abs(F.log(F.col(c) / F.col("actual")))).alias(c) for c in ("forecast", "last_value")]
    for r in rows.groupBy("measure").agg(*miss).collect():
        assert r.forecast <= 0.75 * r.last_value


def grouped(spark, points):
    df = spark.createDataFrame([(str(i), *p) for i, p in enumerate(points)], "e string, a double, b double")
    return {int(r.e): r for r in regions.similar_entities(df, "e", ["a", "b"]).collect()}


def test_similar_entities_share_a_group(spark):
    corners = [(1.0, 1.0), (1e6, 1.0), (1.0, 1e6), (1e6, 1e6)]
    found = grouped(spark, [corners[i % 4] for i in range(50)])
    assert len({found[i].group_id for i in range(4)}) == 4
    assert all(found[i].group_id == found[i % 4].group_id and found[i].distance < 1e-9 for i in found)
    assert grouped(spark, []) == {}
    assert grouped(spark, [(3.0, 3.0)])[0].distance == 0
    assert len({r.group_id for r in grouped(spark, [(2.0, 1.0), (2.0, 5.0), (2.0, 5.0)]).values()}) == 2


def test_structural_groups_are_compact(spark):
    root = os.path.join(data_root(), "sf0.01")
    groups = {r.entity_code: r for r in jobs.structural_groups(spark, root).collect()}
    latest = [r for r in jobs.latest_snapshot(spark, root).collect() if r.entity_code in groups]
    logs = [[math.log(r[c]) for r in latest] for c in ("gdp_total_usd", "gdp_per_capita_usd")]
    scaled = []
    for values in logs:
        mean = sum(values) / len(values)
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1))
        scaled.append([(v - mean) / sd for v in values])
    members = {}
    for r, point in zip(latest, zip(*scaled)):
        members.setdefault(groups[r.entity_code].group_id, []).append((r.entity_code, point))
    assert set(members) == set(range(4))
    means = {g: [sum(x) / len(x) for x in zip(*(p for _, p in own))] for g, own in members.items()}
    for g, own in members.items():
        for code, point in own:
            assert groups[code].distance == pytest.approx(math.dist(point, means[g]), abs=1e-6)
    nearest = sum(min(math.dist(p, m) for m in means.values()) >= groups[code].distance - 0.01 for own in members.values() for code, p in own)
    assert nearest >= 0.99 * len(groups)
    assert sum(r.distance ** 2 for r in groups.values()) <= 0.5 * sum(a * a + b * b for a, b in zip(*scaled))


def test_disparities_of_odd_groups(spark):
    rows = [("a", -5.0, 1.0), ("a", 0.0, 2.0), ("a", 5.0, 3.0), ("a", 5.0, 1.0), ("a", 900.0, 0.5), (None, 3.0, 4.0), ("z", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, p double")
    found = {r.g: r for r in regions.disparities(df, ["g"], "x", "p").collect()}
    own = [(x, p) for g, x, p in rows if g == "a"]
    total, mean = sum(p for _, p in own), sum(x * p for x, p in own) / sum(p for _, p in own)
    assert found["a"].gini == pytest.approx(sum(p * q * abs(x - y) for x, p in own for y, q in own) / (2 * mean * total ** 2), abs=1e-12)
    assert found[None].gini == 0 and found["z"].gini is None and found["a"].n_entities == 5


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantine_holds_pages_and_records(spark, sf):
    root = os.path.join(data_root(), sf)
    assert_same_rows(quarantine_rows(tables.read_table(spark, root, "indicator_pages")), root, QUARANTINE_ROWS_SQL)


def test_filling_twice_changes_nothing(spark):
    df = spark.createDataFrame([("a", 2000, 1.0), ("a", 2004, 3.0), ("a", 2006, None), ("b", 1999, None)], "e string, y int, v double")
    once = series.fill_gaps(df, "e", "y", ["v"])
    assert [(r.y, r.v, r.v_estimated) for r in once.where("e = 'a'").orderBy("y").collect()] == [
        (2000, 1.0, False), (2001, 1.5, True), (2002, 2.0, True), (2003, 2.5, True), (2004, 3.0, False), (2005, None, False), (2006, None, False)]
    again = series.fill_gaps(once.select("e", "y", "v"), "e", "y", ["v"])
    assert again.select("e", "y", "v").exceptAll(once.select("e", "y", "v")).isEmpty()
