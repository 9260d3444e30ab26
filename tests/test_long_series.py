"""Operators over series that no single task may hold, against plain versions on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from almanac.operators import joins, kpis, reports

T0 = dt.datetime(2026, 1, 1)


def nearest(at, offers):
    return min(offers, key=lambda o: (abs(o[0] - at), o[0], o[1])) if at is not None and offers else (None, None)


def test_nearest_merge_of_timestamps(spark):
    chance = random.Random(1)
    times = [T0 + dt.timedelta(seconds=chance.randrange(40 * 86400), microseconds=chance.choice([0, 1, 500_000])) for _ in range(120)]
    left = [(i, chance.choice(["hot", "hot", "hot", "b", "none", None]), chance.choice([*times, T0 + dt.timedelta(days=90), None])) for i in range(600)]
    right = [(chance.choice(["hot", "b"]), t + dt.timedelta(hours=chance.choice([0, 0, 5, -5])), i) for i, t in enumerate(times * 2)] + [("hot", None, 1), (None, T0, 2)]
    found = joins.nearest_merge(spark.createDataFrame(left, "id int, k string, at timestamp_ntz"),
                                spark.createDataFrame(right, "k string, seen timestamp_ntz, fetch int"),
                                ["k"], "at", "seen", ["fetch"], F.to_date)
    got = {r.id: (r.seen, r.fetch) for r in found.collect()}
    assert got == {i: nearest(at, [(t, f) for key, t, f in right if key == k and k is not None and t is not None]) for i, k, at in left}


def test_nearest_merge_of_numbers_and_empty_sides(spark):
    left, right = spark.createDataFrame([(1, x) for x in (0.0, 5.0, 7.5, 99.0)], "k int, x double"), spark.createDataFrame([(1, 5.0), (1, 10.0)], "k int, y double")
    for width in (1, 1000):
        found = joins.nearest_merge(left, right, ["k"], "x", "y", [], lambda x: F.floor(x / width)).collect()
        assert {r.x: r.y for r in found} == {0.0: 5.0, 5.0: 5.0, 7.5: 5.0, 99.0: 10.0}
    assert joins.nearest_merge(left, right.limit(0), ["k"], "x", "y", [], F.floor).where("y IS NULL").count() == 4
    assert joins.nearest_merge(left.limit(0), right, ["k"], "x", "y", [], F.floor).count() == 0


def test_compounding_in_slices_equals_the_plain_window(spark):
    chance = random.Random(2)
    rows = [("hot", i, chance.choice([None, 1.5, -100.0, 3.0, -2.0])) for i in range(0, 1500, 3)]
    rows += [(k, i, float(i)) for k in ("a", "b") for i in range(0, 90, 17)]
    df = spark.createDataFrame(rows, "k string, t int, r double")
    plain = {(r.k, r.t): r.c for r in kpis.rolling_compound(df, "k", "t", "r", "c").collect()}
    for width in (1, 10, 200):  # slices of one row, a few rows and many
        found = kpis.rolling_compound(df, "k", "t", "r", "c", slices=F.floor(F.col("t") / width))
        assert {(r.k, r.t): r.c for r in found.collect()} == plain and found.columns == ["k", "t", "r", "c"]


def test_leaders_with_ties(spark):
    chance = random.Random(3)
    rows = [(f"e{i}", y, float(chance.randrange(6)) if i % 5 else None) for i in range(40) for y in (2000, 2001)] + [("x", 2002, None)]
    df = spark.createDataFrame(rows, "e string, year int, m double")
    for k in (1, 3, 12, 100):
        found = {(r.year, r.entity, r.value) for r in reports.period_leaders(df, "e", "year", ["m"], k).withColumnRenamed("e", "entity").collect()}
        assert found == {(y, e, v) for e, y, v in rows if v is not None and sum(o[1] == y and o[2] is not None and o[2] > v for o in rows) < k}
    plan = reports.period_leaders(df, "e", "year", ["m"], 3)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan.split("WindowGroupLimit", 1)[1]  # values are ranked within the partitions first
