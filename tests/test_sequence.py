"""The bucketed previous-row operator equals a plain lag over the whole key."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from almanac.operators.sequence import previous_in_order


def test_previous_in_order_equals_lag(spark):
    base = dt.datetime(2026, 10, 1)
    rows = []
    # A hot key spread over many days, several rows a day.
    for i in range(300):
        rows.append(("hot", "a", base + dt.timedelta(hours=7 * i), i))
    # Small keys: one row, a null time, a null key, and rows on one day.
    rows += [("one", "a", base, 1000), ("nul", "a", None, 1001), ("nul", "a", base, 1002),
             (None, "a", base, 1003), (None, "a", base + dt.timedelta(days=3), 1004),
             ("day", "b", base, 1005), ("day", "b", base + dt.timedelta(minutes=1), 1006)]
    df = spark.createDataFrame(rows, "k string, k2 string, t timestamp, id long")
    got = previous_in_order(df, ["k", "k2"], ["t", "id"], ["id"], F.to_date("t"))
    w = Window.partitionBy("k", "k2").orderBy("t", "id")
    want = df.withColumn("prev_id", F.lag("id").over(w))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == len(rows)
