"""Previous-row lookup across time slices equals a plain window lag."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from chartpulse.operators.sequences import with_previous


def test_with_previous_matches_lag_across_many_slices(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [("k1", start + dt.timedelta(hours=3 * i), i % 5) for i in range(300)]
    rows += [("k2", start + dt.timedelta(days=i), i) for i in range(4)]
    rows += [("k3", None, 7), ("k3", start, 1)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    order = [F.col("t").asc_nulls_last(), F.col("v").asc()]
    got = with_previous(df, "k", "t", order, ["t", "v"], target_rows=7)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("k", "t", "v", F.lag("t").over(w).alias("previous_t"), F.lag("v").over(w).alias("previous_v"))
    key = repr
    assert sorted(got.select("k", "t", "v", "previous_t", "previous_v").collect(), key=key) == \
        sorted(want.collect(), key=key)
