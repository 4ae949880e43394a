"""Previous-row lookups within a key, without putting a whole key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task; when one key holds a large share of the rows that task does not finish.
``with_previous`` cuts each key into time slices sized from the key's row count,
takes the previous row inside each slice with a window, and hands the first row
of every slice the last row of the key's previous slice through a small
per-slice table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Far-future slice id for rows without a time, so they order last.
_NULL_SLICE = 9_223_372_036_854_775_807


def time_slices(df: DataFrame, key: str, time: str, target_rows: int = 1_000_000,
                min_seconds: int = 3_600) -> DataFrame:
    """Add ``_slice``: per-key time slices of about ``target_rows`` rows (NULL times last).

    Only keys with more rows are cut; there is at most one for every
    ``target_rows`` rows, so their widths are broadcast.
    """
    micros = F.unix_micros(F.col(time))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_lo"),
                                  F.max(micros).alias("_hi"))
    span = F.coalesce(F.col("_hi") - F.col("_lo"), F.lit(0)) + F.lit(1)
    width = F.greatest(F.lit(int(min_seconds) * 1_000_000),
                       F.ceil(span.cast("double") * F.lit(float(target_rows)) / F.col("_n")).cast("long"))
    widths = per_key.where(F.col("_n") > target_rows).select(key, width.alias("_width"))
    slice_ = F.when(F.col("_width").isNull(), F.lit(0)).otherwise(F.floor(micros / F.col("_width"))).cast("long")
    return (df.join(F.broadcast(widths), key, "left")
              .withColumn("_slice", F.when(micros.isNotNull(), slice_).otherwise(F.lit(_NULL_SLICE).cast("long")))
              .drop("_width"))


def with_previous(df: DataFrame, key: str, time: str, order: Sequence[Column], values: Sequence[str],
                  prefix: str = "previous_", target_rows: int = 1_000_000) -> DataFrame:
    """Add ``<prefix><value>`` columns holding the previous row's values within ``key``.

    Rows are ordered by ``order`` (which must start with ``time`` ascending,
    NULLs last); the first row of each key gets NULLs.
    """
    sliced = time_slices(df, key, time, target_rows)
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    out = sliced.withColumn("_first", F.row_number().over(w) == 1)
    for v in values:
        out = out.withColumn(f"_lag_{v}", F.lag(v).over(w))
    out = out.withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    last = out.where(F.col("_last")).select(key, "_slice", *[F.col(v).alias(f"_end_{v}") for v in values])
    ws = Window.partitionBy(key).orderBy("_slice")
    carry = last.select(key, "_slice", *[F.lag(f"_end_{v}").over(ws).alias(f"_carry_{v}") for v in values])
    joined = out.join(carry, [key, "_slice"], "left")
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}", F.when(F.col("_first"), F.col(f"_carry_{v}"))
                                                  .otherwise(F.col(f"_lag_{v}")))
    helpers = ["_slice", "_first", "_last"] + [f"_lag_{v}" for v in values] + [f"_carry_{v}" for v in values]
    return joined.drop(*helpers)
