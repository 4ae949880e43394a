"""Do new values still look like those a model was trained on?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.operators.evaluation import descending_running_totals
from chartpulse.operators.medians import array_medians


def feature_drift(training: DataFrame, requests: DataFrame, features: dict[str, str], buckets: int = 64) -> DataFrame:
    """Compare features (training column: request column) of two tables, one row each.

    ``max_distance`` is the greatest difference, over all numbers x, between the
    shares of values up to x on both sides. Values are counted first and their
    running totals taken in ranges, so no task sorts a whole feature. NULLs are
    left out; a side without values gives NULL medians and distances.
    """
    names = list(features)
    sides = {"training": training.select(*(F.col(c).cast("double").alias(c) for c in names)),
             "requests": requests.select(*(F.col(r).cast("double").alias(c) for c, r in features.items()))}
    medians = [array_medians(side, F.array(*names), len(names)) for side in sides.values()]
    counts = None
    for side, values in sides.items():
        pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in names)))
        own = values.select(pairs.alias("p")).select("p.*", *(F.lit(int(s == side)).alias(s) for s in sides)).where("value is not null")
        counts = own if counts is None else counts.unionByName(own)
    counts = counts.groupBy("feature", "value").agg(*(F.sum(s).alias(s) for s in sides))
    totals = descending_running_totals(counts, "value", list(sides), buckets, ("feature",))
    share = [F.when(F.col(f"total_{s}") > 0, F.col(f"cum_{s}") / F.col(f"total_{s}")) for s in sides]
    found = totals.groupBy("feature").agg(F.max("total_training").alias("n_training"), F.max("total_requests").alias("n_requests"),
                                          F.max(F.abs(share[0] - share[1])).alias("max_distance"))
    rows = training.sparkSession.createDataFrame(list(zip(names, *medians)), "feature string, training_median double, request_median double")
    return rows.join(found, "feature", "left").select(
        "feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_training", "n_requests")),
        "training_median", "request_median", "max_distance")
