"""Data-quality and feature statistics over the modelling table.

Vector features are handled in long form (feature, value): one ``explode`` turns
the counts and every title-vector element into rows, so a single ``groupBy``
covers all features at once and no column list grows with the vector width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.operators.medians import array_medians
from chartpulse.schemas import CHANNEL_COUNTS

LABEL = "did_it_reach_the_top10"


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column (an array counts only when the array itself is NULL)."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count")


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and share per label value, NULL included as its own row."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per label value reaches this window, so a single partition is fine.
    total = F.sum("row_count").over(Window.partitionBy())
    return per.select(F.col(label).cast("int").alias(label), F.col("row_count").cast("long"),
                      (F.col("row_count") / total).cast("double").alias("share"))


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: n0 and n1 (NULL labels ignored)."""
    return df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Weights per (scheme, label).

    'pos': label 0 weighs 1, label 1 weighs n0/n1 (1 when a class is absent).
    'balanced': each present label c weighs n / (2 n_c).
    """
    n0, n1 = F.col("n0"), F.col("n1")
    n = n0 + n1
    both = (n0 > 0) & (n1 > 0)
    pos_weight = F.when(both, n0.cast("double") / n1.cast("double")).otherwise(F.lit(1.0))
    rows = F.array(
        F.struct(F.lit("pos").alias("scheme"), F.lit(0).alias("label"), F.lit(1.0).alias("weight")),
        F.struct(F.lit("pos").alias("scheme"), F.lit(1).alias("label"), pos_weight.alias("weight")),
        F.struct(F.lit("balanced").alias("scheme"), F.lit(0).alias("label"),
                 F.when(n0 > 0, n.cast("double") / (F.lit(2.0) * n0)).alias("weight")),
        F.struct(F.lit("balanced").alias("scheme"), F.lit(1).alias("label"),
                 F.when(n1 > 0, n.cast("double") / (F.lit(2.0) * n1)).alias("weight")))
    out = class_counts(df, label).select(F.explode(rows).alias("r")).select("r.*")
    return out.where(F.col("weight").isNotNull()).select("scheme", F.col("label").cast("int"),
                                                         F.col("weight").cast("double"))


def numeric_long(df: DataFrame, scalars: Sequence[str] = CHANNEL_COUNTS,
                 vectors: Sequence[str] = ("title_emb",), key: str | None = None) -> DataFrame:
    """Long form (``feature``, ``value``) of scalar columns and vector elements.

    Vector elements are named ``<column>_<index>``. With ``key`` the key column
    is carried along.
    """
    parts = [F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                       for c in scalars])]
    for v in vectors:
        parts.append(F.coalesce(
            F.transform(F.col(v), lambda x, i: F.struct(F.concat(F.lit(f"{v}_"), i.cast("string")).alias("feature"),
                                                        x.cast("double").alias("value"))),
            F.array().cast("array<struct<feature:string,value:double>>")))
    keep = [key] if key else []
    return df.select(*keep, F.explode(F.concat(*parts)).alias("_fv")).select(*keep, "_fv.feature", "_fv.value")


def exact_medians(long_df: DataFrame, key: str = "feature", value: str = "value",
                  accuracy: int = 100_000, margin: float = 0.0005) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for an even count).

    A sort of every group in one task would not survive a group of billions of
    values, so the median is found in three partial-aggregated passes: an
    approximate bracket around the middle ranks, the count below the bracket,
    and a sort of only the values inside it. When the approximate bracket
    misses the middle ranks (which its error bound rules out), that key falls
    back to sorting all of its values. Keys without non-NULL values get NULL.
    """
    clean = long_df.select(key, F.when(~F.isnan(F.col(value)), F.col(value)).alias(value))
    vals = clean.where(F.col(value).isNotNull())
    qs = F.percentile_approx(value, F.array(F.lit(0.5 - margin), F.lit(0.5 + margin)), accuracy)
    # Every key appears here (count and sketch skip NULLs), so no separate key list is needed.
    bracket = clean.groupBy(key).agg(F.count(value).alias("_n"), qs.alias("_q"))
    lo, hi = F.col("_q")[0], F.col("_q")[1]
    k1 = F.floor((F.col("_n") - 1) / 2).cast("long")
    k2 = F.floor(F.col("_n") / 2).cast("long")
    counted = (vals.join(bracket.where(F.col("_n") > 0), key)
                   .groupBy(key, "_n", "_q")
                   .agg(F.count_if(F.col(value) < lo).alias("_below"),
                        F.count_if((F.col(value) >= lo) & (F.col(value) <= hi)).alias("_inside")))
    ok = (F.col("_below") <= k1) & (k2 < F.col("_below") + F.col("_inside"))
    bounds = counted.select(
        key, k1.alias("_k1"), k2.alias("_k2"),
        F.when(ok, lo).otherwise(F.lit(float("-inf"))).alias("_lo"),
        F.when(ok, hi).otherwise(F.lit(float("inf"))).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_offset"))
    cand = vals.join(bounds, key).where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    w = Window.partitionBy(key).orderBy(value)
    rank = F.row_number().over(w) - 1 + F.col("_offset")
    ranked = cand.select(key, value, "_k1", "_k2", rank.alias("_r"))
    med = (ranked.where((F.col("_r") == F.col("_k1")) | (F.col("_r") == F.col("_k2")))
                 .groupBy(key).agg(F.avg(value).alias("median")))
    return bracket.select(key).join(med, key, "left")


def approx_medians(long_df: DataFrame, key: str = "feature", value: str = "value",
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median per key from a mergeable quantile sketch.

    The result is one of the key's values, with rank error at most n/accuracy.
    """
    clean = long_df.select(key, F.when(~F.isnan(F.col(value)), F.col(value)).alias(value))
    return clean.groupBy(key).agg(F.percentile_approx(value, 0.5, accuracy).alias("approx_median"))


def mode_value(df: DataFrame, column: str) -> DataFrame:
    """One row: the most frequent non-NULL value of ``column`` (smallest on ties), or NULL."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct((-F.col("_c")).alias("neg"), F.col(column).alias("v")))
    return counts.agg(best.alias("_b")).select(F.col("_b.v").alias("mode"))


def feature_defaults(df: DataFrame, scalars: Sequence[str] = CHANNEL_COUNTS,
                     vectors: Sequence[str] = ("title_emb",), categorical: str = "category_id") -> DataFrame:
    """Fill-in values kept for scoring: exact medians of numeric features, mode of the category."""
    widths = {v: df.agg(F.max(F.size(v))).first()[0] or 0 for v in vectors}
    widths = {v: max(n, 0) for v, n in widths.items()}
    names = [*scalars, *(f"{v}_{i}" for v in vectors for i in range(widths[v]))]
    # A missing vector leaves its places empty, so that later ones keep theirs.
    values = F.concat(F.array(*(F.col(c).cast("double") for c in scalars)), *(
        F.coalesce(F.expr(f"transform({v}, x -> cast(x as double))"), F.array_repeat(F.lit(None).cast("double"), n)) for v, n in widths.items()))
    medians = array_medians(df, values, len(names))
    numeric = df.sparkSession.createDataFrame([(n, m, None) for n, m in zip(names, medians)],
                                              "feature string, numeric_default double, categorical_default string")
    cat = mode_value(df, categorical).select(F.lit(categorical).alias("feature"),
                                              F.lit(None).cast("double").alias("numeric_default"),
                                              F.col("mode").cast("string").alias("categorical_default"))
    return numeric.unionByName(cat)


def approx_feature_medians(df: DataFrame, scalars: Sequence[str] = CHANNEL_COUNTS,
                           vectors: Sequence[str] = ("title_emb",), accuracy: int = 10_000) -> DataFrame:
    """Approximate medians of the numeric features (rank error at most n/accuracy)."""
    med = approx_medians(numeric_long(df, scalars, vectors), accuracy=accuracy)
    return med.select("feature", F.col("approx_median").cast("double"))


def refuse_unusable_labels(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Return (n0, n1); raise when there are no labelled rows or only one class."""
    row = class_counts(df, label).first()
    n0, n1 = int(row["n0"]), int(row["n1"])
    if n0 + n1 == 0:
        raise ValueError("no labelled rows to train on")
    if n0 == 0 or n1 == 0:
        raise ValueError("only one class present; a classifier needs both")
    return n0, n1


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows with a label, cast to int."""
    return df.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("int"))

