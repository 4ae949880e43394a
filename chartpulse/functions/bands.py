"""Probability presentation: band and percent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band limits of the top-10 probability: above HIGH is "high", above MEDIUM is
# "medium", anything else "low".
HIGH = 0.65
MEDIUM = 0.40


def potential_band(p: Column) -> Column:
    """'high' above 0.65, 'medium' above 0.40, else 'low'; NULL (or NaN) gives NULL."""
    valid = p.isNotNull() & ~F.isnan(p)
    return (F.when(~valid, F.lit(None).cast("string"))
             .when(p > F.lit(HIGH), F.lit("high"))
             .when(p > F.lit(MEDIUM), F.lit("medium"))
             .otherwise(F.lit("low")))


def percent_text(p: Column) -> Column:
    """Two-decimal percent text, e.g. 0.4567 -> '45.67%'."""
    return F.when(p.isNotNull() & ~F.isnan(p), F.format_string("%.2f%%", p * F.lit(100.0)))
