"""Vector expressions that stay inside the JVM (no Python round trip)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT2 = math.sqrt(2.0)


def has_non_finite(vec: Column) -> Column:
    """True when any element is NaN, +/-infinity or null."""
    return F.exists(
        vec,
        lambda x: x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))),
    )


def squared_l2(a: Column, b: Column) -> Column:
    """Sum of squared differences, computed in double."""
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def l2_distance(a: Column, b: Column) -> Column:
    """Euclidean distance, computed in double."""
    return F.sqrt(squared_l2(a, b))


def metric_distance(a: Column, b: Column, metric: Column) -> Column:
    """Distance under a collection's metric: 'l2_squared' squares it, anything else is L2."""
    sq = squared_l2(a, b)
    return F.when(metric == F.lit("l2_squared"), sq).otherwise(F.sqrt(sq))


def relevance_score(distance: Column) -> Column:
    """1 - distance / sqrt(2): 1 for an identical vector, 0 at distance sqrt(2), unclamped."""
    return F.lit(1.0) - distance / F.lit(SQRT2)
