"""Mergeable quantile sketches for non-negative values, stored as DataFrame rows.

Implements DDSketch (Masson et al., 2019), a histogram with geometrically growing buckets.
Merging sums the counts, so a sketch and its quantiles do not depend on partitioning, row order or retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, lit, log, when


def build_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str, relative_error: float = 0.01
) -> DataFrame:
    """Return, per key, the `count` of values within `relative_error` of each bucket `level`. Nulls are ignored."""
    growth_factor = (1 + relative_error) / (1 - relative_error)
    level = F.pow(lit(growth_factor), ceil(log(growth_factor, value_col))) * (
        1 - relative_error
    )
    level = when(col(value_col) > 0, level).otherwise(0.0)
    return df.filter(isnotnull(value_col)).groupBy(*keys, level.alias("level")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained keys or multiple corpora into one sketch per key."""
    return sketches.groupBy(*keys, "level").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the total `count` and one column for each named quantile."""
    key_window = Window.partitionBy(*keys)
    cdf = sketches.withColumn(
        "share",
        F.sum("count").over(key_window.orderBy("level"))
        / F.sum("count").over(key_window),
    )
    estimates = [
        F.min(when(col("share") >= quantile, col("level"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
