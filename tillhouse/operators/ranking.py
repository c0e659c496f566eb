"""Top-N per group and deduplication by key.

Spark plans a filter on `row_number` as a window group limit on both sides of the shuffle, so each input task
emits only its own top rows per group and a large group is never shuffled in full to one task.
When N exceeds the window group limit threshold, each group is sharded and every shard is limited to N first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number

_NUM_SHARDS = 256


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in a `position` column."""
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        shard_position = row_number().over(
            Window.partitionBy(*group_cols, F.hash(*df.columns) % _NUM_SHARDS).orderBy(
                *order_by
            )
        )
        df = df.withColumn("position", shard_position).filter(col("position") <= n)
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def get_ordering_columns(
    df: DataFrame, key: Sequence[str], version_col: str
) -> list[str]:
    """Return the columns that order rows within a key: the version, then the rest left to right as tiebreakers."""
    return [
        name for name in dict.fromkeys([version_col, *df.columns]) if name not in key
    ]


def latest_per_key(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by `get_ordering_columns`, with nulls lowest.

    Every column is part of the ordering, so the result is deterministic regardless of row order or task retries.
    """
    order_by = [
        desc_nulls_last(name) for name in get_ordering_columns(df, key, version_col)
    ]
    return top_n_per_group(df, key, order_by, 1).drop("position")


def earliest_per_key(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the earliest version and breaking ties the same way as `latest_per_key`."""
    _, *tiebreakers = get_ordering_columns(df, key, version_col)
    return top_n_per_group(
        df, key, [version_col, *map(desc_nulls_last, tiebreakers)], 1
    ).drop("position")
