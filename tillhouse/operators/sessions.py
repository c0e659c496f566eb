"""Sessionization of events per key, based on an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)


def sessionize(
    events: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
    member_col: str,
    gap: timedelta,
) -> DataFrame:
    """Return one row per session with its `start`, `end` and exact distinct count of `members`.

    A session ends when consecutive events of a key are more than `gap` apart. Events in the same `gap`-sized
    time bucket always share a session, so they are pre-aggregated per bucket before the per-key window. The
    window's size is therefore bounded by the time range, even for a hot key. Each count records the bucket in
    which its members were last seen, and adds to a session only if that was before the session started.
    """
    gap_micros = gap // timedelta(microseconds=1)

    def time_bucket(micros: Column) -> Column:
        return micros - pmod(micros, gap_micros)

    event_micros = unix_micros(timestamp_col)
    bucket_counts = (
        events.groupBy(*key, member_col, time_bucket(event_micros).alias("slot"))
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        .withColumn(
            "last_seen",
            lag("slot").over(Window.partitionBy(*key, member_col).orderBy("slot")),
        )
        .groupBy(*key, "slot", "last_seen")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count("*").alias("members"),
        )
    )
    key_window = Window.partitionBy(*key).orderBy("first")
    idle_micros = col("first") - F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_in_session = isnull("last_seen") | (
        col("last_seen") < time_bucket(col("start"))
    )
    return (
        bucket_counts.withColumn(
            "opens",
            when(idle_micros.isNull() | (idle_micros > gap_micros), col("first")),
        )
        .withColumn("start", F.max("opens").over(key_window))
        .groupBy(*key, "start")
        .agg(
            F.max("last").alias("end"),
            F.sum(when(is_new_in_session, col("members"))).alias("members"),
        )
        .withColumns({bound: timestamp_micros(bound) for bound in ("start", "end")})
    )
