"""Sessionization of out-of-order purchases into customer store visits.

Spark's session windows close on a watermark and don't support distinct counts, but here a purchase that
arrives months late may still merge two visits. Purchases are therefore stored as they arrive, and each
micro-batch recomputes only the visits it affects, reading only the relevant month partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.once import prevent_inlining
from tillhouse.functions.times import month_start, parse_sale_time, utc_date
from tillhouse.operators.joins import (
    repartition_by_row_count,
    skew_safe_join,
    semi_join_keys,
)
from tillhouse.operators.sessions import sessionize
from tillhouse.plans.gold import exclude_guests
from tillhouse.sources.lake import StreamingLayer
from tillhouse.sources.scratch import get_scratch_space
from tillhouse.sources.table import collect_partition_values

_VISITOR_KEY = ["customer_id", "store_id"]
_VISITOR_DAY_KEY = [*_VISITOR_KEY, "day"]

# Number of hash buckets for visitor keys, and the purchase count above which a bucket is too skewed for one task.
_LANES, _BUSY_LANE = 2**14, 2**18

# Number of groupings of the purchases that a task holds during sessionization.
_SESSION_STEPS = 4


def maintain_visits(
    transactions: DataFrame,
    live: StreamingLayer,
    gap: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Maintain the visits table from a stream of bronze rows, valid or not. Inactivity over `gap` ends a visit."""
    sale_time = prevent_inlining(parse_sale_time(col("transaction_ts"))).alias(
        "sale_time"
    )
    purchases_df = (
        exclude_guests(transactions)
        .select(*_VISITOR_KEY, "transaction_id", sale_time)
        .dropna()
    )
    writer = purchases_df.writeStream.foreachBatch(
        lambda batch_df, _: add_purchases(batch_df, live, gap)
    )
    return writer.option("checkpointLocation", live.visits.checkpoint)


def add_purchases(
    purchases_df: DataFrame, live: StreamingLayer, gap: timedelta
) -> None:
    """Append purchases and recompute the affected visits. Duplicate purchases are counted once."""
    live.purchases.append(purchases_df)
    live.visits.recover()
    with get_scratch_space(live.visits.folder.spark) as scratch:
        affected_visits_df = None
        if live.visits.exists():
            affected_visits_df = scratch.keep(
                _find_nearby_visits(purchases_df, live, gap)
            )
            spans_df = scratch.keep(
                _build_daily_spans(affected_visits_df, "visit_start", "visit_end")
            )
            purchases_df = scratch.keep(
                _find_purchases_in_spans(spans_df, live)
            ).unionByName(purchases_df)
        recomputed_visits_df = scratch.keep(_sessionize_purchases(purchases_df, gap))
        live.visits.merge(
            recomputed_visits_df,
            [*_VISITOR_KEY, "visit_start"],
            removed=affected_visits_df,
        )


def _find_nearby_visits(
    purchases_df: DataFrame, live: StreamingLayer, gap: timedelta
) -> DataFrame:
    """Return the stored visits that are within `gap` of a purchase or between two purchases on the same day."""
    micros = unix_micros("sale_time")
    gap_micros = gap // timedelta(microseconds=1)
    lower_bound = timestamp_micros(micros - gap_micros)
    upper_bound = timestamp_micros(micros + gap_micros)
    months = collect_partition_values(
        purchases_df.select(_explode_days(lower_bound, upper_bound).alias("day")),
        month_start("day"),
    )
    visits_df = live.visits.read([None, *months])
    spans_df = _build_daily_spans(purchases_df, lower_bound, upper_bound)
    candidates_df = visits_df.withColumn(
        "day", _explode_days("visit_start", "visit_end")
    ).join(spans_df, _VISITOR_DAY_KEY)
    return (
        candidates_df.filter("visit_end >= since AND visit_start <= until")
        .select(visits_df.columns)
        .distinct()
    )


def _find_purchases_in_spans(spans_df: DataFrame, live: StreamingLayer) -> DataFrame:
    purchases_df = live.purchases.read(
        collect_partition_values(spans_df, month_start("day"))
    )
    candidates_df = semi_join_keys(
        purchases_df.withColumn("day", utc_date("sale_time")),
        spans_df.select(_VISITOR_DAY_KEY),
    )
    return (
        skew_safe_join(candidates_df, spans_df, _VISITOR_DAY_KEY, "inner")
        .filter("sale_time BETWEEN since AND until")
        .select(purchases_df.columns)
    )


def _sessionize_purchases(purchases_df: DataFrame, gap: timedelta) -> DataFrame:
    """Group purchases into visits, reusing one shuffle by visitor key for all steps of `sessionize`.

    Only buckets with a hot key, such as a store's house card, are shuffled at each step.
    """
    bucket = pmod(xxhash64(*_VISITOR_KEY), lit(_LANES))
    bucket_sizes = dict(purchases_df.groupBy(bucket).count().collect())
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > _BUSY_LANE]
    )
    unskewed_df = repartition_by_row_count(
        purchases_df.filter(~is_skewed),
        _VISITOR_KEY,
        _SESSION_STEPS * sum(bucket_sizes.values()),
    )
    unskewed_visits_df, skewed_visits_df = (
        sessionize(df, _VISITOR_KEY, "sale_time", "transaction_id", gap)
        for df in (unskewed_df, purchases_df[is_skewed])
    )
    return unskewed_visits_df.union(skewed_visits_df).toDF(
        *_VISITOR_KEY, "visit_start", "visit_end", "transaction_count"
    )


def _build_daily_spans(
    intervals_df: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    """Return one span per visitor and day, covering all intervals that overlap the day, to avoid join fan-out."""
    exploded_df = intervals_df.withColumn("day", _explode_days(start, end))
    return exploded_df.groupBy(_VISITOR_DAY_KEY).agg(
        F.min(start).alias("since"), F.max(end).alias("until")
    )


def _explode_days(start: Column | str, end: Column | str) -> Column:
    return explode(sequence(utc_date(start), utc_date(end)))
