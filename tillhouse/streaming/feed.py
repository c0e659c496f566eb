"""Streaming jobs that monitor the raw sales feed, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.once import prevent_inlining
from tillhouse.functions.times import parse_sale_time, utc_date
from tillhouse.plans.silver import is_invalid, filter_non_null_id, filter_null_id
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.sources.scratch import get_scratch_space
from tillhouse.sources.table import Table


def deduplicate_deliveries(
    transactions_df: DataFrame, output_table: Table
) -> DataStreamWriter:
    """Append distinct sales records to `output_table`. Rows with a null id can't be identified, so all are kept."""
    records_df = transactions_df.select(SALE_SCHEMA.names)
    return output_table.append_stream(
        filter_non_null_id(records_df)
        .dropDuplicates()
        .unionByName(filter_null_id(records_df))
    )


def monitor_reject_rates(
    transactions_df: DataFrame,
    alerts_table: Table,
    min_invalid_count: int = 3,
    max_invalid_share: float = 0.1,
) -> DataStreamWriter:
    """Maintain an alert for each load date and store whose cumulative reject rate exceeds the threshold.

    The streaming state holds two counts per date and store. `alerts_table` is overwritten after each
    micro-batch, so an alert clears once enough valid rows bring the rate back down.
    """
    rates_df = (
        transactions_df.groupBy(utc_date("ingestion_ts").alias("load_date"), "store_id")
        .agg(
            count("*").alias("row_count"), count_if(is_invalid()).alias("invalid_count")
        )
        .withColumn("invalid_share", col("invalid_count") / col("row_count"))
    )
    alerts_df = rates_df.filter(
        (col("invalid_count") >= min_invalid_count)
        & (col("invalid_share") > max_invalid_share)
    )
    writer = alerts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: alerts_table.overwrite(batch_df)
    )
    return writer.option("checkpointLocation", alerts_table.checkpoint)


def count_traffic(
    transactions_df: DataFrame,
    traffic_table: Table,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
) -> DataStreamWriter:
    """Maintain the count of distinct sales per store and sliding event-time window in `traffic_table`.

    The deduplication state tracks the sales already counted in each window. A micro-batch emits new totals
    for the windows it changed. They are upserted by key rather than incremented, so retries are idempotent.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with get_scratch_space(traffic_table.folder.spark) as scratch:
            traffic_table.merge(scratch.keep(batch_df), ["store_id", "window_start"])

    totals_df = (
        transactions_df.withColumn(
            "sale_time", prevent_inlining(parse_sale_time(col("transaction_ts")))
        )
        .dropna(subset=["store_id", "transaction_id", "sale_time"])
        .select(
            "store_id",
            "transaction_id",
            window("sale_time", window_duration, slide_duration),
        )
        .select("store_id", "transaction_id", "window.*")
        .dropDuplicates()
        .groupBy(
            "store_id",
            col("start").alias("window_start"),
            col("end").alias("window_end"),
        )
        .agg(count("*").alias("transaction_count"))
    )
    writer = totals_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", traffic_table.checkpoint)
