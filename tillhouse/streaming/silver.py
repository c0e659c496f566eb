"""Incremental updates to the silver tables and the marts from a stream of bronze rows."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import month_start, parse_sale_time, utc_date
from tillhouse.incremental.key_index import rows_with_keys
from tillhouse.incremental.marts import refresh_marts
from tillhouse.incremental.sales import apply_versions
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans import silver as rules
from tillhouse.plans.gold import MARTS
from tillhouse.schemas import RetailTables
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, SilverLayer
from tillhouse.sources.scratch import get_scratch_space


def maintain_silver(
    bronze: RetailTables,
    silver: SilverLayer,
    on_changes: Callable[[DataFrame], None] | None = None,
) -> DataStreamWriter:
    """Incrementally update the silver transactions, orphans and current quarantine to match a full refresh.

    `bronze.transactions` is a stream and the dimensions are static. Each micro-batch is deduplicated against
    the latest versions recorded by earlier ones, including voids, and then records its own. Writing those
    versions by key is idempotent, which makes restarts safe. `on_changes` is called with each micro-batch's
    changes after they are written.
    """
    spark = silver.folder.spark
    products_df = rules.get_current_products(bronze.products)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with get_scratch_space(spark) as scratch:
            previous_df = scratch.keep(
                _get_previous_versions(silver, batch_df, batch_id)
            )
            silver.winners.replace_batch(
                batch_id,
                rules.deduplicate_transactions(previous_df.unionByName(batch_df)),
            )
            latest_df = silver.winners.read([batch_id]).select(batch_df.columns)
            sale_dates, load_months = _get_affected_partitions(
                latest_df.unionByName(previous_df)
            )
        latest_tables = RetailTables(
            rules.filter_non_null_id(latest_df), products_df, bronze.stores
        )
        steps = {
            "changes": lambda: apply_versions(
                silver, latest_tables, f"stream-{batch_id}", sale_dates, load_months
            ),
            "quarantine": lambda: _update_quarantine(
                silver, latest_df, batch_id, load_months
            ),
        }
        changes_df = run_concurrently(spark, steps)["changes"]
        if on_changes:
            on_changes(changes_df)

    writer = bronze.transactions.writeStream.foreachBatch(write_batch)
    return writer.option("checkpointLocation", silver.winners.checkpoint)


def maintain_marts(
    bronze: RetailTables, lake: Lake, marts: Collection[str] = MARTS
) -> DataStreamWriter:
    """Extend `maintain_silver` to refresh the marts for the dates and customers affected by each micro-batch."""
    products_df = rules.get_current_products(bronze.products)
    stores_df = rules.get_current_stores(bronze.stores)

    def refresh(changes_df: DataFrame) -> None:
        refresh_marts(
            RetailTables(lake.silver.transactions.read(), products_df, stores_df),
            lake.gold,
            changes_df,
            marts,
        )

    return maintain_silver(bronze, lake.silver, refresh)


def _get_previous_versions(
    silver: SilverLayer, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the latest version, if any, that earlier micro-batches recorded for each transaction in this one."""
    silver.winners.recover()
    if not silver.winners.exists():
        return batch_df.limit(0)
    matched_df = rows_with_keys(
        silver.winners,
        silver.winner_blocks,
        rules.filter_non_null_id(batch_df).select("transaction_id"),
    )
    previous_df = matched_df.filter(col("stream_batch") < batch_id).select(
        batch_df.columns
    )
    return latest_per_key(previous_df, ["transaction_id"], "ingestion_ts")


def _get_affected_partitions(df: DataFrame) -> tuple[set[str | None], set[str | None]]:
    """Return the rows' candidate partitions: sale dates (used for clean rows) and load months (used for the rest)."""
    sale_date = when(
        isnotnull("transaction_id"), utc_date(parse_sale_time(col("transaction_ts")))
    )
    partitions_df = df.select(
        sale_date.alias("day"), month_start(utc_date("ingestion_ts")).alias("month")
    ).distinct()
    partition_rows = partitions_df.selectExpr("string(day)", "string(month)").collect()
    return {row[0] for row in partition_rows}, {row[1] for row in partition_rows}


def _update_quarantine(
    silver: SilverLayer, df: DataFrame, batch_id: int, load_months: Collection
) -> None:
    """Update the current quarantine by key. Rows with a null id are keyed by batch id to make retries idempotent."""
    keyed_df = df.withColumn(
        "stream_batch", when(isnull("transaction_id"), lit(batch_id).cast("long"))
    )
    keys_df = keyed_df.select("transaction_id", "stream_batch")
    keys_df = rules.filter_non_null_id(keys_df).union(
        rules.filter_null_id(keys_df).distinct()
    )
    silver.current_quarantine.replace_keys(
        keys_df, rules.get_invalid_rows(keyed_df), load_months
    )
