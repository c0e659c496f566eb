"""Query wrappers for the streaming jobs. Each replays the input in `data_dir` through a job and returns its output.

The input is split into `batches` time periods, and the job is stopped and restarted between them. Tables and
checkpoints are written to `output_dir`, or to scratch space if it is not set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.session import tuned
from tillhouse.sources.export import read_bronze, read_bronze_feed, read_deliveries
from tillhouse.sources.lake import Lake, open_lake
from tillhouse.sources.landing import land_files
from tillhouse.streaming.bronze import ingest_files
from tillhouse.streaming.feed import (
    count_traffic,
    deduplicate_deliveries,
    monitor_reject_rates,
)
from tillhouse.streaming.running import run_available_now, split_into_periods, replay
from tillhouse.streaming.silver import maintain_marts, maintain_silver
from tillhouse.streaming.visits import maintain_visits


@tuned
def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Ingest each sales file exactly once as it lands."""
    lake = open_lake(spark, output_dir, incremental=True)
    for deliveries_df in split_into_periods(
        read_deliveries(spark, data_dir, ["transactions"]), "landed_ts", batches
    ):
        land_files(deliveries_df, lake.raw)
        run_available_now(ingest_files(lake.raw, lake.bronze))
    return lake.bronze.transactions.read().drop("ingestion_date")


@tuned
def stream_silver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply a stream of sales, corrections and voids to the silver transactions table."""
    lake = open_lake(spark, output_dir, incremental=True)
    bronze = read_bronze(spark, data_dir)
    _replay(
        data_dir,
        lake,
        lambda sales_df: maintain_silver(
            bronze._replace(transactions=sales_df), lake.silver
        ),
        batches,
    )
    return cast_decimals_to_double(lake.silver.transactions.read())


@tuned
def stream_daily_store_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally update the daily store sales mart, retracting corrected or voided sales."""
    lake = open_lake(spark, output_dir, incremental=True)
    bronze = read_bronze(spark, data_dir)
    mart_name = "daily_store_sales"
    _replay(
        data_dir,
        lake,
        lambda sales_df: maintain_marts(
            bronze._replace(transactions=sales_df), lake, [mart_name]
        ),
        batches,
    )
    return cast_decimals_to_double(lake.gold.marts[mart_name].read())


@tuned
def stream_redelivery_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Deduplicate sales records, no matter how late they are redelivered."""
    lake = open_lake(spark, output_dir)
    _replay(
        data_dir,
        lake,
        lambda sales_df: deduplicate_deliveries(sales_df, lake.live.distinct_records),
        batches,
    )
    return lake.live.distinct_records.read()


@tuned
def stream_reject_rate_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Flag stores whose reject rate for a load date exceeds the threshold."""
    lake = open_lake(spark, output_dir)
    _replay(
        data_dir,
        lake,
        lambda sales_df: monitor_reject_rates(sales_df, lake.live.reject_rate_alerts),
        batches,
    )
    return lake.live.reject_rate_alerts.read()


@tuned
def stream_store_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Count each store's sales in one-hour windows that slide every 30 minutes."""
    lake = open_lake(spark, output_dir)
    _replay(
        data_dir,
        lake,
        lambda sales_df: count_traffic(sales_df, lake.live.store_traffic),
        batches,
    )
    return lake.live.store_traffic.read()


@tuned
def stream_customer_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Sessionize each customer's purchases at a store into visits, merging visits bridged by late-arriving rows."""
    lake = open_lake(spark, output_dir)
    _replay(
        data_dir, lake, lambda sales_df: maintain_visits(sales_df, lake.live), batches
    )
    return lake.live.visits.read()


def _replay(
    data_dir: str,
    lake: Lake,
    job: Callable[[DataFrame], DataStreamWriter],
    batches: int,
) -> None:
    history_df = read_bronze_feed(lake.folder.spark, data_dir, "transactions")
    replay(
        split_into_periods(history_df, "ingestion_ts", batches),
        lake.bronze.replayed,
        job,
    )
