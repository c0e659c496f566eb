"""Query entry points for the incremental jobs.

Each query writes an initial state from `data_dir`, updates it and returns the result.
The lake is written to `output_dir`, or to scratch space if it is not set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.defaults import AS_OF, RUN_TIME
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.times import in_utc
from tillhouse.incremental.dimensions import run_catalogue_update, run_store_update
from tillhouse.incremental.refresh import run_increment
from tillhouse.jobs.gold import run_gold
from tillhouse.jobs.serving import load_serving, upsert_serving
from tillhouse.jobs.silver import read_silver, refresh_products, run_silver
from tillhouse.plans.gold import STACKED_MART_COLUMNS, union_marts
from tillhouse.plans.silver import build_silver_tables, drop_lineage_columns
from tillhouse.schemas import RetailTables
from tillhouse.session import run_concurrently, tuned
from tillhouse.sources.export import (
    land_export,
    read_bronze,
    read_bronze_feed,
    read_deliveries,
)
from tillhouse.sources.lake import Lake, open_lake
from tillhouse.sources.landing import land_files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import isin_null_safe
from tillhouse.sources.targets import FolderTarget, ServingTarget
from tillhouse.streaming.bronze import ingest_files
from tillhouse.streaming.running import run_available_now

_JANUARY_RUN_TIMES = (
    datetime(2026, 1, 11, 2),
    datetime(2026, 1, 21, 2),
    datetime(2026, 1, 21, 2),
    RUN_TIME,
)


@tuned
def bronze_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = _JANUARY_RUN_TIMES,
) -> DataFrame:
    """For each run time, ingest the sales files that have landed by then and are not yet loaded.

    All files stay in the raw folder; only the loader tracks which ones are new. Repeating a run time
    adds no rows.
    """
    lake = open_lake(spark, output_dir, incremental=True)
    for run_time in _land_files_per_run(data_dir, lake, run_times):
        run_available_now(ingest_files(lake.raw, lake.bronze, run_time))
    return lake.bronze.transactions.read()


@tuned
def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = _JANUARY_RUN_TIMES[-2:],
) -> DataFrame:
    """For each run time, process newly landed files through all layers, then return all four marts."""
    lake = open_lake(spark, output_dir, incremental=True)
    land_export(data_dir, lake.raw, ["products", "stores"])
    for run_time in _land_files_per_run(data_dir, lake, run_times):
        run_increment(lake.raw, lake, run_time)
    return cast_decimals_to_double(
        union_marts(lake.gold.read()).select(STACKED_MART_COLUMNS)
    )


@tuned
def serving_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: datetime = datetime(2025, 12, 1),
    target: ServingTarget | None = None,
) -> DataFrame:
    """Update the store sales serving table from its state at `published_at` and return the restated store-days."""
    lake = open_lake(spark, output_dir)
    mart_name = "daily_store_sales"
    target = target or FolderTarget(lake.serving)
    bronze = drop_lineage_columns(read_bronze(spark, data_dir))
    bronze_snapshot = bronze._replace(
        transactions=_filter_ingested_before(bronze.transactions, published_at)
    )
    run_gold(build_silver_tables(bronze_snapshot), lake.gold, [mart_name])
    load_serving(lake.gold, target, [mart_name])

    run_gold(build_silver_tables(bronze), lake.gold, [mart_name])
    measure_cols = [
        col(version)[measure].alias(f"{version}_{measure}")
        for measure in ("transaction_count", "net_revenue")
        for version in ("old", "new")
    ]
    return upsert_serving(lake.gold, target, mart_name).select(
        "transaction_date", "store_id", "action", *measure_cols
    )


@tuned
def product_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the delivered catalogue files into the stored product dimension."""
    lake = open_lake(spark, output_dir)
    refresh_products(read_bronze_feed(spark, data_dir, "products"), lake.silver)
    land_export(data_dir, lake.raw, ["products"])
    return run_catalogue_update(lake.raw, lake, run_time)


@tuned
def orphan_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replay orphaned sales whose store is in the delivered store list and return the status of every orphan."""
    lake = open_lake(spark, output_dir)
    run_silver(read_bronze(spark, data_dir), lake.silver, AS_OF)
    land_export(data_dir, lake.raw, ["stores"])
    return cast_decimals_to_double(run_store_update(lake.raw, lake, run_time))


def _land_files_per_run(
    data_dir: str, lake: Lake, run_times: Sequence[datetime]
) -> Iterator[datetime]:
    """Yield each run time after landing the sales files delivered by then in the raw folder."""
    pending_df = read_deliveries(lake.folder.spark, data_dir, ["transactions"])
    for run_time in map(in_utc, run_times):
        is_due = col("landed_ts") <= lit(run_time)
        land_files(pending_df.filter(is_due), lake.raw)
        pending_df = pending_df.filter(~is_due)
        yield run_time


def _filter_ingested_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(col("ingestion_ts") < lit(in_utc(cutoff)))
