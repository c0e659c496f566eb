"""Incremental refresh: process newly landed sales files through bronze and silver into all four marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import in_utc
from tillhouse.incremental.marts import refresh_marts
from tillhouse.incremental.sales import merge_batch
from tillhouse.jobs.bronze import load_products, load_stores
from tillhouse.jobs.silver import refresh_products, refresh_stores
from tillhouse.operators.joins import skew_safe_join
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, SilverLayer
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import get_scratch_space
from tillhouse.streaming.bronze import ingest_files
from tillhouse.streaming.running import run_available_now

_INITIAL_WATERMARK = "1970-01-01T00:00:00+00:00"


def run_increment(raw: Location, lake: Lake, run_time: datetime) -> dict[str, int]:
    """Ingest and merge new sales files, then refresh the affected mart rows. `lake` must be incremental.

    The latest delivery of each product or store takes precedence, and orphans whose store now exists are
    merged with the new sales. Dates with no changed sales keep their published categories and regions.

    A watermark records the latest load applied to the marts and is committed only as the last step. After a
    failure, the next run therefore merges the failed run's loads again together with its own. Repeating a
    successful run is a no-op; files that have landed since are picked up by the next run.
    """
    run_time = in_utc(run_time)
    watermark_file = lake.silver.folder / "merged_through"
    watermark = datetime.fromisoformat(watermark_file.read_text() or _INITIAL_WATERMARK)
    if run_time < watermark:
        raise ValueError(f"a run later than {run_time} has been merged already")
    if run_time == watermark:
        return {"changed_sales": 0, "refreshed_days": 0}

    _load(raw, lake, run_time)
    unmerged_df = _read_bronze_sales_after(lake, watermark)
    run_id = f"after-{watermark:%Y%m%d-%H%M%S-%f}"
    with get_scratch_space(raw.spark) as scratch:
        batch_df = scratch.keep(_union_resolved_orphans(unmerged_df, lake.silver))
        changes_df = merge_batch(
            lake.silver, unmerged_df, batch_df, run_time.date(), run_id
        )

    refreshed_days = refresh_marts(lake.silver.read(), lake.gold, changes_df)
    watermark_file.write_text(run_time.isoformat())
    return {
        "changed_sales": changes_df.select("transaction_id").distinct().count(),
        "refreshed_days": len(refreshed_days),
    }


def _load(raw: Location, lake: Lake, run_time: datetime) -> None:
    """Ingest new sales files into bronze and load both dimensions through bronze into silver."""

    def update_products() -> None:
        load_products(raw, lake.bronze, run_time, keep_times=True)
        refresh_products(lake.bronze.products.read(), lake.silver)

    def update_stores() -> None:
        load_stores(raw, lake.bronze, run_time, keep_times=True)
        refresh_stores(lake.bronze.stores.read(), lake.silver)

    sales_stream = ingest_files(raw, lake.bronze, run_time)
    run_concurrently(
        raw.spark,
        {
            "sales": lambda: run_available_now(sales_stream),
            "products": update_products,
            "stores": update_stores,
        },
    )


def _read_bronze_sales_after(lake: Lake, watermark: datetime) -> DataFrame:
    """Read the bronze sales ingested after `watermark`. The extra date filter enables partition pruning."""
    partition_filter = col("ingestion_date") >= watermark.date().isoformat()
    return lake.bronze.transactions.read().filter(
        partition_filter & (col("ingestion_ts") > lit(watermark))
    )


def _union_resolved_orphans(sales: DataFrame, silver: SilverLayer) -> DataFrame:
    silver.orphans.recover()
    if not silver.orphans.exists():
        return sales
    resolved_df = skew_safe_join(
        silver.orphans.read(), silver.stores.read(), "store_id", "left_semi"
    )
    return sales.union(resolved_df.select(sales.columns))
