"""Data quality audits exposed as queries over the tables in `data_dir`.

Raw file audits land the files under `output_dir`, or in scratch space if it is not set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.silver import read_silver
from tillhouse.plans.gold import daily_store_sales
from tillhouse.plans.silver import drop_lineage_columns
from tillhouse.quality import cleaning, feed, files, sales, stores
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.session import tuned
from tillhouse.sources.export import land_export, read_bronze, read_bronze_feed
from tillhouse.sources.lake import open_lake
from tillhouse.sources.raw import read_headers, read_lines


@tuned
def file_header_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each sales file's header against the expected schema to catch mismatches before loading."""
    raw = open_lake(spark, output_dir).raw
    landed_files = land_export(data_dir, raw, ["transactions"])
    return files.check_headers(landed_files, read_headers(raw, "transactions"))


@tuned
def malformed_line_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the raw text of malformed lines that would otherwise be silently loaded as nulls."""
    lake = open_lake(spark, output_dir)
    land_export(data_dir, lake.raw, ["transactions"])
    lake.bronze.malformed_lines.overwrite(
        files.malformed_lines(read_lines(lake.raw, "transactions"))
    )
    return lake.bronze.malformed_lines.read()


@tuned
def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales that were delivered more than once, and whether the duplicates match."""
    return feed.find_duplicate_deliveries(
        read_bronze_feed(spark, data_dir, "transactions")
    )


@tuned
def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of each data quality check by load date and store, to trace bad data to its source."""
    return feed.count_faults(read_bronze(spark, data_dir))


@tuned
def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine source columns of the sales feed."""
    return feed.profile_columns(
        read_bronze_feed(spark, data_dir, "transactions").select(SALE_SCHEMA.names)
    )


@tuned
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot store, product and customer keys in the feed, such as best sellers and house cards."""
    keys = read_bronze_feed(spark, data_dir, "transactions").select(
        "store_id", "product_id", "customer_id"
    )
    return feed.find_heavy_hitters(keys)


@tuned
def source_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's rows by outcome: clean, quarantined, orphaned or superseded."""
    return cleaning.count_outcomes_by_file(read_bronze(spark, data_dir))


@tuned
def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much corrections and voids changed the originally reported revenue, by month and store."""
    return cast_decimals_to_double(
        cleaning.compute_restated_revenue(
            drop_lineage_columns(read_bronze(spark, data_dir))
        )
    )


@tuned
def unknown_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown store IDs in orphaned sales, distinguishing misspelt IDs from stores not yet loaded."""
    return cleaning.find_unknown_stores(
        drop_lineage_columns(read_bronze(spark, data_dir))
    )


@tuned
def dimension_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and stores that have conflicting records within a single load."""
    _, products, store_list = read_bronze(spark, data_dir)
    conflicts = cleaning.find_conflicting_entries(products, "product_id")
    return conflicts.union(cleaning.find_conflicting_entries(store_list, "store_id"))


@tuned
def suspected_double_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected double charges: the same sale recorded twice under different transaction IDs."""
    return cast_decimals_to_double(
        sales.find_double_charges(read_silver(spark, data_dir).transactions)
    )


@tuned
def price_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue based on backfilled prices, and the sold products missing from the catalogue."""
    return cast_decimals_to_double(
        sales.summarize_backfilled_prices(
            drop_lineage_columns(read_bronze(spark, data_dir))
        )
    )


@tuned
def price_at_sale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales whose price deviates by more than 10% from the catalogue price at the time of sale."""
    return sales.find_price_deviations(
        drop_lineage_columns(read_bronze(spark, data_dir))
    )


@tuned
def store_audit_sample(
    spark: SparkSession, data_dir: str, per_store: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of each store's sales, to be checked against receipts."""
    return cast_decimals_to_double(
        sales.sample_for_audit(
            read_silver(spark, data_dir).transactions, per_store, seed
        )
    )


@tuned
def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each store's sales arrive, to size the lookback window for a refresh."""
    return cast_decimals_to_double(
        stores.compute_arrival_delays(
            drop_lineage_columns(read_bronze(spark, data_dir))
        )
    )


@tuned
def store_sales_gaps(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 12, 31),
) -> DataFrame:
    """Find the ranges of consecutive days on which an open store reported no sales."""
    return stores.find_sales_gaps(read_silver(spark, data_dir), first, last)


@tuned
def store_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a store's revenue deviates strongly from its baseline for that weekday."""
    return cast_decimals_to_double(
        stores.detect_revenue_anomalies(daily_store_sales(read_silver(spark, data_dir)))
    )
