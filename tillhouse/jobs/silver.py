"""Silver stage: clean the bronze tables and reconcile row counts so every bronze row is accounted for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from tillhouse.plans import silver as rules
from tillhouse.schemas import RetailTables
from tillhouse.session import run_concurrently
from tillhouse.sources.export import read_bronze
from tillhouse.sources.lake import Lake, SilverLayer
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import get_scratch_space

_OUTCOME_METRICS = (
    "clean_count",
    "quarantined_count",
    "duplicate_count",
    "orphan_count",
)


def run_silver(
    bronze: RetailTables, silver: SilverLayer, run_date: date
) -> dict[str, int]:
    """Overwrite the dimensions, clean sales and orphans, quarantine invalid rows, and return the row counts.

    The deduplication shuffle runs once and its result is materialized. Rejected rows are also materialized,
    partitioned by rejection reason, and are written before the clean table changes. The stage fails if
    the row counts do not reconcile.
    """
    spark = silver.folder.spark
    reason = col("rejection_reason")
    with get_scratch_space(spark) as scratch:
        sales_df = rules.with_rejection_reason(
            rules.deduplicate_transactions(bronze.transactions, scratch.keep),
            bronze.stores,
        )
        input_results = run_concurrently(
            spark,
            {
                "faulty": lambda: scratch.keep(
                    sales_df.filter(reason.isNotNull()), "rejection_reason"
                ),
                "products": lambda: refresh_products(bronze.products, silver),
                "stores": lambda: refresh_stores(bronze.stores, silver),
                "raw_count": bronze.transactions.count,
            },
        )
        rejected_df = input_results["faulty"]
        rejection_results = run_concurrently(
            spark,
            {
                "quarantine": lambda: add_to_quarantine(
                    silver, rejected_df.filter(reason == rules.REASON_INVALID), run_date
                ),
                "orphans": lambda: silver.orphans.overwrite(
                    rejected_df.filter(reason == rules.REASON_UNKNOWN_STORE)
                ),
                "surviving_count": sales_df.count,
            },
        )
        priced_df = rules.with_charged_price(
            sales_df.filter(reason.isNull()).drop(reason), silver.products.read()
        )
        clean_metrics = silver.transactions.overwrite(
            rules.with_time_columns(priced_df),
            derive=rules.with_totals,
            null_net_count=count_if(isnull("net_amount")),
            null_date_count=count_if(isnull("transaction_date")),
        )
    counts = {
        "raw_count": input_results["raw_count"],
        "clean_count": clean_metrics["row_count"],
        "quarantined_count": rejection_results["quarantine"],
        "duplicate_count": input_results["raw_count"]
        - rejection_results["surviving_count"],
        "orphan_count": rejection_results["orphans"]["row_count"],
        "null_net_count": clean_metrics["null_net_count"],
        "null_date_count": clean_metrics["null_date_count"],
        "product_count": input_results["products"],
        "store_count": input_results["stores"],
    }
    if counts["raw_count"] != sum(counts[metric] for metric in _OUTCOME_METRICS):
        raise RuntimeError(f"bronze rows are unaccounted for: {counts}")
    return counts


def refresh_products(products_df: DataFrame, silver: SilverLayer) -> int:
    """Overwrite the product dimension and return its row count."""
    return silver.products.overwrite(rules.get_current_products(products_df))[
        "row_count"
    ]


def refresh_stores(stores_df: DataFrame, silver: SilverLayer) -> int:
    """Overwrite the store dimension and return its row count."""
    return silver.stores.overwrite(rules.get_current_stores(stores_df))["row_count"]


def add_to_quarantine(
    silver: SilverLayer,
    rejected_df: DataFrame,
    run_date: date,
    run_id: str | None = None,
    name_rules: bool = True,
) -> int:
    """Write one run's rejected rows to the quarantine table and return their count.

    Each run writes its own partition, keyed by `run_id` if given and otherwise by `run_date`, so a rerun
    overwrites only its own rows. If `name_rules` is true, the `failed_rules` column is added.
    """
    quarantine_df = rejected_df.withColumn("run_date", lit(run_date))
    if name_rules:
        quarantine_df = quarantine_df.withColumn("failed_rules", rules.failed_rules())
    return silver.quarantine.replace_partition(
        run_id or run_date.isoformat(), quarantine_df.hint("rebalance")
    )


def read_silver(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the silver tables for reporting, or build them from bronze on the fly if none are stored."""
    silver_layer = Lake(Location(spark, data_dir)).silver
    if silver_layer.folder.exists():
        return silver_layer.read()
    return rules.build_silver_tables(
        rules.drop_lineage_columns(read_bronze(spark, data_dir))
    )
