"""Query entry points for the batch jobs. Each runs a job on the tables in `data_dir` and returns its output.

The lake is written to `output_dir`, or to scratch space if it is not set.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.defaults import AS_OF, RUN_TIME
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.times import list_days_between, utc_date
from tillhouse.jobs import gold, silver
from tillhouse.jobs.nightly import run_nightly
from tillhouse.jobs.serving import load_serving
from tillhouse.jobs.star import publish_star_schema
from tillhouse.plans import history, serving, star
from tillhouse.plans.gold import (
    DATED_MARTS,
    MART_INPUT_COLUMNS,
    STACKED_MART_COLUMNS,
    MARTS,
    union_marts,
)
from tillhouse.plans.silver import (
    get_latest_versions,
    get_orphaned_sales,
    get_quarantined_rows,
)
from tillhouse.schemas import (
    BRONZE_SALE_SCHEMA,
    SALE_SCHEMA,
    SERVING_TABLES,
    RetailTables,
)
from tillhouse.session import tuned
from tillhouse.sources.export import land_export, read_bronze, read_bronze_feed
from tillhouse.sources.lake import Lake, open_lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.targets import FolderTarget, ServingTarget


@tuned
def raw_zone_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the delivered files for all feeds into the raw folder and list them with their sizes."""
    return land_export(data_dir, open_lake(spark, output_dir).raw)


@tuned
def silver_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the product dimension with the latest record for each product."""
    lake = open_lake(spark, output_dir)
    silver.refresh_products(read_bronze_feed(spark, data_dir, "products"), lake.silver)
    return lake.silver.products.read()


@tuned
def silver_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the store dimension with the latest record for each store."""
    lake = open_lake(spark, output_dir)
    silver.refresh_stores(read_bronze_feed(spark, data_dir, "stores"), lake.silver)
    return lake.silver.stores.read()


@tuned
def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = AS_OF,
) -> DataFrame:
    """Run the silver stage and return the clean sales."""
    lake = open_lake(spark, output_dir)
    silver.run_silver(read_bronze(spark, data_dir), lake.silver, run_date)
    return cast_decimals_to_double(lake.silver.transactions.read())


@tuned
def silver_stage_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = AS_OF,
) -> DataFrame:
    """Run the silver stage and return a single row of counts that reconciles bronze rows by outcome."""
    counts = silver.run_silver(
        read_bronze(spark, data_dir), open_lake(spark, output_dir).silver, run_date
    )
    return _create_metrics_df(spark, [counts])


@tuned
def silver_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = AS_OF,
) -> DataFrame:
    """Write rejected sales to the quarantine table and return the rows for this run."""
    silver_layer = open_lake(spark, output_dir).silver
    silver.add_to_quarantine(
        silver_layer,
        get_quarantined_rows(read_bronze_feed(spark, data_dir, "transactions")),
        run_date,
    )
    return silver_layer.quarantine.read([run_date.isoformat()]).select(
        *BRONZE_SALE_SCHEMA.names, "rejection_reason"
    )


@tuned
def quarantine_append_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (date(2025, 5, 1), date(2025, 9, 1), AS_OF, AS_OF),
) -> DataFrame:
    """Build the quarantine history from a series of runs, each covering the rows ingested by its run date.

    The `failed_rules` column is added from the second run onward. Repeating a run date adds no rows.
    """
    silver_layer = open_lake(spark, output_dir).silver
    transactions_df = read_bronze_feed(spark, data_dir, "transactions")
    for run_index, run_date in enumerate(run_dates):
        ingested_df = transactions_df.filter(utc_date("ingestion_ts") <= lit(run_date))
        silver.add_to_quarantine(
            silver_layer,
            get_quarantined_rows(ingested_df),
            run_date,
            name_rules=run_index > 0,
        )
    return silver_layer.quarantine.read().drop("run_id")


@tuned
def orphan_store_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the valid sales whose store is not yet in the store list."""
    transactions_df, _, stores_df = read_bronze(spark, data_dir)
    orphans_table = open_lake(spark, output_dir).silver.orphans
    orphans_table.overwrite(
        get_orphaned_sales(get_latest_versions(transactions_df), stores_df)
    )
    return orphans_table.read()


@tuned
def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each product's category and price history with validity periods (SCD Type 2)."""
    table = open_lake(spark, output_dir).silver.product_history
    table.overwrite(
        history.build_product_history(read_bronze_feed(spark, data_dir, "products"))
    )
    return table.read()


@tuned
def store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each store's name and region history with validity periods (SCD Type 2)."""
    table = open_lake(spark, output_dir).silver.store_history
    table.overwrite(
        history.build_store_history(read_bronze_feed(spark, data_dir, "stores"))
    )
    return table.read()


@tuned
def gold_daily_store_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart of daily sales by store."""
    return _build_and_read_mart(spark, data_dir, output_dir, "daily_store_sales")


@tuned
def gold_category_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart of daily revenue and units by category."""
    return _build_and_read_mart(spark, data_dir, output_dir, "category_performance")


@tuned
def gold_customer_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart of lifetime orders and value by customer."""
    return _build_and_read_mart(spark, data_dir, output_dir, "customer_summary")


@tuned
def gold_region_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart of daily revenue and sales by region."""
    return _build_and_read_mart(spark, data_dir, output_dir, "region_performance")


@tuned
def gold_stage_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = AS_OF,
) -> DataFrame:
    """Write the silver tables, run the gold stage on them and return each mart's control totals."""
    lake = open_lake(spark, output_dir)
    silver.run_silver(read_bronze(spark, data_dir), lake.silver, run_date)
    totals = gold.run_gold(lake.silver.read(), lake.gold)
    return cast_decimals_to_double(
        _create_metrics_df(
            spark, [{"mart": mart, **metrics} for mart, metrics in totals.items()]
        )
    )


@tuned
def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the nightly pipeline from the delivered files through to the serving tables and return the run log."""
    lake = open_lake(spark, output_dir)
    land_export(data_dir, lake.raw)
    run_nightly(lake.raw, lake, run_time, FolderTarget(lake.serving))
    return lake.run_log.read()


@tuned
def daily_run_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2025, 12, 27),
    last: date = date(2026, 1, 3),
) -> DataFrame:
    """Build the daily store sales mart and check that it has the previous day's data for each run date in a range."""
    gold_layer = open_lake(spark, output_dir).gold
    gold.run_gold(
        silver.read_silver(spark, data_dir), gold_layer, ["daily_store_sales"]
    )
    return gold.run_freshness_check(gold_layer, list_days_between(first, last))


@tuned
def serving_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: ServingTarget | None = None,
) -> DataFrame:
    """Build the marts, load them into the serving tables and return the rows read back from the target."""
    serving_dfs = _load_and_read_serving_tables(
        open_lake(spark, output_dir),
        _materialize_clean_tables(spark, data_dir),
        MARTS,
        target,
    )
    return union_marts(serving_dfs).select(
        *STACKED_MART_COLUMNS,
        "avg_order_value",
        "unique_customers",
        "first_purchase_date",
        "last_purchase_date",
    )


@tuned
def serving_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mart values that violate serving table constraints, without loading anything."""
    clean = _materialize_clean_tables(spark, data_dir)
    return serving.list_violations(
        {name: build_mart(clean) for name, build_mart in MARTS.items()}
    )


@tuned
def serving_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: ServingTarget | None = None,
) -> DataFrame:
    """Load the date-keyed serving tables and reconcile their daily revenue against the clean sales."""
    clean = _materialize_clean_tables(spark, data_dir)
    return serving.reconcile_revenue(
        clean.transactions,
        _load_and_read_serving_tables(
            open_lake(spark, output_dir), clean, DATED_MARTS, target
        ),
    )


@tuned
def sales_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and return the sales fact table joined to its dimensions."""
    folder = open_lake(spark, output_dir).gold.folder / "star"
    return cast_decimals_to_double(
        star.join_dimensions(
            *publish_star_schema(silver.read_silver(spark, data_dir), folder)
        )
    ).select(
        "transaction_id",
        "date_key",
        "iso_weekday",
        "store_id",
        "store_name",
        "region",
        "product_id",
        "product_known",
        "category",
        "customer_id",
        "quantity",
        "net_amount",
    )


def _build_and_read_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    gold_layer = open_lake(spark, output_dir).gold
    gold.run_gold(silver.read_silver(spark, data_dir), gold_layer, [name])
    return cast_decimals_to_double(gold_layer.marts[name].read())


def _materialize_clean_tables(spark: SparkSession, data_dir: str) -> RetailTables:
    """Return the clean tables with the sales materialized, so they are not recomputed for each mart."""
    clean = silver.read_silver(spark, data_dir)
    return clean._replace(
        transactions=materialize(clean.transactions.select(MART_INPUT_COLUMNS))
    )


def _load_and_read_serving_tables(
    lake: Lake, clean: RetailTables, marts: Iterable[str], target: ServingTarget | None
) -> dict[str, DataFrame]:
    target = target or FolderTarget(lake.serving)
    gold.run_gold(clean, lake.gold, marts)
    load_serving(lake.gold, target, marts)
    return {name: target.read(SERVING_TABLES[name]) for name in marts}


def _create_metrics_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a DataFrame from the metrics reported by a stage."""
    return spark.createDataFrame(pa.Table.from_pylist(records))
