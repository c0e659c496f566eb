"""Merge new product catalogue and store list deliveries into the silver layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.jobs.bronze import load_products, load_stores
from tillhouse.operators.changes import change_kind, compare
from tillhouse.plans import silver as rules
from tillhouse.sources.lake import Lake, SilverLayer
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import materialize


def run_catalogue_update(raw: Location, lake: Lake, run_time: datetime) -> DataFrame:
    """Load the catalogue files and upsert them into the product dimension; see `upsert_catalogue`."""
    load_products(raw, lake.bronze, run_time, keep_times=True)
    return upsert_catalogue(lake.silver, lake.bronze.products.read())


def run_store_update(raw: Location, lake: Lake, run_time: datetime) -> DataFrame:
    """Load the store list and replay orphaned sales for newly added stores; see `replay_orphans`."""
    load_stores(raw, lake.bronze, run_time, keep_times=True)
    return replay_orphans(lake.silver, lake.bronze.stores.read())


def upsert_catalogue(silver: SilverLayer, catalogue_df: DataFrame) -> DataFrame:
    """Insert new products and update changed ones. Products missing from `catalogue_df` are left unchanged.

    Returns every product after the upsert, with its `previous_price` and the `action` taken.
    """
    silver.products.recover()
    incoming_df = rules.get_current_products(catalogue_df)
    action = change_kind(
        only_new="inserted",
        only_old="not_delivered",
        different="updated",
        equal="unchanged",
    )
    result_df = materialize(
        compare(
            silver.products.read(), incoming_df.drop("ingestion_ts"), ["product_id"]
        )
        .withColumn("now", coalesce("new", "old"))
        .select(
            "product_id",
            "now.*",
            col("old.unit_price").alias("previous_price"),
            action.alias("action"),
        )
    )
    changed_df = result_df.filter(col("action").isin("inserted", "updated"))
    silver.products.merge(
        incoming_df.join(changed_df, "product_id", "left_semi"), ["product_id"]
    )
    return result_df


def replay_orphans(silver: SilverLayer, store_list_df: DataFrame) -> DataFrame:
    """Insert new stores and move their orphaned sales into the clean table.

    Returns every orphan with its `status`. A sale is deleted from the orphans table only after it has been
    upserted into the clean table, so an interrupted replay loses no data and a rerun creates no duplicates.
    """
    for table in (silver.stores, silver.orphans):
        table.recover()
    incoming_df = rules.get_current_stores(store_list_df).dropna(subset="store_id")
    silver.stores.merge(
        incoming_df.join(silver.stores.read(), "store_id", "left_anti"), ["store_id"]
    )

    stores_df = silver.stores.read()
    orphans_df = materialize(silver.orphans.read().drop("rejection_reason"))
    resolved_df = materialize(
        rules.build_clean_sales(orphans_df, silver.products.read(), stores_df)
    )
    silver.transactions.merge(resolved_df, ["transaction_id"])
    silver.orphans.replace_keys(
        resolved_df.select("transaction_id"), silver.orphans.read().limit(0)
    )

    status_df = resolved_df.select(
        "transaction_id",
        lit("released").alias("status"),
        "transaction_date",
        "customer_id",
        "net_amount",
    )
    result_df = orphans_df.select("transaction_id", "store_id").join(
        status_df, "transaction_id", "left"
    )
    return result_df.fillna({"status": "held"})
