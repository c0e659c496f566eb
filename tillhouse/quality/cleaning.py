"""Audits of the cleaning step: the outcome of each ingested row and the effects of deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    trim,
    upper,
    when,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.plans import silver as rules
from tillhouse.plans.gold import sales_month
from tillhouse.schemas import RetailTables


def count_outcomes_by_file(bronze: RetailTables) -> DataFrame:
    """Count the clean, quarantined, orphaned and superseded rows in each source file."""
    reason = col("rejection_reason")
    is_classified = col("judged")
    classified_rows = rules.with_rejection_reason(
        rules.deduplicate_transactions(bronze.transactions), bronze.stores
    )
    outcomes = {
        "clean_count": count_if(is_classified & reason.isNull()),
        "quarantined_count": count_if(reason == rules.REASON_INVALID),
        "orphan_count": count_if(reason == rules.REASON_UNKNOWN_STORE),
        "duplicate_count": count_if(~is_classified) - count_if(is_classified),
    }
    return (
        classified_rows.select("source_file", reason, lit(True).alias("judged"))
        .union(bronze.transactions.select("source_file", lit(None), lit(False)))
        .groupBy("source_file")
        .agg(
            count_if(~is_classified).alias("raw_count"),
            *(count.alias(name) for name, count in outcomes.items()),
        )
    )


def compute_restated_revenue(bronze: RetailTables) -> DataFrame:
    """Compare sales counts and revenue before and after corrections and voids, by month and store."""
    products = rules.get_current_products(bronze.products)
    is_final = col("final")
    first_versions = rules.get_first_versions(bronze.transactions).withColumn(
        "final", lit(False)
    )
    versions = first_versions.union(
        rules.get_latest_versions(bronze.transactions).withColumn("final", lit(True))
    )
    return (
        rules.build_clean_sales(versions, products, bronze.stores)
        .groupBy(sales_month(), "store_id")
        .agg(
            count_if(~is_final).alias("first_count"),
            count_if(is_final).alias("final_count"),
            sum_or_zero(when(~is_final, col("net_amount"))).alias("first_revenue"),
            sum_or_zero(when(is_final, col("net_amount"))).alias("final_revenue"),
        )
        .withColumn("restated_revenue", col("final_revenue") - col("first_revenue"))
    )


def find_unknown_stores(bronze: RetailTables) -> DataFrame:
    """Count the orphaned sales for each unknown store ID and suggest the known ID that was probably intended.

    `likely_store_id` is set only if exactly one known ID matches, ignoring case and surrounding spaces.
    """
    normalized_id = upper(trim("store_id")).alias("spelling")
    unique_match = when(F.min("store_id") == F.max("store_id"), F.min("store_id"))
    known_stores = bronze.stores.groupBy(normalized_id).agg(
        unique_match.alias("likely_store_id")
    )
    orphan_stats = (
        rules.get_orphaned_sales(
            rules.get_latest_versions(bronze.transactions), bronze.stores
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("orphan_count"),
            F.min("ingestion_ts").alias("first_ingestion_ts"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )
    )
    return (
        orphan_stats.select("*", normalized_id)
        .join(known_stores, "spelling", "left")
        .drop("spelling")
    )


def find_conflicting_entries(dimension: DataFrame, key: str) -> DataFrame:
    """Find dimension keys with conflicting records in the same load, which only the tiebreaker can resolve."""
    attributes = [
        name for name in dimension.columns if name not in (key, "ingestion_ts")
    ]
    # Wrap each value in a struct so that min and max compare nulls instead of ignoring them.
    conflicting_cols = [
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in attributes
    ]
    return (
        dimension.dropna(subset=key)
        .distinct()
        .groupBy(
            lit(key).alias("key_name"), col(key).alias("key_value"), "ingestion_ts"
        )
        .agg(
            F.count("*").alias("variants"),
            concat_ws(",", *conflicting_cols).alias("disputed_columns"),
        )
        .filter(col("variants") > 1)
    )
