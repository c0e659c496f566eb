"""Row-level audits of the clean sales: double charges, suspect prices and samples for manual review."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.money import to_exact_decimal, finite_or_null, sum_or_zero
from tillhouse.operators.joins import join_as_of, semi_join_keys
from tillhouse.operators.ordered import with_previous
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.history import build_product_history
from tillhouse.plans.silver import (
    build_clean_sales,
    get_current_products,
    get_latest_versions,
)
from tillhouse.schemas import RetailTables
from tillhouse.sources.scratch import materialize

_DUPLICATE_MATCH_COLUMNS = [
    "customer_id",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
]


def find_double_charges(
    sales: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find the sales that occur within `max_gap` of a previous sale identical except for ID, time and payment.

    Most sales have no match. Counting rows by hash filters those out, so only the candidates need sorting.
    """
    hashed_sales = sales.dropna(subset="transaction_ts").select(
        xxhash64(*_DUPLICATE_MATCH_COLUMNS).alias("likeness"),
        *_DUPLICATE_MATCH_COLUMNS,
        "transaction_ts",
        "transaction_id",
        "net_amount",
    )
    duplicate_hashes = materialize(
        hashed_sales.groupBy("likeness")
        .count()
        .filter(col("count") > 1)
        .select("likeness")
    )
    candidates = materialize(semi_join_keys(hashed_sales, duplicate_hashes))
    gap_seconds = (
        unix_micros("transaction_ts") - unix_micros("previous.transaction_ts")
    ) / 1e6
    return (
        with_previous(
            candidates, _DUPLICATE_MATCH_COLUMNS, ["transaction_ts", "transaction_id"]
        )
        .filter(gap_seconds <= max_gap.total_seconds())
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_transaction_id"),
            "store_id",
            gap_seconds.alias("gap_seconds"),
            "net_amount",
        )
    )


def summarize_backfilled_prices(bronze: RetailTables) -> DataFrame:
    """Summarize price backfills for each product that was sold without a price or is missing from the catalogue."""
    needed_backfill = col("lacked_price")
    has_price = col("unit_price").isNotNull()
    product_stats = (
        _sales_with_price_origin(bronze)
        .groupBy("product_id")
        .agg(
            count("*").alias("transaction_count"),
            count_if(needed_backfill & has_price).alias("backfilled_count"),
            count_if(needed_backfill & ~has_price).alias("unpriced_count"),
            sum_or_zero(when(needed_backfill, col("net_amount"))).alias(
                "backfilled_revenue"
            ),
        )
    )
    known_products = (
        bronze.products.select("product_id").distinct().withColumn("listed", lit(True))
    )
    return (
        product_stats.join(known_products, "product_id", "left")
        .select(
            "product_id",
            isnotnull("listed").alias("in_catalogue"),
            *product_stats.columns[1:],
        )
        .filter(
            ~col("in_catalogue") | (col("backfilled_count") + col("unpriced_count") > 0)
        )
    )


def find_price_deviations(bronze: RetailTables, tolerance_pct: int = 10) -> DataFrame:
    """Find the sales priced more than `tolerance_pct` percent above or below the catalogue price at sale time."""
    list_prices = (
        build_product_history(bronze.products)
        .select(
            "product_id",
            finite_or_null(col("unit_price")).alias("list_price"),
            "valid_from",
            "valid_to",
        )
        .filter(col("list_price") > 0)
    )
    sales = _sales_with_price_origin(bronze).dropna(subset="unit_price")
    price = col("unit_price")
    list_price = col("list_price")
    deviation = price / list_price - 1
    # Compare as doubles, falling back to exact decimals at or within rounding error of the threshold.
    excess = F.abs(deviation) - tolerance_pct / 100
    exceeds_tolerance = (
        F.abs(to_exact_decimal(price) - to_exact_decimal(list_price)) * 100
        > to_exact_decimal(list_price) * tolerance_pct
    )
    return (
        join_as_of(sales, list_prices, "product_id", "transaction_ts")
        .filter(when(F.abs(excess) > 1e-9, excess > 0).otherwise(exceeds_tolerance))
        .select(
            "transaction_id",
            "store_id",
            "product_id",
            price,
            list_price,
            deviation.alias("deviation"),
            col("lacked_price").alias("backfilled"),
        )
    )


def sample_for_audit(sales: DataFrame, per_store: int, seed: int) -> DataFrame:
    """Draw a uniform sample of each store's sales. `weight` is the number of sales each sampled row represents.

    Rows with the lowest seeded hash of their ID are selected, so the sample is independent of row order and retries.
    """
    hashed_sales = sales.withColumn("ticket", xxhash64(lit(seed), "transaction_id"))
    sampled_sales = top_n_per_group(
        hashed_sales, ["store_id"], ["ticket", "transaction_id"], per_store
    )
    weight = count("*") / least(count("*"), lit(per_store))
    weights = sales.groupBy("store_id").agg(weight.alias("weight"))
    return sampled_sales.join(weights, "store_id").select(
        "transaction_id", "store_id", "transaction_date", "net_amount", "weight"
    )


def _sales_with_price_origin(bronze: RetailTables) -> DataFrame:
    """Build the clean sales with a `lacked_price` flag, which must be derived from bronze before the backfill."""
    versions = get_latest_versions(bronze.transactions).withColumn(
        "lacked_price", finite_or_null(col("unit_price")).isNull()
    )
    return build_clean_sales(
        versions, get_current_products(bronze.products), bronze.stores
    )
