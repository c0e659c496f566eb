"""Report entry points. Each queries `data_dir`, which is a lake or a directory of bronze tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.silver import read_silver
from tillhouse.plans.gold import category_performance, daily_store_sales
from tillhouse.plans.history import build_store_region_history
from tillhouse.reports import assortment, baskets, customers, estimates, trade
from tillhouse.session import tuned
from tillhouse.sources.export import read_bronze_feed
from tillhouse.sources.lake import open_lake


@tuned
def top_categories_30d(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the top five categories by revenue in the last 30 days."""
    return cast_decimals_to_double(
        assortment.get_top_categories(
            category_performance(read_silver(spark, data_dir)), as_of
        )
    )


@tuned
def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly revenue, revenue share and month-over-month growth."""
    return cast_decimals_to_double(
        assortment.compute_monthly_growth(
            category_performance(read_silver(spark, data_dir))
        )
    )


@tuned
def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each month and region."""
    return cast_decimals_to_double(
        assortment.get_regional_best_sellers(read_silver(spark, data_dir))
    )


@tuned
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative share."""
    return cast_decimals_to_double(
        assortment.assign_abc_classes(read_silver(spark, data_dir))
    )


@tuned
def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cost of discounts and their effect on units sold per category."""
    return assortment.compute_discount_response(read_silver(spark, data_dir))


@tuned
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales for every combination of month, region and category."""
    return cast_decimals_to_double(trade.build_sales_cube(read_silver(spark, data_dir)))


@tuned
def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's monthly sales by payment method."""
    return cast_decimals_to_double(
        trade.compute_payment_shares(read_silver(spark, data_dir).transactions)
    )


@tuned
def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's rolling and month-to-date revenue, and its rank within its region."""
    silver = read_silver(spark, data_dir)
    return cast_decimals_to_double(
        trade.compute_rolling_revenue(daily_store_sales(silver), silver.stores)
    )


@tuned
def region_sales_as_was(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by the region that each store belonged to at the time of sale."""
    region_history = build_store_region_history(
        read_bronze_feed(spark, data_dir, "stores")
    )
    return cast_decimals_to_double(
        trade.aggregate_by_historical_region(
            read_silver(spark, data_dir).transactions, region_history
        )
    )


@tuned
def checkout_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales into baskets and report their size and value per month and store."""
    return cast_decimals_to_double(
        baskets.compute_basket_statistics(read_silver(spark, data_dir).transactions)
    )


@tuned
def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find pairs of products that are frequently bought together."""
    return baskets.compute_pair_affinity(
        baskets.build_product_baskets(
            read_silver(spark, data_dir).transactions, min_baskets
        )
    )


@tuned
def product_affinity_groups(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Group products that are linked by co-purchases, directly or transitively."""
    return baskets.find_affinity_groups(
        baskets.build_product_baskets(
            read_silver(spark, data_dir).transactions, min_baskets
        )
    )


@tuned
def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find all frequent itemsets of three or more products, as candidates for bundles."""
    return baskets.find_bundles(
        baskets.build_product_baskets(
            read_silver(spark, data_dir).transactions, min_baskets
        )
    )


@tuned
def customer_rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(read_silver(spark, data_dir).transactions, as_of)
    )


@tuned
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and revenue for each monthly cohort of new customers."""
    return cast_decimals_to_double(
        customers.compute_cohort_retention(read_silver(spark, data_dir).transactions)
    )


@tuned
def customer_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, retained, returning and lapsed customers in each month."""
    return customers.compute_monthly_customer_flow(
        read_silver(spark, data_dir).transactions
    )


@tuned
def repurchase_intervals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure each repeat customer's purchase intervals and flag those who are overdue."""
    return customers.compute_purchase_intervals(
        read_silver(spark, data_dir).transactions, as_of
    )


@tuned
def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active customer counts per day and region."""
    return customers.count_active_customers(read_silver(spark, data_dir))


@tuned
def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per day and store under `output_dir`, and merge them to estimate longer periods."""
    silver = read_silver(spark, data_dir)
    sketch_table = open_lake(spark, output_dir).gold.customer_sketches
    sketch_table.overwrite(estimates.customer_sketches(silver.transactions))
    return estimates.unique_customers(sketch_table.read(), silver.stores)


@tuned
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of sale value per category."""
    return estimates.estimate_amount_quantiles(read_silver(spark, data_dir))
