"""Reports on categories and products."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    month,
    when,
    year,
)

from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.ordered import running_totals
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.gold import filter_dated, sales_month, with_category, with_region
from tillhouse.schemas import RetailTables
from tillhouse.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def get_top_categories(
    daily_category_sales: DataFrame,
    as_of: date,
    lookback_days: int = 30,
    top_n: int = 5,
) -> DataFrame:
    """Return the top categories by revenue, counting sales from `lookback_days` days before `as_of` onward."""
    recent_sales = daily_category_sales.filter(
        col("transaction_date") >= lit(as_of - timedelta(lookback_days))
    )
    category_revenue = (
        recent_sales.dropna(subset="category")
        .groupBy("category")
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    return top_n_per_group(
        category_revenue, [], [desc_nulls_last("revenue"), "category"], top_n
    )


def compute_monthly_growth(daily_category_sales: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, growth over the previous calendar month and revenue share."""
    monthly_revenue = (
        filter_dated(daily_category_sales)
        .groupBy(sales_month(), "category")
        .agg(sum_or_zero("net_revenue").alias("revenue"))
    )
    month_index = year("sales_month") * 12 + month("sales_month")
    previous_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    return (
        monthly_revenue.withColumn(
            "previous_revenue", F.sum(revenue).over(previous_month_window)
        )
        .withColumn("growth", safe_divide(revenue, previous_revenue) - 1)
        .withColumn(
            "revenue_share",
            safe_divide(
                revenue, F.sum(revenue).over(Window.partitionBy("sales_month"))
            ),
        )
    )


def get_regional_best_sellers(silver: RetailTables, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue for each month and region."""
    product_revenue = (
        with_region(filter_dated(silver.transactions), silver.stores)
        .groupBy(sales_month(), "region", "product_id")
        .agg(
            sum_or_zero("net_amount").alias("revenue"),
            F.sum("quantity").alias("units_sold"),
        )
    )
    top_products = top_n_per_group(
        product_revenue,
        ["sales_month", "region"],
        [desc("revenue"), "product_id"],
        top_n,
    )
    return top_products.select(
        "sales_month", "region", "position", "product_id", "revenue", "units_sold"
    )


def assign_abc_classes(silver: RetailTables) -> DataFrame:
    """Rank all products by revenue and classify them by `ABC_THRESHOLDS`; those without positive revenue get class D."""
    catalog_products = silver.products.dropna(subset="product_id").select(
        "product_id", lit(None)
    )
    amounts = silver.transactions.select("product_id", "net_amount").union(
        catalog_products
    )
    product_revenue = materialize(
        amounts.groupBy("product_id").agg(sum_or_zero("net_amount").alias("revenue"))
    )
    revenue = col("revenue")
    cumulative_revenue = col("through")
    has_revenue = revenue > 0
    total_revenue = lit(
        product_revenue.filter(has_revenue).agg(sum_or_zero(revenue)).first()[0]
    )
    class_exprs = [
        when((cumulative_revenue - revenue) * 100 < total_revenue * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    ranked = running_totals(
        product_revenue,
        [],
        [desc("revenue"), "product_id"],
        position=lit(1),
        through=revenue,
    )
    return ranked.select(
        "product_id",
        revenue,
        "position",
        when(has_revenue, safe_divide(cumulative_revenue, total_revenue)).alias(
            "cumulative_share"
        ),
        when(has_revenue, coalesce(*class_exprs)).otherwise("D").alias("abc_class"),
    )


def compute_discount_response(silver: RetailTables) -> DataFrame:
    """Compute each category's discount cost and the least-squares regression of quantity on discount.

    The regression uses exact integer sums, so a category with a single discount level has exactly zero variance.
    """
    sales = silver.transactions.filter(
        isnotnull("net_amount") & col("discount_pct").between(0, 100)
    )
    sales_by_discount = (
        with_category(sales, silver.products)
        .groupBy("category", "discount_pct")
        .agg(
            count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("gross_amount").alias("gross"),
        )
    )
    x = col("discount_pct")
    weight, units = (col(name).cast("decimal(19,0)") for name in ("sales", "units"))
    n, sum_x, sum_xx, sum_y, sum_xy = map(
        F.sum, (weight, weight * x, weight * (x * x), units, units * x)
    )
    denominator = n * sum_xx - sum_x * sum_x
    return sales_by_discount.groupBy("category").agg(
        F.sum("sales").alias("transaction_count"),
        sum_or_zero(when(x > 0, col("sales"))).alias("discounted_count"),
        F.sum("gross").alias("gross_revenue"),
        F.sum(col("gross") * x / 100).alias("discount_cost"),
        safe_divide(n * sum_xy - sum_x * sum_y, denominator).alias("units_per_point"),
        safe_divide(sum_y * sum_xx - sum_x * sum_xy, denominator).alias("base_units"),
    )
