"""Market basket analysis. A basket is a non-guest customer's sales with the same store and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    size,
    zeroifnull,
)

from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.functions.times import month_start, utc_date
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import exact_median
from tillhouse.plans.gold import exclude_guests
from tillhouse.sources.scratch import materialize

_BASKET_KEY = ["transaction_ts", "customer_id", "store_id"]


def compute_basket_statistics(sales: DataFrame) -> DataFrame:
    """Compute the basket count, mean size, mean value and exact median value per month and store."""
    baskets = (
        _get_basket_lines(sales)
        .groupBy(_BASKET_KEY)
        .agg(
            sum_or_zero("net_amount").alias("value"),
            count_distinct("product_id").alias("products"),
        )
    )
    group_cols = ["sales_month", "store_id"]
    value_histogram = materialize(
        baskets.withColumn("sales_month", month_start(utc_date("transaction_ts")))
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("count"), F.sum("products").alias("products"))
    )
    means = value_histogram.groupBy(group_cols).agg(
        F.sum("count").alias("basket_count"),
        safe_divide(F.sum("products"), F.sum("count")).alias("avg_products"),
        safe_divide(F.sum(col("value") * col("count")), F.sum("count")).alias(
            "avg_value"
        ),
    )
    medians = exact_median(value_histogram.drop("products"), group_cols, "value")
    return means.join(medians.withColumnRenamed("median", "median_value"), group_cols)


def build_product_baskets(sales: DataFrame, min_baskets: int) -> Baskets:
    """Build product baskets for frequent itemset mining, with `min_baskets` as the minimum support count."""
    return Baskets(
        _get_basket_lines(sales).select(*_BASKET_KEY, "product_id"),
        _BASKET_KEY,
        "product_id",
        min_baskets,
    )


def compute_pair_affinity(baskets: Baskets) -> DataFrame:
    """Return frequent product pairs with their lift and their confidence in both directions."""
    pair_count = col("count")
    count_a = col("count_a")
    count_b = col("count_b")
    return baskets.frequent_pairs().select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_count.alias("pair_baskets"),
        count_a.alias("baskets_a"),
        count_b.alias("baskets_b"),
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * float(baskets.count) / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def find_affinity_groups(baskets: Baskets, min_confidence_pct: int = 5) -> DataFrame:
    """Group products into connected components of the frequent pairs that meet `min_confidence_pct` both ways."""
    meets_confidence = 100 * col("count") >= min_confidence_pct * greatest(
        "count_a", "count_b"
    )
    edges = materialize(
        baskets.frequent_pairs().filter(meets_confidence).select("a", "b")
    )
    node_degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    members = (
        baskets.item_counts.select(col("item").alias("node"))
        .join(connected_components(edges), "node", "left")
        .join(node_degrees, "node", "left")
        .select(
            col("node").alias("product_id"),
            coalesce("root", "node").alias("group_id"),
            zeroifnull("count").alias("link_count"),
        )
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return skew_safe_join(members, group_sizes, "group_id").select(
        "product_id", "group_id", "group_size", "link_count"
    )


def find_bundles(baskets: Baskets) -> DataFrame:
    """Return the frequent itemsets of three or more products."""
    return baskets.frequent_sets().select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("count").alias("basket_count"),
        safe_divide(col("count"), lit(baskets.count)).alias("support"),
    )


def _get_basket_lines(sales: DataFrame) -> DataFrame:
    return exclude_guests(sales).dropna(subset="transaction_ts")
