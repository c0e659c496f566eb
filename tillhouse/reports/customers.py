"""Customer reports, excluding guest sales and sales without a date.

Sales are first aggregated to one row per customer and day or month. This bounds per-customer windows by the
number of calendar days, even for a skewed key such as a shared store card with a third of all sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    first,
    isnull,
    lag,
    lead,
    least,
    lit,
    median,
    months_between,
    stack,
    when,
)

from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.ordered import running_totals
from tillhouse.plans.gold import (
    filter_dated,
    filter_before_date,
    sales_month,
    with_region,
    exclude_guests,
)
from tillhouse.schemas import RetailTables
from tillhouse.sources.scratch import materialize


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) from sales before `as_of`."""
    return (
        exclude_guests(filter_before_date(sales, as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_or_zero("net_amount").alias("monetary"),
        )
    )


def compute_rfm_scores(
    sales: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each metric from `compute_rfm_metrics` by the share of customers with a strictly worse value.

    Only each bucket's lower bound is collected from the ranking; customers are scored against those thresholds.
    """
    rfm_metrics = materialize(compute_rfm_metrics(sales, as_of))
    metric_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = rfm_metrics.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "score", "merit"
    )
    value_counts = unpivoted.groupBy("score", "merit").count()
    bucket = expr(
        f"{num_buckets} * (through - count) div {max(rfm_metrics.count(), 1)} + 1"
    ).cast("int")
    thresholds = (
        running_totals(value_counts, ["score"], ["merit"], through=col("count"))
        .groupBy("score", bucket.alias("grade"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_expr(score_name: str) -> Column:
        bucket_exprs = [
            when(metric_exprs[score_name] >= row.least, row.grade)
            for row in thresholds
            if row.score == score_name
        ]
        return array_max(array(lit(1), *bucket_exprs))

    scored = rfm_metrics.withColumns(
        {score_name: build_score_expr(score_name) for score_name in metric_exprs}
    )
    return scored.withColumn("segment", concat(*metric_exprs))


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer for each first-purchase cohort."""
    cohort_month = F.min("sales_month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        _aggregate_customer_months(sales)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_between("sales_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cumulative_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cumulative_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def compute_monthly_customer_flow(sales: DataFrame) -> DataFrame:
    """Count the active, new, retained, returned and lapsed customers in each month."""
    customer_window = Window.partitionBy("customer_id").orderBy("sales_month")
    previous_month = add_months("sales_month", -1)
    next_month = add_months("sales_month", 1)
    active_status = (
        when(isnull("previous"), "new")
        .when(col("previous") == previous_month, "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~col("next").eqNullSafe(next_month), "lapsed")
    transitions = (
        _aggregate_customer_months(sales)
        .withColumns(
            {
                "previous": lag("sales_month").over(customer_window),
                "next": lead("sales_month").over(customer_window),
            }
        )
        .select(
            stack(
                lit(2), "sales_month", active_status, next_month, lapsed_status
            ).alias("sales_month", "move")
        )
        .dropna()
    )
    transition = col("move")
    return transitions.groupBy("sales_month").agg(
        count_if(transition != "lapsed").alias("active_customers"),
        *(
            count_if(transition == status).alias(f"{status}_customers")
            for status in ("new", "retained", "returned", "lapsed")
        ),
    )


def compute_purchase_intervals(
    sales: DataFrame, as_of: date, overdue_factor: int = 3
) -> DataFrame:
    """Summarize repeat customers' purchase gaps, flagging inactivity over `overdue_factor` times the median gap."""
    purchase_days = (
        exclude_guests(filter_before_date(sales, as_of))
        .select("customer_id", "transaction_date")
        .distinct()
    )
    previous_date = lag("transaction_date").over(
        Window.partitionBy("customer_id").orderBy("transaction_date")
    )
    return (
        purchase_days.withColumn("gap", datediff("transaction_date", previous_date))
        .dropna(subset="gap")
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).cast("int").alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            datediff(lit(as_of), F.max("transaction_date")).alias("days_since_last"),
        )
        .withColumn(
            "overdue", col("days_since_last") > overdue_factor * col("median_gap_days")
        )
    )


def count_active_customers(
    silver: RetailTables, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct customers over each trailing period of days, per region and day with sales.

    A customer is active from a purchase date until the period ends or their next purchase supersedes it.
    A running sum of these start and end events gives exact counts without exploding a row for every day.
    """
    purchase_date = col("transaction_date")
    next_purchase_date = lead(purchase_date).over(
        Window.partitionBy("customer_id", "region").orderBy(purchase_date)
    )
    purchase_counts = (
        with_region(exclude_guests(filter_dated(silver.transactions)), silver.stores)
        .select("customer_id", "region", purchase_date)
        .distinct()
        .withColumn(
            "pause",
            least(datediff(next_purchase_date, purchase_date), lit(max(periods))),
        )
        .groupBy("region", purchase_date, "pause")
        .count()
    )
    events = purchase_counts.withColumn("ends", explode(lit([0, *periods]))).withColumn(
        "transaction_date", date_add(purchase_date, least("ends", "pause"))
    )
    is_start = col("ends") == 0
    deltas = {
        f"active_{period}d": when(is_start, col("count")).when(
            col("ends") == period, -col("count")
        )
        for period in periods
    }
    daily_deltas = events.groupBy(purchase_date, "region").agg(
        F.max(is_start).alias("has_sales"),
        *(F.sum(delta).alias(name) for name, delta in deltas.items()),
    )
    cumulative_window = Window.partitionBy("region").orderBy(purchase_date)
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in deltas}
        )
        .filter("has_sales")
        .drop("has_sales")
    )


def _aggregate_customer_months(sales: DataFrame) -> DataFrame:
    by_customer_month = exclude_guests(filter_dated(sales)).groupBy(
        "customer_id", sales_month()
    )
    return by_customer_month.agg(sum_or_zero("net_amount").alias("revenue"))
