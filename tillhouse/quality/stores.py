"""Store-level data quality audits: late-arriving data, sales gaps and revenue anomalies.

Sales are first aggregated to one row per store and day, or per store and delay, so every window partition
is bounded by the number of calendar days regardless of a store's sales volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    weekday,
    when,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.once import prevent_inlining
from tillhouse.functions.times import parse_date, utc_date
from tillhouse.operators.ranking import get_ordering_columns
from tillhouse.plans.gold import filter_dated
from tillhouse.plans.silver import (
    build_clean_sales,
    get_current_products,
    filter_non_null_id,
)
from tillhouse.schemas import RetailTables


def compute_arrival_delays(bronze: RetailTables) -> DataFrame:
    """Summarize, per store, the delay in days between a sale and the first ingestion of any version of it."""
    version_struct = struct(
        *get_ordering_columns(bronze.transactions, ["transaction_id"], "ingestion_ts")
    )
    latest_versions = (
        filter_non_null_id(bronze.transactions)
        .groupBy("transaction_id")
        .agg(
            F.max(version_struct).alias("latest"),
            F.min("ingestion_ts").alias("first_load"),
        )
        .select("transaction_id", "latest.*", "first_load")
    )
    sales = filter_dated(
        build_clean_sales(
            latest_versions, get_current_products(bronze.products), bronze.stores
        )
    )
    delay_histogram = sales.groupBy(
        "store_id", datediff(utc_date("first_load"), "transaction_date").alias("delay")
    ).agg(count("*").alias("sales"), F.sum("net_amount").alias("revenue"))

    store_window = Window.partitionBy("store_id")
    delay = col("delay")
    covers_p99 = 100 * F.sum("sales").over(store_window.orderBy(delay)) >= 99 * F.sum(
        "sales"
    ).over(store_window)
    return (
        delay_histogram.withColumn("covers_p99", covers_p99)
        .groupBy("store_id")
        .agg(
            F.sum("sales").alias("transaction_count"),
            sum_or_zero(when(delay > 1, col("sales"))).alias("late_count"),
            sum_or_zero(when(delay < 0, col("sales"))).alias("future_count"),
            F.min(when(col("covers_p99"), delay)).alias("p99_delay_days"),
            F.max(delay).alias("max_delay_days"),
            sum_or_zero(when(delay > 1, col("revenue"))).alias("late_revenue"),
        )
    )


def find_sales_gaps(
    silver: RetailTables, start_date: date, end_date: date
) -> DataFrame:
    """Find the date ranges between `start_date` and `end_date` in which an open store had no sales.

    A gap lies between two successive days with sales. Sentinel dates are added on the day before a store is
    first expected to report and the day after `end_date`, so leading and trailing gaps are also detected.
    """
    expected_from = greatest(parse_date(col("opened_date")), lit(start_date))
    stores = silver.stores.dropna(subset="store_id").select(
        "store_id", expected_from.alias("expected_from")
    )
    stores = stores.filter(col("expected_from") <= lit(end_date))
    sales_days = (
        silver.transactions.select("store_id", col("transaction_date").alias("day"))
        .distinct()
        .join(stores, "store_id")
        .filter(col("day").between(col("expected_from"), lit(end_date)))
    )
    sentinels = stores.select(
        "store_id",
        explode(array(date_sub("expected_from", 1), date_add(lit(end_date), 1))),
    )
    previous_day = lag("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = (
        sales_days.drop("expected_from")
        .union(sentinels)
        .select(
            "store_id",
            date_add(previous_day, 1).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
            (datediff("day", previous_day) - 1).alias("gap_days"),
        )
    )
    return gaps.filter(col("gap_days") > 0).withColumn(
        "ongoing", col("gap_end") == lit(end_date)
    )


def detect_revenue_anomalies(
    daily_sales: DataFrame,
    lookback_weeks: int = 13,
    min_days: int = 8,
    threshold: int = 8,
) -> DataFrame:
    """Return store-days with revenue over `threshold` median absolute deviations (MAD) from the baseline median.

    The baseline is the store's revenue on the same weekday in the previous `lookback_weeks` weeks, and needs
    at least `min_days` days with revenue. Medians are computed in whole cents, because a double represents
    the resulting halves and quarters exactly.
    """
    weekday_window = Window.partitionBy(
        "store_id", weekday("transaction_date")
    ).orderBy(unix_date("transaction_date"))
    median, mad = col("usual"), col("spread")
    deviation = col("cents") - median
    abs_deviations = transform("baseline", lambda cents: F.abs(cents - median))
    return (
        daily_sales.dropna(subset=["transaction_date", "net_revenue"])
        .withColumn("cents", (col("net_revenue") * 100).cast("double"))
        .withColumn(
            "baseline",
            collect_list("cents").over(
                weekday_window.rangeBetween(-7 * lookback_weeks, -7)
            ),
        )
        .filter(size("baseline") >= min_days)
        .withColumn("baseline", prevent_inlining(sort_array("baseline")))
        .withColumn("usual", _sorted_array_median("baseline"))
        .withColumn("distances", prevent_inlining(sort_array(abs_deviations)))
        .withColumn("spread", _sorted_array_median("distances"))
        .filter((mad > 0) & (F.abs(deviation) > threshold * mad))
        .select(
            "transaction_date",
            "store_id",
            "net_revenue",
            size("baseline").alias("baseline_days"),
            (median / 100).alias("baseline_median"),
            (mad / 100).alias("baseline_mad"),
            (deviation / mad).alias("score"),
        )
    )


def _sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array column."""
    lower, upper = (
        get(array_col, shiftright(size(array_col) - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2
