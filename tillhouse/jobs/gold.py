"""Gold stage: build the marts from the silver tables and check their freshness."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tillhouse.functions.money import sum_or_zero
from tillhouse.plans.gold import (
    MARTS,
    check_previous_day,
    aggregate_customer_metrics,
    sales_month,
)
from tillhouse.schemas import RetailTables
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import GoldLayer
from tillhouse.sources.scratch import materialize


def run_gold(
    silver: RetailTables, gold: GoldLayer, marts: Iterable[str] = MARTS
) -> dict[str, dict]:
    """Overwrite the marts from one silver snapshot and return each mart's `row_count` and `total_revenue`."""

    def build_mart(name: str) -> dict:
        if name == "customer_summary" and gold.customer_months.exists():
            gold.customer_months.overwrite(
                aggregate_customer_metrics(silver.transactions, sales_month())
            )
        mart_df = MARTS[name](silver)
        revenue_col = (
            "net_revenue" if "net_revenue" in mart_df.columns else "lifetime_value"
        )
        return gold.marts[name].overwrite(
            mart_df, total_revenue=sum_or_zero(revenue_col)
        )

    return run_concurrently(
        gold.folder.spark, {name: partial(build_mart, name) for name in marts}
    )


def run_freshness_check(gold: GoldLayer, run_dates: Collection[date]) -> DataFrame:
    """Check that the daily store sales mart has data for the day before each run date.

    Each failing date gets one row in the alerts table, which is removed once the check passes.
    """
    checks_df = materialize(
        check_previous_day(gold.marts["daily_store_sales"].read(), run_dates)
    )
    message = concat(lit("no store sales for "), col("checked_date").cast("string"))
    alerts_df = checks_df.filter(~col("passed")).select(
        "run_date", "checked_date", message.alias("message")
    )
    gold.alerts.replace_where("run_date", run_dates, alerts_df)
    return checks_df


def record_alert(gold: GoldLayer, run_date: date, message: str) -> None:
    """Record an alert for a failed run. The next freshness check for that date replaces it."""
    alert_df = gold.folder.spark.range(1).select(
        lit(None).cast("date").alias("checked_date"), lit(message).alias("message")
    )
    gold.alerts.recover()
    gold.alerts.replace_partition(run_date, alert_df)
