"""Forecast each store's daily revenue as its recent level multiplied by the chain-wide weekday seasonality.

A single store has too few sales to estimate its own seasonality, but enough to estimate a level. Both are fitted
on all days before the cutoff, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    median,
    pmod,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.money import safe_divide
from tillhouse.plans.gold import filter_before_date
from tillhouse.sources.scratch import materialize

_HALF_LIFE_DAYS = 14

# Cap daily revenue at this multiple of the store's median over days with sales; higher values are data entry errors.
_OUTLIER_FACTOR = 8


def fit_weekday_model(daily_sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit the model on the store mart before the cutoff, returning `forecast_revenue` per `store_id` and `weekday`."""
    history_df = materialize(
        _build_revenue_history(filter_before_date(daily_sales_df, cutoff), cutoff)
    )
    weight = 0.5 ** (datediff(lit(cutoff), "transaction_date") / _HALF_LIFE_DAYS)
    weighted_mean = zeroifnull(
        safe_divide(F.sum(weight * col("revenue")), F.sum(weight))
    )
    weekday_means = dict(history_df.groupBy("weekday").agg(weighted_mean).collect())
    seasonality = lit([weekday_means.get(weekday, 0.0) for weekday in range(7)])
    level = safe_divide(
        F.sum(weight * col("revenue")), F.sum(weight * seasonality[col("weekday")])
    )
    return (
        history_df.groupBy("store_id")
        .agg(zeroifnull(level).alias("level"))
        .select("*", posexplode(seasonality).alias("weekday", "usual"))
        .select(
            "store_id",
            "weekday",
            (col("level") * col("usual")).alias("forecast_revenue"),
        )
    )


def forecast_daily_revenue(
    model_df: DataFrame, daily_sales_df: DataFrame, cutoff: date, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast from the cutoff onward, alongside actuals and a seasonal naive baseline (the prior week repeated)."""
    first_forecast_date = date_add(
        lit(cutoff), pmod(col("weekday") - cutoff.weekday(), 7)
    )
    forecast_df = model_df.withColumn(
        "baseline_date", date_sub(first_forecast_date, 7)
    ).withColumn(
        "forecast_date",
        explode(
            array(
                *(
                    date_add(first_forecast_date, 7 * week)
                    for week in range(horizon_weeks)
                )
            )
        ),
    )
    revenue_to_date_col = {
        "baseline_revenue": "baseline_date",
        "actual_revenue": "forecast_date",
    }
    revenue_df = daily_sales_df.select(
        "store_id", "transaction_date", col("net_revenue").cast("double")
    )
    for revenue_col, date_col in revenue_to_date_col.items():
        forecast_df = forecast_df.join(
            revenue_df.toDF("store_id", date_col, revenue_col),
            ["store_id", date_col],
            "left",
        )
    return forecast_df.select(
        "store_id", "forecast_date", "forecast_revenue", *revenue_to_date_col
    ).fillna(0.0)


def evaluate_forecast(forecast_df: DataFrame) -> dict:
    """Return the total absolute errors of the forecast and baseline, plus total forecast and actual revenue."""
    actual = col("actual_revenue")
    metrics_df = forecast_df.agg(
        F.sum(F.abs(col("forecast_revenue") - actual)).alias("absolute_error"),
        F.sum(F.abs(col("baseline_revenue") - actual)).alias("baseline_absolute_error"),
        F.sum("forecast_revenue").alias("forecast_total"),
        F.sum(actual).alias("actual_total"),
    )
    return metrics_df.first().asDict()


def _build_revenue_history(daily_sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each store's capped daily `revenue` from its first sale until the cutoff, with 0 on days without sales."""
    training_dates = sequence("first_day", lit(cutoff - timedelta(1)))
    positive_revenue = when(col("net_revenue") > 0, col("net_revenue").cast("double"))
    revenue_cap = _OUTLIER_FACTOR * median(positive_revenue).over(
        Window.partitionBy("store_id")
    )
    return (
        daily_sales_df.groupBy("store_id")
        .agg(F.min("transaction_date").alias("first_day"))
        .withColumn("transaction_date", explode(training_dates))
        .join(daily_sales_df, ["store_id", "transaction_date"], "left")
        .select(
            "store_id",
            "transaction_date",
            F.weekday("transaction_date").alias("weekday"),
            least(zeroifnull(positive_revenue), revenue_cap).alias("revenue"),
        )
    )
