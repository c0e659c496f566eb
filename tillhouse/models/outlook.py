"""Churn and customer value models that predict behaviour in the days after a cutoff date.

Both models train on features computed one horizon before the cutoff, with labels taken from the horizon
that followed. The label window ends at the cutoff, so later sales cannot leak into training.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log1p,
    mean,
    var_pop,
    when,
    zeroifnull,
)

from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.ordered import running_totals
from tillhouse.plans.gold import filter_dated, filter_before_date, exclude_guests
from tillhouse.sources.scratch import materialize

# Cap daily spend at this multiple of the typical amount per sale; anything higher is treated as a data entry error.
_OUTLIER_FACTOR = 50

# Prior weight, in days, used to shrink a customer's mean daily spend towards the global mean.
_PRIOR_DAYS = 5

# Added to the observation period so that a new customer's single visit does not imply a daily purchase rate.
_WARMUP_DAYS = 30


@dataclass(frozen=True)
class ChurnModel:
    """Logistic regression that predicts churn (no purchase for `horizon` days) from recency and frequency features."""

    horizon: int
    weights: list[float]

    def predict(self, customer_days: DataFrame, cutoff: date) -> DataFrame:
        """Return each customer's `churn_probability` at the cutoff and the observed `churned` label."""
        return _build_customer_snapshot(customer_days, cutoff, self.horizon).select(
            "customer_id",
            "recency_days",
            _predict_probability(self.weights).alias("churn_probability"),
            (col("days_ahead") == 0).alias("churned"),
        )


@dataclass(frozen=True)
class ValueModel:
    """Predicts spend within `horizon` days as expected purchase days times spend per purchase day.

    The daily purchase probability comes from a logistic regression on recency and frequency features. It is
    trained on occasional buyers and would underestimate a house card that is used daily, so the customer's
    own recent purchase rate gets more weight as it approaches 1.
    """

    horizon: int
    weights: list[float]
    sale_limit: float
    usual_day_spend: float

    def predict(self, customer_days: DataFrame, cutoff: date) -> DataFrame:
        """Return each customer's `predicted_value` alongside their spend in the horizons before and after the cutoff."""
        daily_spend = (col("spend") + _PRIOR_DAYS * self.usual_day_spend) / (
            col("purchase_days") + _PRIOR_DAYS
        )
        rate = least(col("days_last_month") / 30, col("days_last_quarter") / 90)
        predicted = (
            self.horizon
            * (rate * rate + (1 - rate) * _predict_probability(self.weights))
            * daily_spend
        )
        return _build_customer_snapshot(
            customer_days, cutoff, self.horizon, self.sale_limit
        ).select(
            "customer_id",
            "previous_value",
            predicted.alias("predicted_value"),
            "actual_value",
        )


def aggregate_customer_days(sales: DataFrame) -> DataFrame:
    """Build the input for both models: `sales` count and `revenue` per customer and day, excluding guests."""
    grouped = exclude_guests(filter_dated(sales)).groupBy(
        "customer_id", "transaction_date"
    )
    return materialize(
        grouped.agg(
            F.count("*").alias("sales"), sum_or_zero("net_amount").alias("revenue")
        )
    )


def fit_churn(customer_days: DataFrame, cutoff: date, horizon: int = 90) -> ChurnModel:
    """Fit the churn model on data before the cutoff."""
    train_df = _build_customer_snapshot(
        filter_before_date(customer_days, cutoff), cutoff - timedelta(horizon), horizon
    )
    return ChurnModel(
        horizon, _fit_logistic(train_df, (col("days_ahead") == 0).cast("double"))
    )


def fit_value(customer_days: DataFrame, cutoff: date, horizon: int = 90) -> ValueModel:
    """Fit the customer value model on data before the cutoff."""
    history = filter_before_date(customer_days, cutoff)
    geometric_mean_sale = exp(mean(F.log(col("revenue").cast("double") / col("sales"))))
    sale_limit = (
        _OUTLIER_FACTOR * history.select(zeroifnull(geometric_mean_sale)).first()[0]
    )
    mean_daily_spend = history.select(
        zeroifnull(mean(_capped_spend(sale_limit)))
    ).first()[0]
    train_df = _build_customer_snapshot(history, cutoff - timedelta(horizon), horizon)
    return ValueModel(
        horizon,
        _fit_logistic(train_df, col("days_ahead") / horizon),
        sale_limit,
        mean_daily_spend,
    )


def evaluate_churn(predictions: DataFrame) -> dict:
    """Compute ROC AUC and mean squared error, with recency and the overall churn rate as their respective baselines."""
    label = col("churned").cast("int")
    errors = predictions.agg(
        mean((col("churn_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("churn_rate_squared_error"),
    )
    scores = (
        predictions.unpivot(
            "churned", ["churn_probability", "recency_days"], "predictor", "score"
        )
        .groupBy("predictor", "score")
        .agg(
            F.sum(label).cast("double").alias("gone"), F.sum(1 - label).alias("stayed")
        )
    )
    negatives_below = col("stayed_through") - col("stayed") / 2
    auc_df = (
        running_totals(scores, ["predictor"], ["score"], stayed_through=col("stayed"))
        .groupBy("predictor")
        .agg(
            safe_divide(
                F.sum(col("gone") * negatives_below), F.sum("gone") * F.sum("stayed")
            )
        )
    )
    return {
        **errors.first().asDict(),
        **{f"{predictor}_roc_area": auc for predictor, auc in auc_df.collect()},
    }


def evaluate_value(predictions: DataFrame) -> dict:
    """Compute total absolute error for the model and a previous-spend baseline, plus predicted and actual totals."""
    predicted, previous, actual = (
        col(name).cast("double")
        for name in ("predicted_value", "previous_value", "actual_value")
    )
    metrics = predictions.agg(
        F.sum(F.abs(predicted - actual)).alias("absolute_error"),
        F.sum(F.abs(previous - actual)).alias("previous_value_absolute_error"),
        F.sum(predicted).alias("predicted_total"),
        F.sum(actual).alias("actual_total"),
    )
    return metrics.first().asDict()


def _build_customer_snapshot(
    customer_days: DataFrame, cutoff: date, horizon: int, sale_limit: float = 0.0
) -> DataFrame:
    """Aggregate each customer seen before the cutoff into history metrics and `days_ahead`/`actual_value` labels."""
    age = col("age")
    before_cutoff = age > 0
    in_horizon = age.between(1 - horizon, 0)
    by_customer = customer_days.withColumn(
        "age", datediff(lit(cutoff), "transaction_date")
    ).groupBy("customer_id")
    return by_customer.agg(
        F.min(when(before_cutoff, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        count_if(before_cutoff).alias("purchase_days"),
        count_if(age.between(1, 30)).alias("days_last_month"),
        count_if(age.between(1, 90)).alias("days_last_quarter"),
        F.sum(when(before_cutoff, _capped_spend(sale_limit))).alias("spend"),
        sum_or_zero(when(age.between(1, horizon), col("revenue"))).alias(
            "previous_value"
        ),
        count_if(in_horizon).alias("days_ahead"),
        sum_or_zero(when(in_horizon, col("revenue"))).alias("actual_value"),
    ).dropna(subset="recency_days")


def _capped_spend(sale_limit: float) -> Column:
    return least(
        greatest(col("revenue").cast("double"), lit(0.0)), col("sales") * sale_limit
    )


def _build_features() -> list[Column]:
    """Build the feature columns. Durations are capped so that a POS clock that is years off counts as at most a year."""
    recency = least("recency_days", lit(180))
    tenure = least("tenure_days", lit(365))
    active_days = greatest(tenure - col("recency_days"), lit(0))
    missed_visits = recency * col("purchase_days") / (active_days + _WARMUP_DAYS)
    return [
        log1p(recency),
        F.log(col("purchase_days") / (tenure + _WARMUP_DAYS)),
        log1p("days_last_month"),
        log1p("days_last_quarter"),
        log1p(missed_visits),
        least(missed_visits, lit(10.0)),
    ]


def _predict_probability(weights: list[float]) -> Column:
    log_odds = sum(
        weight * feature
        for weight, feature in zip(weights, [lit(1.0), *_build_features()])
    )
    return 1 / (1 + exp(-log_odds))


def _fit_logistic(customers: DataFrame, label: Column) -> list[float]:
    """Return the intercept and the coefficients for `_build_features`, or only an intercept if the label is constant."""
    train_df = materialize(
        customers.select(
            array(*_build_features()).alias("rhythm"), label.alias("label")
        )
    )
    count, label_sum, has_variance = train_df.select(
        F.count("*"), sum_or_zero("label"), F.min("label") < F.max("label")
    ).first()
    if not has_variance:
        return [log((label_sum + 0.5) / (count - label_sum + 0.5))]
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-4)
    model = regression.fit(train_df.withColumn("features", array_to_vector("rhythm")))
    return [model.intercept, *model.coefficients.toArray().tolist()]
