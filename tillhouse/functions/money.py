"""Exact monetary arithmetic. Amounts are stored as decimals in the lake, so sums never depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    rint,
    try_add,
    try_divide,
    try_multiply,
    when,
)
from pyspark.sql.types import DecimalType

# Spark adds 10 digits of precision when summing, so sums of this type use the maximum precision of 38.
MONEY = DecimalType(28, 2)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def to_exact_decimal(price: Column) -> Column:
    """Cast a price to decimal as written (1.005, not its binary approximation). Returns null at 10^18 and above."""
    return price.try_cast(DecimalType(36, 18))


def net_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Compute quantity times price less the discount as an exact decimal, rounded half away from zero to cents.

    Casting a double to a decimal goes through a string and costs more than the rest of cleaning a row,
    so the fast path scales typical prices to whole ten-thousandths, which a double represents exactly.
    An amount of 10^26 or more fails the job, since a null would be silently excluded from every sum.
    """
    cents_multiplier = quantity.cast("long") * (100 - discount_pct.cast("long"))
    scaled_price = rint(unit_price * 10_000)
    amount_micros = scaled_price * cents_multiplier
    use_fast_path = (scaled_price / 10_000 == unit_price) & (
        F.abs(amount_micros) < 1e15
    )
    amount = amount_micros.cast("long").cast(DecimalType(15, 0)) * lit(
        Decimal("0.000001")
    )
    return when(use_fast_path, amount.cast(MONEY)).otherwise(
        _high_precision_amount(unit_price, cents_multiplier)
    )


def _high_precision_amount(unit_price: Column, cents_multiplier: Column) -> Column:
    """Compute the net amount for an arbitrary price.

    The integer and fractional parts are multiplied separately because a single product would exceed 38 digits.
    """
    price = to_exact_decimal(unit_price)
    factor = cents_multiplier.cast(DecimalType(19, 0))
    frac_part = coalesce(
        (price % 1).cast(DecimalType(18, 18)), lit(0).cast(DecimalType(18, 18))
    )
    int_part = coalesce(
        (price - frac_part).cast(DecimalType(38, 0)),
        unit_price.try_cast(DecimalType(38, 0)),
    )
    cents = try_add(try_multiply(int_part, factor), F.round(frac_part * factor))
    cents = cents.try_cast(DecimalType(MONEY.precision, 0))
    overflow_error = raise_error(
        concat(
            lit("no amount can hold a sale at the price "), unit_price.cast("string")
        )
    )
    amount = coalesce(
        (cents * lit(Decimal("0.01"))).cast(MONEY), when(factor == 0, 0), overflow_error
    )
    return when(finite_or_null(unit_price).isNotNull() & factor.isNotNull(), amount)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def mean_amount(amount: str) -> Column:
    """Average the amounts to the double nearest the exact mean, so half-cent means still round correctly."""
    return try_divide((F.sum(amount) * 100).cast("double"), count(amount) * 100)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null unless `denominator` is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output. Apply only after all aggregations and comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
