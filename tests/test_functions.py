"""Test money, time and CSV functions against Python's decimal, datetime and csv modules."""

import csv
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType

from tests.support import create_df, collect_by_key, parse_utc
from tillhouse.functions.cells import header_names, split_cells, try_cast_cell
from tillhouse.functions.money import MONEY, finite_or_null, mean_amount, net_amount
from tillhouse.functions.times import (
    list_days_between,
    in_utc,
    parse_date,
    parse_sale_time,
    utc_date,
)
from tillhouse.session import scoped_settings


def evaluate_on_texts(spark, function, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(
        zip(
            *df.withColumn("result", function(col("text")))
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def reference_net_amount(quantity, price, discount):
    if None in (quantity, price, discount):
        return None
    with localcontext(prec=60):
        return (Decimal(repr(price)) * quantity * (100 - discount) / 100).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_net_amount_matches_decimal_reference(spark):
    rng = Random(1)
    prices = [None, 0.0, 1.005, 2.675, -2.675, 0.1 + 0.2, 1e-7, 123456789012.345]
    prices += [
        round(rng.uniform(-50, 500), rng.choice([2, 3, 4, 9])) for _ in range(200)
    ]
    cases = list(
        product([None, 1, 3, 2**31 - 1], prices, [None, 0, 15, 50, 100, 150, -5])
    )
    df = create_df(
        spark,
        [(n, *case) for n, case in enumerate(cases)],
        "n int, q int, p double, d int",
    )
    actual = collect_by_key(
        df.withColumn("net", net_amount(df.q, df.p, df.d)), "n", "net"
    )
    assert actual == {n: reference_net_amount(*case) for n, case in enumerate(cases)}


def test_net_amount_handles_large_values_and_raises_on_overflow(spark):
    def compute_net(*inputs):
        df = create_df(spark, [inputs], "q int, p double, d int")
        return df.select(net_amount(df.q, df.p, df.d)).first()[0]

    assert compute_net(3, 1e18, 10) == Decimal("2.7e18") and compute_net(
        1, -9.5e25, 0
    ) == Decimal("-9.5e25")
    assert compute_net(1, 1e300, 100) == 0 and compute_net(1, 1e300, None) is None
    with pytest.raises(Exception, match="no amount can hold"):
        compute_net(2, 5e25, 0)


def test_non_finite_values_become_null(spark):
    actual = evaluate_on_texts(
        spark,
        lambda text: finite_or_null(text.cast("double")),
        ["NaN", "Infinity", "-Infinity", "-1.5"],
    )
    assert actual == {"NaN": None, "Infinity": None, "-Infinity": None, "-1.5": -1.5}


def test_mean_amount_rounds_half_up(spark):
    amounts_df = create_df(
        spark,
        [(Decimal("1.00"),), (Decimal("1.01"),), (None,)],
        f"amount {MONEY.simpleString()}",
    )
    assert amounts_df.select(mean_amount("amount").cast("decimal(10,2)")).first()[
        0
    ] == Decimal("1.01")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_sale_time_uses_utc_regardless_of_session_time_zone(spark, zone):
    valid_cases = {
        "2025-03-09T02:30:00": parse_utc("2025-03-09T02:30:00"),
        "2025-03-09 02:30:00.250": parse_utc("2025-03-09T02:30:00.250"),
        "2025-03-09T02:30:00Z": parse_utc("2025-03-09T02:30:00"),
        "2025-03-09T02:30:00+05:30": parse_utc("2025-03-08T21:00:00"),
        "1969-12-31T23:59:59.5": parse_utc("1969-12-31T23:59:59.5"),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2025-03-09",
        "09/03/2025 02:30:00",
        "2025-02-30T10:00:00",
        "2025-03-09T02:30:00\n",
    ]
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_on_texts(
            spark, parse_sale_time, [*valid_cases, *invalid_inputs]
        ) == valid_cases | dict.fromkeys(invalid_inputs)
        dates = evaluate_on_texts(
            spark, lambda text: utc_date(parse_sale_time(text)), valid_cases
        )
    assert dates == {text: timestamp.date() for text, timestamp in valid_cases.items()}


def test_parse_date_returns_null_for_invalid_or_partial_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-2-1": None,
        "2025": None,
        "spring": None,
    }
    assert evaluate_on_texts(spark, parse_date, expected) == expected


def test_utc_conversion_and_date_ranges():
    assert in_utc(datetime(2026, 1, 1, 2)) == parse_utc("2026-01-01T02:00")
    assert in_utc(
        datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=5)))
    ).date() == date(2025, 12, 31)
    assert list_days_between(date(2025, 2, 28), date(2025, 3, 1)) == [
        date(2025, 2, 28),
        date(2025, 3, 1),
    ]
    with pytest.raises(ValueError, match="before it begins"):
        list_days_between(date(2025, 3, 2), date(2025, 3, 1))


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            IntegerType(),
            {
                "+7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "2.0": None,
                "two": None,
                "": None,
            },
        ),
        (
            DoubleType(),
            {
                "1e1": 10.0,
                ".5": 0.5,
                "-3": -3.0,
                "NaN": None,
                "1d": None,
                "12,50": None,
                "1.2.3": None,
            },
        ),
    ],
)
def test_try_cast_cell_returns_null_for_invalid_numbers(spark, kind, expected):
    assert (
        evaluate_on_texts(spark, lambda cell: try_cast_cell(cell, kind), expected)
        == expected
    )


def test_split_cells_matches_csv_reader(spark):
    lines = ["a", "a,,b,", ",,", '"a,b",c', '"say ""hi""", x ', '"",é', 'five",six']
    assert evaluate_on_texts(spark, split_cells, lines) == dict(
        zip(lines, csv.reader(lines))
    )


def test_header_names_are_lowercased_and_trimmed(spark):
    assert list(
        evaluate_on_texts(spark, header_names, [' Store_ID ,"REGION"']).values()
    ) == [["store_id", "region"]]
