"""Test the reports on synthetic boundary cases against hand-calculated results."""

from collections import Counter
from datetime import date

from pytest import approx

from tests.support import collect_by_key, sale, make_sales_on_days, store, values

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 1) for month in range(1, 6))


def make_basket_sales(**basket_counts):
    """Build basket sales. Each keyword lists one product ID per letter, and its value is the number of baskets."""
    return [
        row
        for product_ids, count in basket_counts.items()
        for basket_index in range(count)
        for product_id in product_ids
        for row in make_sales_on_days(
            MARCH, customer_id=f"{product_ids}{basket_index}", product_id=product_id
        )
    ]


def test_monthly_growth_requires_consecutive_months(ask):
    sales = make_sales_on_days(
        JANUARY, FEBRUARY, FEBRUARY, FEBRUARY, APRIL, product_id="unlisted"
    ) + make_sales_on_days(FEBRUARY)
    assert values(ask("category_monthly_growth", sales)) == Counter(
        [
            (JANUARY, None, 10.0, None, None, 1.0),
            (FEBRUARY, None, 30.0, 10.0, 2.0, 0.75),
            (FEBRUARY, "Toys", 10.0, None, None, 0.25),
            (APRIL, None, 10.0, None, None, 1.0),
        ]
    )


def test_top_products_returns_ten_per_region_and_breaks_ties_by_id(ask):
    sales = [
        row
        for product_id in "abcdefghijkk"
        for row in make_sales_on_days(MARCH, product_id=product_id, store_id="S2")
    ] + make_sales_on_days(MARCH)
    actual = values(
        ask("top_products_by_region", sales), "region", "position", "product_id"
    )
    assert actual == Counter(
        [
            ("North", 1, "P1"),
            *((None, *ranked_product) for ranked_product in enumerate("kabcdefghi", 1)),
        ]
    )


def test_abc_class_changes_when_preceding_revenue_share_reaches_80_or_95_percent(ask):
    revenues = {"a": 50, "b": 29.99, "c": 15.01, "d": 3, "e": 2, "f": -1}
    sales = [
        row
        for product_id, price in revenues.items()
        for row in make_sales_on_days(MARCH, product_id=product_id, unit_price=price)
    ]
    assert collect_by_key(
        ask("product_abc_classes", sales), "product_id", "abc_class"
    ) == dict(zip([*revenues, "P1"], "AAACCDD"))
    sales = [
        row
        for product_id, price in zip("abc", [80, 14.99, 5.01])
        for row in make_sales_on_days(MARCH, product_id=product_id, unit_price=price)
    ]
    assert collect_by_key(
        ask("product_abc_classes", sales, []), "product_id", "abc_class"
    ) == dict(zip("abc", "ABB"))


def test_discount_effect_regresses_units_on_discounts_from_0_to_100(ask):
    sales = [
        sale("T1"),
        sale("T2", discount_pct=100, quantity=6),
        sale("T3", discount_pct=101),
        sale("T4", discount_pct=-1),
    ]
    actual = {
        row[0]: row[1:]
        for row in values(ask("discount_effect", [*sales, sale("T5", product_id="P9")]))
    }
    assert actual == {
        "Toys": (2, 1, 70.0, 60.0, approx(0.05), approx(1.0)),
        None: (1, 0, 10.0, 0.0, None, None),
    }


def test_sales_cube_distinguishes_null_values_from_totals(ask):
    cube = {
        row[:6]: row[6:]
        for row in values(
            ask(
                "sales_cube", [sale("T1"), sale("T2", store_id="S2", discount_pct=None)]
            )
        )
    }
    assert len(cube) == 12
    assert cube[True, False, True, None, None, None] == (1, 1, None, 1)
    assert cube[True, True, True, None, None, None] == (2, 2, 10.0, 1)


def test_payment_methods_are_uppercased_and_trimmed(ask):
    sales = [
        row
        for method in (" chèque ", "CHÈQUE", "Chèque", None, " ")
        for row in make_sales_on_days(MARCH, payment_method=method)
    ]
    assert collect_by_key(ask("payment_mix", sales), "method", "transaction_share") == {
        "CHÈQUE": 0.6,
        "UNKNOWN": 0.4,
    }


def test_rolling_revenue_uses_7_and_28_day_windows_and_ties_share_rank(ask):
    prices = {
        "2025-02-10": 1000,
        "2025-02-11": 100,
        "2025-03-03": 20,
        "2025-03-04": 2,
        "2025-03-10": 1,
    }
    sales = [
        row
        for day, price in prices.items()
        for row in make_sales_on_days(day, unit_price=price)
    ]
    sales += make_sales_on_days(
        "2025-03-10", store_id="S2", unit_price=123
    ) + make_sales_on_days("2025-03-10", store_id="S3")
    report_df = ask(
        "store_rolling_revenue",
        sales,
        stores=[store(store_id, None) for store_id in ("S1", "S2", "S3")],
    )
    last_day_rows = values(
        report_df.filter("transaction_date = '2025-03-10'").drop(
            "transaction_date", "region"
        )
    )
    assert last_day_rows == Counter(
        [
            ("S1", 3.0, 123.0, 23.0, 1),
            ("S2", 123.0, 123.0, 123.0, 1),
            ("S3", 10.0, 10.0, 10.0, 3),
        ]
    )


def test_sales_use_store_region_as_of_transaction_time(ask):
    stores = [
        store("S1", None, loaded="2025-02-01"),
        store("S1", "South", loaded="2025-03-01T12:00:00"),
    ]
    sales = [
        *make_sales_on_days(JANUARY),
        sale("before", transaction_ts="2025-03-01T11:59:59"),
        sale("at the move"),
    ]
    actual = values(
        ask("region_sales_as_was", sales, stores=stores),
        "transaction_date",
        "region",
        "moved_count",
    )
    assert actual == Counter(
        [(JANUARY, None, 1), (MARCH, None, 1), (MARCH, "South", 0)]
    )


def test_baskets_exclude_guests_and_count_distinct_products(ask):
    sales = make_basket_sales(a=1, aa=1, abc=1, abcdeeeeee=1) + make_sales_on_days(
        MARCH, customer_id=None
    )
    assert values(ask("checkout_baskets", sales)) == Counter(
        [(MARCH, "S1", 4, 2.5, 40.0, 25.0)]
    )


def test_pair_affinity_requires_minimum_support_of_five_baskets(ask):
    actual = values(
        ask("product_pair_affinity", make_basket_sales(aab=5, ac=4, a=1, d=10))
    )
    assert actual == Counter([("a", "b", 5, 10, 5, 0.5, 1.0, 2.0)])


def test_affinity_link_requires_at_least_five_percent_confidence_in_both_directions(
    ask,
):
    report_df = ask(
        "product_affinity_groups", make_basket_sales(ab=5, bc=5, a=95, xy=5, x=96)
    )
    assert values(report_df) == Counter(
        [
            ("a", "a", 3, 1),
            ("b", "a", 3, 2),
            ("c", "a", 3, 1),
            ("x", "x", 1, 0),
            ("y", "y", 1, 0),
        ]
    )


def test_tied_customers_get_equal_rfm_scores(ask):
    purchase_dates = {
        "A": [JANUARY],
        "B": [JANUARY],
        "C": [MARCH],
        "D": [MARCH, JANUARY],
        "E": ["2025-12-31", "2026-01-01"],
    }
    sales = [
        row
        for customer in purchase_dates
        for row in make_sales_on_days(
            *purchase_dates[customer],
            customer_id=customer,
            unit_price=99 if customer == "A" else 10,
        )
    ]
    actual = collect_by_key(
        ask("customer_rfm_segments", sales), "customer_id", "segment"
    )
    assert actual == {"A": "115", "B": "111", "C": "311", "D": "354", "E": "511"}


def test_cohort_cumulative_value_carries_over_inactive_month(ask):
    actual = values(
        ask(
            "cohort_retention",
            make_sales_on_days("2025-01-31", MARCH)
            + make_sales_on_days(JANUARY, customer_id="C2"),
        )
    )
    assert actual == Counter(
        [(JANUARY, 0, 2, 2, 1.0, 20.0, 10.0), (JANUARY, 2, 2, 1, 0.5, 10.0, 15.0)]
    )


def test_customer_lapses_in_inactive_month_and_reactivates(ask):
    actual = {
        row[0]: row[1:]
        for row in values(
            ask("customer_monthly_flow", make_sales_on_days(JANUARY, FEBRUARY, APRIL))
        )
    }
    lapsed = (0, 0, 0, 0, 1)
    assert actual == {
        JANUARY: (1, 1, 0, 0, 0),
        FEBRUARY: (1, 0, 1, 0, 0),
        MARCH: lapsed,
        APRIL: (1, 0, 0, 1, 0),
        MAY: lapsed,
    }


def test_customer_is_overdue_only_beyond_three_times_median_interval(ask):
    sales = make_sales_on_days(
        "2025-12-22", "2025-12-23", "2025-12-23", "2025-12-26", "2026-01-01"
    )
    sales += make_sales_on_days(
        "2025-12-23", "2025-12-25", customer_id="C2"
    ) + make_sales_on_days(MARCH, MARCH, customer_id="C3")
    assert values(ask("repurchase_intervals", sales)) == Counter(
        [("C1", 3, 2.0, 3, 6, False), ("C2", 2, 2.0, 2, 7, True)]
    )


def test_rolling_active_customers_uses_7_and_30_day_windows(ask):
    days = ["2025-03-01", "2025-03-02", "2025-03-24", "2025-03-25", "2025-03-31"]
    sales = [
        row
        for day in days
        for row in make_sales_on_days(day, "2025-03-01", customer_id=day, store_id="S2")
    ]
    assert (date(2025, 3, 31), None, 1, 2, 4) in values(
        ask("rolling_active_customers", sales)
    )
