"""Boundary tests for the data quality audits, using synthetic rows and hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

from pytest import approx

from tests.support import (
    SALES_HEADER,
    make_landed_file,
    collect_by_key,
    product,
    sale,
    make_sales_on_days,
    store,
    parse_utc,
    values,
)


def test_product_history_adds_version_for_each_change_including_reverts(ask):
    prices = {
        "2025-01-01": 10.0,
        "2025-02-01": 10.0,
        "2025-03-01": None,
        "2025-04-01": 10.0,
    }
    history_df = ask(
        "product_history",
        products=[
            product("P1", unit_price=price, loaded=day) for day, price in prices.items()
        ],
    )
    assert collect_by_key(
        history_df, "version_no", "unit_price", "valid_from", "valid_to", "is_current"
    ) == {
        1: (10.0, parse_utc("2025-01-01"), parse_utc("2025-03-01"), False),
        2: (None, parse_utc("2025-03-01"), parse_utc("2025-04-01"), False),
        3: (10.0, parse_utc("2025-04-01"), None, True),
    }


def test_store_history_ignores_opened_date_change_but_tracks_region_becoming_null(ask):
    stores = [
        store("S1"),
        store("S1", opened_date="2021-01-01", loaded="2025-02-01"),
        store("S1", None, loaded="2025-03-01"),
    ]
    history = collect_by_key(
        ask("store_history", stores=stores), "version_no", "region", "valid_to"
    )
    assert history == {1: ("North", parse_utc("2025-03-01")), 2: (None, None)}


def test_header_check_assigns_first_matching_status(ask):
    expected = {
        "\n \n": ("empty", "", "", 0),
        f"\ufeff{SALES_HEADER.upper()}\nT1\n\nT2": ("ok", "", "", 2),
        SALES_HEADER.replace("customer_id", "till,x"): (
            "missing_columns",
            "customer_id",
            "till,x",
            0,
        ),
        f"{SALES_HEADER},quantity": ("extra_columns", "", "", 0),
        SALES_HEADER.replace("store_id,product_id", "product_id,store_id"): (
            "reordered",
            "",
            "",
            0,
        ),
    }
    result_df = ask(
        "file_header_check",
        files=[
            make_landed_file(f"transactions/_{n}.csv", text)
            for n, text in enumerate(expected)
        ],
    )
    assert values(result_df.drop("file_path")) == Counter(expected.values())


def test_classifies_duplicates_as_resent_corrected_or_conflict(ask):
    later_load_date = "2025-03-09"
    sales = [
        sale("once"),
        sale(None),
        sale(None),
        *[sale("same", customer_id=None)] * 2,
    ]
    sales += [
        sale("fixed"),
        sale("fixed", quantity=2),
        sale("fixed", later_load_date),
        sale("torn", later_load_date),
        sale("torn", later_load_date, quantity=2),
    ]
    actual = collect_by_key(
        ask("duplicate_delivery_audit", sales),
        "transaction_id",
        "deliveries",
        "distinct_payloads",
        "kind",
    )
    assert actual == {
        "same": (2, 1, "resent"),
        "fixed": (3, 2, "corrected"),
        "torn": (2, 2, "conflict"),
    }


def test_scorecard_counts_rule_violations_at_boundary_values(ask):
    sales = [sale("T", discount_pct=discount) for discount in (-1, 0, 100, 101, None)]
    sales += [
        sale(
            None,
            quantity=0,
            product_id="p1",
            unit_price=float("inf"),
            transaction_ts="2025-02-30T10:00:00",
        )
    ]
    sales += [sale("T", store_id=None, product_id=None), sale("T", store_id="S1 ")]
    assert values(ask("feed_quality_scorecard", sales).drop("load_date")) == Counter(
        [
            ("S1", 6, 1, 1, 0, 1, 0, 1, 3, 1),
            (None, 1, 0, 0, 1, 0, 0, 0, 0, 0),
            ("S1 ", 1, 0, 0, 0, 0, 1, 0, 0, 0),
        ]
    )


def test_profile_breaks_ties_by_code_point_and_excludes_infinity_from_min_max(ask):
    id_price_pairs = [("é😀", 2.0), ("Z", float("inf")), (None, -1.0), (None, 2.0)]
    sales = [
        sale(transaction_id, unit_price=price)
        for transaction_id, price in id_price_pairs
    ]
    profile = {row[0]: row[1:] for row in values(ask("bronze_column_profile", sales))}
    assert profile["transaction_id"] == (4, 2, 2, 1, "Z", 2, None, None)
    assert profile["unit_price"] == (4, 0, 3, 2, None, None, -1.0, 2.0)


def test_each_source_file_row_has_exactly_one_outcome(ask):
    sales = [
        sale("T1"),
        sale("T2"),
        sale(None),
        sale("T3", store_id="S9"),
        sale("T2", "2025-03-09", source_file="late.csv"),
    ]
    actual = values(ask("source_file_outcomes", sales))
    assert actual == Counter([("till.csv", 4, 1, 1, 1, 1), ("late.csv", 1, 1, 0, 0, 0)])


def test_restatement_reflects_voided_sales_and_store_reassignments(ask):
    sales = [
        sale("T1"),
        sale("T1", "2025-03-09", quantity=0),
        sale("T2"),
        sale("T2", "2025-03-09", store_id="S2", quantity=3),
    ]
    actual = values(ask("revenue_restatement", sales).drop("sales_month"))
    assert actual == Counter(
        [("S1", 2, 0, 20.0, 0.0, -20.0), ("S2", 0, 1, 0.0, 30.0, 30.0)]
    )


def test_unknown_store_is_matched_only_when_normalized_id_is_unambiguous(ask):
    sales = [
        sale(f"T{n}", store_id=store_id)
        for n, store_id in enumerate(["s1 ", "s1 ", "S2 ", "S9"])
    ]
    result_df = ask(
        "unknown_store_audit", sales, stores=[store("S1"), store("S2"), store("s2")]
    )
    assert collect_by_key(result_df, "store_id", "orphan_count", "likely_store_id") == {
        "s1 ": (2, "S1"),
        "S2 ": (1, None),
        "S9": (1, None),
    }


def test_dimension_conflict_requires_differing_rows_in_same_load(ask):
    products = [
        product("P1"),
        product("P1", None),
        product("P2"),
        product("P2"),
        product("P2", "Books", loaded="2025-02-01"),
    ]
    result_df = ask("dimension_conflict_audit", products=products)
    assert collect_by_key(result_df, "key_value", "variants", "disputed_columns") == {
        "P1": (2, "category")
    }


def test_flags_suspected_duplicate_within_sixty_seconds_of_matching_sale(ask):
    sale_times = {
        "A": "12:00:00",
        "B": "12:00:00",
        "C": "12:01:00",
        "D": "12:02:00.000001",
    }
    sales = [
        *(
            sale(transaction_id, transaction_ts=f"2025-03-01T{sale_time}")
            for transaction_id, sale_time in sale_times.items()
        ),
        sale("E", quantity=2),
    ]
    actual = collect_by_key(
        ask("suspected_double_rings", sales),
        "transaction_id",
        "previous_transaction_id",
        "gap_seconds",
    )
    assert actual == {"B": ("A", 0.0), "C": ("B", 60.0)}


def test_prices_are_backfilled_only_from_the_catalogue(ask):
    product_prices = [
        ("P1", None),
        ("P1", 3.0),
        ("P2", float("nan")),
        ("P3", 1.0),
        ("P9", 1.0),
    ]
    sales = [
        sale(f"T{n}", product_id=product_id, unit_price=price)
        for n, (product_id, price) in enumerate(product_prices)
    ]
    actual = values(
        ask(
            "price_backfill_audit",
            sales,
            [product("P1"), product("P2", unit_price=None), product("P3")],
        )
    )
    assert actual == Counter(
        [
            ("P1", True, 2, 1, 0, 10.0),
            ("P2", True, 1, 0, 1, 0.0),
            ("P9", False, 1, 0, 0, 0.0),
        ]
    )


def test_flags_price_more_than_ten_percent_from_list_price_at_sale_time(ask):
    products = [
        product("P1", unit_price=1.1),
        product("P1", unit_price=2.2, loaded="2025-03-01T12:00:01"),
    ]
    prices = {
        "at top": 1.21,
        "above": 1.2101,
        "at bottom": 0.99,
        "below": 0.9899,
        "filled": None,
    }
    sales = [
        sale(transaction_id, unit_price=price)
        for transaction_id, price in prices.items()
    ]
    sales += [
        sale("new price", unit_price=2.2, transaction_ts="2025-03-01T12:00:01"),
        *make_sales_on_days("2024-12-31"),
    ]
    actual = collect_by_key(
        ask("price_at_sale_check", sales, products),
        "transaction_id",
        "list_price",
        "backfilled",
    )
    assert actual == {
        "above": (1.1, False),
        "below": (1.1, False),
        "filled": (1.1, True),
    }


def test_late_arrival_threshold_is_two_days_and_p99_is_exact(ask):
    sales = [
        *make_sales_on_days("2025-03-01", times=96),
        *make_sales_on_days("2025-03-03"),
        *make_sales_on_days("2025-02-28"),
        *make_sales_on_days("2025-02-20"),
    ]
    sales += [sale("corrected", quantity=0), sale("corrected", "2025-06-01")]
    assert values(ask("late_arrival_report", sales)) == Counter(
        [("S1", 100, 2, 1, 2, 10, 20.0)]
    )


def test_sales_gaps_are_bounded_by_store_opening_and_period_end(ask):
    stores = [
        store("S1", opened_date="2025-03-02"),
        store("S2", opened_date="soon"),
        store("S3", opened_date="2025-03-08"),
    ]
    start_date = date(2025, 3, 1)
    end_date = date(2025, 3, 7)
    gaps_df = ask(
        "store_sales_gaps",
        make_sales_on_days("2025-03-03", "2025-03-07"),
        stores=stores,
        first=start_date,
        last=end_date,
    )
    actual = {
        (store_id, start.day, end.day, days, ongoing)
        for store_id, start, end, days, ongoing in values(gaps_df)
    }
    assert actual == {
        ("S1", 2, 2, 1, False),
        ("S1", 4, 6, 3, False),
        ("S2", 1, 7, 7, True),
    }


def test_anomaly_requires_eight_week_baseline_and_more_than_eight_deviations(ask):
    weekly_revenue = {
        "S1": [9, 11] * 4 + [18],
        "S2": [9, 11] * 4 + [18.01],
        "S3": [9, 11] * 3 + [10, 99],
    }
    days = [date(2025, 3, 1) + timedelta(weeks=week) for week in range(9)]
    sales = [
        row
        for store_id in weekly_revenue
        for day, price in zip(days, weekly_revenue[store_id])
        for row in make_sales_on_days(day, store_id=store_id, unit_price=price)
    ]
    anomalies_df = ask(
        "store_revenue_anomalies", sales, stores=list(map(store, weekly_revenue))
    )
    assert list(values(anomalies_df)) == [
        (days[8], "S2", 18.01, 8, 10.0, 1.0, approx(8.01))
    ]
