"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests.awkward import build_edge_case_tables
from tests.support import (
    get_final_plan,
    run_sql,
    sale,
    create_silver_tables,
    values,
    write_export,
)
from tillhouse.quality.queries import approx_heavy_keys, store_audit_sample
from tillhouse.quality.sales import sample_for_audit
from tillhouse.reports.queries import (
    approx_order_value_quantiles,
    approx_unique_customers,
)
from tillhouse.statements import load_statement


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "given":
        return data_dir
    return write_export(
        tmp_path_factory.mktemp("export"),
        **(build_edge_case_tables() if request.param == "awkward" else {}),
    )


@pytest.fixture(scope="module")
def sales(tables):
    return run_sql(tables, load_statement("described_sales")).to_pylist()


def group_by_keys(rows, *key_funcs):
    groups = defaultdict(list)
    for row in rows:
        for key_func in key_funcs:
            groups[key_func(row)].append(row)
    return groups


def test_approx_customer_counts_are_within_tolerance_at_every_grain(
    spark, tables, sales
):
    groups = group_by_keys(
        (row for row in sales if row["sales_month"]),
        lambda row: ("month_region", row["sales_month"], row["region"]),
        lambda row: ("month", row["sales_month"], None),
        lambda row: ("all", None, None),
    )
    groups.setdefault(("all", None, None), [])
    estimates = approx_unique_customers(spark, tables).collect()
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        assert row.transaction_count == len(groups[row[:3]])
        exact_count = len(
            {transaction["customer_id"] for transaction in groups[row[:3]]}
        )
        assert row.unique_customers == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, tables, sales):
    groups = group_by_keys(
        (row for row in sales if row["net_amount"] is not None),
        lambda row: row["category"],
    )
    estimates = approx_order_value_quantiles(spark, tables).collect()
    assert Counter(row.category for row in estimates) == Counter(groups.keys())
    for row in estimates:
        amounts = sorted(
            float(transaction["net_amount"]) for transaction in groups[row.category]
        )
        assert row.transaction_count == len(amounts)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in amounts
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts) - 1
            )
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts) + 1
            )


def test_finds_all_heavy_hitters_and_no_rare_keys(spark, tables):
    keys = run_sql(
        tables, "SELECT store_id, product_id, customer_id FROM pos_transactions"
    )
    exact_counts = Counter(
        (name, value) for name, column in keys.to_pydict().items() for value in column
    )
    heavy_hitters = {row[:2]: row for row in approx_heavy_keys(spark, tables).collect()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * keys.num_rows
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert (
            row.total_rows == keys.num_rows
            and exact_counts[key] >= 0.003 * keys.num_rows
        )
        assert row.estimated_rows == pytest.approx(
            exact_counts[key], abs=max(0.001 * keys.num_rows, 1)
        )


@pytest.mark.parametrize("query", [approx_order_value_quantiles, approx_heavy_keys])
def test_sketches_are_merged_per_bucket_before_final_merge(spark, data_dir, query):
    assert re.search(
        r"Exchange hashpartitioning\([^)]*lane#", get_final_plan(query(spark, data_dir))
    )


def test_audit_sample_is_stratified_weighted_and_uniform(spark, tables, sales):
    sales_by_store = group_by_keys(
        sorted(sales, key=lambda row: row["transaction_id"]),
        lambda row: row["store_id"],
    )
    percentile_ranks = {
        row["transaction_id"]: (n + 0.5) / len(rows)
        for rows in sales_by_store.values()
        for n, row in enumerate(rows)
    }
    sample = store_audit_sample(spark, tables).collect()
    assert len({row.transaction_id for row in sample}) == len(sample)
    assert Counter(row.store_id for row in sample) == {
        store_id: min(len(rows), 25) for store_id, rows in sales_by_store.items()
    }
    assert all(
        row.weight == max(len(sales_by_store[row.store_id]) / 25, 1) for row in sample
    )
    if sample:
        assert mean(
            percentile_ranks[row.transaction_id] for row in sample
        ) == pytest.approx(0.5, abs=1.5 / len(sample) ** 0.5)


def test_audit_sample_depends_on_seed_but_not_row_order(spark):
    rows = [sale(f"T{n}") for n in range(100)]
    original_df, reversed_df = (
        create_silver_tables(spark, ordered_rows).transactions
        for ordered_rows in (rows, rows[::-1])
    )
    assert values(sample_for_audit(original_df, 5, seed=1)) == values(
        sample_for_audit(reversed_df.repartition(3), 5, seed=1)
    )
    assert values(sample_for_audit(original_df, 5, seed=1)) != values(
        sample_for_audit(original_df, 5, seed=2)
    )
