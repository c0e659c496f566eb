"""Test the query plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    create_bronze_tables,
    get_final_plan,
    sale,
)
from tillhouse.defaults import AS_OF
from tillhouse.jobs.silver import read_silver, run_silver
from tillhouse.plans.gold import (
    MARTS,
    category_performance,
    check_previous_day,
    aggregate_customer_metrics,
    filter_dated,
    sales_month,
)
from tillhouse.reports.queries import top_categories_30d
from tillhouse.session import scoped_settings
from tillhouse.sources.lake import open_lake
from tillhouse.sources.table import isin_null_safe


@pytest.fixture(scope="module")
def stored(spark):
    lake = open_lake(spark)
    run_silver(
        create_bronze_tables(
            spark, [sale("T1"), sale("T2", transaction_ts="2025-12-24T10:00:00")]
        ),
        lake.silver,
        AS_OF,
    )
    return lake.folder.path


def test_top_categories_report_prunes_partitions_and_columns(spark, stored):
    plan = get_final_plan(top_categories_30d(spark, stored))
    assert re.search(
        r"PartitionFilters: \[[^]]*transaction_date#\d+ >= 2025-12-02", plan
    )
    assert "ReadSchema: struct<product_id:string,net_amount:decimal(28,2)>" in plan


def test_date_filtered_refresh_prunes_partitions(spark, stored):
    dates = ["2025-12-24"]
    plan = get_final_plan(
        category_performance(read_silver(spark, stored)).filter(
            isin_null_safe("transaction_date", dates)
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*transaction_date#\d+ = 2025-12-24", plan
    )


def test_mart_built_from_bronze_shuffles_sales_once(spark, data_dir):
    plan = get_final_plan(category_performance(read_silver(spark, data_dir)))
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", plan)) == 1
    assert (
        "SortMergeJoin" not in plan
        and "source_file" not in plan
        and "Python" not in plan
    )


def test_non_broadcast_catalogue_join_returns_same_sales_and_deduplicates_once(
    spark, data_dir
):
    expected = read_silver(spark, data_dir).transactions.toArrow()
    with scoped_settings(spark, NO_BROADCAST):
        silver = read_silver(spark, data_dir)
        assert (
            get_final_plan(category_performance(silver)).count(
                "windowspecdefinition(transaction_id"
            )
            == 1
        )
        assert_same_rows(silver.transactions, expected)


def test_date_filter_does_not_reparse_timestamp(spark, data_dir):
    def count_rlike_expressions(df):
        return (
            df.select("transaction_date")
            ._jdf.queryExecution()
            .optimizedPlan()
            .toJSON()
            .count("RLike")
        )

    sales_df = read_silver(spark, data_dir).transactions
    assert (
        count_rlike_expressions(filter_dated(sales_df))
        == count_rlike_expressions(sales_df)
        > 0
    )


@pytest.mark.parametrize("mart", MARTS)
def test_marts_do_not_force_broadcast(spark, stored, mart):
    with scoped_settings(spark, NO_BROADCAST):
        assert "Broadcast" not in get_final_plan(
            MARTS[mart](read_silver(spark, stored))
        )


def test_freshness_check_reads_only_checked_partition(spark, stored):
    plan = get_final_plan(
        check_previous_day(
            read_silver(spark, stored).transactions, [date(2025, 12, 25)]
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*transaction_date#\d+ = 2025-12-24", plan
    )


def test_monthly_subtotals_prune_partitions(spark, stored):
    subtotals_df = aggregate_customer_metrics(
        read_silver(spark, stored).transactions, sales_month()
    )
    plan = get_final_plan(
        subtotals_df.filter(isin_null_safe("sales_month", ["2025-12-01"]))
    )
    assert re.search(r"PartitionFilters: \[[^]]*trunc\(transaction_date", plan)
