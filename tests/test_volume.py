"""Tests that use Spark metrics and query plans to check how many rows the jobs shuffle, sort and write."""

from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

from pyspark.sql.functions import isnull

from tests.support import (
    NO_BROADCAST,
    create_bronze_tables,
    get_final_plan,
    create_df,
    sale,
    create_silver_tables,
    parse_utc,
    values,
)
from tillhouse.jobs.silver import run_silver
from tillhouse.operators import joins
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.silver import get_latest_versions, get_quarantined_rows
from tillhouse.quality import sales as audits
from tillhouse.reports.trade import build_sales_cube
from tillhouse.session import scoped_settings
from tillhouse.sources.scratch import materialize
from tillhouse.streaming import visits
from tillhouse.streaming.feed import deduplicate_deliveries
from tillhouse.streaming.running import replay
from tillhouse.streaming.silver import maintain_silver
from tillhouse.upkeep import erasure

SALES = [sale(f"T{i}", customer_id=f"C{i}") for i in range(1000)]


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        elif node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def spy_on_shuffles(target, attribute, shuffle_counts):
    """Patch a function or method to record the shuffle row counts of its first argument in `shuffle_counts`."""
    original = getattr(target, attribute)

    def wrapper(df, *args, **kwargs):
        shuffle_counts.extend(get_shuffle_row_counts(df))
        return original(df, *args, **kwargs)

    return patch.object(target, attribute, wrapper)


def test_deduplication_does_not_shuffle_unique_sales(spark):
    sales_df = create_df(
        spark, [*SALES, SALES[0], sale("T1", "2025-04-01", quantity=0)]
    )
    with scoped_settings(spark, NO_BROADCAST):
        latest_df = get_latest_versions(sales_df)
        assert sum(get_shuffle_row_counts(latest_df)) < 50
    assert values(latest_df) == values(
        latest_per_key(sales_df, ["transaction_id"], "ingestion_ts")
    )


def test_silver_stage_does_not_materialize_clean_sales(spark, lake):
    bronze = create_bronze_tables(
        spark,
        [
            *SALES,
            sale("T1", "2025-04-01", quantity=0),
            sale("away", store_id="S9"),
            sale(None),
        ],
    )
    materialized_counts = []
    with scoped_settings(spark, NO_BROADCAST):
        with patch(
            "tillhouse.sources.scratch.Scratch.keep",
            lambda _, df, *args: materialized_counts.append(df.count()) or df,
        ):
            counts = run_silver(bronze, lake.silver, date(2025, 4, 2))
    assert sum(materialized_counts) < 50
    assert [
        counts[f"{category}_count"]
        for category in ("clean", "quarantined", "orphan", "duplicate")
    ] == [999, 2, 1, 1]


def test_merge_does_not_shuffle_unchanged_rows_by_key(spark, lake):
    table, shuffle_counts = lake.silver.products, []
    table.overwrite(
        create_df(
            spark, [(None,), *((f"P{i}",) for i in range(999))], "product_id string"
        )
    )
    with scoped_settings(spark, NO_BROADCAST), spy_on_shuffles(
        table, "_update", shuffle_counts
    ):
        table.merge(
            create_df(spark, [("P1",), (None,), ("new",)], "product_id string"),
            ["product_id"],
        )
    assert sum(shuffle_counts) < 50
    assert table.read().count() == table.read().distinct().count() == 1001


def test_key_set_too_large_for_filter_is_pruned_to_matching_keys(spark):
    df = spark.range(1000)
    keys_df = spark.range(995, 3000)
    with scoped_settings(spark, NO_BROADCAST), patch.object(
        joins, "_SELECTIVE_KEYS", 10
    ):
        unmatched_df = joins.sparse_join(df, keys_df, ["id"], "left_anti")
        assert sum(get_shuffle_row_counts(unmatched_df)) < 50
        assert values(unmatched_df) == Counter(range(995))
        assert values(joins.semi_join_keys(df, keys_df)) == Counter(range(995, 1000))


def test_replay_writes_batches_without_shuffle(spark, lake):
    batches = [
        create_df(spark, SALES),
        create_df(spark, []),
        create_df(spark, SALES[:5]),
    ]
    shuffle_counts = []
    with spy_on_shuffles(lake.bronze.replayed, "_write", shuffle_counts):
        replay(
            batches,
            lake.bronze.replayed,
            lambda sales_df: deduplicate_deliveries(
                sales_df, lake.live.distinct_records
            ),
        )
    assert not shuffle_counts
    assert lake.live.distinct_records.read().count() == len(SALES)


def test_silver_stream_tracks_voided_sales_without_state_store(spark, lake):
    def build_job(sales_df):
        return maintain_silver(
            create_bronze_tables(spark, [])._replace(transactions=sales_df), lake.silver
        )

    batches = [sale("T1", "2025-04-01", quantity=0), *SALES[2:9]], [
        *SALES,
        sale("T2", "2025-04-01", quantity=7),
    ]
    with scoped_settings(spark, NO_BROADCAST):
        replay(
            [create_df(spark, rows) for rows in batches],
            lake.bronze.replayed,
            build_job,
        )
    assert not lake.silver.folder.matching("*.checkpoint/state")
    assert values(lake.silver.transactions.read()) == values(
        create_silver_tables(spark, sum(batches, [])).transactions
    )
    assert values(lake.silver.current_quarantine.read(), "transaction_id") == Counter(
        ["T1"]
    )


def test_sessionization_shuffles_once_and_hot_key_handling_gives_same_visits(spark):
    rows = [
        (f"C{min(i, 500)}", "S1", f"T{i}", parse_utc("2025-03-01")) for i in range(600)
    ]
    purchases_df = create_df(
        spark,
        rows,
        "customer_id string, store_id string, transaction_id string, sale_time timestamp",
    )
    baseline_df = visits._sessionize_purchases(purchases_df, timedelta(minutes=30))
    assert sum(get_shuffle_row_counts(baseline_df)) == len(rows)
    with patch.object(visits, "_BUSY_LANE", 50):
        assert values(
            visits._sessionize_purchases(purchases_df, timedelta(minutes=30))
        ) == values(baseline_df)


def test_cube_partition_count_scales_with_input_size(spark):
    with patch.object(joins, "_MAX_TASK_ROWS", 400):
        cube_df = build_sales_cube(create_silver_tables(spark, SALES))
    assert ", 20), REPARTITION_BY_NUM" in get_final_plan(cube_df)
    assert values(cube_df, "transaction_count", "unique_customers") == {(1000, 1000): 8}


def test_erasure_does_not_shuffle_sales_of_other_customers(spark, lake):
    table = lake.live.distinct_records
    shuffle_counts = []
    table.overwrite(create_df(spark, SALES))
    with scoped_settings(spark, NO_BROADCAST), spy_on_shuffles(
        table, "overwrite", shuffle_counts
    ):
        assert (
            erasure._erase_from_table(
                table, create_df(spark, [("C7",)], "customer_id string"), None
            )
            == 1
        )
    assert sum(shuffle_counts) < 50
    assert values(table.read().select(isnull("customer_id"))) == {True: 1, False: 999}


def test_double_charge_audit_shuffles_only_hashes_of_unique_sales(spark):
    sales_df = materialize(
        create_silver_tables(
            spark, [*SALES, sale("again", customer_id="C7")]
        ).transactions
    )
    shuffle_counts = []
    with scoped_settings(spark, NO_BROADCAST), spy_on_shuffles(
        audits, "materialize", shuffle_counts
    ):
        assert values(
            audits.find_double_charges(sales_df), "transaction_id"
        ) == Counter(["again"])
    assert sum(shuffle_counts) < len(SALES) + 50


def test_quarantine_sorts_only_duplicate_ids_and_cleaning_sorts_them_once(spark):
    sales = [
        *SALES,
        sale("T1", "2025-04-01", quantity=0),
        sale("once", quantity=0),
        sale(None),
    ]
    with scoped_settings(spark, NO_BROADCAST):
        quarantined_df = get_quarantined_rows(create_df(spark, sales))
        clean_df = create_silver_tables(spark, sales).transactions
        assert sum(get_shuffle_row_counts(quarantined_df)) < 50
        assert (
            clean_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("windowspecdefinition(transaction_id")
            == 1
        )
    assert values(quarantined_df, "transaction_id") == Counter(["T1", "once", None])


def test_silver_stage_computes_amounts_after_rebalancing_by_date(spark, lake):
    table = lake.silver.transactions
    original_write, plans = table._write, []

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df, *args)

    with patch.object(table, "_write", capture_plan_and_write):
        run_silver(create_bronze_tables(spark, SALES), lake.silver, date(2025, 4, 2))
    after_shuffle, before_shuffle = plans[0].split("RebalancePartitions", 1)
    assert "net_amount" in after_shuffle and "_amount" not in before_shuffle
    assert values(table.read()) == values(
        create_silver_tables(spark, SALES).transactions
    )
