"""Tests that streaming results are independent of arrival order and that micro-batch retries are idempotent."""

from collections import Counter
from datetime import date, timedelta
from functools import partial
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    create_bronze_tables,
    crashing,
    list_data_files,
    create_df,
    collect_by_key,
    sale,
    make_sales_csv,
    create_silver_tables,
    parse_utc,
    values,
    write_raw,
)
from tillhouse.operators.sessions import sessionize
from tillhouse.plans.gold import daily_store_sales
from tillhouse.plans.silver import get_quarantined_rows
from tillhouse.streaming.bronze import ingest_files
from tillhouse.streaming.feed import (
    count_traffic,
    deduplicate_deliveries,
    monitor_reject_rates,
)
from tillhouse.streaming.queries import stream_bronze_ingest
from tillhouse.streaming.running import run_available_now, split_into_periods, replay
from tillhouse.streaming.silver import maintain_marts, maintain_silver
from tillhouse.streaming.visits import add_purchases, maintain_visits

ORIGINALS = [
    sale("kept"),
    sale("moved", store_id="S2"),
    sale("voided"),
    sale("mended", quantity=0),
    sale(None),
]
CORRECTIONS = [
    sale("kept"),
    sale("moved", "2025-04-01", transaction_ts="2025-03-05T09:00:00"),
    sale("voided", "2025-04-01", quantity=0),
    sale("mended", "2025-04-01", transaction_ts=None),
    sale(None),
]


def at(time_of_day):
    return {"transaction_ts": f"2025-03-01T{time_of_day}:00"}


@pytest.fixture
def feed(spark, lake):
    def replay_batches(job, *batches):
        replay([create_df(spark, rows) for rows in batches], lake.bronze.replayed, job)

    return replay_batches


def test_split_into_periods_preserves_row_count(spark):
    df = create_df(
        spark, [sale(f"T{day}", f"2025-03-{day:02}") for day in range(1, 11)]
    )
    assert [
        period_df.count() for period_df in split_into_periods(df, "ingestion_ts", 2)
    ] == [5, 5]
    assert (
        sum(
            period_df.count()
            for period_df in split_into_periods(df.limit(1), "ingestion_ts", 3)
        )
        == 1
    )


def test_ingest_loads_each_file_once_and_preserves_earlier_loads(lake):
    write_raw(
        lake,
        {
            f"transactions/date=2025-03-02/{name}.csv": make_sales_csv([sale(name)] * 2)
            for name in "ab"
        },
    )
    run_available_now(
        ingest_files(lake.raw, lake.bronze, parse_utc("2025-03-03"), files_per_batch=1)
    )
    files_before = list_data_files(lake.bronze.transactions)
    write_raw(
        lake, {"transactions/date=2025-01-01/late.csv": make_sales_csv([sale("late")])}
    )
    for _ in range(2):
        run_available_now(ingest_files(lake.raw, lake.bronze, parse_utc("2025-03-04")))
    ingested = values(
        lake.bronze.transactions.read(), "transaction_id", "ingestion_date"
    )
    assert ingested == {
        ("a", "2025-03-03"): 2,
        ("b", "2025-03-03"): 2,
        ("late", "2025-03-04"): 1,
    }
    assert files_before < list_data_files(lake.bronze.transactions)


@pytest.mark.parametrize(
    "batches",
    [(ORIGINALS, CORRECTIONS), (CORRECTIONS, ORIGINALS)],
    ids=["in order", "reversed"],
)
def test_silver_and_mart_match_full_refresh_after_each_batch(
    spark, lake, feed, batches
):
    dimensions = create_bronze_tables(spark, [])
    mart = lake.gold.marts["daily_store_sales"]

    def build_job(sales_df):
        return maintain_marts(
            dimensions._replace(transactions=sales_df), lake, ["daily_store_sales"]
        )

    feed(build_job, batches[0])
    assert values(mart.read()) == values(
        daily_store_sales(create_silver_tables(spark, batches[0]))
    )
    with crashing(mart, "replace_where", StreamingQueryException):
        feed(build_job, *batches)
    feed(build_job, *batches)

    expected = create_silver_tables(spark, ORIGINALS + CORRECTIONS)
    quarantined_df = get_quarantined_rows(create_df(spark, ORIGINALS + CORRECTIONS))
    assert values(lake.silver.transactions.read()) == values(expected.transactions)
    assert values(
        lake.silver.current_quarantine.read(), *quarantined_df.columns
    ) == values(quarantined_df)
    assert values(mart.read()) == values(daily_store_sales(expected))


def test_updating_id_with_many_versions_reads_only_old_and_new_partitions(
    spark, lake, feed
):
    days = [str(date(2025, 1, 1) + timedelta(offset)) for offset in range(201)]
    *earlier_versions, latest_version = [
        sale("placeholder", day, transaction_ts=f"{day}T12:00:00") for day in days
    ]

    def build_job(sales_df):
        return maintain_silver(
            create_bronze_tables(spark, [])._replace(transactions=sales_df), lake.silver
        )

    feed(build_job, earlier_versions)
    with patch.object(
        lake.silver.transactions, "read", wraps=lake.silver.transactions.read
    ) as read_spy:
        feed(build_job, earlier_versions, [latest_version])
    assert {day for call in read_spy.call_args_list for day in call.args[0]} == set(
        days[-2:]
    )
    assert values(lake.silver.transactions.read(), "ingestion_date") == Counter(
        days[-1:]
    )


def test_deduplication_drops_redeliveries_but_keeps_corrections_and_null_ids(
    lake, feed
):
    first_batch = [
        sale("T1", customer_id=None),
        sale("T1", customer_id=None),
        sale(None),
    ]
    second_batch = [
        sale("T1", "2026-01-01", customer_id=None),
        sale("T1", quantity=2),
        sale(None),
    ]
    feed(
        lambda sales_df: deduplicate_deliveries(sales_df, lake.live.distinct_records),
        first_batch,
        second_batch,
    )
    deduplicated = values(
        lake.live.distinct_records.read(), "transaction_id", "quantity"
    )
    assert deduplicated == {("T1", 1): 1, ("T1", 2): 1, (None, 1): 2}


def test_alert_clears_when_valid_rows_lower_reject_rate(lake, feed):
    alerts_table = lake.live.reject_rate_alerts
    invalid_rows = [sale("T1", quantity=0)] * 3
    feed(lambda sales_df: monitor_reject_rates(sales_df, alerts_table), invalid_rows)
    assert values(alerts_table.read()) == Counter([(date(2025, 3, 2), "S1", 3, 3, 1.0)])
    feed(
        lambda sales_df: monitor_reject_rates(sales_df, alerts_table),
        invalid_rows,
        [sale("T2")] * 27,
    )
    assert alerts_table.read().isEmpty()


def test_traffic_includes_late_sales_without_double_counting(lake, feed):
    traffic_table = lake.live.store_traffic
    batches = [sale("T1", **at("10:30")), sale("T2", **at("10:59"))], [
        sale("T1", **at("10:29"))
    ]
    feed(lambda sales_df: count_traffic(sales_df, traffic_table), batches[0])
    with crashing(traffic_table, "_record", StreamingQueryException):
        feed(lambda sales_df: count_traffic(sales_df, traffic_table), *batches)
    feed(lambda sales_df: count_traffic(sales_df, traffic_table), *batches)
    counts = collect_by_key(traffic_table.read(), "window_start", "transaction_count")
    assert {f"{start:%H:%M}": count for start, count in counts.items()} == {
        "09:30": 1,
        "10:00": 2,
        "10:30": 2,
    }


def test_late_purchase_merges_visits_across_month_boundary(lake, feed):
    timestamps = [
        "2025-03-31T23:10:00",
        "2025-03-31T23:40:00",
        "2025-04-01T00:40:00",
        "2025-04-01T01:10:01",
    ]
    initial_batch = [
        sale(f"T{i}", transaction_ts=ts) for i, ts in enumerate(timestamps)
    ]
    late_batch = [
        sale("link", transaction_ts="2025-04-01T00:10:00"),
        sale("guest", customer_id="GUEST"),
    ]
    build_job = partial(maintain_visits, live=lake.live)
    feed(build_job, initial_batch)
    assert lake.live.visits.read().count() == 3
    with crashing(lake.live.visits, "_clear", StreamingQueryException):
        feed(build_job, initial_batch, late_batch)
    feed(build_job, initial_batch, late_batch)
    visits = values(
        lake.live.visits.read(), "visit_start", "visit_end", "transaction_count"
    )
    assert visits == Counter(
        [
            (parse_utc(timestamps[0]), parse_utc(timestamps[2]), 4),
            (parse_utc(timestamps[3]), parse_utc(timestamps[3]), 1),
        ]
    )


def test_incremental_multi_day_visits_match_batch_sessionization(spark, lake):
    rng = Random(9)
    gap = timedelta(hours=9)
    start = parse_utc("2025-03-20")
    purchases = [
        (
            f"C{rng.randrange(6)}",
            "S1",
            f"T{rng.randrange(40)}",
            start + timedelta(hours=rng.randrange(600)),
        )
        for _ in range(500)
    ]
    schema = "customer_id string, store_id string, transaction_id string, sale_time timestamp"
    for batch in (purchases[:440], purchases[430:480], purchases[480:]):
        add_purchases(create_df(spark, batch, schema), lake.live, gap)
    expected_df = sessionize(
        create_df(spark, purchases, schema),
        ["customer_id", "store_id"],
        "sale_time",
        "transaction_id",
        gap,
    )
    assert values(lake.live.visits.read()) == values(expected_df)
