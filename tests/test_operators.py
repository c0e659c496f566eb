"""Test the generic operators against brute-force results on synthetic data with key skew."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise
from random import Random
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat

from tests.support import (
    NO_BROADCAST,
    get_final_plan,
    create_df,
    collect_by_key,
    parse_utc,
    values,
)
from tillhouse.operators import itemsets, joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import (
    fill_nulls_from,
    join_as_of,
    skew_safe_join,
    lookup_null_safe,
    semi_join_keys,
)
from tillhouse.operators.ranking import (
    earliest_per_key,
    latest_per_key,
    top_n_per_group,
)
from tillhouse.operators.sessions import sessionize
from tillhouse.session import scoped_settings
from tillhouse.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
START = parse_utc("2025-01-01")


def skewed_groups():
    """Return (place, amount) lists by key. The hot key and the null key each span several range partitions."""
    rng, groups = Random(3), defaultdict(list)
    for position in range(400):
        groups[rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(30)}"])].append(
            (position, rng.randrange(-5, 20))
        )
    return groups


def skewed_rows(spark):
    records = [(key, *row) for key, rows in skewed_groups().items() for row in rows]
    return create_df(spark, records, "key string, place int, amount int")


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    records = [
        ("a", "z", 1),
        ("a", "y", 1),
        ("a", None, 2),
        ("a", "b", 2),
        ("a", "b", 2),
        (None, "x", 1),
    ]
    df = create_df(spark, records, "key string, text string, version int").repartition(
        partitions
    )
    assert values(latest_per_key(df, ["key"], "version")) == Counter(
        [("a", "b", 2), (None, "x", 1)]
    )
    assert values(earliest_per_key(df, ["key"], "version")) == Counter(
        [("a", "z", 1), (None, "x", 1)]
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_final_plan(latest_per_key(skewed_rows(spark), ["key"], "place"))
    assert plan.index("Exchange hashpartitioning(key") < plan.index(
        "row_number(), 1, Partial"
    )


def test_skew_safe_join_splits_skewed_partition_without_broadcast(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id < 40000, 0, id) AS key", "xxhash64(id) AS load"
    )
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with scoped_settings(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in get_final_plan(
            skew_safe_join(skewed_df, lookup_df, "key").agg(
                F.max("load"), F.sum("count")
            )
        )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_fill_nulls_from_preserves_non_null_values(spark, session):
    df = create_df(
        spark,
        [("a", None), ("a", 1), ("b", None), (None, None)],
        "key string, price int",
    )
    lookup_df = create_df(spark, [("a", 7), (None, 9)], "key string, price int")
    with scoped_settings(spark, session):
        actual = values(fill_nulls_from(df, lookup_df, "key", "price"))
    assert actual == Counter([("a", 7), ("a", 1), ("b", None), (None, None)])


def test_null_safe_lookup_distinguishes_null_from_empty_string(spark):
    df = create_df(spark, [(None,), ("",)], "key string")
    lookup_df = create_df(spark, [(None, 1)], "key string, n int")
    assert collect_by_key(lookup_null_safe(df, lookup_df, ["key"]), "key", "n") == {
        None: 1,
        "": None,
    }


def test_as_of_join_matches_version_valid_at_event_time(spark):
    bounds = [None, *(START + timedelta(days) for days in (0, 1, 2, 200)), None]
    periods = [
        ("a", version, *period) for version, period in enumerate(pairwise(bounds))
    ] + [("b", 0, START, None)]
    versions_df = create_df(
        spark,
        periods,
        "key string, version int, valid_from timestamp, valid_to timestamp",
    )
    events = [
        (key, START + timedelta(hours=12 * step))
        for key in "abc"
        for step in range(-80, 450)
    ]
    joined_df = join_as_of(
        create_df(spark, [*events, ("a", None)], "key string, at timestamp"),
        versions_df,
        "key",
        "at",
    )
    assert values(joined_df, "key", "at", "version") == Counter(
        (key, event_time, version)
        for key, event_time in events
        for version_key, version, valid_from, valid_to in periods
        if key == version_key
        and (valid_from is None or valid_from <= event_time)
        and (valid_to is None or event_time < valid_to)
    )


def test_sessionize_splits_when_gap_is_exceeded_and_counts_distinct_members(spark):
    rng = Random(5)
    gap = timedelta(minutes=30)
    event_time = parse_utc("1969-12-30")
    sessions = [[(event_time, 0)]]
    for interval in rng.choices(
        [timedelta(0), gap / 7, gap, gap + timedelta(microseconds=1)],
        [3, 3, 2, 1],
        k=500,
    ):
        event_time += interval
        if interval > gap:
            sessions.append([])
        sessions[-1].append((event_time, rng.randrange(12)))
    events_df = create_df(
        spark,
        [("hot", *event) for session in sessions for event in session],
        "key string, at timestamp, member int",
    )
    expected = Counter(
        ("hot", session[0][0], session[-1][0], len({member for _, member in session}))
        for session in sessions
    )
    assert values(sessionize(events_df, ["key"], "at", "member", gap)) == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(2).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((250, leaf) for leaf in range(200, 250)),
        (2, 1),
        (1, 2),
        (7, 7),
    ]
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys(range(201, 251), 200)
        | {2: 1}
    )
    assert (
        collect_by_key(
            connected_components(create_df(spark, edges, "a int, b int")),
            "node",
            "root",
        )
        == expected
    )


@pytest.mark.parametrize(
    "block", [3, 128], ids=["some baskets large", "all baskets small"]
)
def test_frequent_itemsets_match_brute_force(spark, block):
    rng = Random(11)
    basket_items = [
        rng.choices("abcdefghijkl", k=rng.choice([1, 2, 3, 3, 5, 12]))
        for _ in range(40)
    ]
    line_items = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    baskets = Baskets(
        create_df(spark, line_items, "number int, name string"),
        ["number"],
        "name",
        min_count=4,
        block=block,
    )
    counts = Counter(
        itemset
        for items in basket_items
        for size in range(1, 13)
        for itemset in combinations(sorted(set(items)), size)
    )
    frequent_counts = {
        "".join(items): count for items, count in counts.items() if count >= 4
    }

    assert baskets.count == 40
    assert collect_by_key(baskets.item_counts, "item", "count") == {
        itemset[0]: n for itemset, n in counts.items() if len(itemset) == 1
    }
    pairs_df = baskets.frequent_pairs().withColumn("items", concat("a", "b"))
    assert collect_by_key(pairs_df, "items", "count") == {
        items: n for items, n in frequent_counts.items() if len(items) == 2
    }
    itemsets_df = baskets.frequent_sets().withColumn("items", array_join("items", ""))
    assert collect_by_key(itemsets_df, "items", "count") == {
        items: n for items, n in frequent_counts.items() if len(items) > 2
    }


def test_one_large_basket_does_not_materialize_all_small_basket_pairs(spark):
    rng, materialized_dfs = Random(5), []
    line_items = [
        (basket_id, f"I{item}")
        for basket_id in range(300)
        for item in rng.sample(range(400), 8)
    ]
    line_items += [(-1, f"I{item}") for item in range(30)]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    with patch.object(itemsets, "materialize", materialize_spy):
        baskets = Baskets(
            create_df(spark, line_items, "number int, name string"),
            ["number"],
            "name",
            min_count=5,
            block=10,
        )
        assert baskets.frequent_pairs().isEmpty()
    assert sum(df.count() for df in materialized_dfs if "a" in df.columns) < 10


def test_semi_join_prefilters_unmatched_rows_before_shuffle(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    with scoped_settings(spark, NO_BROADCAST), patch.object(
        joins, "lookup_null_safe", wraps=lookup_null_safe
    ) as lookup_spy:
        assert values(semi_join_keys(df, keys_df)) == values(keys_df)
    assert lookup_spy.call_args.args[0].count() < 1500


def test_top_n_with_large_n_ranks_shards_before_shuffling_by_group(spark):
    top_df = top_n_per_group(
        spark.range(9000).withColumn("group", col("id") % 2), ["group"], ["id"], 2000
    )
    assert values(top_df, "id", "position") == Counter(
        (row_id, row_id // 2 + 1) for row_id in range(4000)
    )
    assert get_final_plan(top_df).count("Exchange hashpartitioning") == 2


def test_infrequent_items_are_pruned_before_pair_generation(spark):
    line_items = [
        (basket_id, item)
        for basket_id in range(5)
        for item in ("a", "b", f"rare {basket_id}")
    ]
    baskets = Baskets(
        create_df(spark, line_items, "number int, name string"),
        ["number"],
        "name",
        min_count=5,
    )
    with patch.object(
        itemsets, "_count_pairs", wraps=itemsets._count_pairs
    ) as count_pairs_spy:
        assert values(baskets.frequent_pairs(), "a", "b", "count") == Counter(
            [("a", "b", 5)]
        )
    assert [row.contents for row in count_pairs_spy.call_args.args[0].collect()] == [
        ["a", "b"]
    ] * 5
