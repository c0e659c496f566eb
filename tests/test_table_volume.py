"""Tests for the shuffle and I/O cost of writing, copying and updating a table too large to broadcast."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import NO_BROADCAST, crashing, list_data_files, values
from tests.test_volume import get_shuffle_row_counts, spy_on_shuffles
from tillhouse.operators import joins
from tillhouse.session import scoped_settings, apply_tuning_defaults
from tillhouse.sources.location import Location
from tillhouse.sources.table import Partitioning, Table


def create_range_df(spark, start, end, note="old"):
    return spark.range(start, end).selectExpr(
        "id", f"'{note}' AS note", "nullif(int(id % 3), 0) AS day"
    )


@pytest.fixture
def table(spark, lake):
    table = Table(lake.folder / "table", Partitioning("day"))
    table.overwrite(create_range_df(spark, 0, 1000))
    with scoped_settings(spark, NO_BROADCAST):
        yield table


def test_sparse_join_avoids_shuffling_large_key_set_with_few_matches(spark, table):
    with patch.object(joins, "_FEW_KEYS", 10):
        unmatched_df = joins.sparse_join(
            table.read(), spark.range(995, 5000), ["id"], "left_anti"
        )
    assert sum(get_shuffle_row_counts(unmatched_df)) < 50
    assert values(unmatched_df, "id") == Counter(range(995))


def test_copy_preserves_partitions_without_shuffle(lake, table):
    target_table = Table(lake.folder / "copy", table.partitioning, "orc")
    shuffle_counts = []
    with spy_on_shuffles(target_table, "_write", shuffle_counts):
        assert target_table.copy_from(table)["row_count"] == 1000
    assert not shuffle_counts
    assert all(map(target_table.has_partition, [None, 1, 2]))
    assert values(target_table.read()) == values(table.read())


def test_merge_does_not_repartition_unchanged_rows(spark, table):
    shuffle_counts = []
    with spy_on_shuffles(table, "_write", shuffle_counts):
        table.merge(create_range_df(spark, 995, 1005, "new"), ["id"])
    assert sum(shuffle_counts) < 50
    assert values(table.read()) == values(
        create_range_df(spark, 0, 995).union(create_range_df(spark, 995, 1005, "new"))
    )


def test_large_file_is_split_into_bounded_input_partitions(spark, tmp_path):
    session = apply_tuning_defaults(spark.newSession())
    path = tmp_path / "lines.txt"
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    path.write_bytes(b"\n" * 40 * 2**20)
    assert session.read.text(str(path)).rdd.getNumPartitions() == 3


def test_merge_compacts_partition_with_many_files(spark, table):
    table.rewrite([None, 1, 2], table.read(), 30, lambda _: None)
    files_before = list_data_files(table)
    table.merge(create_range_df(spark, 1, 2, "new"), ["id"])
    assert Counter(
        Path(name).parent.name for name in list_data_files(table) - files_before
    ) == {"day=1": 1}
    assert values(table.read(), "note") == {"old": 999, "new": 1}


def test_insert_only_merge_is_idempotent_and_appends_without_rewriting_files(
    spark, table
):
    files_before = list_data_files(table)
    table.merge(create_range_df(spark, 1000, 1010), ["id"])
    assert files_before < list_data_files(table)
    table.merge(create_range_df(spark, 1000, 1010), ["id"])
    assert values(table.read()) == values(create_range_df(spark, 0, 1010))


def test_recover_completes_interrupted_insert_only_merge(spark, table):
    files_before = list_data_files(table)
    with crashing(Location, "move_to"):
        table.merge(create_range_df(spark, 1000, 1010), ["id"])
    table.recover()
    assert files_before < list_data_files(table)
    assert values(table.read()) == values(create_range_df(spark, 0, 1010))


def test_sequential_ids_compress_well(spark, table):
    table.overwrite(create_range_df(spark, 0, 30_000))
    assert (
        sum(
            Path(table.folder.path, name).stat().st_size
            for name in list_data_files(table)
        )
        < 30_000
    )
