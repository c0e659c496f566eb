"""Tests for table consistency after retried or interrupted writes, and for partition-scoped updates."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when, xxhash64

from tests.support import (
    crashing,
    list_data_files,
    fail_first_task_attempt,
    create_df,
    collect_by_key,
    values,
)
from tillhouse.session import scoped_settings
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import get_scratch_space
from tillhouse.sources.table import IncompleteTableError, Partitioning, Table

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
SCHEMA = "id string, n int, day date"
ROWS = [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, WEDNESDAY), ("d", 4, None)]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(Location(spark, tmp_path / "table"), Partitioning("day"))
    partitioned_table.overwrite(create_df(spark, ROWS, SCHEMA))
    return partitioned_table


def get_unchanged_partitions(table, files_before):
    return {path.split("/")[0] for path in files_before & list_data_files(table)}


def test_overwrite_replaces_rows_and_schema_and_returns_metrics(spark, table):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        metrics = table.overwrite(
            create_df(spark, [(MONDAY, 0.5)], "day date, share double"),
            most=F.max("share"),
        )
    assert metrics == {"row_count": 1, "most": 0.5}
    assert values(table.read()) == Counter([(MONDAY, 0.5)])


def test_failure_before_write_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(
            create_df(spark, ROWS, SCHEMA).withColumn(
                "id", raise_error("made-up failure").cast("string")
            )
        )
    assert values(table.read()) == Counter(ROWS)


@pytest.mark.parametrize("partitioning", [None, Partitioning("day")])
def test_write_task_failure_preserves_existing_rows(spark, tmp_path, partitioning):
    table = Table(Location(spark, tmp_path / "table"), partitioning)
    table.overwrite(create_df(spark, ROWS, SCHEMA))
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(
            table.read(),
            doom=F.max(raise_error(concat(lit("made-up failure "), "id")).cast("int")),
        )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_where(
            "day",
            [MONDAY],
            table.read().withColumn("n", raise_error("made-up failure").cast("int")),
        )
    assert values(table.read()) == Counter(ROWS)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["table", "table.state"]


@pytest.mark.parametrize(
    "owner, step", [(Table, "_clear"), (Location, "move_to"), (Table, "_record")]
)
def test_interrupted_overwrite_blocks_reads_until_recovered(spark, table, owner, step):
    with crashing(owner, step):
        table.overwrite(create_df(spark, ROWS[1:], SCHEMA))
    with pytest.raises(IncompleteTableError):
        table.read()
    table.merge(create_df(spark, [("x", 9, MONDAY)], SCHEMA), ["id"])
    assert values(table.read(), "id") == Counter("xbcd")


def test_missing_schema_file_fails_read_and_merge(spark, table):
    Path(table.folder.path, "_schema.json").unlink()
    assert list_data_files(table)
    with pytest.raises(IncompleteTableError):
        table.read()
    with pytest.raises(IncompleteTableError):
        table.merge(create_df(spark, ROWS[:1], SCHEMA), ["id"])


def test_recover_commits_partitions_staged_before_crash(spark, table):
    def crash_before_commit(df, *_):
        df.write.parquet(
            f"{table.folder.path}/.spark-staging-made-up", partitionBy="day"
        )
        raise SystemExit

    with patch.object(table, "_write", crash_before_commit), pytest.raises(SystemExit):
        table.merge(create_df(spark, [("x", 9, MONDAY)], SCHEMA), ["id"])
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()
    assert values(table.read(), "id") == Counter("abcdx")


def test_merge_writes_rows_once(spark, table):
    with patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as save_spy:
        with patch.object(DataFrameWriter, "parquet") as parquet_mock:
            table.merge(create_df(spark, [("x", 9, MONDAY)], SCHEMA), ["id"])
    assert (save_spy.call_count, parquet_mock.call_count) == (1, 0)


def test_merge_preserves_existing_file_format(spark, tmp_path):
    location = Location(spark, tmp_path / "table")
    Table(location, Partitioning("day"), "orc").overwrite(
        create_df(spark, ROWS, SCHEMA)
    )
    Table(location, Partitioning("day")).merge(
        create_df(spark, [("x", 9, MONDAY)], SCHEMA), ["id"]
    )
    assert values(spark.read.orc(location.path), "id") == Counter("abcdx")


def test_interrupted_marker_write_preserves_previous_content(spark, tmp_path):
    marker = Location(spark, tmp_path / "marker")
    marker.write_text("old")
    with crashing(Location, "_replace_by"):
        marker.write_text("new")
    assert marker.read_text() == "old"
    with patch.object(marker, "_is_local", False):
        marker.write_text("by way of a remote rename")
    assert marker.read_text() == "by way of a remote rename"


def test_task_retry_does_not_duplicate_rows_or_inflate_row_count(spark, tmp_path):
    table = Table(Location(spark, tmp_path / "table"))
    assert table.overwrite(
        fail_first_task_attempt(spark.range(0, 100, numPartitions=2))
    ) == {"row_count": 100}
    assert values(table.read()) == Counter(range(100))


def test_only_skewed_partition_is_split_across_write_tasks(spark, table):
    day_col = when(col("id") < 50_000, MONDAY).otherwise(TUESDAY)
    skewed_df = spark.range(0, 50_100, numPartitions=8).select(
        xxhash64("id").alias("n"), day_col.alias("day")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k"}
    ):
        table.overwrite(skewed_df)
    file_counts = Counter(path.split("/")[0] for path in list_data_files(table))
    assert file_counts["day=2025-03-03"] > 2 and file_counts["day=2025-03-04"] == 1


def test_replace_where_clears_selected_partitions_without_new_rows_and_preserves_others(
    spark, table
):
    files_before = list_data_files(table)
    table.replace_where(
        "day",
        [MONDAY, TUESDAY, None],
        create_df(spark, [("x", 9, MONDAY), ("y", 9, WEDNESDAY)], SCHEMA),
    )
    assert values(table.read()) == Counter([("x", 9, MONDAY), ("c", 3, WEDNESDAY)])
    assert get_unchanged_partitions(table, files_before) == {"day=2025-03-05"}


def test_replace_keys_moves_and_deletes_rows(spark, table):
    files_before = list_data_files(table)
    for _ in range(2):
        table.replace_keys(
            create_df(spark, [("a",), ("d",)], "id string"),
            create_df(spark, [("a", 7, TUESDAY)], SCHEMA),
        )
        assert collect_by_key(table.read(), "id", "n", "day") == {
            "a": (7, TUESDAY),
            "b": (2, TUESDAY),
            "c": (3, WEDNESDAY),
        }
    assert get_unchanged_partitions(table, files_before) == {"day=2025-03-05"}


def test_interrupted_update_blocks_reads_until_recovered(spark, table):
    with crashing(Table, "_clear"):
        table.replace_keys(
            create_df(spark, [("a",)], "id string"),
            create_df(spark, [("a", 7, TUESDAY)], SCHEMA),
        )
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()
    assert collect_by_key(table.read(), "id", "n") == {"a": 7, "b": 2, "c": 3, "d": 4}


def test_overwrite_discards_interrupted_update(spark, table):
    with crashing(Table, "_clear"):
        table.merge(create_df(spark, [("stale", 7, TUESDAY)], SCHEMA), ["id"])
    table.overwrite(create_df(spark, [("fresh", 1, MONDAY)], SCHEMA))
    table.recover()
    assert values(table.read(), "id") == Counter(["fresh"])


def test_unpartitioned_table_is_partitioned_on_first_update(spark, tmp_path):
    location = Location(spark, tmp_path / "table")
    Table(location).overwrite(create_df(spark, ROWS, SCHEMA))
    table = Table(location, Partitioning("day"))
    table.replace_where("day", [MONDAY], create_df(spark, [("x", 9, MONDAY)], SCHEMA))
    assert values(table.read(), "id") == Counter("xbcd")
    assert all(path.startswith("day=") for path in list_data_files(table))
    with pytest.raises(ValueError, match="stored partitioned by"):
        Table(location).merge(create_df(spark, ROWS, SCHEMA), ["id"])


def test_derived_partition_column_is_hidden(spark, tmp_path):
    table = Table(Location(spark, tmp_path / "table"), Partitioning.monthly("day"))
    table.overwrite(create_df(spark, ROWS, SCHEMA))
    assert values(table.read()) == Counter(ROWS)
    assert values(table.read([date(2025, 3, 1)]), "id") == Counter("abc")


def test_append_stream_rejects_table_written_by_batch_job(table):
    with pytest.raises(ValueError, match="written by a batch job"):
        table.append_stream(table.read_stream())


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch = get_scratch_space(spark)
    with get_scratch_space(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.folder.path).parent == checkpoint_dir
    assert not scratch.folder.exists()
    assert other_scratch.folder.exists()
