"""Compaction of the small files that file-by-file ingestion leaves in a partitioned Parquet table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from tillhouse.operators.changes import require_same_rows
from tillhouse.operators.joins import skew_safe_join, lookup_null_safe
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table, collect_partition_values


def compact(folder: Location, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite each partition with excess files into the fewest files that `rows_per_file` allows.

    Returns one row per partition with `row_count`, `files_before`, `files_after` and `rewritten`. The new files
    are validated against the old ones before those are deleted, and the next run completes an interrupted one.
    """
    table = Table.as_stored(folder)
    if (
        table.partitioning is None
        or table.stored_format != "parquet"
        or (folder / "_spark_metadata").exists()
    ):
        raise ValueError(
            f"{folder.path} is not a partitioned Parquet table of a batch job"
        )
    partition_column = table.partitioning.column
    file_counts_df = _count_rows_per_file(table)
    before_df = file_counts_df.groupBy(partition_column).agg(
        count("*").alias("files_before"), F.sum("count").alias("rows")
    )
    before_df = before_df.withColumn(
        "rewritten", col("files_before") > ceil(col("rows") / rows_per_file)
    )
    if fragmented_partitions := collect_partition_values(
        before_df.filter("rewritten"), partition_column
    ):
        compacted_df = _in_full_files(
            table, file_counts_df, fragmented_partitions, rows_per_file
        )
        table.rewrite(
            fragmented_partitions,
            compacted_df,
            rows_per_file,
            partial(require_same_rows, table.read(fragmented_partitions)),
        )
    after_df = (
        _count_rows_per_file(table)
        .groupBy(partition_column)
        .agg(F.sum("count").alias("row_count"), count("*").alias("files_after"))
    )
    return lookup_null_safe(after_df, before_df, [partition_column]).select(
        partition_column, "row_count", "files_before", "files_after", "rewritten"
    )


def _count_rows_per_file(table: Table) -> DataFrame:
    df = table.read(with_hidden=True)
    return materialize(
        df.groupBy(
            table.partitioning.column, col("_metadata.file_path").alias("_file")
        ).count()
    )


def _in_full_files(
    table: Table, files: DataFrame, partitions: list, rows_per_file: int
) -> DataFrame:
    """Repartition into chunks of `rows_per_file`, numbering each partition's rows from its per-file row counts."""
    partition_column = table.partitioning.column
    df = table.read(partitions, with_hidden=True)
    row_offset = F.sum("count").over(
        Window.partitionBy(partition_column).orderBy("_file")
    ) - col("count")
    with_metadata_df = df.withColumns(
        {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )
    with_offsets_df = skew_safe_join(
        with_metadata_df, files.select("_file", row_offset.alias("_before")), "_file"
    )
    return with_offsets_df.repartition(
        partition_column, expr(f"(_before + _row) DIV {rows_per_file}")
    ).select(df.columns)
