"""Tables stored as directories of plain data files, overwritten in full or by partition with Spark's own writers.

New files are fully written before old ones are deleted, so a failed write leaves the table unchanged. Two metadata
files handle a crash between those steps. `_schema.json` is written after the data, so a directory without it is
never read as a table. `<table>.state` records the pending commit: it blocks reads and lets the next writer
complete the commit. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import col, collect_set, count, count_if, expr, isnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.times import month_start
from tillhouse.operators.joins import (
    fits_broadcast,
    sparse_join,
    semi_join_keys,
    split_anti_join,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Spark file formats that preserve all data types and need no external metadata.
FILE_FORMATS = ("parquet", "orc", "avro")

# Marks a column that is stored in the table but returned only on request.
HIDDEN_COLUMN_METADATA = {"hidden": True}

# IDs and timestamps ascend within a file, so Parquet's delta encodings are far smaller than plain encoding.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd", "parquet.writer.version": "v2"}}

# An update may add a file to a partition. Partitions that reach this file count are compacted instead.
_MAX_PARTITION_FILES = 8

_SPARK_STAGING_GLOB = ".spark-staging-*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteTableError(RuntimeError):
    """The table was never written, or its last write did not finish."""


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. With an `expression`, the partition column is derived and hidden on read."""

    column: str
    expression: Column | None = None

    @classmethod
    def monthly(cls, date_col: Column | str) -> Partitioning:
        """Partition by the month of a date column."""
        return cls("month", month_start(date_col))

    @property
    def value(self) -> Column:
        return col(self.column) if self.expression is None else self.expression


def collect_partition_values(
    df: DataFrame, partition_col: Column | str
) -> list[str | None]:
    """Collect the distinct partition values in `df`. They are calendar periods such as days, so cardinality is low.

    Values are returned as strings because a bad clock can produce years outside Python's date range.
    """
    distinct_df = df.select(partition_col).distinct()
    return [
        row[0] for row in distinct_df.select(distinct_df[0].cast("string")).collect()
    ]


def isin_null_safe(column: str, values: Collection) -> Column:
    """Check whether a column is in the given partition values, where None matches null. Never evaluates to null."""
    in_list = ", ".join(repr(str(value)) for value in values if value is not None)
    is_in_list = (
        expr(f"`{column}` IS NOT NULL AND `{column}` IN ({in_list})")
        if in_list
        else lit(False)
    )
    return is_in_list | isnull(column) if None in values else is_in_list


class Table:
    """Reads and idempotent writes for a single table.

    `file_format` is one of `FILE_FORMATS`. If omitted, an existing table keeps its format and a new one uses Parquet.
    """

    def __init__(
        self,
        folder: Location,
        partitioning: Partitioning | None = None,
        file_format: str | None = None,
    ):
        if file_format not in (None, *FILE_FORMATS):
            raise ValueError(f"a table's format is one of {', '.join(FILE_FORMATS)}")
        self.folder = folder
        self.partitioning = partitioning
        self._file_format = file_format
        self._spark = folder.spark
        self._schema_file = folder / "_schema.json"
        self._state_file = folder.beside(".state")

    @classmethod
    def as_stored(cls, folder: Location) -> Table:
        """Open the table in `folder` with its stored partitioning, first completing any interrupted commit."""
        table = cls(folder)
        table.recover()
        return cls(folder, *map(Partitioning, table._layout()["partitioned_by"]))

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a streaming query that updates this table."""
        return self.folder.beside(".checkpoint").path

    @property
    def stored_format(self) -> str:
        layout = json.loads(self._schema_file.read_text() or "null")
        return (
            layout.get("format", "parquet")
            if layout
            else self._file_format or "parquet"
        )

    def exists(self) -> bool:
        """Return whether the table has ever been fully written, even if it is currently incomplete."""
        return bool(self._schema_file.read_text()) or (
            self._state_file.exists() and self.folder.exists()
        )

    def has_partition(self, value: object) -> bool:
        return (self.folder / self._partition_name(value)).exists()

    def read(
        self, partitions: Collection | None = None, with_hidden: bool = False
    ) -> DataFrame:
        """Read the whole table or the given partitions. Columns added after a row was written are null."""
        layout = self._layout()
        df = self._load(self.folder, layout)
        if partitions is not None and layout["partitioned_by"]:
            df = df.filter(isin_null_safe(self.partitioning.column, partitions))
        elif partitions is not None:
            df = self._with_partition(df).filter(
                isin_null_safe(self.partitioning.column, partitions)
            )
        return (
            df
            if with_hidden
            else df.to(_drop_hidden_fields(StructType.fromJson(layout["schema"])))
        )

    def read_stream(self, bytes_per_batch: int = 2**38) -> DataFrame:
        """Read an append-only table as a stream, processing any backlog in size-limited micro-batches."""
        schema = self._stored_schema()
        reader = self._spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        return reader.load(self.folder.path, self.stored_format).to(
            _drop_hidden_fields(schema)
        )

    def overwrite(
        self,
        df: DataFrame,
        derive: Callable[[DataFrame], DataFrame] | None = None,
        **metrics: Column,
    ) -> dict:
        """Overwrite the data and schema. Returns `row_count` and the given metrics, observed during the write.

        `df` may read from this table. `derive` adds derived columns. It is applied after rebalancing by the
        partition column, so those columns are never shuffled.
        """
        rebalanced_df = self._gathered(self._with_partition(df))
        return self._overwrite(
            derive(rebalanced_df) if derive else rebalanced_df, metrics
        )

    def copy_from(self, source: Table) -> dict:
        """Overwrite from a table with the same partitioning. Its files are already rebalanced, so there is no shuffle."""
        return self._overwrite(
            self._with_partition(source.read(with_hidden=source.partitioning is None)),
            {},
        )

    def rewrite(
        self,
        partitions: Collection,
        df: DataFrame,
        rows_per_file: int,
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Replace the files of the given partitions with `df`, without repartitioning it, unless `validate` raises."""
        self.recover()
        df = self._with_partition(df)
        layout = self._widened(df.schema)

        def write(staged: Location) -> None:
            writer = _make_writer(df, layout).option("maxRecordsPerFile", rows_per_file)
            writer.save(staged.path, partitionBy=self._partition_columns)
            validate(
                self._load(staged, layout).to(
                    _drop_hidden_fields(StructType.fromJson(layout["schema"]))
                )
            )

        self._replace_files(
            layout, [self._partition_name(value) for value in partitions], write
        )

    def replace_partition(self, value: object, df: DataFrame) -> int:
        """Overwrite the partition `value` with the rows of one run or batch, and return the row count.

        A rerun replaces only this partition. New columns extend the schema without rewriting the table.
        """
        self.recover()
        df = df.withColumn(self.partitioning.column, lit(value))
        layout = self._widened(df.schema)
        row_count = self._write(df, layout, "dynamic", {}, self.folder)["row_count"]
        if not row_count:
            # Dynamic overwrite skips a partition with no new rows. An empty file also signals the batch to streams.
            empty_df = df.drop(*self._partition_columns).limit(0)
            empty_df.write.save(
                (self.folder / self._partition_name(value)).path,
                layout["format"],
                "overwrite",
            )
        self._record(layout)
        return row_count

    def replace_batch(self, batch_id: int, df: DataFrame) -> None:
        """Like `replace_partition`, but for a large batch: writes `df` as is, without sorting by the partition column."""
        self.recover()
        layout = self._widened(
            df.withColumn(self.partitioning.column, lit(batch_id)).schema
        )
        partition_dir = self._partition_name(batch_id)
        unpartitioned_layout = {**layout, "partitioned_by": []}
        self._replace_files(
            layout,
            [partition_dir],
            lambda staged: self._write(
                df, unpartitioned_layout, "static", {}, staged / partition_dir
            ),
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not idempotent, so use it only for tables whose readers tolerate duplicates."""
        df = self._with_partition(df)
        layout = self._widened(df.schema)
        _make_writer(self._gathered(df), layout).save(
            self.folder.path, mode="append", partitionBy=self._partition_columns
        )
        self._record(layout)

    def append_stream(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once, checkpointing inside the table directory."""
        checkpoint = self.folder / "_checkpoint"
        if self.exists() and not checkpoint.exists():
            raise ValueError(
                f"{self.folder.path} was written by a batch job; a stream can't add to it"
            )
        df = self._with_partition(df)
        if not self.exists():
            checkpoint.make_folder()
            self._record(self._widened(df.schema))
        writer = df.writeStream.format(self.stored_format).partitionBy(
            *self._partition_columns
        )
        return writer.options(path=self.folder.path, checkpointLocation=checkpoint.path)

    def replace_where(self, column: str, values: Collection, df: DataFrame) -> None:
        """Replace existing rows whose `column` is in `values` with the rows of `df` that match the same predicate.

        If the table is partitioned by that column, only the matching partitions are rewritten.
        """
        self.recover()
        predicate = isin_null_safe(column, values)
        if not self.exists():
            self.overwrite(df.filter(predicate))
        elif self._stored_partition_columns() == [column]:
            self._update(df.filter(predicate), values)
        else:
            self._update(
                self.read().filter(~predicate).unionByName(df.filter(predicate)), None
            )

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `df` and delete `removed` by key, rewriting only the affected partitions.

        If a row moves to another partition, pass its previous version in `removed`. If the table is large and none
        of the keys exist yet, the rows are appended as new files and nothing is rewritten.
        """
        changes_df = (
            df if removed is None else df.unionByName(removed, allowMissingColumns=True)
        )
        needs_partitions = self.partitioning is not None and self.exists()
        partitions = (
            collect_partition_values(changes_df, self.partitioning.value)
            if needs_partitions
            else None
        )
        keys_df = changes_df.select(*key_columns)
        self.recover()
        if partitions and self._stored_partition_columns():
            existing_df = self.read(partitions)
            if (
                self._may_add_files(existing_df, partitions)
                and semi_join_keys(existing_df.select(*key_columns), keys_df).isEmpty()
            ):
                self._insert(
                    existing_df.limit(0).unionByName(df, allowMissingColumns=True)
                )
                return
        self.replace_keys(keys_df, df, partitions)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Delete the existing rows that match `keys_df`, and insert `df`.

        Only the `partitions` containing deleted or inserted rows are rewritten. If omitted, they are found by
        scanning the key columns. In a large table, the remaining rows are rewritten without a shuffle where possible.
        """
        self.recover()
        if not self.exists():
            self.overwrite(df)
            return
        if not self._stored_partition_columns():
            partitions = None
        elif partitions is None:
            matched_df = semi_join_keys(self.read(), keys_df)
            partitions = collect_partition_values(
                matched_df.unionByName(df, allowMissingColumns=True),
                self.partitioning.value,
            )
        existing_df = self.read(partitions)
        if not partitions or fits_broadcast(existing_df):
            unchanged_df = sparse_join(
                existing_df, keys_df, keys_df.columns, "left_anti"
            )
            self._update(
                unchanged_df.unionByName(df, allowMissingColumns=True), partitions
            )
            return
        unshuffled_df, shuffled_df = map(
            self._with_partition, split_anti_join(existing_df, keys_df)
        )
        is_fragmented = isin_null_safe(
            self.partitioning.column, self._fragmented(existing_df, partitions)
        )
        shuffled_df = unshuffled_df.filter(is_fragmented).unionByName(shuffled_df)
        shuffled_df = self._gathered(
            shuffled_df.unionByName(self._with_partition(df), allowMissingColumns=True)
        )
        merged_df = unshuffled_df.filter(~is_fragmented).unionByName(
            shuffled_df, allowMissingColumns=True
        )
        self._update(merged_df, partitions, is_gathered=True)

    def recover(self) -> None:
        """Complete any interrupted commit. A job calls this before reading a table that it maintains."""
        pending_commit = json.loads(self._state_file.read_text() or "{}")
        if "earlier_stagings" in pending_commit:
            self._finish_commit(**pending_commit)
        elif pending_commit:
            self._publish(**pending_commit)

    def _fragmented(self, existing_df: DataFrame, partitions: Collection) -> list:
        file_counts = Counter(
            path.rsplit("/", 2)[1] for path in existing_df.inputFiles()
        )
        return [
            value
            for value in partitions
            if file_counts[self._partition_name(value)] >= _MAX_PARTITION_FILES
        ]

    def _may_add_files(self, existing_df: DataFrame, partitions: Collection) -> bool:
        return not fits_broadcast(existing_df) and 2 * len(
            self._fragmented(existing_df, partitions)
        ) < len(partitions)

    def _insert(self, df: DataFrame) -> None:
        """Insert rows atomically: if the write fails, none are added."""
        df = self._gathered(self._with_partition(df))
        layout = self._widened(df.schema)
        self._replace_files(layout, [], partial(self._write, df, layout, "static", {}))

    def _overwrite(self, df: DataFrame, metrics: dict) -> dict:
        layout = self._described(df.schema, self._file_format)
        if self.folder.exists():
            return self._replace_files(
                layout, [""], partial(self._write, df, layout, "static", metrics)
            )
        write_stats = self._write(df, layout, "static", metrics, self.folder)
        self._record(layout)
        return write_stats

    def _update(
        self, df: DataFrame, partitions: Collection | None, is_gathered: bool = False
    ) -> None:
        """Overwrite the given partitions, or the whole table if None, with `df`, which may read from this table.

        Dynamic partition overwrite writes the rows once, to a staging directory, and then swaps its partitions in.
        """
        if partitions is None:
            self.overwrite(df)
        elif partitions:
            df = df if is_gathered else self._gathered(self._with_partition(df))
            layout = self._widened(df.schema)
            partition_col = col(self.partitioning.column)
            self._announce(
                layout=layout,
                earlier_stagings=self.folder.matching(_SPARK_STAGING_GLOB),
            )
            partition_metrics = {
                "values": collect_set(partition_col).cast("array<string>"),
                "nulls": count_if(partition_col.isNull()),
            }
            existing_dirs = self.folder.matching("*=*")
            try:
                write_stats = self._write(
                    df, layout, "dynamic", partition_metrics, self.folder
                )
            except Exception:
                if not {*existing_dirs} <= {*self.folder.matching("*=*")}:
                    self._schema_file.write_text("")
                self._state_file.write_text("")
                raise
            stale_dirs = {*map(self._partition_name, partitions)}.intersection(
                existing_dirs
            )
            stale_dirs -= {
                *map(
                    self._partition_name,
                    write_stats["values"] + [None] * bool(write_stats["nulls"]),
                )
            }
            self._announce(layout=layout, doomed=sorted(stale_dirs))
            self.recover()

    def _finish_commit(self, layout: dict, earlier_stagings: list[str]) -> None:
        """Complete an interrupted dynamic overwrite using the partitions left in Spark's staging directory."""
        for name in {*self.folder.matching(_SPARK_STAGING_GLOB)} - {*earlier_stagings}:
            if not (self.folder / name / "_temporary").exists():
                self._write(
                    self._load(self.folder / name, layout),
                    layout,
                    "dynamic",
                    {},
                    self.folder,
                )
        self._record(layout)

    def _replace_files(
        self, layout: dict, folders: list[str], write: Callable[[Location], dict | None]
    ) -> dict | None:
        """Write new files to a staging directory next to the table, then commit them, replacing `folders`."""
        staging = Scratch(self.folder.beside(".staged"))
        try:
            write_stats = write(staging.folder / "rows")
        except Exception:
            staging.remove()
            raise
        dirs_to_clear = [name for name in folders if (self.folder / name).exists()]
        self._announce(
            layout=layout, doomed=dirs_to_clear, staged=(staging.folder / "rows").path
        )
        self.recover()
        staging.remove()
        return write_stats

    def _publish(
        self, layout: dict, doomed: list[str], staged: str | None = None
    ) -> None:
        """Clear the directories listed in `doomed`, then move any files remaining in `staged` into the table."""
        self._clear(doomed)
        if staged:
            self._announce(layout=layout, doomed=[], staged=staged)
            self.folder.make_folder()
            _move_contents(Location(self._spark, staged), self.folder)
        self._record(layout)

    def _announce(self, **pending_commit: object) -> None:
        self._state_file.write_text(json.dumps(pending_commit))

    def _write(
        self,
        df: DataFrame,
        layout: dict,
        overwrite_mode: str,
        metrics: dict,
        folder: Location,
    ) -> dict:
        """Write `df` and return its metrics, observed in the write tasks, where Spark counts a retried task only once."""
        observation = Observation()
        metrics = {"row_count": count(lit(1)), **metrics}
        observed_df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        writer = _make_writer(observed_df, layout).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.save(folder.path, mode="overwrite", partitionBy=layout["partitioned_by"])
        log.info("wrote %s rows to %s", observation.get["row_count"], self.folder.path)
        return observation.get

    def _clear(self, folders: Sequence[str]) -> None:
        """Clear table directories by overwriting them with no rows. An empty partitioned write creates no files."""
        empty_df = self._spark.range(0, numPartitions=1).withColumn("value", lit(0))
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }

        def clear_folder(name: str) -> None:
            empty_df.write.options(**options).parquet(
                (self.folder / name).path, "overwrite", "id"
            )

        run_concurrently(
            self._spark, {name: partial(clear_folder, name) for name in folders}
        )

    def _record(self, layout: dict) -> None:
        """Save the layout and clear the pending commit, marking the table as complete."""
        self._schema_file.write_text(json.dumps(layout))
        self._state_file.write_text("")

    def _load(self, folder: Location, layout: dict) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(layout["schema"]))
        return reader.load(folder.path, layout.get("format", "parquet"))

    def _layout(self) -> dict:
        layout_json = self._schema_file.read_text()
        if not layout_json or self._state_file.read_text():
            raise IncompleteTableError(
                f"{self.folder.path} is missing or half-written; run its job again"
            )
        return json.loads(layout_json)

    def _stored_schema(self) -> StructType:
        return StructType.fromJson(self._layout()["schema"])

    def _described(self, schema: StructType, file_format: str | None = None) -> dict:
        return {
            "schema": schema.toNullable().jsonValue(),
            "partitioned_by": self._partition_columns,
            "format": file_format or self.stored_format,
        }

    def _widened(self, schema: StructType) -> dict:
        """Return the layout with any new columns from `schema` merged into the stored schema."""
        stored_schema = (
            self._stored_schema() if self._schema_file.read_text() else StructType()
        )
        return self._described(
            StructType(
                [
                    *stored_schema,
                    *(
                        field
                        for field in schema
                        if field.name not in stored_schema.names
                    ),
                ]
            )
        )

    def _stored_partition_columns(self) -> list[str]:
        """Return the stored partition columns. An unpartitioned table gets them on its next update, a full rewrite."""
        stored_columns = self._layout()["partitioned_by"]
        if stored_columns and stored_columns != self._partition_columns:
            raise ValueError(
                f"{self.folder.path} is stored partitioned by {stored_columns}"
            )
        return stored_columns

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    def _partition_name(self, value: object) -> str:
        return (
            f"{self.partitioning.column}={_NULL_PARTITION if value is None else value}"
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partitioning is None or self.partitioning.expression is None:
            return df
        return df.select(
            "*",
            self.partitioning.value.alias(
                self.partitioning.column, metadata=HIDDEN_COLUMN_METADATA
            ),
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Skewed partitions are still split across tasks."""
        return (
            df.hint("rebalance", self.partitioning.column) if self.partitioning else df
        )


def _make_writer(df: DataFrame, layout: dict) -> DataFrameWriter:
    return df.write.format(layout["format"]).options(
        **_WRITE_OPTIONS.get(layout["format"], {})
    )


def _drop_hidden_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if not field.metadata.get("hidden")])


def _move_contents(source: Location, target: Location) -> None:
    for name in source.matching("[!_.]*"):
        if (target / name).exists():
            _move_contents(source / name, target / name)
        else:
            (source / name).move_to(target / name)
