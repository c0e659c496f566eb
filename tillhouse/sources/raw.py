"""Readers for the raw directory, which has one subdirectory per feed.

All files are read, including hidden ones. LF is the only line terminator and `split_cells` is the only tokenizer,
so loads and audits see the same cells. Large CSV files are split across tasks and read in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.functions.cells import header_names, is_blank, split_cells, try_cast_cell
from tillhouse.functions.once import prevent_inlining
from tillhouse.sources.hidden import list_hidden_paths, original_path, copy_hidden_files
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import get_scratch_space

# Spark's CSV reader is used only to skip each file's header, which a stream could not otherwise identify.
# The separator and quote are Unicode noncharacters, reserved for internal use, so lines are never split.
_LINE_READER_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "sep": "\ufdd0\ufdd1\ufdd2",
    "quote": "\ufdd3",
    "escape": "\ufdd3",
}


def read_csv(raw_dir: Location, feed: str, schema: StructType) -> DataFrame:
    """Read one row per data line, mapping cells to `schema` by position and adding `source_file`.

    Each file's header is skipped. Empty, missing and uncastable cells become null, and extra cells
    are ignored.
    """
    return _cast_cells_to_schema(read_cells(raw_dir, feed), schema)


def stream_csv(
    raw_dir: Location,
    feed: str,
    schema: StructType,
    files_per_batch: int,
    copies_dir: Location,
) -> DataFrame:
    """Stream newly landed files, regardless of modification time, parsing them as `read_csv` does.

    Hidden files are read from `copies_dir`, a persistent directory populated by `copy_hidden_files`.
    """
    reader = raw_dir.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return _cast_cells_to_schema(_load_cells(reader, raw_dir, feed, copies_dir), schema)


def read_cells(raw_dir: Location, feed: str) -> DataFrame:
    """Read each data line as a variable-length `cells` array, with its `source_file`."""
    return _load_cells(raw_dir.spark.read, raw_dir, feed)


def read_whole_files(raw_dir: Location, feed: str) -> DataFrame:
    """Read the `file_path` and `content` of each non-empty file, for non-splittable formats."""

    def load(path: str) -> DataFrame:
        return raw_dir.spark.read.text(path, wholetext=True, recursiveFileLookup=True)

    return _load_feed_files(load, raw_dir, feed).withColumnRenamed("value", "content")


def list_empty_files(raw_dir: Location, feed: str) -> DataFrame:
    """Return the `file_path` of each zero-byte file. Spark's readers produce no rows for these files."""
    file_system, root = FileSystem.from_uri((raw_dir / feed).arrow_uri)
    entries = file_system.get_file_info(FileSelector(root, recursive=True))
    paths = [
        feed + entry.path.removeprefix(root) for entry in entries if entry.size == 0
    ]
    return raw_dir.spark.createDataFrame(
        pa.table({"file_path": pa.array(paths, pa.string())})
    )


def read_lines(raw_dir: Location, feed: str) -> DataFrame:
    """Read every `line` with its `file_path`, its `block` offset and a `seq` that orders lines within the block."""

    def load(path: str) -> DataFrame:
        lines_df = raw_dir.spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        return lines_df.withColumn("block", col("_metadata.file_block_start"))

    lines_df = _load_feed_files(load, raw_dir, feed)
    return lines_df.select(
        "file_path",
        "block",
        monotonically_increasing_id().alias("seq"),
        _strip_carriage_return().alias("line"),
    )


def read_headers(raw_dir: Location, feed: str) -> DataFrame:
    """Return the header `names` and the `data_lines` count of each non-blank file."""
    first_line = F.min(struct("block", "seq", "line"))["line"]
    files_df = (
        read_lines(raw_dir, feed)
        .filter(~is_blank(col("line")))
        .groupBy("file_path")
        .agg(first_line.alias("header"), (count("*") - 1).alias("data_lines"))
    )
    return files_df.select(
        "file_path", header_names(col("header")).alias("names"), "data_lines"
    )


def _load_cells(
    reader: DataFrameReader | DataStreamReader,
    raw_dir: Location,
    feed: str,
    copies_dir: Location | None = None,
) -> DataFrame:
    reader = reader.schema("value string").options(
        recursiveFileLookup=True, **_LINE_READER_OPTIONS
    )
    lines_df = _load_feed_files(reader.csv, raw_dir, feed, copies_dir).filter(
        ~is_blank(col("value"))
    )
    return lines_df.select(
        prevent_inlining(split_cells(_strip_carriage_return())).alias("cells"),
        col("file_path").alias("source_file"),
    )


def _strip_carriage_return() -> Column:
    """Return the `value` column without the trailing carriage return left by a CRLF line ending."""
    value = col("value")
    return when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)


def _cast_cells_to_schema(cells_df: DataFrame, schema: StructType) -> DataFrame:
    columns = (
        try_cast_cell(get("cells", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return cells_df.select(*columns, "source_file")


def _load_feed_files(
    load: Callable[[str], DataFrame],
    raw_dir: Location,
    feed: str,
    copies_dir: Location | None = None,
) -> DataFrame:
    """Read a feed's files with `load`, including hidden ones, and add a `file_path` relative to `raw_dir`."""
    feed_dir = raw_dir / feed
    path_prefix = lit(f"{feed}/")
    df = load(feed_dir.path).withColumn(
        "file_path", concat(path_prefix, _relative_file_path(feed_dir))
    )
    if copies_dir is None and (hidden_paths := list_hidden_paths(feed_dir)):
        copies_dir = get_scratch_space(raw_dir.spark).folder
        copy_hidden_files(feed_dir, hidden_paths, copies_dir)
    if copies_dir is None:
        return df
    return df.union(
        load(copies_dir.path).withColumn(
            "file_path",
            concat(path_prefix, original_path(_relative_file_path(copies_dir))),
        )
    )


def _relative_file_path(folder: Location) -> Column:
    """Return each row's file path relative to `folder`, decoded from the percent-encoded URI that Spark reports."""
    file_uri = replace(col("_metadata.file_path"), lit(":///"), lit(":/"))
    encoded = substr(file_uri, lit(len(folder.uri.replace(":///", ":/")) + 2))
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)
