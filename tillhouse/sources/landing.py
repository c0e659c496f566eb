"""Landing of source files in the raw directory."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from tillhouse.schemas import FEEDS
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import Scratch, materialize

_PATH_TRAVERSAL_PATTERN = r"^/|(^|/)\.\.(/|$)"

Batches = Iterator[pa.RecordBatch]


def land_files(deliveries_df: DataFrame, raw_dir: Location) -> DataFrame:
    """Write each delivery's content unchanged to its path under `raw_dir`, and return the files with their sizes.

    Executors write each file to a staging directory and move it into place once complete, so readers never
    see a partial file and anything left by a lost executor is deleted with the staging directory.
    A path that escapes `raw_dir` fails the job.
    """
    for feed in FEEDS:
        (raw_dir / feed).make_folder()
    path = col("file_path")
    traversal_error = raise_error(
        concat(lit("a delivered path leads out of the raw folder: "), path)
    )
    files_df = deliveries_df.select(
        "feed",
        when(path.rlike(_PATH_TRAVERSAL_PATTERN), traversal_error)
        .otherwise(path)
        .alias("file_path"),
        col("content").cast("binary"),
    )
    with Scratch(raw_dir / ".landing") as staging:
        writer = _make_file_writer(
            raw_dir.arrow_uri, posixpath.basename(staging.folder.path)
        )
        return materialize(
            files_df.mapInArrow(
                writer, "feed string, file_path string, byte_count bigint"
            )
        )


def _make_file_writer(raw_uri: str, staging_name: str) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function that writes files. It is a closure, so executors don't need this package."""

    def write_file(
        file_system: FileSystem, root: str, path: str, content: pa.Buffer
    ) -> int:
        temp_path = f"{root}/{staging_name}/{uuid4().hex}"
        target_path = f"{root}/{path}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.create_dir(posixpath.dirname(target_path))
        file_system.move(temp_path, target_path)
        return file_system.get_file_info(target_path).size

    def write_files(batches: Batches) -> Batches:
        file_system, root = FileSystem.from_uri(raw_uri)
        for batch in batches:
            sizes = [
                write_file(file_system, root, path.as_py(), content.as_buffer())
                for path, content in zip(batch["file_path"], batch["content"])
            ]
            yield batch.drop_columns("content").append_column(
                "byte_count", pa.array(sizes, pa.int64())
            )

    return write_files
