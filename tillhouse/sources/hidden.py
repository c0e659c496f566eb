"""Handling of hidden source files, which Spark's readers skip because a path component starts with `_` or `.`.

They are copied to a separate directory under non-hidden names, and the raw readers load both directories.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import count
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from tillhouse.sources.location import Location

_COPY_PREFIX = "copy-"


def list_hidden_paths(folder: Location) -> list[str]:
    """List the topmost hidden files and directories under `folder`, except `_name=value` paths, which Spark reads."""
    hidden_paths = []
    for depth in count():
        glob_prefix = "*/" * depth
        if not folder.has_match(glob_prefix + "*"):
            return hidden_paths
        underscore_paths = [
            path
            for path in folder.matching(glob_prefix + "_*")
            if "=" not in posixpath.basename(path)
        ]
        hidden_prefixes = tuple(f"{path}/" for path in hidden_paths)
        hidden_paths += [
            path
            for path in underscore_paths + folder.matching(glob_prefix + ".*")
            if not path.startswith(hidden_prefixes)
        ]


def copy_hidden_files(folder: Location, paths: list[str], target_dir: Location) -> None:
    """Copy the files at or under `paths` to `target_dir` on the executors. Each copy is visible only once complete."""
    target_dir.make_folder()
    source_uri = folder.arrow_uri
    target_uri = target_dir.arrow_uri
    prefix = _COPY_PREFIX

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (target_fs, target_root) = map(
            FileSystem.from_uri, (source_uri, target_uri)
        )
        for batch in batches:
            for info in source_fs.get_file_info(
                [f"{source_root}/{path}" for path in batch["path"].to_pylist()]
            ):
                entries = (
                    [info]
                    if info.is_file
                    else source_fs.get_file_info(
                        FileSelector(info.path, recursive=True)
                    )
                )
                for path in (entry.path for entry in entries if entry.is_file):
                    target_path = target_root + path.removeprefix(source_root).replace(
                        "/", f"/{prefix}"
                    )
                    temp_path = f"{target_root}/.{uuid4().hex}"
                    with source_fs.open_input_file(
                        path
                    ) as source_file, target_fs.open_output_stream(
                        temp_path, None
                    ) as stream:
                        stream.upload(source_file)
                    target_fs.create_dir(posixpath.dirname(target_path))
                    target_fs.move(temp_path, target_path)
            yield batch

    if paths:
        folder.spark.createDataFrame(pa.table({"path": paths})).mapInArrow(
            copy_files, "path string"
        ).count()


def original_path(copy_path: Column) -> Column:
    """Return a source file's relative path, given the relative path of its copy."""
    return regexp_replace(copy_path, f"(^|/){_COPY_PREFIX}", "$1")
