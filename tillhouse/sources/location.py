"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark file system URI to one that PyArrow can open inside a task."""
    return quote(uri, safe="%/:@").replace("s3a://", "s3://", 1)


class Location:
    """A file or directory path, with the metadata operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def beside(self, suffix: str) -> Location:
        """Return the sibling location formed by appending `suffix` to this path."""
        return Location(self.spark, self.path + suffix)

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toString()

    @property
    def arrow_uri(self) -> str:
        return to_arrow_uri(self.uri)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def matching(self, pattern: str) -> list[str]:
        """List the relative paths under this directory that match a glob pattern, including hidden ones."""
        return [
            status.getPath().toString().removeprefix(f"{self._qualified}/")
            for status in self._glob(pattern)
        ]

    def has_match(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def move_to(self, target: Location) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def read_bytes(self) -> bytes:
        with closing(self._without_checksums.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write to a temporary file and rename it, so a crash leaves either the old content or the new."""
        temp_file = self.beside(f".{uuid4().hex}._COPYING_")
        with closing(
            self._without_checksums.create(temp_file.hadoop_path, False)
        ) as stream:
            stream.write(content)
        self._replace_by(temp_file)

    def read_text(self) -> str:
        """Read a small metadata file as text, returning an empty string if it does not exist."""
        return self.read_bytes().decode() if self.exists() else ""

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    @cached_property
    def _qualified(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def _glob(self, pattern: str) -> Sequence:
        escaped_dir = Location(
            self.spark, re.sub(r"[]\[*?{}\\]", r"\\\g<0>", self._qualified)
        )
        return self.file_system.globStatus((escaped_dir / pattern).hadoop_path) or []

    @cached_property
    def _without_checksums(self):
        """The file system without local checksums: a file and its checksum sidecar can't be replaced atomically."""
        return (
            self.file_system.getRawFileSystem() if self._is_local else self.file_system
        )

    @cached_property
    def _is_local(self) -> bool:
        return self.file_system.getScheme() == "file"

    def _replace_by(self, temp_file: Location) -> None:
        if not self._is_local:
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self.file_system.getUri(), self.file_system.getConf()
            )
            file_context.rename(temp_file.hadoop_path, self.hadoop_path, rename_options)
        elif not self._without_checksums.rename(
            temp_file.hadoop_path, self.hadoop_path
        ):
            raise OSError(f"{self.path} could not be replaced")
