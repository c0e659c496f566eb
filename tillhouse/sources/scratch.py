"""Scratch tables on shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.location import Location

_CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


class Scratch:
    """A new temporary directory for intermediate tables. As a context manager, it is deleted on exit."""

    def __init__(self, path_prefix: Location):
        self.folder = path_prefix.beside(f"-{uuid4().hex}")
        self.folder.make_folder()

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back, giving the optimizer accurate size statistics.

        Later filters on the `partition_by` columns benefit from partition pruning.
        """
        path = (self.folder / uuid4().hex).path
        df.write.partitionBy(*partition_by).parquet(path)
        return self.folder.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)
        self.folder.file_system.delete(self.folder.hadoop_path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def get_scratch_space(spark: SparkSession) -> Scratch:
    """Create scratch space in the cluster's checkpoint directory. It is deleted on application exit at the latest."""
    scratch = Scratch(Location(spark, _get_checkpoint_dir(spark)) / "tillhouse")
    scratch.folder.file_system.deleteOnExit(scratch.folder.hadoop_path)
    return scratch


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in scratch space so that a lazy plan can read it several times without recomputing it."""
    return get_scratch_space(df.sparkSession).keep(df)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
