"""Release driver memory still held by completed pipeline steps."""

from __future__ import annotations

import ctypes
import gc
import platform

import pyarrow as pa
from pyspark.sql import SparkSession


def release_memory(spark: SparkSession) -> None:
    """Free memory that earlier steps no longer use, so that peak usage does not accumulate across steps.

    A query plan and its broadcasts stay in the JVM until garbage collection has run in Python and then in Java. The
    allocators used by Arrow and NumPy retain freed pages until explicitly asked to release them.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
    spark._jvm.System.gc()
