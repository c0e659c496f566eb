"""Python worker utilities shared by the corpus operators: code distribution, text batching and word lookups."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillhouse.sources.location import Location
from tillhouse.sources.scratch import get_scratch_space

SLICE_BYTES = 2**21
BATCH_BYTES = 2**22

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors, where it may not be installed, and limit the Arrow batch size.

    A batch is copied off-heap several times on its way to Python and holds thousands of documents by default.
    Batches are split on row boundaries at `BATCH_BYTES`, unless the session already configures a size.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if not any(path.endswith("/tillhouse.zip") for path in sc.listFiles):
        archive = get_scratch_space(spark).folder / "tillhouse.zip"
        archive.write_bytes(_zip_library())
        sc.addPyFile(archive.uri)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path on the submitting machine or from any URI that Spark can read."""
    return (
        Location(spark, path).read_bytes() if "://" in path else Path(path).read_bytes()
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `target_bytes` of `text` each, to bound task memory. Texts are never split."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def chunk_by_size(sizes: Sequence[int], target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) indices of consecutive chunks that exceed `target_size` by less than their last item."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*chunk_starts, len(sizes)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return a flat array of words with each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def strings(array: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class WordCache:
    """Cache the per-word results of an expensive function.

    When full, it evicts the most recently added words, which tend to be rare. Eviction only causes recomputation.
    """

    def __init__(
        self, compute_fn: Callable[[list[str]], Iterable], capacity: int = 1_000_000
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._known: dict = {}

    def values_of(self, distinct_words: list[str]) -> list:
        values = list(map(self._known.get, distinct_words))
        missing_indices = [i for i, value in enumerate(values) if value is None]
        for start in range(0, len(missing_indices), 4096):
            batch_indices = missing_indices[start : start + 4096]
            words = [distinct_words[i] for i in batch_indices]
            for i, word, value in zip(
                batch_indices, words, self._compute(words), strict=True
            ):
                values[i] = self._known[word] = value
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return values


def concat_token_ids(
    packed_ids: pa.Array, indices: pa.Array | np.ndarray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the packed token ids at `indices`, in order, and return them with each entry's offset."""
    _, offsets, data = packed_ids.take(indices).buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(indices) + 1) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data, dtype, offsets[-1]), offsets
