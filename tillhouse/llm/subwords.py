"""SentencePiece encoding and decoding. Encoding uses a corpus-wide lookup table of distinct chunks.

A chunk is a run of whitespace markers plus the following word. If no piece has a marker after another character,
no piece can span two chunks, so a text's ids are its chunks' ids concatenated, and each chunk is tokenized only once.

One row per word would shuffle many times the corpus size and cause skew on common words, so texts are processed
in blocks. Each block dictionary-encodes its chunks and sends every distinct chunk to a shard chosen by hash.
A shard tokenizes each distinct chunk once and serves all blocks from that cache. The token ids are then joined
back to the chunk positions. The texts themselves are never shuffled.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.frames import stored, text_or_empty
from tillhouse.llm.workers import (
    WordCache,
    concat_token_ids,
    sizes_to_offsets,
    prepare_workers,
    read_vocabulary,
    strings,
    slice_text_batches,
)

_WORD_BOUNDARY_MARKER = "▁"
_TOKEN_ID_DTYPE = "<i4"

# Schema of a block's parts. A "chunks" part is sent to a shard and returned as an "ids" part. The "owners" part maps
# each chunk to its shard. A "positions" part holds the dictionary codes for a slice of texts: `known` is the number
# of distinct chunks seen before that slice, and `sizes` is the number of chunks in each text.
_PART_SCHEMA = pa.schema(
    {
        "block": pa.string(),
        "shard": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "known": pa.int64(),
        "sizes": pa.binary(),
        "content": pa.binary(),
        "kind": pa.string(),
    }
)


def encode(
    docs: DataFrame,
    model_path: str,
    add_eos: bool = True,
    round_trip: bool = False,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Tokenize each row of `docs` without sampling and return its `doc_id` and token `ids`.

    Null text is treated as empty and yields only the EOS id. Null and duplicate document ids are preserved,
    and other columns are ignored. `block_bytes` bounds per-task memory and does not affect the result.
    Raises `ValueError` if the model does not mark the start of every word, or has pieces that span words.
    `round_trip` adds the decoded `text` (see `decode`) in the same task, avoiding a second Python worker per core.
    """
    spark = docs.sparkSession
    model = _broadcast_model(spark, model_path, by_chunks=True)
    num_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split_into_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, buffered_bytes = [], 0
        for batch in slice_text_batches(batches, min(block_bytes, 2**20)):
            slices.append(
                (batch["doc_id"].to_pylist(), *model.value.chunks(batch["text"]))
            )
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= block_bytes:
                yield from _build_block_parts(slices, num_shards)
                slices, buffered_bytes = [], 0
        if slices:
            yield from _build_block_parts(slices, num_shards)

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(model.value.segment)
        for part in _iter_parts(batches):
            ids = cache.values_of(
                bz2.decompress(part["content"]).decode().split(_WORD_BOUNDARY_MARKER)
            )
            yield pa.RecordBatch.from_pylist(
                [{**part, "kind": "ids", "content": bz2.compress(b"".join(ids))}],
                _PART_SCHEMA,
            )

    def assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assemble_encoded_texts(
            list(_iter_parts(batches)),
            model.value.processor.eos_id() if add_eos else None,
        ):
            yield (
                batch.append_column("text", model.value.decode(batch["ids"]))
                if round_trip
                else batch
            )
        pa.default_memory_pool().release_unused()

    schema = from_arrow_schema(_PART_SCHEMA)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    parts = stored(texts.mapInArrow(split_into_parts, schema), None, "kind")
    token_parts = (
        parts.where("kind = 'chunks'")
        .repartitionById(num_shards, "shard")
        .mapInArrow(tokenize_chunks, schema)
    )
    blocks = parts.where("kind != 'chunks'").unionByName(token_parts).groupBy("block")
    return blocks.applyInArrow(
        assemble_block, "doc_id long, ids array<int>" + ", text string" * round_trip
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `text` column. A null array yields null text; null elements are skipped."""
    model = _broadcast_model(encoded.sparkSession, model_path, by_chunks=False)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return model.value.decode(ids)

    return encoded.withColumn("text", decode_ids("ids"))


class _SerializableModel:
    """A SentencePiece model that is serialized as the bytes of its model file and loaded lazily."""

    def __init__(self, content: bytes):
        self._content = content

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def keeps_chunks_apart(self) -> bool:
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        marks_word_starts = (
            self.processor.normalize("a b")
            == f"{_WORD_BOUNDARY_MARKER}a{_WORD_BOUNDARY_MARKER}b"
        )
        return marks_word_starts and not any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the chunks of all normalized texts, with markers replaced by spaces, and the chunk count per text."""
        normalized = [
            text.replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for text in self.processor.normalize(strings(texts))
        ]
        content = b"".join(normalized)
        text_starts = sizes_to_offsets([len(text) for text in normalized])
        is_marker = np.frombuffer(content, np.uint8) == ord(" ")
        is_start = np.zeros(len(content) + 1, bool)
        is_start[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        return _array_from_offsets(pa.large_string(), content, starts).cast(
            pa.string()
        ), np.diff(np.searchsorted(starts, text_starts))

    def segment(self, chunks: list[str]) -> list[bytes]:
        """Return each chunk's token ids, terminated by -1. The model adds the first marker itself, except to empty text."""
        marker_only_ids = [self.processor.piece_to_id(_WORD_BOUNDARY_MARKER)]
        chunk_token_ids = self.processor.encode(
            [chunk[1:] for chunk in chunks], num_threads=1
        )
        return [
            np.array([*(ids or marker_only_ids), -1], _TOKEN_ID_DTYPE).tobytes()
            for ids in chunk_token_ids
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        def decode_row(row: pa.ListScalar) -> str:
            return (
                self.processor.decode(row.values.drop_null().to_numpy().tolist()) or ""
            )

        return pa.array(
            (decode_row(row) if row.is_valid else None for row in ids), pa.string()
        )


def _broadcast_model(spark: SparkSession, path: str, by_chunks: bool) -> Broadcast:
    content = read_vocabulary(spark, path)
    if by_chunks and not _SerializableModel(content).keeps_chunks_apart():
        raise ValueError(
            f"the pieces of {path} can span words, so its words can't be segmented one by one"
        )
    prepare_workers(spark)
    return spark.sparkContext.broadcast(_SerializableModel(content))


def _build_block_parts(
    slices: list[tuple[list, pa.Array, np.ndarray]], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a block's chunks and yield its parts. First occurrences are coded as 0, which compresses well."""
    encoded = (
        pa.chunked_array([chunks for _, chunks, _ in slices])
        .dictionary_encode()
        .combine_chunks()
    )
    distinct_chunks = encoded.dictionary
    codes = encoded.indices.to_numpy() + 1
    codes[np.diff(np.maximum.accumulate(codes), prepend=np.int32(0)) > 0] = 0
    shard_ids = (
        np.fromiter(map(crc32, strings(distinct_chunks.cast(pa.binary()))), np.uint32)
        % num_shards
    )
    parts = [{"kind": "owners", "content": _compress_ints(shard_ids)}]

    shard_order = np.argsort(shard_ids, kind="stable")
    for shard, (start, end) in enumerate(
        pairwise(sizes_to_offsets(np.bincount(shard_ids)))
    ):
        if end > start:
            chunks = _WORD_BOUNDARY_MARKER.join(
                strings(distinct_chunks.take(shard_order[start:end]))
            )
            parts.append(
                {
                    "kind": "chunks",
                    "shard": shard,
                    "content": bz2.compress(chunks.encode()),
                }
            )
    slice_ends = np.cumsum([len(chunks) for _, chunks, _ in slices])
    num_seen = 0
    for (doc_ids, _, counts), slice_codes in zip(slices, np.split(codes, slice_ends)):
        sizes = _compress_ints(counts)
        content = _compress_ints(slice_codes)
        parts.append(
            {
                "kind": "positions",
                "doc_ids": doc_ids,
                "known": num_seen,
                "sizes": sizes,
                "content": content,
            }
        )
        num_seen += np.count_nonzero(slice_codes == 0)
    block_id = uuid4().hex
    pa.default_memory_pool().release_unused()
    yield pa.RecordBatch.from_pylist(
        [{"block": block_id, **part} for part in parts], _PART_SCHEMA
    )


def _assemble_encoded_texts(
    parts: list[dict], eos_id: int | None
) -> Iterator[pa.RecordBatch]:
    kinds = "owners", "ids", "positions"
    (shard_map_part,), token_parts, position_parts = (
        [part for part in parts if part["kind"] == kind] for kind in kinds
    )
    token_parts.sort(key=lambda part: part["shard"])
    delimited_ids = np.frombuffer(
        b"".join(bz2.decompress(part["content"]) for part in token_parts),
        _TOKEN_ID_DTYPE,
    )
    sizes = np.diff(np.flatnonzero(delimited_ids < 0), prepend=-1) - 1
    lookup_table = _array_from_offsets(
        pa.large_binary(),
        delimited_ids[delimited_ids >= 0],
        sizes_to_offsets(sizes) * delimited_ids.itemsize,
    )
    lookup_table = lookup_table.take(
        np.argsort(
            np.argsort(_decompress_ints(shard_map_part["content"]), kind="stable")
        )
    )
    for part in position_parts:
        codes = _decompress_ints(part["content"])
        codes = np.where(codes == 0, part["known"] + np.cumsum(codes == 0), codes) - 1
        ids, chunk_offsets = concat_token_ids(lookup_table, codes, _TOKEN_ID_DTYPE)
        offsets = chunk_offsets[sizes_to_offsets(_decompress_ints(part["sizes"]))]
        if eos_id is not None:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
        doc_ids = pa.array(part["doc_ids"], pa.int64())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            }
        )


def _iter_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _array_from_offsets(
    data_type: pa.DataType, content: bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )


def _compress_ints(values: Iterable[int]) -> bytes:
    """Compress small integers by byte plane, flushing after each plane so it gets its own entropy coding."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=4 * len(values))
    planes = np.asarray(values, _TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, 4).T
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), _TOKEN_ID_DTYPE)
