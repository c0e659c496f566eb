"""Pack tokenised documents into training sequences with minimal padding.

`tokenize_into_pieces` tokenises, `pack_pieces` assigns each piece a sequence and offset, and `assemble_sequences`
concatenates each sequence's pieces. Token ids are stored as little-endian uint32 values in a binary column.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    raise_error,
    repeat,
    sort_array,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tillhouse.llm.frames import stored, text_or_empty
from tillhouse.llm.layouts import PackingLayout, plan_layouts
from tillhouse.llm.workers import (
    WordCache,
    concat_token_ids,
    sizes_to_offsets,
    prepare_workers,
    concat_ranges,
    read_vocabulary,
    split_words,
    strings,
    slice_text_batches,
)

_TOKEN_ID_DTYPE = "<u4"
# Each cached word and its ids take about 200 bytes, which a worker retains even while idle.
_WORD_CACHE_SIZE = 500_000
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION_SUFFIXES = ["", ".", ","]
_SIMPLE_WORD_PATTERN = re.compile(
    f"([{_LETTERS}]+)([{''.join(_PUNCTUATION_SUFFIXES)}]?)"
)
_SLOT_COLUMNS = [
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split the ids into full windows plus a remainder.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids`. Null or empty text yields one piece containing only
    the end id. Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(
        _CachingEncoder(read_vocabulary(spark, tokenizer_path))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2**20):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(doc_tokens)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(lengths) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, window: int = 2048, shards: int = 1024) -> DataFrame:
    """Assign `sequence_id` and `offset` so that each sequence is contiguous and has at most `window` tokens.

    Only the `length` histogram is collected to the driver. The layouts planned from it reserve numbered slots for each
    length, and each piece takes the slot matching its index. Pieces of one length are indexed in `shards` independent
    partitions to avoid skew on the most common length. Pieces are ordered by a hash of all their columns, so the result
    does not depend on partitioning or retries, and only fully identical pieces are interchangeable.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    length = col("length")
    validated_length = when(length.between(1, window), length).otherwise(
        raise_error(f"a length is not in 1..{window}")
    )
    histogram = np.zeros(window + 1, np.int64)
    for size, frequency in pieces.groupBy(validated_length).count().collect():
        histogram[size] = frequency
    slots = _build_slot_table(pieces.sparkSession, plan_layouts(histogram))

    slot_index = col("number") - col("first_number")
    joined = _index_pieces_by_length(pieces, shards).join(broadcast(slots), "length")
    return joined.filter("number >= first_number AND number < end_number").select(
        "piece.*",
        expr("first_sequence + (number - first_number) DIV per_sequence").alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("per_sequence") * length).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, its pieces' `offsets` and `doc_ids`, and the concatenated `ids`.

    The ids are padded to `window` unless the token count is a power of two, which is already a valid batch length.
    """
    pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        concat(ids, padding).alias("ids"),
    )


def _index_pieces_by_length(pieces: DataFrame, shards: int) -> DataFrame:
    """Return each row as a `piece` struct with its zero-based index (`number`) among pieces of the same `length`."""
    hashed = pieces.select(
        "length", F.struct("*").alias("piece"), xxhash64("*").alias("order")
    )
    sharded = hashed.withColumn("shard", pmod("order", lit(shards)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("order")
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "number", col("before") + row_number - 1
    )


def _build_slot_table(spark: SparkSession, layouts: list[PackingLayout]) -> DataFrame:
    """Build one row per layout and length. The window size bounds the row count, so the table can be broadcast."""
    rows, next_index, sequence_id = [], {}, 0
    for slots, num_sequences in layouts:
        offset = 0
        for length, per_sequence in slots.items():
            first_index = next_index.get(length, 0)
            next_index[length] = first_index + per_sequence * num_sequences
            rows.append(
                (
                    length,
                    first_index,
                    next_index[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))


class _CachingEncoder:
    """Tokenizer wrapper for Python workers. Caches ids per word if the tokenizer discards whitespace between words."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache | None:
        """Word cache using the first fast path that reproduces the tokenizer's ids on a probe text, or None."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                " One,  two\n\n3\tit's \r\n(five)\x0b\x0c.",
                f"{_LETTERS}.",
                *added_tokens,
                "",
            ]
        )
        for encode_fn in (self._packed_words, self._packed):
            if self._packed([probe]) == [b"".join(encode_fn(probe.split()))]:
                return WordCache(encode_fn, _WORD_CACHE_SIZE)
        return None

    @cached_property
    def _letter_images(self) -> dict[int, str]:
        """Translation table from each of `_LETTERS` to its normalised, pre-tokenised form."""
        normalizer = self._tokenizer.normalizer or normalizers.Sequence([])
        pre_tokenizer = self._tokenizer.pre_tokenizer or pre_tokenizers.Sequence([])
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )[0][0]
            for letter in _LETTERS
        }

    def _packed_words(self, words: list[str]) -> list[bytes]:
        """Encode words, passing simple ones directly to the model; earlier stages take twice as long as the merges."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._letter_images
        suffix_ids = dict(
            zip(_PUNCTUATION_SUFFIXES, self._packed(_PUNCTUATION_SUFFIXES))
        )

        def encode_word(word: str) -> bytes:
            if not (match := _SIMPLE_WORD_PATTERN.fullmatch(word)):
                return self._packed([word])[0]
            ids = [
                token.id for token in tokenize(match[1].translate(translation_table))
            ]
            return struct.pack(f"<{len(ids)}I", *ids) + suffix_ids[match[2]]

        return [encode_word(word) for word in words]

    def _packed(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's offset into it."""
        if self._words is None:
            id_table = pa.array(self._packed(strings(texts)), pa.large_binary())
            return concat_token_ids(id_table, np.arange(len(texts)), _TOKEN_ID_DTYPE)
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        id_table = pa.array(
            self._words.values_of(strings(dict_encoded.dictionary)), pa.large_binary()
        )
        ids, word_offsets = concat_token_ids(
            id_table, dict_encoded.indices, _TOKEN_ID_DTYPE
        )
        return ids, word_offsets[text_offsets]
