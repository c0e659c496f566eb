"""Tests for the batch size and cache limits that bound Python worker memory."""

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat, when

from tests.llm.corpus import collect_records
from tillhouse.llm.workers import BATCH_BYTES, WordCache, prepare_workers
from tillhouse.session import scoped_settings


def test_arrow_batches_are_size_bounded_without_splitting_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    prepare_workers(spark)
    text_length = when(col("id") == 100, 2 * BATCH_BYTES).otherwise(100_000)
    texts_df = spark.range(201, numPartitions=1).select(
        repeat(lit("x"), text_length).alias("text")
    )
    batches = [
        row["lengths"]
        for row in collect_records(
            texts_df.mapInArrow(get_text_lengths, "lengths array<long>")
        )
    ]
    assert sum(batches, []) == [100_000] * 100 + [2 * BATCH_BYTES] + [100_000] * 100
    assert all(sum(batch[:-1]) < BATCH_BYTES for batch in batches)


def test_preserves_user_configured_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with scoped_settings(spark, {conf_key: "1000"}):
        prepare_workers(spark)
        assert spark.conf.get(conf_key) == "1000"


def test_full_word_cache_evicts_newest_entries_and_returns_correct_values():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return map(len, words)

    cache = WordCache(compute_lengths, capacity=4)
    words = ["x" * length for length in range(6)]
    assert cache.values_of(words) == cache.values_of(words) == list(range(6))
    assert computed_words == words + words[3:]
