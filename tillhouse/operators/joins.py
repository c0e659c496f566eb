"""Joins between a large table and a smaller one whose size is not known in advance.

None of these helpers forces a broadcast. Spark broadcasts the smaller side if it fits within
`spark.sql.autoBroadcastJoinThreshold`; otherwise both sides are shuffled and adaptive query
execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_seconds,
    xxhash64,
)

_PERIOD_SECONDS = 32 * 86_400
_MAX_FILTER_WORDS = 2**22
_MAX_FILTER_KEYS = 32 * _MAX_FILTER_WORDS

# Up to this many keys, the largest Bloom filter has a false positive rate of only a few percent.
_SELECTIVE_KEYS = 8 * _MAX_FILTER_WORDS

# Up to this many keys, shuffling them is cheaper than the extra scans needed to prefilter them.
_FEW_KEYS = 2**20

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 2**16, 2**21


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size that `explain("cost")` shows is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def skew_safe_join(
    rows: DataFrame, other: DataFrame, on: str | list | Column, how: str = "left"
) -> DataFrame:
    """Join `other` to `rows` so that a hot key in `rows` is spread across many tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle introduced for the
    join. A side that was just grouped by the join key would reuse its partitioning and prevent the
    split; rebalancing it first discards that partitioning.
    """
    return rows.join(
        other if fits_broadcast(other) else other.hint("rebalance"), on, how
    )


def fill_nulls_from(
    rows: DataFrame, other: DataFrame, key: str, column: str
) -> DataFrame:
    """Fill nulls in `column` from the same column in `other`, which must have one row per key.

    If `other` is too large to broadcast, only the rows with a null are shuffled for the join.
    """
    fill_values = other.select(key, col(column).alias("_fill"))

    def fill_nulls(df: DataFrame) -> DataFrame:
        return (
            skew_safe_join(df, fill_values, key)
            .withColumn(column, coalesce(column, "_fill"))
            .select(rows.columns)
        )

    if fits_broadcast(fill_values):
        return fill_nulls(rows)
    is_null = col(column).isNull()
    return rows.filter(~is_null).unionByName(fill_nulls(rows.filter(is_null)))


def lookup_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `skew_safe_join` with null-safe equality on the join key."""
    key_aliases = {name: f"_other_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return skew_safe_join(
        rows, other.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition `row_count` rows by `key` so that each partition can be grouped or sorted in memory.

    AQE sizes partitions by compressed bytes, a poor estimate for rows that are narrow or will be exploded later.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(
            ceil(row_count / _MAX_TASK_ROWS),
            min(row_count // _MIN_TASK_ROWS, parallelism),
            1,
        ),
        *key,
    )


def might_be_among(keys: DataFrame, key: str) -> Column:
    """Build a predicate to apply before joining with `keys`, so that most unmatched rows are not shuffled.

    Uses a Bloom filter of bounded size, or a literal true if the keys can be broadcast or exceed its capacity.
    """
    if fits_broadcast(keys) or (key_count := keys.count()) > _MAX_FILTER_KEYS:
        return lit(True)
    return _build_bloom_filter(_hash_keys(keys, [key]), [key], key_count)


def might_be_duplicate(rows: DataFrame, key: str) -> Column:
    """Build a predicate matching all rows with a duplicate key, with few false positives. Only hashes are shuffled."""
    row_count = rows.count()
    hash_counts = (
        repartition_by_row_count(_hash_keys(rows, [key]), ["digest"], row_count)
        .groupBy("digest")
        .count()
    )
    return _build_bloom_filter(
        hash_counts.filter(col("count") > 1), [key], row_count // 16
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run a null-safe semi join on the columns of `keys`, optimised for keys that match few rows."""
    return sparse_join(rows, keys, keys.columns, "left_semi")


def sparse_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, semi or anti `lookup_null_safe` where few rows match. Most unmatched rows skip the shuffle.

    Both sides may be scanned several times. If `other` is the larger side, it is prefiltered by the keys of `rows`. If
    both have too many keys for a Bloom filter, their shared keys are found by joining on key hashes.
    """
    if fits_broadcast(other):
        return lookup_null_safe(rows, other, key, how)
    might_match, other = _prefilter_join(rows, other, key)
    joined = lookup_null_safe(rows.filter(might_match), other, key, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(rows.filter(~might_match), allowMissingColumns=True)
    )


def split_anti_join(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the result of an anti `sparse_join` in two parts: the unshuffled rows and the shuffled rows."""
    if fits_broadcast(keys):
        return lookup_null_safe(rows, keys, keys.columns, "left_anti"), rows.limit(0)
    might_match, keys = _prefilter_join(rows, keys, keys.columns)
    return rows.filter(~might_match), lookup_null_safe(
        rows.filter(might_match), keys, keys.columns, "left_anti"
    )


def _prefilter_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[Column, DataFrame]:
    """Return a predicate for the `rows` that might match, and a subset of `other` that contains all matches."""
    if rows.select(*key).dtypes != other.select(*key).dtypes:
        return lit(True), other
    digests = _hash_keys(other, key)
    other_count = other.count()
    if other_count > min(_FEW_KEYS, _SELECTIVE_KEYS):
        row_count = rows.count()
        if row_count <= min(other_count, _SELECTIVE_KEYS):
            other = other.filter(
                _build_bloom_filter(_hash_keys(rows, key), key, row_count)
            )
            digests = _hash_keys(other, key)
            other_count = other.count()
        elif other_count > _SELECTIVE_KEYS:
            all_digests = digests.withColumn("side", lit(0)).union(
                _hash_keys(rows, key).withColumn("side", lit(1))
            )
            grouped = repartition_by_row_count(
                all_digests, ["digest"], other_count + row_count
            ).groupBy("digest")
            shared_digests = grouped.agg(
                (F.min("side") < F.max("side")).alias("is_shared")
            ).filter("is_shared")
            is_shared = _build_bloom_filter(shared_digests, key, other_count)
            return is_shared, other.filter(is_shared)
    return _build_bloom_filter(digests, key, other_count), other


def _hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(xxhash64(*key).alias("digest"))


def _build_bloom_filter(
    digests: DataFrame, key: Sequence[str], expected_count: int
) -> Column:
    """Build a predicate that tests whether the hash of a row's `key` might be in `digests`. It is never null."""
    num_words = min(expected_count // 2 + 1, _MAX_FILTER_WORDS)

    def word_index(digest: Column) -> Column:
        return pmod(shiftright(digest, 18), lit(num_words)).cast("int")

    def bit_mask(digest: Column) -> Column:
        offsets = (
            shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
        )
        first, second, third = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    build_hash = col("digest")
    probe_hash = xxhash64(*key)
    nonzero_words = (
        digests.groupBy(word_index(build_hash).alias("word"))
        .agg(bit_or(bit_mask(build_hash)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom_filter = digests.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return get(bloom_filter, word_index(probe_hash)).bitwiseAND(
        bit_mask(probe_hash)
    ) == bit_mask(probe_hash)


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each row to the version of its key that was valid at `timestamp_col`, dropping unmatched rows.

    `versions` has non-overlapping intervals from `valid_from` (inclusive) to `valid_to` (exclusive); null means
    unbounded. Bounded intervals are exploded into each month-long bucket they overlap and unbounded ones go into
    a null bucket, so a row is compared with the versions in its bucket rather than its key's full history.
    """

    def time_bucket(column: str) -> Column:
        return floor(unix_seconds(column) / _PERIOD_SECONDS)

    bucketed_versions = versions.withColumn(
        "_slot",
        explode_outer(sequence(time_bucket("valid_from"), time_bucket("valid_to"))),
    )
    probes = rows.dropna(subset=[key, timestamp_col]).withColumn(
        "_slot", explode(array(time_bucket(timestamp_col), lit(None)))
    )
    has_started = col("valid_from").isNull() | (col("valid_from") <= col(timestamp_col))
    not_expired = col("valid_to").isNull() | (col(timestamp_col) < col("valid_to"))
    return (
        lookup_null_safe(probes, bucketed_versions, [key, "_slot"], "inner")
        .filter(has_started & not_expired)
        .drop("_slot")
    )
