"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions.

Near duplicates are found with the segment-partition join of Li et al., "Pass-Join" (2011). If a line is split into
one more segment than the edit limit, at least one segment is unedited, and its distance from the nearer end bounds
its position in the other line. In a large corpus many short segments match by chance, so the join runs on hashes and
letter counts. Text is fetched and verified only for the resulting candidates.

Pairs are never materialized: a line needs only one earlier match, and is compared with its likeliest originals first.
Templated lines cause bucket skew, so in those buckets the common text is stripped and the remainder is partitioned
again, provided that this separates the lines. Buckets that remain skewed are sharded across tasks.

Texts are split and their letters counted once, into a scratch table of lines. Each line belongs to many buckets, so
both joins run in multiple passes. Each pass's shuffle is released before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    arrays_overlap,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    overlay,
    pmod,
    posexplode,
    replace,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.once import prevent_inlining
from tillhouse.llm.edit_distance import (
    MAX_EDITS,
    bigram_parities,
    common_prefix_length,
    last_byte_per_char,
    letter_count_signature,
    prefixes_within_edits,
    within_edits,
    strip_common_affixes,
)
from tillhouse.llm.frames import WORD_PATTERN, document_key, let, stored, join_decisions
from tillhouse.operators.joins import (
    skew_safe_join,
    might_be_among,
    might_be_duplicate,
    semi_join_keys,
)
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.session import scoped_settings
from tillhouse.sources.scratch import Scratch, get_scratch_space

# Spark's built-in edit distance rejects a pair quickly, but its cost is quadratic in the length. These limits cap its
# input: first a prefix of both lines, then a prefix of what remains after stripping their common prefix and suffix.
_SCREENED_HEAD, _SCREENED_CORE = 48, 600

# Letters whose counts prefilter pairs, keyed by column name. The choice of letters does not affect the result.
_LETTER_GROUPS = {"commonest": " etaonih", "common": "srdlugb."}
_PREFILTER_COLUMNS = ("characters", *_LETTER_GROUPS)

# These letters are counted only for candidate lines.
_RARE_LETTERS = "wy,fcmpT"

# Longer lines have segments too wide to match by chance, so their letters are counted only if they become candidates.
_MAX_CHANCE_LENGTH = 364

# A segment key skips up to _MAX_SKIPPED characters before the first space, provided that _MIN_KEYED characters remain.
_MAX_SKIPPED, _MIN_KEYED = 12, 14

# Maximum number of lower-sorting keys carried with a line. Beyond this limit, a pair may be compared more than once.
_REMEMBERED_KEYS = 8

# Number of lines per bucket to compare against first, ranked by most copies and then by earliest position.
_LIKELY_ORIGINALS = 3

# Each pass shuffles about _COPIES_PER_TURN times the size of the lines to compare, or _MIN_TURN_BYTES if larger.
_COPIES_PER_TURN, _MIN_TURN_BYTES = 2, 2**28
_ROW_BYTES, _PROBE_BYTES = 128, 32

# The table of all lines is short-lived, and its texts and hashes rarely repeat within a file.
_LINE_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


class _EditThreshold(NamedTuple):
    """Maximum edit distance between two near-duplicate lines, based on the length of the shorter one."""

    min_length: int
    short_edits: int
    long_length: int
    long_edits: int

    def by_length(self, length: Column, value: Callable[[int], Column]) -> Column:
        """Apply `value` to the edit limit for this length."""
        return when(length >= self.long_length, value(self.long_edits)).otherwise(
            value(self.short_edits)
        )

    def length_class(self, length: Column) -> Column:
        """Round a length down to its class: a range of lengths that are segmented identically and share one probe.

        Long segments can afford to lose some width, so classes widen after the first eight and fewer lines probe two.
        """
        base_length = when(length >= self.long_length, self.long_length).otherwise(
            self.min_length
        )
        span = self.by_length(length, lambda edits: lit(max(edits**2 // 2, 1)))
        return length - (length - base_length) % when(
            length - base_length < 8 * span, span
        ).otherwise(4 * span)


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_near_length: int = 20,
    crowd: int = 256,
    long_length: int = 100,
    max_long_edits: int | None = None,
) -> DataFrame:
    """Return the `document` key and zero-based `dropped` line numbers of each document with duplicate lines.

    Lines are delimited by line feeds and ordered by document id (nulls first), then by position. A line duplicates
    an earlier one if they are equal, as determined by a 96-bit digest, or if both have at least `min_near_length`
    characters and are within `max_edits` edits. Copies of a paragraph differ by whole words, so if both have at least
    `long_length` characters the limit is `max_long_edits`, which defaults to `4 * max_edits`, capped at `MAX_EDITS`.
    The earlier line may itself be dropped. Blank lines are never duplicates. `crowd` is the size threshold for
    splitting a bucket; it does not affect the result.
    """
    long_edits = (
        min(4 * max_edits, MAX_EDITS) if max_long_edits is None else max_long_edits
    )
    near = _EditThreshold(min_near_length, max_edits, long_length, long_edits)
    spark, size = docs.sparkSession, col("size")
    with get_scratch_space(spark) as scratch:
        with get_scratch_space(spark) as temp_scratch:
            with_counts = _with_letter_counts(
                _explode_lines(docs), size.between(min_near_length, _MAX_CHANCE_LENGTH)
            )
            with scoped_settings(spark, _LINE_WRITE_CONF):
                lines = stored(with_counts, temp_scratch)
            maybe_duplicate = might_be_duplicate(lines, "digest")
            first_occurrences = stored(
                _get_first_occurrences(lines.filter(maybe_duplicate)), temp_scratch
            )
            exact_duplicates = stored(
                _find_exact_duplicates(
                    lines.filter(maybe_duplicate), first_occurrences
                ),
                scratch,
            )
            distinct_lines = (
                lines.filter(~maybe_duplicate)
                .withColumn("copies", lit(1))
                .unionByName(first_occurrences)
            )
            distinct_lines = distinct_lines.filter(size >= min_near_length).drop(
                "check"
            )
            candidates = _split_skewed_buckets(
                _find_candidate_lines(distinct_lines, near, temp_scratch),
                near,
                crowd,
                temp_scratch,
            )
            candidates = stored(candidates, scratch)
        duplicates = exact_duplicates.union(
            _near_an_earlier_line(candidates, near, crowd, scratch)
        )
        line_numbers = sort_array(collect_set("place.number"))
        return stored(
            duplicates.groupBy("place.document").agg(line_numbers.alias("dropped"))
        )


def dedup_lines(
    docs: DataFrame, dropped_column: str | None = None, **options
) -> DataFrame:
    """Return every row of `docs` with duplicate lines removed from `text`. `options` go to `find_duplicate_lines`.

    A text may become empty; null text stays null. Rows with the same id and text count as one document and are
    rewritten identically. Other columns are unchanged, but `dropped_column`, if given, holds the dropped line numbers.
    """
    dropped = col("dropped")

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), dropped)
        return concat_ws("\n", transform(line_numbers, lambda i: lines[i]))

    text = when(dropped.isNull(), col("row.text")).otherwise(
        let(split("row.text", "\n"), concat_remaining_lines)
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": text}
    if dropped_column:
        columns[dropped_column] = coalesce(dropped, array())
    joined = join_decisions(docs, find_duplicate_lines(docs, **options))
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def _explode_lines(docs: DataFrame) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("number", "line")
    has_word = (F.ascii("line") > ord(" ")) | col("line").rlike(WORD_PATTERN)
    lines = (
        docs.select(document_key(), "text")
        .select("document", numbered_lines)
        .filter(has_word)
    )
    position = struct("document", "number").alias("place")
    digest = prevent_inlining(xxhash64("line")).alias("digest")
    return lines.select(
        position,
        "line",
        F.length("line").alias("size"),
        digest,
        F.hash("line").alias("check"),
    )


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its first position (`place`) and occurrence count (`copies`)."""
    grouped = lines.groupBy("digest", *lines.drop("digest", "place").columns)
    return grouped.agg(F.min("place").alias("place"), F.count("*").alias("copies"))


def _find_exact_duplicates(lines: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    duplicated = first_occurrences.filter("copies > 1").select(
        "digest", "check", col("place").alias("first")
    )
    return (
        skew_safe_join(lines, duplicated, ["digest", "check"], "inner")
        .filter(col("place") > col("first"))
        .select("place")
    )


def _explode_segments(lines: DataFrame) -> DataFrame:
    """Emit each `start` and join `key` at which a `line` of `size` may contain a segment of a line of at least `length`.

    Half of the segments are indexed from the front and the rest, with negative indices, from the back. Scan two
    near-duplicate lines from one end, splitting both whenever the leading line completes a segment. Some piece is then
    unedited and has no more edits than pieces between it and that end. It is unshifted (`is_own`) in the leading line,
    and shifted toward that end by at most that many edits in the other. So at least one of the two lines, though not
    always both, has an own key among the other's keys.

    A wide segment is keyed on `width` characters starting at its first space, so that adjacent shifts share one key.
    Keys are sliced from `last_byte_per_char` of the line's front half, or of its back half if `from_back` is set.
    """
    edits = col("edits")
    segment = col("segment")
    offset = col("offset")
    skip = col("skip")
    last_segment = shiftright(edits, 1)
    segment_width = floor(col("length") / (edits + 1)).cast("int")
    max_shift = when(segment < 0, -segment - 1).otherwise(segment)
    window_offset = (
        when(segment < 0, col("size")).otherwise(-segment) + segment * segment_width
    )
    search_window = substr(
        "half",
        when(segment < 0, segment * segment_width).otherwise(window_offset + 1),
        segment_width + max_shift,
    )

    from_back = col("from_back")
    line_bytes = col("line").cast("binary")
    min_segment = when(from_back, last_segment - edits).otherwise(0)
    max_segment = when(from_back, -1).otherwise(last_segment)
    bytes_needed = (
        (max_segment - min_segment + 1) * segment_width
        + octet_length("line")
        - col("size")
    )
    half = substr(line_bytes, when(from_back, -bytes_needed).otherwise(1), bytes_needed)

    def distance_to_space(pos: Column) -> Column:
        return F.position(lit(" "), col("stretch").cast("string"), pos) - pos

    def find_anchor(pos: Column) -> Column:
        return when(skip == 0, pos).otherwise(pos + least(distance_to_space(pos), skip))

    # The bit mask checks 0 < distance <= skip while searching for the space only once.
    shares_next_anchor = (
        (skip > 0)
        & (offset <= max_shift)
        & ((distance_to_space(offset) - 1).bitwiseAND(2**31 - 1) < skip)
    )
    return (
        lines.withColumn(
            "skip",
            least(greatest(segment_width - _MIN_KEYED, lit(0)), lit(_MAX_SKIPPED)),
        )
        .withColumn("width", segment_width - skip)
        .withColumn("from_back", explode(lit([False, True])))
        .filter(min_segment <= max_segment)
        .withColumn("half", prevent_inlining(half))
        .withColumn("half", prevent_inlining(last_byte_per_char(col("half"))))
        .withColumn("segment", explode_outer(sequence(min_segment, max_segment)))
        .withColumn("stretch", prevent_inlining(concat(search_window, lit(b" "))))
        .withColumn("own_anchor", find_anchor(greatest(segment, lit(0)) + 1))
        .withColumn("offset", explode_outer(sequence(lit(1), max_shift + 1)))
        .filter(~shares_next_anchor)
        .withColumn("anchor", find_anchor(offset))
        .withColumns(
            {
                "start": window_offset + col("anchor"),
                "is_own": col("anchor") == col("own_anchor"),
            }
        )
        .withColumn(
            "key", xxhash64("length", "segment", substr("stretch", "anchor", "width"))
        )
    )


def _with_length_class(
    lines: DataFrame, near: _EditThreshold, length: Column
) -> DataFrame:
    return lines.withColumn("length", length).withColumn(
        "edits", near.by_length(col("length"), lit)
    )


def _build_probe_segments(lines: DataFrame, near: _EditThreshold) -> DataFrame:
    """Segment each line for its own length class and every lower class whose maximum length is within the edit limit."""
    size, other_length = col("size"), col("other")
    lengths = sequence(
        greatest(size - max(near.short_edits, near.long_edits), lit(near.min_length)),
        size,
    )
    is_last_in_class = (other_length == size) | (
        near.length_class(other_length + 1) > other_length
    )
    per_class = lines.withColumn("other", explode_outer(lengths)).filter(
        is_last_in_class
    )
    return _explode_segments(
        _with_length_class(per_class, near, near.length_class(other_length)).filter(
            size - other_length <= col("edits")
        )
    )


def _with_letter_counts(
    lines: DataFrame, condition: Column, **extra_letter_groups: str
) -> DataFrame:
    """Add the `_PREFILTER_COLUMNS`. Each letter group is counted after removing the preceding groups from the line."""
    counts = {"characters": col("size")}
    remaining = when(condition, col("line"))
    for name, letters in (_LETTER_GROUPS | extra_letter_groups).items():
        counts[name], remaining = letter_count_signature(remaining, letters), reduce(
            replace, map(lit, letters), remaining
        )
    return lines.withColumns(counts)


def _hamming_distance(column: str, one: str, other: str) -> Column:
    return expr(f"coalesce(bit_count({one}.{column} ^ {other}.{column}), 0)")


def _passes_count_filter(
    one: str, other: str, edits: Column | int, *extra_columns: str
) -> Column:
    """Prefilter a pair by letter counts. One edit changes at most two counts, or one count and the length."""
    length_diff = expr(f"abs({one}.characters - {other}.characters)")
    count_diff = sum(
        _hamming_distance(column, one, other)
        for column in (*_LETTER_GROUPS, *extra_columns)
    )
    return (length_diff <= edits) & (length_diff + count_diff <= 2 * edits)


def _sharing_a_bucket(
    probes: DataFrame, near: _EditThreshold, scratch: Scratch
) -> DataFrame:
    """Return the `digest`, `key` and `is_own` of probes that share a key with another line of similar letter counts.

    At least one of the two lines must own the key. Front and back segments are joined in separate passes. No text is
    shuffled, and both sides of the self-join reuse one shuffle.
    """
    join_condition = expr(
        "one.key = other.key AND one.digest != other.digest AND (one.is_own OR other.is_own)"
    )
    is_similar = _passes_count_filter(
        "one", "other", near.by_length(least("one.characters", "other.characters"), lit)
    )

    def match_probes(half_filter: Column) -> DataFrame:
        # Spark would otherwise reorder the columns of only one side below the join, and then shuffle twice.
        projected = probes.filter(half_filter).drop(
            *{*probes.columns} - {"key", "digest", "is_own", *_PREFILTER_COLUMNS}
        )
        matched = projected.alias("one").join(
            projected.alias("other").hint("merge"),
            join_condition & is_similar,
            "left_semi",
        )
        return stored(matched.drop(*_PREFILTER_COLUMNS), scratch)

    return match_probes(~col("from_back")).union(match_probes(col("from_back")))


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member set, compared by 96-bit digest. Near duplicates share most of their keys."""
    member_hash = xxhash64("digest", "is_own")
    hash_parts = (
        shiftright(member_hash, 32),
        member_hash.bitwiseAND(2**32 - 1),
        F.hash("digest", "is_own"),
    )
    buckets = members.groupBy("key").agg(
        struct(*map(F.sum, hash_parts)).alias("members")
    )
    return skew_safe_join(
        members,
        buckets.groupBy("members").agg(F.min("key").alias("key")).select("key"),
        "key",
        "left_semi",
    )


def _collect_keys_by_line(members: DataFrame) -> DataFrame:
    keys = {"keys": col("key"), "own_keys": when(col("is_own"), col("key"))}
    return members.groupBy("digest").agg(
        *(sort_array(collect_set(key)).alias(name) for name, key in keys.items())
    )


def _find_candidate_lines(
    lines: DataFrame, near: _EditThreshold, scratch: Scratch
) -> DataFrame:
    """Return the distinct lines that share a bucket with another line, with the matching `keys` and `own_keys`."""
    with get_scratch_space(lines.sparkSession) as temp_scratch:
        members = _sharing_a_bucket(
            _build_probe_segments(lines, near), near, temp_scratch
        )
        line_keys = stored(
            _collect_keys_by_line(_deduplicate_buckets(members)), temp_scratch
        )
        return stored(
            _with_prefilter_signatures(
                lines.filter(might_be_among(line_keys, "digest")).join(
                    line_keys, "digest"
                ),
                near,
            ),
            scratch,
        )


def _split_skewed_buckets(
    suspects: DataFrame, near: _EditThreshold, crowd: int, scratch: Scratch
) -> DataFrame:
    """Re-bucket the lines of each skewed bucket after removing the shared segment and their common prefix and suffix.

    Two lines that match through this segment stay within the edit limit without it, so no match is lost. Buckets of
    near duplicates are left unchanged, because their lines would only collide again in every new bucket.
    """
    memberships = suspects.withColumn("key", explode("keys"))
    memberships = memberships.select(
        "digest", "key", array_contains("own_keys", col("key")).alias("is_own")
    )
    skewed_sizes = stored(
        memberships.groupBy("key").count().filter(col("count") > crowd), scratch
    )
    skewed_keys = skewed_sizes.select("key")
    if skewed_keys.isEmpty():
        return suspects

    skewed_digests = stored(
        semi_join_keys(memberships, skewed_keys).select("digest").distinct(), scratch
    )
    members = semi_join_keys(
        _build_probe_segments(
            stored(semi_join_keys(suspects, skewed_digests), scratch), near
        ),
        skewed_keys,
    )
    members = members.withColumn("rest", overlay("line", lit(""), "start", "width"))
    affixes = members.groupBy("key").agg(
        array(F.min("rest"), F.max("rest")).alias("heads"),
        array(F.min(reverse("rest")), F.max(reverse("rest"))).alias("tails"),
    )
    prefix, suffix = (
        common_prefix_length(col(name)[0], col(name)[1]) for name in ("heads", "tails")
    )
    affixes = stored(
        affixes.select("key", prefix.alias("prefix"), suffix.alias("suffix")), scratch
    )

    min_rest_length = col("length") - col("width")
    length = greatest(min_rest_length - col("prefix") - col("suffix"), lit(0))
    size = length + col("size") - col("length")
    core = substr("rest", least("prefix", min_rest_length) + 1, size)
    cores = skew_safe_join(members, affixes, "key", "inner").withColumnRenamed(
        "key", "bucket"
    )
    passthrough_columns = ("digest", "edits", "bucket", *_PREFILTER_COLUMNS)
    cores = cores.select(
        *passthrough_columns,
        core.alias("line"),
        size.alias("size"),
        length.alias("length"),
    )
    splittable = stored(_find_splittable_buckets(cores), scratch)
    member_count = splittable.select(F.sum("members")).first()[0]
    if not member_count:
        return suspects

    cores = skew_safe_join(cores, splittable.select("bucket"), "bucket", "left_semi")
    probe_count = member_count * (max(near.short_edits, near.long_edits) // 2 + 1) ** 2
    num_passes = _turn_count(
        suspects.select(F.sum(_estimate_row_bytes())).first()[0],
        probe_count * _PROBE_BYTES,
    )

    def build_sub_buckets(turn: int) -> DataFrame:
        with get_scratch_space(suspects.sparkSession) as temp_scratch:
            batch = stored(
                cores.filter(pmod("bucket", lit(num_passes)) == turn), temp_scratch
            )
            return _sharing_a_bucket(
                _explode_segments(batch).withColumn("key", xxhash64("bucket", "key")),
                near,
                scratch,
            )

    unsplit = skew_safe_join(
        memberships, splittable.select(col("bucket").alias("key")), "key", "left_anti"
    )
    line_keys = _collect_keys_by_line(
        reduce(
            DataFrame.unionByName, map(build_sub_buckets, range(num_passes)), unsplit
        )
    )
    return suspects.drop("keys", "own_keys").join(line_keys, "digest")


def _find_splittable_buckets(cores: DataFrame) -> DataFrame:
    """Return each `bucket` and its `members` count where joining on equal segments would more than halve the pairs."""
    edits = col("edits")
    segment = col("segment")
    count = col("count")
    last_segment = shiftright(edits, 1)
    segment_width = floor(col("length") / (edits + 1)).cast("int")
    segment_text = substr(
        "line",
        when(segment < 0, col("size")).otherwise(0) + segment * segment_width + 1,
        segment_width,
    )
    segments = cores.withColumn(
        "segment", explode(sequence(last_segment - edits, last_segment))
    )
    segment_counts = segments.groupBy("bucket", segment, xxhash64(segment_text)).count()
    member_count = F.sum(when(segment == 0, count)).alias("members")
    pair_count = F.sum(count**2).alias("pairs")
    return (
        segment_counts.groupBy("bucket")
        .agg(member_count, pair_count)
        .filter("2 * pairs < pow(members, 2)")
        .drop("pairs")
    )


def _estimate_row_bytes() -> Column:
    return octet_length("line").cast("long") + _ROW_BYTES


def _turn_count(line_bytes: int, shuffled_bytes: int) -> int:
    return max(
        ceil(shuffled_bytes / max(_COPIES_PER_TURN * line_bytes, _MIN_TURN_BYTES)), 1
    )


def _near_an_earlier_line(
    suspects: DataFrame, near: _EditThreshold, crowd: int, scratch: Scratch
) -> DataFrame:
    """Return the positions of candidates that are near duplicates of an earlier line.

    Most match a likely original in their first bucket; only the unmatched lines probe all of their buckets. For a key
    it does not own, a line only needs comparing with the owners, so they are joined on the key's bitwise complement.
    """

    def explode_keys(lines: DataFrame, keys: Column | str, is_probe: bool) -> DataFrame:
        return lines.select(
            "digest",
            "place",
            "copies",
            explode(keys).alias("key"),
            lit(is_probe).alias("seeks"),
        )

    def complement_keys(entries: DataFrame) -> DataFrame:
        return entries.withColumn("key", bitwise_not("key"))

    index_entries = explode_keys(suspects, "keys", is_probe=False)
    first_key = F.slice(concat("own_keys", "keys"), 1, 1)
    originals = top_n_per_group(
        index_entries, ["key"], [desc("copies"), "place"], _LIKELY_ORIGINALS
    ).drop("position")
    entries = stored(
        originals.union(explode_keys(suspects, first_key, is_probe=True)), scratch
    )
    matched = _find_near_duplicates(suspects, entries, near, crowd, scratch)
    unmatched = skew_safe_join(suspects, matched, "place", "left_anti")
    unmatched = stored(
        unmatched.select("digest", "place", "copies", "keys", "own_keys"), scratch
    )
    shifted_probes = explode_keys(
        unmatched, array_except("keys", "own_keys"), is_probe=True
    )
    owners = skew_safe_join(
        explode_keys(suspects, "own_keys", is_probe=False),
        shifted_probes.select("key").distinct(),
        "key",
        "left_semi",
    )
    entries = index_entries.union(
        explode_keys(unmatched, "own_keys", is_probe=True)
    ).union(complement_keys(shifted_probes.unionByName(owners)))
    return matched.union(_find_near_duplicates(suspects, entries, near, crowd, scratch))


def _find_near_duplicates(
    suspects: DataFrame,
    entries: DataFrame,
    near: _EditThreshold,
    crowd: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the positions of lines within the edit limit of an earlier line.

    Each row of `entries` either probes a key (`seeks`) or indexes a line under it. The number of passes grows with the
    number of bucket lookups, so disk usage stays proportional to the size of the lines.
    """
    with get_scratch_space(suspects.sparkSession) as temp_scratch:
        lookups = stored(
            _plan_bucket_lookups(entries, crowd, temp_scratch), temp_scratch
        )
        lookup_lines = (
            suspects.drop("keys", "own_keys")
            .filter(might_be_among(lookups, "digest"))
            .join(lookups, "digest")
        )
        lookup_lines, row_bytes = (
            stored(lookup_lines, temp_scratch),
            _estimate_row_bytes(),
        )
        fanout = aggregate(
            "sought.shards",
            F.size("offered").cast("long"),
            lambda acc, shards: acc + shards,
        )
        line_bytes, shuffled_bytes = lookup_lines.select(
            zeroifnull(F.sum(row_bytes)), zeroifnull(F.sum(row_bytes * fanout))
        ).first()
        num_passes = _turn_count(line_bytes, shuffled_bytes)
        matches = [
            stored(_compared(lookup_lines, near, pass_index, num_passes), scratch)
            for pass_index in range(num_passes)
        ]
    return reduce(DataFrame.union, matches).distinct()


def _plan_bucket_lookups(entries: DataFrame, crowd: int, scratch: Scratch) -> DataFrame:
    """Return the keys each line is indexed under for later lines (`offered`) and probes for earlier lines (`sought`).

    Each key is paired with the number of `shards` its bucket is split into.
    """
    position = col("place")
    is_probe = col("seeks")
    buckets = entries.groupBy("key").agg(
        F.ceil(sqrt(count_if(~is_probe) / crowd)).alias("shards"),
        F.min(when(~is_probe, position)).alias("first"),
        F.max(when(is_probe, position)).alias("last"),
    )
    buckets = stored(buckets.filter(col("first") < col("last")), scratch)
    role_filters = {
        "offered": ~is_probe & (position < col("last")),
        "sought": is_probe & (position > col("first")),
    }
    required_entries = skew_safe_join(entries, buckets, "key", "inner").filter(
        role_filters["offered"] | role_filters["sought"]
    )
    lookup = struct("key", "shards")
    return required_entries.groupBy("digest").agg(
        *(
            sort_array(collect_set(when(condition, lookup))).alias(role)
            for role, condition in role_filters.items()
        )
    )


def _with_prefilter_signatures(lines: DataFrame, near: _EditThreshold) -> DataFrame:
    """Add the signatures that prune most pairs. Long lines skip `parities`, as their edits could flip too many bits."""
    line = col("line")
    may_match_short_line = col("size") < near.long_length + near.short_edits
    with_counts = _with_letter_counts(lines, lit(True), rare=_RARE_LETTERS)
    return with_counts.withColumn(
        "parities", when(may_match_short_line, bigram_parities(line))
    )


def _compared(
    visitors: DataFrame, near: _EditThreshold, turn: int, turns: int
) -> DataFrame:
    """Verify candidates with a semi join over one pass's shards. A line is indexed in one shard per bucket and probes all."""

    def explode_lookups(role: str, shard: Column) -> DataFrame:
        exploded = visitors.select("*", posexplode(role).alias("at", "visit")).select(
            "*", "visit.*"
        )
        lower_keys = F.slice(f"{role}.key", 1, least("at", lit(_REMEMBERED_KEYS)))
        batch = exploded.withColumn("shard", shard).filter(
            pmod(xxhash64("key", "shard"), lit(turns)) == turn
        )
        return batch.withColumn("lesser_keys", lower_keys)

    earlier = explode_lookups("offered", pmod("digest", "shards")).alias("earlier")
    later = explode_lookups(
        "sought", explode(sequence(lit(0), col("shards") - 1))
    ).alias("later")
    earlier_line = col("earlier.line")
    later_line = col("later.line")

    def is_within_edit_distance(edits: int) -> Column:
        def cores_match(cores: Column) -> Column:
            pair = cores[0], cores[1]
            return prefixes_within_edits(*pair, edits, _SCREENED_CORE) & within_edits(
                *pair, edits
            )

        # Outside a lambda, Spark would compute the length of both lines before evaluating the cheaper prefilters.
        def lines_match(lines: Column) -> Column:
            pair = lines[0], lines[1]
            return prefixes_within_edits(*pair, edits, _SCREENED_HEAD) & let(
                strip_common_affixes(*pair), cores_match
            )

        return (
            _passes_count_filter("earlier", "later", edits, "rare")
            & (_hamming_distance("parities", "earlier", "later") <= 4 * edits)
            & ~arrays_overlap("earlier.lesser_keys", "later.lesser_keys")
            & let(array(earlier_line, later_line), lines_match)
        )

    join_condition = expr(
        "earlier.key = later.key AND earlier.shard = later.shard AND earlier.place < later.place"
    )
    is_match = join_condition & near.by_length(
        least("earlier.size", "later.size"), is_within_edit_distance
    )
    return (
        later.join(earlier.hint("merge"), is_match, "left_semi")
        .select("place")
        .distinct()
    )
