"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff for word length or symbols suits one language and one kind of site. Here each measure is sketched
per language and source, and a document fails if it lies far outside the quartiles of its own group. Unlike a
cut at a percentile, such fences reject nothing from a group that holds no junk. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    WORD_PATTERN,
    document_key,
    let,
    stored,
    text_or_empty,
    exclude_documents,
    split_words,
)
from tillhouse.llm.sketches import merge_sketches, estimate_quantiles, build_sketch
from tillhouse.operators.joins import lookup_null_safe

_GROUP_COLUMNS = ["lang", "source"]
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """Fences for the ratio of two counts. `least_spread` stands in where a group's quartiles lie closer together."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.02),
    QualityRule("capitals", "n_capitals", "word_chars", 0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repetition", "n_repeat_words", "n_words", 0.15),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_group: int = 100,
    min_words: int = 50,
) -> DataFrame:
    """For each row of `docs`: `doc_id`, its counts, `base_failed`, the names of its `failed_rules`, and `kept`.

    Whatever its group, a document fails if it has fewer than `min_words` words or over half of them repeat.
    It fails a rule if it lies more than `reach` interquartile ranges beyond a quartile. A null or empty text
    has counts of zero, fails the base and takes no part in thresholds. A null language or source is a value
    of its own. Repeated rows are each counted and returned, and other columns are ignored.
    """
    counts = stored(compute_text_stats(docs))
    fences = stored(compute_group_fences(counts, rules, reach, min_group))
    failed = [
        when(
            ~rule.value.between(
                col("fences")[rule.name].low, col("fences")[rule.name].high
            ),
            rule.name,
        )
        for rule in rules
    ]
    return (
        lookup_null_safe(counts, fences, _GROUP_COLUMNS)
        .withColumn(
            "base_failed",
            (col("n_words") < min_words) | expr("2 * n_repeat_words > n_words"),
        )
        .withColumn("failed_rules", array_compact(array(*failed)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select("document.doc_id", "*")
        .drop("fences")
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The unchanged rows that `judge_quality` keeps under the same options."""
    return exclude_documents(docs, evaluate_quality(docs, **options).filter("NOT kept"))


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """The counts that the rules need, from one pass over the texts and without a shuffle."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    counted = let(
        split_words(text), lambda words: let(lines, lambda lines: counts(words, lines))
    )
    return docs.select(document_key(), *_GROUP_COLUMNS, inline(array(counted)))


def compute_group_fences(
    counts: DataFrame, rules: Sequence[QualityRule], reach: float, min_group: int
) -> DataFrame:
    """Per language and source, a map from each rule's name to its `low` and `high` fence.

    A source with fewer than `min_group` documents in a language gets the fences of that whole language.
    """
    ratios = [
        struct(lit(rule.name).alias("rule"), rule.value.alias("value"))
        for rule in rules
    ]
    own_keys = [*_GROUP_COLUMNS, "rule"]
    language_keys = ["lang", "rule"]
    sketches = build_sketch(
        counts.select(*_GROUP_COLUMNS, inline(array(*ratios))), own_keys, "value"
    )
    own = estimate_quantiles(sketches, own_keys, {"own_q1": 0.25, "own_q3": 0.75})
    pooled = estimate_quantiles(
        merge_sketches(sketches, language_keys), language_keys, {"q1": 0.25, "q3": 0.75}
    ).drop("count")
    q1, q3 = (
        when(col("count") >= min_group, col(f"own_{name}")).otherwise(col(name))
        for name in ("q1", "q3")
    )

    def fence(rule: QualityRule) -> Column:
        margin = reach * greatest(q3 - q1, lit(rule.least_spread))
        low = q1 - margin if rule.two_sided else lit(0.0)
        return when(
            col("rule") == rule.name,
            struct(low.alias("low"), (q3 + margin).alias("high")),
        )

    entries = collect_list(struct("rule", coalesce(*map(fence, rules))))
    groups = lookup_null_safe(own, pooled, language_keys).groupBy(*_GROUP_COLUMNS)
    return groups.agg(map_from_entries(entries).alias("fences"))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Sorting numbers that hold a window's hash above its position brings the few windows that may repeat
    side by side. Only those are spelled out and compared, so a collision of hashes changes nothing.
    """

    def window_at(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_NGRAM_SIZE)]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*window_at(start)), 32) + start

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window_at(start)).alias("text"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - _NGRAM_SIZE), hashed)
    suspects = _filter_duplicate_prefixes(keys, lambda key: shiftright(key, 32))
    repeated = _filter_duplicate_prefixes(
        transform(suspects, spelled), lambda window: window.text
    )
    covered = transform(
        repeated, lambda window: sequence(window.start, window.start + _NGRAM_SIZE - 1)
    )
    return when(
        size(words) > _NGRAM_SIZE, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _filter_duplicate_prefixes(
    items: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The items whose leading part is also that of another item."""

    def among(ordered: Column) -> Column:
        def has_equal(item: Column, at: Column) -> Column:
            return leading_part(item).isin(
                *(leading_part(get(ordered, at + step)) for step in (-1, 1))
            )

        return F.filter(ordered, has_equal)

    return let(sort_array(items), among)
