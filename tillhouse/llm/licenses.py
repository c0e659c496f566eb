"""Detect licenses in documents using the Dice coefficient of word bigrams, without a shuffle.

For sets A and B, the coefficient is 2|A ∩ B| / (|A| + |B|). It can reach a threshold t only if the intersection,
and therefore each set, is at least t / (2 - t) times the size of the larger set. This bound prunes candidates in
two stages: a document must contain enough of a template's bigrams, and a passage must be similar to it in size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.once import prevent_inlining
from tillhouse.llm.frames import let, text_or_empty
from tillhouse.llm.license_templates import TEMPLATES

_TERM_PATTERN = r"[0-9]+\.[0-9]+|[\p{L}\p{N}]+"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"
_EPSILON = 1e-9
_RUNS_SCHEMA = "array<struct<start: int, bigrams: array<string>>>"
_MATCHES_SCHEMA = (
    "array<struct<rank: double, license: string, dice: double, start: int, end: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best matching `license`, its `dice` score, and all matched `licenses`, best first.

    Case, punctuation, comment markers and the spelling "licence" are normalized before matching. Every run of
    consecutive lines or sentences is a passage. A passage matches its most similar template if the score is at
    least `min_dice`, with ties broken by identifier order. A match is discarded if a higher-scoring match overlaps
    at least a third of it, because part of one license often resembles another.
    Null, empty and unmatched texts get a null license and an empty array. Duplicate rows and null ids are
    preserved, and other columns are ignored. `templates` maps each license identifier to its template texts.
    """
    template_bigrams = _build_template_bigrams(docs.sparkSession, templates)
    vocabulary = sorted(
        {bigram for template in template_bigrams for bigram in template["bigrams"]}
    )
    min_ratio = min_dice / (2 - min_dice) - _EPSILON
    text = text_or_empty()

    def find_candidates(known_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            min_overlap = min_ratio * size(template.bigrams)
            return (size(known_bigrams) >= min_overlap) & (
                size(array_intersect(template.bigrams, known_bigrams)) >= min_overlap
            )

        return F.filter(
            _json_literal(
                template_bigrams,
                "array<struct<license: string, bigrams: array<string>>>",
            ),
            has_enough_overlap,
        )

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        def has_similar_size(template: Column) -> Column:
            return size(bigrams).between(
                min_ratio * size(template.bigrams), size(template.bigrams) / min_ratio
            )

        def score_template(template: Column) -> Column:
            overlap = size(array_intersect(bigrams, template.bigrams))
            dice = 2 * overlap / (size(bigrams) + size(template.bigrams))
            return struct(
                (-dice).alias("rank"),
                template.license.alias("license"),
                dice.alias("dice"),
            )

        scored = transform(F.filter(candidates, has_similar_size), score_template)
        return array_min(
            F.filter(scored, lambda match: match.dice >= min_dice - _EPSILON)
        )

    def find_matches(known_bigrams: Column, candidates: Column) -> Column:
        def rank_matches(max_template_size: Column) -> Column:
            def may_still_match(run: Column) -> Column:
                """Out-of-vocabulary bigrams lower a run's score even if it later includes an entire template."""
                min_size = greatest(
                    size(run),
                    max_template_size + size(array_except(run, known_bigrams)),
                )
                return min_size <= max_template_size / min_ratio

            return sort_array(
                _find_matching_runs(
                    text, may_still_match, lambda run: find_best_match(run, candidates)
                )
            )

        ranked = let(
            array_max(transform(candidates, lambda template: size(template.bigrams))),
            rank_matches,
        )
        return when(
            size(candidates) > 0, let(ranked, _best_match_per_license)
        ).otherwise(array())

    def scan_document(known_bigrams: Column) -> Column:
        return let(
            find_candidates(known_bigrams),
            lambda candidates: find_matches(known_bigrams, candidates),
        )

    known_bigrams = array_intersect(
        _adjacent_pairs(_tokenize(text)), _json_literal(vocabulary, "array<string>")
    )
    matches_df = docs.select(
        "doc_id", prevent_inlining(let(known_bigrams, scan_document)).alias("matches")
    )
    best_match = get("matches", 0)
    licenses = array_distinct("matches.license").alias("licenses")
    return matches_df.select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        licenses,
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(_TERM_PATTERN), 0
    )


def _adjacent_pairs(tokens: Column) -> Column:
    def build_bigrams(tokens: Column) -> Column:
        return transform(
            F.slice(tokens, 2, size(tokens)),
            lambda token, prev_index: concat_ws(" ", tokens[prev_index], token),
        )

    return let(tokens, build_bigrams)


def _distinct_bigrams(text: Column) -> Column:
    return array_distinct(_adjacent_pairs(_tokenize(text)))


def _find_matching_runs(
    text: Column,
    may_still_match: Callable[[Column], Column],
    match_fn: Callable[[Column], Column],
) -> Column:
    """Apply `match_fn` to the bigrams of each run of lines or sentences and return the matches with token offsets.

    A single pass extends the runs that satisfy `may_still_match`. Active runs all end at the same position, so
    two with the same bigram count have identical bigrams and only the shorter is kept. This bounds the number
    of active runs even for highly repetitive text.
    """

    def make_run(start: Column, bigrams: Column) -> Column:
        return struct(start.alias("start"), bigrams.alias("bigrams"))

    def make_state(
        end: Column, last_token: Column, runs: Column, matches: Column
    ) -> Column:
        return struct(
            end.alias("end"),
            last_token.alias("last_term"),
            runs.alias("runs"),
            matches.alias("found"),
        )

    def prune_runs(runs: Column) -> Column:
        def should_keep(run: Column, index: Column) -> Column:
            is_duplicate = size(run.bigrams).eqNullSafe(
                size(get(runs, index + 1).bigrams)
            )
            return ~is_duplicate & may_still_match(run.bigrams)

        return F.filter(runs, should_keep)

    def process_sentence(state: Column, tokens: Column) -> Column:
        end = state.end + size(tokens)

        def extend_runs(new_bigrams: Column) -> Column:
            extended_runs = transform(
                state.runs,
                lambda run: make_run(run.start, array_union(run.bigrams, new_bigrams)),
            )
            return concat(
                extended_runs,
                array(
                    make_run(
                        state.end,
                        array_distinct(F.slice(new_bigrams, 2, size(new_bigrams))),
                    )
                ),
            )

        def match_run(run: Column) -> Column:
            return let(
                match_fn(run.bigrams),
                lambda match: match.withField("start", run.start).withField("end", end),
            )

        def next_state(runs: Column) -> Column:
            new_matches = F.filter(
                transform(runs, match_run), lambda match: match.isNotNull()
            )
            return make_state(
                end, element_at(tokens, -1), runs, concat(state.found, new_matches)
            )

        new_bigrams = _adjacent_pairs(concat(array(state.last_term), tokens))
        return let(let(let(new_bigrams, extend_runs), prune_runs), next_state)

    sentences = F.filter(
        transform(split(text, _SENTENCE_BREAK_PATTERN), _tokenize),
        lambda tokens: size(tokens) > 0,
    )
    initial_state = make_state(
        lit(0), lit(""), array().cast(_RUNS_SCHEMA), array().cast(_MATCHES_SCHEMA)
    )
    return aggregate(sentences, initial_state, process_sentence).found


def _best_match_per_license(ranked: Column) -> Column:
    """Return the best match for each license from `ranked`, which must be sorted best first.

    A match is skipped if a higher-scoring match overlaps at least a third of it.
    """

    def add_match(acc: Column, match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlap = least(match.end, other.end) - greatest(match.start, other.start)
            return (other.dice > match.dice) & (3 * overlap >= match.end - match.start)

        is_redundant = array_contains(acc.license, match.license) | exists(
            ranked, suppresses_match
        )
        return when(is_redundant, acc).otherwise(concat(acc, array(match)))

    return aggregate(ranked, array().cast(_MATCHES_SCHEMA), add_match)


def _build_template_bigrams(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expression that normalizes documents."""
    records = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    exploded = inline(
        _json_literal(records, "array<struct<license: string, text: string>>")
    )
    bigrams_df = (
        spark.range(1, numPartitions=1)
        .select(exploded)
        .select("license", _distinct_bigrams(col("text")).alias("bigrams"))
    )
    return [row.asDict() for row in bigrams_df.collect() if row.bigrams]


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
