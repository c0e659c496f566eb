"""Bounded edit distance between string columns, using only built-in Spark functions. Edits apply to code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    decode,
    encode,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.frames import let

MAX_EDITS = 14


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether two strings differ by at most `max_edits` insertions, deletions and substitutions."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, for the band to fit one integer"
        )
    distance = let(
        strip_common_affixes(left, right),
        lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits),
    )
    return (F.abs(length(left) - length(right)) <= max_edits) & (distance <= max_edits)


def prefixes_within_edits(
    left: Column, right: Column, max_edits: int, prefix_length: int
) -> Column:
    """Prefilter for `within_edits` that compares at most `prefix_length` characters of each string.

    The same number of trailing characters is removed from both strings, which never increases their distance.
    """
    trim_length = (
        greatest(length(left), length(right), lit(prefix_length)) - prefix_length
    )
    return (
        levenshtein(
            *(F.left(text, length(text) - trim_length) for text in (left, right)),
            max_edits,
        )
        >= 0
    )


def strip_common_affixes(left: Column, right: Column) -> Column:
    """Return an array of both strings with their common prefix and suffix removed, preserving their edit distance.

    The search runs on bytes because indexing a character in a Spark string requires a linear scan.
    """

    def strip_prefix(pair: Column) -> Column:
        prefix_length = _align_to_char_boundary(
            common_prefix_length(pair[0], pair[1]),
            lambda count: _byte_at(pair[0], count + 1),
        )
        return let(
            prefix_length,
            lambda count: transform(pair, lambda text: substr(text, count + 1)),
        )

    def strip_suffix(pair: Column) -> Column:
        suffix_length = _common_affix_length(
            pair[0], pair[1], lambda text, count: substr(text, -count)
        )
        suffix_length = _align_to_char_boundary(
            suffix_length, lambda count: _byte_at(pair[0], length(pair[0]) - count + 1)
        )
        return let(
            suffix_length,
            lambda count: transform(
                pair, lambda text: F.left(text, length(text) - count)
            ),
        )

    return let(
        let(array(left, right).cast("array<binary>"), strip_prefix), strip_suffix
    ).cast("array<string>")


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix, in characters for strings and in bytes for binary values."""
    return _common_affix_length(left, right, F.left)


def last_byte_per_char(content: Column) -> Column:
    """Return the last byte of each character in UTF-8 `content`. Unlike a string, the result slices without a scan."""
    latin1_text = decode(content, "ISO-8859-1")
    last_bytes = encode(
        regexp_replace(latin1_text, r"[\x80-\xFF](?=[\x80-\xBF])", ""), "ISO-8859-1"
    )
    return when(length(content.cast("string")) == length(content), content).otherwise(
        last_bytes
    )


def bigram_parities(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram flips one bit. One edit flips at most four bits."""

    def bigram_masks(characters: Column) -> Column:
        def bigram_mask(character: Column, index: Column) -> Column:
            return call_function(
                "shiftleft",
                lit(1).cast("long"),
                F.hash(character, get(characters, index + 1)),
            )

        return transform(characters, bigram_mask)

    return aggregate(
        let(_split_characters(text), bigram_masks),
        lit(0).cast("long"),
        lambda acc, mask: acc.bitwiseXOR(mask),
    )


def letter_count_signature(text: Column, letters: str) -> Column:
    """Encode the counts of up to eight ASCII letters in one byte each.

    Each occurrence of a letter flips one bit of its byte, so one edit flips at most two bits.
    """
    signature = lit(0).cast("long")
    for letter in letters:
        remaining = replace(text, lit(letter))
        count = octet_length(text) - octet_length(remaining)
        text = remaining
        byte = shiftright(
            call_function("shiftleft", lit(255), count % 16), 8
        ).bitwiseAND(255)
        signature = shiftleft(signature, 8).bitwiseOR(byte)
    return signature


def _split_characters(text: Column) -> Column:
    return F.slice(split(text, ""), 1, length(text))


def _common_affix_length(
    left: Column, right: Column, get_affix: Callable[[Column, Column], Column]
) -> Column:
    """Return the length of the longest common prefix or suffix, as extracted by `get_affix`.

    Uses a binary search from the most significant bit down, which takes O(log n) comparisons.
    """

    def binary_search(max_length: Column) -> Column:
        def try_extend(matched_length: Column, step: Column) -> Column:
            new_length = matched_length + step
            is_common = (new_length <= max_length) & (
                get_affix(left, new_length) == get_affix(right, new_length)
            )
            return when(is_common, new_length).otherwise(matched_length)

        bits = sequence(log2(max_length + 1).cast("int"), lit(0))
        return aggregate(
            transform(bits, lambda bit: call_function("shiftleft", lit(1), bit)),
            lit(0),
            try_extend,
        )

    return let(least(length(left), length(right)), binary_search)


def _byte_at(content: Column, position: Column) -> Column:
    return substr(content, position, lit(1))


def _align_to_char_boundary(
    byte_count: Column, byte_after_cut: Callable[[Column], Column]
) -> Column:
    """Round `byte_count` down so that removing that many bytes does not split a UTF-8 character."""

    def skip_continuation_byte(acc: Column, _: Column) -> Column:
        return acc - byte_after_cut(acc).between(lit(b"\x80"), lit(b"\xbf")).cast("int")

    return aggregate(sequence(lit(1), lit(3)), byte_count, skip_continuation_byte)


def _banded_edit_distance(
    row_text: Column, column_text: Column, max_edits: int
) -> Column:
    """Return the edit distance if it is at most `max_edits`, otherwise some value greater than `max_edits`.

    Implements the diagonal variant of Myers' bit-vector algorithm (Hyyrö 2003). Each bit represents a cell of
    one matrix column within `max_edits` of the main diagonal. `up` and `down` flag the cells whose vertical delta
    from the cell above is +1 and -1 respectively. The distance is tracked along the diagonal that ends in the
    last cell.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    above_first_row_mask = 2**max_edits - 1

    def build_match_mask(row_chars: Column, char: Column, index: Column) -> Column:
        cells = range(2 * max_edits + 1)
        return sum(
            when(
                get(row_chars, index + (cell - max_edits)) == char, 2**cell
            ).otherwise(0)
            for cell in cells
        )

    def make_state(
        up: Column, down: Column, distance: Column, diagonal: Column
    ) -> Column:
        return struct(
            up.alias("up"),
            down.alias("down"),
            distance.alias("distance"),
            diagonal.alias("diagonal"),
        )

    def advance_column(state: Column, match_mask: Column) -> Column:
        def next_state(diagonal_zero: Column) -> Column:
            horizontal_positive = state.down.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(state.up))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            up = (
                state.up.bitwiseAND(diagonal_zero)
                .bitwiseOR(bitwise_not(shifted_zero.bitwiseOR(horizontal_positive)))
                .bitwiseAND(band_mask)
            )
            distance = state.distance + (
                diagonal_zero.bitwiseAND(state.diagonal) == 0
            ).cast("int")
            return make_state(
                up,
                shifted_zero.bitwiseAND(horizontal_positive),
                distance,
                state.diagonal,
            )

        carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(state.up)
        diagonal_zero = (
            carry_bits.bitwiseOR(match_mask).bitwiseOR(state.down).bitwiseAND(band_mask)
        )
        return let(diagonal_zero, next_state)

    def compute_distance(row_chars: Column) -> Column:
        def step(state: Column, current: Column) -> Column:
            new_state = let(
                build_match_mask(row_chars, current.letter, current.at),
                lambda mask: advance_column(state, mask),
            )
            return when(state.distance > max_edits, state).otherwise(new_state)

        indexed_chars = transform(
            _split_characters(column_text),
            lambda char, index: struct(char.alias("letter"), index.alias("at")),
        )
        return aggregate(indexed_chars, initial_state, step).distance

    length_diff = length(row_text) - length(column_text)
    diagonal = call_function("shiftleft", lit(1), length_diff + max_edits)
    initial_state = make_state(
        lit(band_mask - above_first_row_mask),
        lit(above_first_row_mask),
        F.abs(length_diff),
        diagonal,
    )
    return let(_split_characters(row_text), compute_distance)
