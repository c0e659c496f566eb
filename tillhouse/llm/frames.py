"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import might_be_among
from tillhouse.session import scoped_settings
from tillhouse.sources.scratch import Scratch, get_scratch_space

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it on every inner lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Return the join key between decisions and documents. It is never null and distinguishes texts that share an id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return the `document` key and the input columns, nested in `row` to avoid collisions with operator columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join `key_by_document(docs)` to `decisions`. The decision columns are null for unmatched documents.

    Most unmatched documents bypass the join, which avoids shuffling their text.
    """
    keyed_df = key_by_document(docs)
    may_have_decision = might_be_among(decisions, "document")
    joined_df = keyed_df.filter(may_have_decision).join(decisions, "document", "left")
    return joined_df.unionByName(
        keyed_df.filter(~may_have_decision), allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `document` key is not in `exclusions`."""
    decisions = stored(
        exclusions.select("document", lit(True).alias("listed")).distinct()
    )
    return join_decisions(docs, decisions).filter(isnull("listed")).select("row.*")


def stored(
    df: DataFrame, scratch: Scratch | None = None, *partition_by: str
) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    The written table is never recomputed from its upstream shuffles, so their files are cleaned up immediately.
    """
    spark = df.sparkSession
    with scoped_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return (scratch or get_scratch_space(spark)).keep(df, *partition_by)
