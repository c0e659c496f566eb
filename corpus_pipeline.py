"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and a data directory for any additional inputs. Every stage except
the last preserves its input columns. Handling of null and empty texts, ties, duplicate rows and extra columns is
defined by each stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.frames import stored
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.memory import release_memory
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import (
    PIECE_COLUMNS,
    build_checksummed_pieces,
    train_on_labelled_split,
    read_table,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import get_spark_session, tuned
from tillhouse.sources.scratch import get_scratch_space


def _pipeline_stage(apply: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a stage to run with tuned session settings after releasing memory used by earlier stages."""

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory(spark)
        return apply(spark, docs, sf_dir)

    return tuned(wrapper)


@_pipeline_stage
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


@_pipeline_stage
def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_on_labelled_split(spark, sf_dir))


@_pipeline_stage
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that duplicate an earlier line and recompute `n_chars` if present. No documents are dropped."""
    deduped_df = dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


@_pipeline_stage
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Documents left empty form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@_pipeline_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token `ids` and its position in a packed 2,048-token sequence."""
    return pack_pieces(build_checksummed_pieces(docs)).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared scratch directory. At most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = get_scratch_space(spark)
        docs = stored(stage(spark, docs, sf_dir), scratch)
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run_pipeline(get_spark_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
