"""Toxicity scoring and filtering with a string-kernel support vector machine.

The model is trained on a bounded sample of labelled texts. Its size is determined by its landmarks, so it can be
broadcast, and scoring covers every word of every document without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    length,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.toxicity_model import ToxicityModel, fit_model
from tillhouse.llm.workers import WordCache, prepare_workers, slice_text_batches

THRESHOLD = 0.3

_LANES = 16


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_chars: int = 6_000_000,
    landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on the texts (sentences or documents) whose `toxic` value in `labels` is 0 or 1.

    For each class, up to `sample_rows` ids are sampled by hash, and up to `sample_chars` characters of their
    distinct, untruncated texts are collected to the driver. Null labels, ids and texts are dropped, as is any text
    longer than `sample_chars / 16`. An id or text with conflicting labels is treated as toxic. Ids are used only
    for joining and sampling, never as features.
    """
    valid_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    hash_ordered = doc_labels.orderBy(xxhash64("doc_id"))
    clean_labels, toxic_labels = (
        hash_ordered.filter(col("toxic") == label).limit(sample_rows)
        for label in (0, 1)
    )
    chars_per_bucket = sample_chars / _LANES
    eligible_docs = docs.select("doc_id", "text").filter(
        length("text") <= chars_per_bucket
    )
    sampled_docs = eligible_docs.join(
        broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    texts = sampled_docs.groupBy("text").agg((F.max("toxic") == 1).alias("toxic"))
    bucket_window = Window.partitionBy(
        "toxic", pmod(F.hash("text"), lit(_LANES))
    ).orderBy(xxhash64("text"))
    sample = texts.withColumn("used", F.sum(length("text")).over(bucket_window)).filter(
        col("used") <= chars_per_bucket
    )
    sample = sample.toArrow().sort_by("text")
    toxic_rate = doc_labels.agg(avg("toxic")).first()[0]
    return fit_model(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        toxic_rate,
        landmarks,
    )


def toxicity_score_column(
    spark: SparkSession, model: ToxicityModel, text: Column
) -> Column:
    """Return the toxicity score of a non-null text column. Each worker computes the kernel once per distinct span."""
    broadcast_state = spark.sparkContext.broadcast(
        (model, WordCache(model.machine.margins))
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        worker_model, margin_cache = broadcast_state.value
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        worker_model.scores(batch["text"], margin_cache.values_of)
                        for batch in batches
                    ),
                ]
            )
        )

    prepare_workers(spark)
    return score(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `predicted` (1 if `score >= threshold`) for each row of `docs`.

    Null or empty text gets the same score as text with no suspicious words. Duplicate rows and null ids are
    preserved, and other columns are ignored.
    """
    scores = docs.select(
        "doc_id",
        toxicity_score_column(docs.sparkSession, model, text_or_empty()).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged."""
    return docs.filter(
        toxicity_score_column(docs.sparkSession, model, text_or_empty()) < threshold
    )
