"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import gc
import weakref
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, create_df, values
from tillhouse.llm.frames import stored
from tillhouse.session import scoped_settings

FOOTER = "Read more stories on our front page"
LONG = generate_text(3000, 1)
CLEAN_ROWS = [(doc_id, generate_text(80, doc_id)) for doc_id in range(100, 160)]
TOXIC_ROWS = [
    (
        doc_id,
        f"{generate_text(40, doc_id)} nitwit {generate_text(40, 1000 + doc_id)} dunce",
    )
    for doc_id in range(200, 220)
]
SYNTHETIC_CASES = [
    (20, f"{generate_text(80, 20)}\n{FOOTER}"),
    (21, f"{generate_text(80, 21)}\n{FOOTER}!"),
    (22, LONG),
    (23, f"{LONG} and more"),
]


def write_corpus(spark, output_dir, rows, labels):
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_ROWS + TOXIC_ROWS]
    docs = source_df = write_corpus(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + CLEAN_ROWS + TOXIC_ROWS + SYNTHETIC_CASES,
        labels,
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_by_stage = {}
    for name, stage in filter_stages:
        with scoped_settings(spark, NO_BROADCAST):
            output_df = stored(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == source_df.dtypes
        dropped_by_stage[name], docs = (
            values(docs, "doc_id") - values(output_df, "doc_id"),
            output_df,
        )
    assert dropped_by_stage == {
        "quality_rules": Counter([1, 2, 3, 4, 5, 6, 8]),
        "toxicity": Counter(range(200, 220)),
        "line_dedup": Counter(),
        "simhash_near_dedup": Counter([9, 23]),
    }
    assert (21, generate_text(80, 21), len(generate_text(80, 21))) in values(
        docs, "doc_id", "text", "n_chars"
    )
    assert values(
        pack_stage(spark, docs, str(tmp_path)).filter("start = 0"), "doc_id"
    ) == values(docs, "doc_id")


@pytest.mark.parametrize(
    "rows", [[], [(1, None)]], ids=["no documents", "none survives"]
)
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()


def test_stage_runs_garbage_collection_on_start(spark):
    docs = create_documents_df(spark, [])
    gc.disable()
    try:
        array = pa.array(range(1000))
        array_ref, cycle = weakref.ref(array), [array]
        cycle.append(cycle)
        del array, cycle
        with patch.object(corpus_pipeline, "dedup_lines", lambda df: df):
            corpus_pipeline.remove_repeated_lines(spark, docs, "")
        assert array_ref() is None
    finally:
        gc.enable()
