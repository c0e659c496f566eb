from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_df, values
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.llm.search import top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_search(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "dimensions, reach, block_values",
    [(64, 300, 2**20), (3, 2, 500), (21, 2**28, 3000)],
)
def test_pruning_preserves_scores_and_tie_breaking(
    spark, dimensions, reach, block_values
):
    matrix = np.random.default_rng(dimensions).integers(
        -reach, reach, (900, dimensions)
    )
    matrix[::3], matrix[5] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    result_df = top_inner_products(
        create_df(spark, rows[::5], VECTOR_SCHEMA),
        create_df(spark, rows, VECTOR_SCHEMA),
        7,
        block_values=block_values,
    )
    assert values(result_df) == Counter(reference_search(rows[::5], rows, 7))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (100, None),
        (200, [1.0, None]),
        (300, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
    ]
    with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>")
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, 1, 1, 1024 * 512), (0, 2, 2, 0), (0, 3, 3, -1024 * 1025)]
    assert values(nearest_embeddings(spark, str(tmp_path))) == Counter(expected)


def test_raises_when_scores_may_overflow_int64(spark):
    vectors_df = create_df(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_inner_products(empty_df, single_row_df).isEmpty()
        and top_inner_products(single_row_df, empty_df).isEmpty()
    )


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        nearest_embeddings(spark, data_dir),
        run_reference_sql(data_dir, "embeddings", "nearest_embeddings"),
    )
