"""Exact top-k inner product search using columnar branch and bound.

The method follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Vectors are
stored in dimension-major order, and scores are accumulated one block of dimensions at a time. The product of two
vectors' remaining norms is an upper bound on what the remaining dimensions can add. A pair whose upper bound
can't beat its query's k-th best score is pruned, and later blocks are read only for the remaining pairs.

Queries and candidates are both hash-partitioned into blocks, and each pair of blocks (a tile) is one bounded unit
of work. Nothing is broadcast or collected, so either side may be arbitrarily large.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from tillhouse.llm.frames import stored
from tillhouse.llm.workers import prepare_workers, concat_ranges
from tillhouse.operators.ranking import top_n_per_group

_NUM_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 4096
_COMPACTION_THRESHOLD = 0.03


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Map each component to `floor(scale * x)`. Returns null if the vector is null or has a null or non-finite value."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Rows with a null in either are
    dropped, and duplicate ids are resolved by keeping the maximum vector. Shorter vectors are zero-padded, and
    score ties go to the smaller id. With `exclude_self`, a query never matches its own id. Each block holds about
    `block_values` components. The job fails if the norms are so large that a score could overflow 64 bits.
    """
    queries, num_query_blocks = _prepare_vector_blocks(queries, block_values)
    candidates, num_candidate_blocks = _prepare_vector_blocks(candidates, block_values)

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        vectors = vectors.withColumn(block_col, pmod(F.hash("vec_id"), lit(num_blocks)))
        vectors = vectors.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return vectors.groupBy("query_block", "candidate_block")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(queries, candidates, k, exclude_self)

    prepare_workers(queries.sparkSession)
    tile_results = (
        group_by_tile(
            queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_k = top_n_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _prepare_vector_blocks(
    vectors: DataFrame, block_values: int
) -> tuple[DataFrame, int]:
    """Drop invalid vectors and deduplicate by id. Returns the result and the number of blocks it needs."""
    valid_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = valid_vectors.filter(
        isnotnull("vec_id") & forall("vector", isnotnull)
    )
    valid_vectors = stored(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_values = valid_vectors.agg(count("*") * F.max(size("vector") + 1)).first()[0]
    return valid_vectors, ceil((num_values or 1) / block_values)


class _ColumnarVectors(NamedTuple):
    """Vectors sorted by id. `values` is indexed by (block, dimension, vector) and `norms_from` by (block, vector)."""

    ids: np.ndarray
    values: np.ndarray
    norms_from: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, num_dimensions: int) -> _ColumnarVectors:
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        values = np.zeros(
            (
                _NUM_DIMENSION_BLOCKS,
                ceil(num_dimensions / _NUM_DIMENSION_BLOCKS),
                len(sizes),
            ),
            np.int64,
        )
        indices = concat_ranges(np.zeros_like(sizes), sizes), np.repeat(
            np.arange(len(sizes)), sizes
        )
        values.reshape(-1, len(sizes))[indices] = vectors.flatten().to_numpy()
        squared_norms = np.square(values, dtype=float).sum(axis=1)
        return cls(
            table["vec_id"].to_numpy(),
            values,
            np.sqrt(np.cumsum(squared_norms[::-1], axis=0))[::-1],
        )

    def part(self, start: int, end: int) -> _ColumnarVectors:
        return _ColumnarVectors(*(array[..., start:end] for array in self))


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_table.num_rows and candidate_table.num_rows:
        tables = query_table, candidate_table
        num_dimensions = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in tables
            ),
        )
        queries, candidates = (
            _ColumnarVectors.of(table, num_dimensions) for table in tables
        )
        score_bound = queries.norms_from.max() * candidates.norms_from.max()
        if score_bound >= 2**63:
            raise OverflowError(
                "the inner products of these vectors may not fit 64 bits"
            )
        if score_bound < 2**52:
            # Doubles represent integers in this range exactly, and their matrix multiplication is much faster.
            queries, candidates = (
                side._replace(values=side.values.astype(float))
                for side in (queries, candidates)
            )
        for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
            query_batch = queries.part(start, start + _QUERY_BATCH_SIZE)
            results.append(
                _find_top_k(
                    query_batch,
                    candidates,
                    k,
                    exclude_self,
                    rounding=score_bound * 1e-12,
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _find_top_k(
    queries: _ColumnarVectors,
    candidates: _ColumnarVectors,
    k: int,
    exclude_self: bool,
    rounding: float,
) -> np.ndarray:
    """Scan candidates in growing batches. Later ones have larger ids and lose ties, so must exceed the k-th score."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        end = start + min(start + 4 * k, _CANDIDATE_BATCH_SIZE)
        candidate_batch = candidates.part(start, end)
        query_idx, candidate_idx, scores = _find_pairs_reaching_threshold(
            queries, candidate_batch, thresholds - rounding
        )
        matches = np.array(
            [query_idx, candidate_batch.ids[candidate_idx], scores.astype(np.int64)]
        )
        top_k = np.hstack(
            [
                top_k,
                (
                    matches[:, matches[1] != queries.ids[query_idx]]
                    if exclude_self
                    else matches
                ),
            ]
        )
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1] + 1.0
        top_k, start = top_k[:, rank < k], end
    return np.array([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _find_pairs_reaching_threshold(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of the pairs that reach their query's threshold.

    Each block is a dense matrix product until most pairs are pruned. The rest are then compacted into index arrays.
    """
    scores = np.zeros((len(queries.ids), len(candidates.ids)), queries.values.dtype)
    for next_block in range(1, _NUM_DIMENSION_BLOCKS):
        scores += queries.values[next_block - 1].T @ candidates.values[next_block - 1]
        active = (
            scores
            + np.outer(
                queries.norms_from[next_block], candidates.norms_from[next_block]
            )
            >= thresholds[:, None]
        )
        if np.count_nonzero(active) < _COMPACTION_THRESHOLD * active.size:
            break
    (query_idx, candidate_idx), scores = np.nonzero(active), scores[active]
    for block in range(next_block, _NUM_DIMENSION_BLOCKS):
        active = (
            scores
            + queries.norms_from[block, query_idx]
            * candidates.norms_from[block, candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active] + (
            queries.values[block][:, query_idx]
            * candidates.values[block][:, candidate_idx]
        ).sum(axis=0)
    active = scores >= thresholds[query_idx]
    return query_idx[active], candidate_idx[active], scores[active]
