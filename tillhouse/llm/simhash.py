"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is mapped to a point whose coordinates are the popcounts of its segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. A grid-based range join finds candidate pairs within that distance, which are then verified bitwise.

Points within distance d differ in at most d coordinates. With the coordinates split into g groups, they share
a cell in at least one of the grids spanned by g - d groups. Larger inputs use more and finer grids, which keeps
cells small without affecting the result. Fingerprints are deduplicated before the join, skewed cells are split
into tiles, and each task emits a spanning forest instead of all of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.frames import (
    document_key,
    key_by_document,
    stored,
    text_or_empty,
    exclude_documents,
)
from tillhouse.llm.workers import (
    sizes_to_offsets,
    prepare_workers,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_safe_join, might_be_among

_SEED = 42
_SEGMENT_BITS = 2
_SEGMENT_STARTS = range(0, 64, _SEGMENT_BITS)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is the minimum id
    in the connected component. A text with fewer than `shingle_words` words is a single shingle. Null, empty and
    blank texts have fingerprint zero, which is matched like any other; a bit with a tied vote is 0. Duplicate rows
    are preserved, `component_id` is null only if all ids in the component are null, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words).select(
        "document.doc_id", "fingerprint"
    )
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    with_roots = _with_component_roots(distinct_fingerprints, max_distance)
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    clusters = skew_safe_join(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each cluster found by `cluster_near_duplicates`.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    doc_counts = (
        _compute_fingerprints(docs, shingle_words)
        .groupBy("fingerprint", "document")
        .count()
    )
    sort_key = struct(isnull("document.doc_id").alias("nameless"), "document", "count")
    distinct_fingerprints = stored(
        doc_counts.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    canonical_docs = (
        _with_component_roots(distinct_fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("least").alias("least"))
    )
    canonical_docs = stored(canonical_docs.select("least.document", "least.count"))
    unique_docs = exclude_documents(
        docs,
        doc_counts.join(canonical_docs.filter("count = 1"), "document", "left_anti"),
    )
    if (duplicate_keys := canonical_docs.filter("count > 1")).isEmpty():
        return unique_docs
    deduplicated = (
        key_by_document(docs)
        .filter(might_be_among(duplicate_keys, "document"))
        .dropDuplicates(["document"])
    )
    return unique_docs.union(
        deduplicated.join(duplicate_keys, "document", "left_semi").select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, points_per_cell: int = 128
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within `max_distance` bits.

    Grids are sized for about `points_per_cell` points per cell; a tile holds about eight times as many.
    """
    if not 0 <= max_distance < len(_SEGMENT_STARTS):
        raise ValueError(f"max_distance must be from 0 to {len(_SEGMENT_STARTS) - 1}")
    masks = _choose_grid_masks(fingerprints.count(), max_distance, points_per_cell)
    cells = array(*(col("point").bitwiseAND(lit(mask).cast("long")) for mask in masks))
    points = fingerprints.select(
        "fingerprint", _unary_embedding("fingerprint").alias("point")
    )
    bucketed = points.select("*", posexplode(cells).alias("grid", "cell"))

    salt_counts = bucketed.groupBy("grid", "cell").agg(
        ceil(F.count("*") / (4 * points_per_cell)).alias("strips")
    )
    bucketed = skew_safe_join(
        bucketed, stored(salt_counts.filter("strips > 1")), ["grid", "cell"]
    ).fillna({"strips": 1})
    salt = pmod(xxhash64("fingerprint"), "strips")
    tiles = (
        bucketed.withColumn("other", explode(sequence(lit(0), col("strips") - 1)))
        .groupBy("grid", "cell", least(salt, "other"), greatest(salt, "other"))
        .agg(collect_list(struct("fingerprint", "point")).alias("members"))
        .filter(size("members") > 1)
    )
    prepare_workers(fingerprints.sparkSession)
    return tiles.select("members").mapInArrow(
        partial(_find_edges_in_tiles, max_distance), "one long, other long"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2**19):
            fingerprints = _majority_vote_bits(
                *_hash_shingles(batch["text"], shingle_words)
            )
            yield pa.record_batch(
                {"document": batch["document"], "fingerprint": fingerprints}
            )

    prepare_workers(docs.sparkSession)
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    return stored(
        texts.mapInArrow(
            fingerprint_batches,
            texts.select("document").schema.add("fingerprint", "long"),
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles in each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)
    )
    joined = joined[0].as_buffer().to_pybytes()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(np.diff(offsets), shingle_words)
    counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    first_word_idx = concat_ranges(offsets[:-1], counts)
    spans = zip(
        memoryview(word_starts[first_word_idx]),
        memoryview(word_starts[first_word_idx + np.repeat(widths, counts)] - 1),
    )
    return (
        np.fromiter(
            (xxh64_intdigest(joined[start:end], _SEED) for start, end in spans),
            np.uint64,
        ),
        counts,
    )


def _majority_vote_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(counts), np.uint64)
    non_empty_idx = np.flatnonzero(counts)
    starts = sizes_to_offsets(counts)[non_empty_idx]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[non_empty_idx] |= (2 * votes > counts[non_empty_idx]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _with_component_roots(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    roots = connected_components(
        stored(find_spanning_edges(distinct_fingerprints, max_distance))
    ).toDF("fingerprint", "root")
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _unary_embedding(fingerprint_col: str) -> Column:
    """Replace each segment with its popcount in unary, so the popcount of two points' XOR is their Manhattan distance."""
    segment_mask = 2**_SEGMENT_BITS - 1
    popcounts = {
        start: f"bit_count(shiftright({fingerprint_col}, {start}) & {segment_mask})"
        for start in _SEGMENT_STARTS
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {popcount}) - 1, {start})"
            for start, popcount in popcounts.items()
        )
    )


def _choose_grid_masks(
    num_points: int, max_distance: int, points_per_cell: int
) -> list[int]:
    """Return each grid's coordinate bitmask, using the fewest groups that keep random points within `points_per_cell`."""
    collision_probability = comb(2 * _SEGMENT_BITS, _SEGMENT_BITS) / 4**_SEGMENT_BITS
    segment_masks = [2**_SEGMENT_BITS - 1 << start for start in _SEGMENT_STARTS]
    for num_groups in range(max_distance + 1, len(segment_masks) + 1):
        if (
            num_points
            * collision_probability
            ** (len(segment_masks) * (1 - max_distance / num_groups))
            <= points_per_cell
        ):
            break
    grids = combinations(
        [sum(segment_masks[group::num_groups]) for group in range(num_groups)],
        num_groups - max_distance,
    )
    return np.array([sum(grid) for grid in grids], np.uint64).view(np.int64).tolist()


def _find_edges_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per batch, comparing members at offsets 1, 2, … in all of its tiles at once."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints, points = (
            field.to_numpy().view(np.uint64)
            for field in batch["members"].flatten().flatten()
        )
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_idx = np.unique(fingerprints.view(np.int64), return_inverse=True)
        parents = np.arange(len(nodes))
        left_idx = np.arange(len(fingerprints))
        for offset in count(1):
            left_idx = left_idx[left_idx + offset < tile_ends[left_idx]]
            if not len(left_idx):
                break
            candidates = left_idx[
                np.bitwise_count(points[left_idx] ^ points[left_idx + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            _union_components(parents, node_idx[matches], node_idx[matches + offset])
        children = np.flatnonzero(parents != np.arange(len(nodes)))
        yield pa.record_batch(
            {"one": nodes[children], "other": nodes[_find_roots(parents, children)]}
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[parents[nodes]] != parents[nodes]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]


def _union_components(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    while len(src):
        src = _find_roots(parents, src)
        dst = _find_roots(parents, dst)
        is_disjoint = src != dst
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
