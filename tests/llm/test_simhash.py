import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import fail_first_task_attempt, create_df, values
from tillhouse.llm.queries import simhash_classes
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)

LONG_TEXT = generate_text(900, 1)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, LONG_TEXT),
    (21, LONG_TEXT.replace("k", "K")),
    (22, LONG_TEXT + " more"),
    (None, "One"),
    (23, "a b c d"),
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(fingerprints, distance):
    return reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
        ),
    )


def test_fingerprints_and_clusters_match_reference_implementation(spark, tmp_path):
    with_conflicting_columns(create_documents_df(spark, ROWS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    clusters = reference_clusters({fingerprint for _, fingerprint in fingerprints}, 3)

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in clusters[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    actual = values(simhash_classes(spark, str(tmp_path)))
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    )
    assert {doc_id for doc_id, _, component in actual if component == 20} == {
        20,
        21,
        22,
    }


@pytest.mark.parametrize("distance, cell_points", [(3, 128), (3, 1), (7, 2)])
def test_grid_join_finds_same_components_as_all_pairs_comparison(
    spark, distance, cell_points
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(25):
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(bits - 2**63)
    edges = values(
        find_spanning_edges(
            create_df(spark, zip(fingerprints), "fingerprint long"),
            distance,
            cell_points,
        )
    )
    assert reference_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, distance
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    edges_df = find_spanning_edges(spark.range(1024).toDF("fingerprint"), 3)
    assert (
        len(set(reference_connected_components(range(1024), values(edges_df)).values()))
        == 1
    )
    assert edges_df.count() < 8 * 1024


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        fail_first_task_attempt(create_documents_df(spark, ROWS))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    dropped_rows = {
        (2, ""),
        EDGE_CASE_ROWS[2],
        (None, "One"),
        *(row for row in ROWS if row[0] in (21, 22)),
    }
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == Counter(
        set(ROWS) - dropped_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_clustering_handles_empty_corpus_and_null_text(spark, rows):
    assert values(cluster_near_duplicates(create_documents_df(spark, rows))) == Counter(
        (1, 0, 1) for _ in rows
    )
