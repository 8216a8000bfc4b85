from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.llm import queries
from riskframe.llm.neighbours import PartitionIndex
from riskframe.llm.router import partition_graph, build_knn_graph
from tests.helpers import NAN, assert_rows_equal, get_data_folder

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 24))[np.arange(n_rows) % 16] + 0.3 * rng.normal(
        size=(n_rows, 24)
    )


def test_probing_all_partitions_is_exact_with_skewed_vectors_and_small_blocks(table):
    vectors = generate_clustered_vectors(600) * np.random.default_rng(1).uniform(
        0.5, 2, (600, 1)
    )
    vectors[::3] = vectors[3]
    vectors_df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = PartitionIndex.build(vectors_df, max_parts=8)
    result_df = index.search(
        vectors_df.filter("vec_id % 5 = 0"), 7, index.router.n_parts, block_rows=50
    )
    assert index.part_sizes.sum() == 600
    assert_rows_equal(result_df, brute_force_neighbours(vectors, range(0, 600, 5), 7))


def test_few_probes_meet_recall_target_when_clustered_data_exceeds_sample_size(table):
    vectors = generate_clustered_vectors(3000)
    vectors_df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = PartitionIndex.build(vectors_df, max_parts=16, max_sample=800)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    n_probes = index.probes_for(queries_df, 10, max_queries=100)
    assert n_probes <= 4
    assert (
        recall(
            index.search(queries_df, 10, n_probes).collect(),
            brute_force_neighbours(vectors, range(0, 3000, 7), 10),
        )
        >= 0.9
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    vectors = generate_clustered_vectors(1600)
    graph = build_knn_graph(vectors)
    partition_ids = partition_graph(vectors, graph, 8)
    assert (
        set(np.bincount(partition_ids)) == {200}
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 5.0]),
        (1, [-2.0, 5.0]),
        (2, [0.0, 1.0]),
    ]
    vectors_df = table(
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 3)],
    ).selectExpr("*", "'mine' AS part")
    index = PartitionIndex.build(vectors_df)
    expected = [
        (0, 1, 2, 0.0),
        (0, 2, 1, -2.0),
        (1, 1, 2, 5.0),
        (1, 2, 0, -2.0),
        (2, 1, 1, 5.0),
        (2, 2, 0, 0.0),
    ]
    assert_rows_equal(
        index.search(vectors_df, 20, index.probes_for(vectors_df, 20)), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_returns_no_neighbours_with_fewer_than_two_vectors(table, rows):
    index = PartitionIndex.build(table(VECTORS_SCHEMA, rows))
    assert index.search(index.rows, 3, index.probes_for(index.rows, 3)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_meets_recall_target_with_exact_scores(spark, scale):
    embeddings = pq.read_table(f"{get_data_folder(scale)}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = queries.find_nearest_neighbours(spark, get_data_folder(scale)).collect()
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in actual
    )
