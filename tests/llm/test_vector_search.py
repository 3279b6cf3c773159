"""Test exact and approximate vector search against brute-force k-NN."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from placetally.llm import top_k
from placetally.llm.learned_partitions import PartitionIndex, balanced_partition
from placetally.llm.queries import approximate_neighbours, quantised_top_matches
from placetally.llm.top_k import (
    EUCLIDEAN,
    INNER_PRODUCT,
    INTEGER_INNER_PRODUCT,
    exact_top_k,
)
from tests.llm.corpus import query_duckdb
from tests.support import (
    DEFINITIONS,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0, 1.0, 1.0]),
    (900, None),
    (901, [1.0, None, 1.0]),
    (902, [1.0, math.nan, 1.0]),
    (903, [1.0, -math.inf, 1.0]),
]


def inner_product(a, b):
    return sum(x * y for x, y in zip(a, b))


def brute_force_knn(queries, candidates, k, score_fn, sign):
    results = []
    for query_id, query in sorted(queries):
        costs = sorted(
            (sign * score_fn(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        results += [
            (query_id, i + 1, hit[1], sign * hit[0]) for i, hit in enumerate(costs[:k])
        ]
    return results


def assert_high_recall_and_exact_scores(actual, queries, vectors):
    ground_truth = brute_force_knn(queries, vectors, 10, math.dist, 1)
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert len(
        {row[:3:2] for row in actual} & {row[::2] for row in ground_truth}
    ) >= 0.9 * len(ground_truth)
    vectors_by_id = dict(vectors)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors_by_id[query_id], vectors_by_id[vec_id]), rel=1e-12
        )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))


@pytest.mark.parametrize(
    ("metric", "measure"), [(INNER_PRODUCT, inner_product), (EUCLIDEAN, math.dist)]
)
def test_tiled_top_k_with_tree_merge_matches_brute_force(
    table, monkeypatch, metric, measure
):
    monkeypatch.setattr(top_k, "MERGE_FAN_IN", 3)
    rng = random.Random(1)
    # Integer components produce many ties, and a third of the rows share the same vector.
    vectors = [
        (n, [float(rng.randint(-2, 2)) for _ in range(3)]) for n in range(-20, 100)
    ]
    vectors += [(n, [2.0, 2.0, 2.0]) for n in range(100, 160)]
    vectors += [(200, [1.0]), (201, [3.0]), (202, [1.0, 1.0]), (203, []), (204, [])]
    vectors_df = table(
        vectors + vectors[:5] + [(0, [9.0, 9.0, 9.0]), *INVALID_VECTORS], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumns({"shard": lit("mine"), "score": lit(1)})
    result_df = exact_top_k(
        vectors_df, vectors_df, 4, metric, shard_rows=20, block_rows=60
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force_knn(vectors, vectors, 4, measure, metric.sign),
    )
    assert "Join" not in get_query_plan(result_df)


def test_integer_scores_are_exact_beyond_double_precision(table):
    vectors = [(n, [2**30, n]) for n in range(1, 6)]
    vectors_df = table(vectors, "vec_id bigint, embedding array<bigint>")
    result_df = exact_top_k(vectors_df, vectors_df, 2, INTEGER_INNER_PRODUCT)
    assert collect_sorted_rows(result_df) == brute_force_knn(
        vectors, vectors, 2, inner_product, -1
    )


def test_quantised_search_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(
        DEFINITIONS["quantised_top_matches"], sample_dir, "embeddings"
    )
    result_df = quantised_top_matches(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result_df) == expected


def test_graph_partitions_are_balanced_with_small_edge_cut():
    rng = np.random.default_rng(0)
    communities = np.arange(400) % 4
    # The points are only a noisy signal for the four communities; no edge crosses communities.
    points = np.eye(4)[communities] + rng.normal(0, 0.45, (400, 4))
    sources = np.repeat(np.arange(400), 8)
    edges = np.column_stack(
        [sources, (sources + 4 * rng.integers(1, 100, len(sources))) % 400]
    )
    partition_ids = balanced_partition(points, edges, 4)
    assert np.bincount(partition_ids).max() <= 105
    assert np.mean(partition_ids[edges[:, 0]] != partition_ids[edges[:, 1]]) < 0.1


def test_index_fitted_on_sample_contains_all_rows_and_needs_few_probes(table):
    rng = np.random.default_rng(2)
    points = rng.normal(0, 5, (20, 8))[np.arange(1_500) % 20] + rng.normal(
        0, 1, (1_500, 8)
    )
    points[1_000:] = points[0]
    vectors = list(enumerate(points.tolist()))
    index = PartitionIndex.build(
        table(vectors + INVALID_VECTORS, VECTORS_SCHEMA), sample_rows=600
    )
    assert index.rows.count() == len(vectors)
    assert index.recall >= 0.97 and index.probes <= index.router.partitions / 3
    result_df = index.search(table(vectors[::25], VECTORS_SCHEMA), shard_rows=100)
    assert_high_recall_and_exact_scores(
        collect_sorted_rows(result_df), vectors[::25], vectors
    )


def test_recall_on_unclustered_vectors(spark, sample_dir):
    vectors = query_duckdb(
        "SELECT vec_id, embedding FROM embeddings", sample_dir, "embeddings"
    )
    queries = [row for row in vectors if row[0] % 100 == 0]
    actual = collect_sorted_rows(
        approximate_neighbours(spark, sample_dir).drop("index_recall")
    )
    assert_high_recall_and_exact_scores(actual, queries, vectors)


def test_small_index_returns_all_valid_candidates(table):
    vectors = [(n, [1.0, 0.0, float(n % 3)]) for n in range(6)]
    vectors_df = table(
        [*vectors, vectors[0], (7, [0.0, 0.0, 0.0]), (8, [1.0]), *INVALID_VECTORS],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumn("partition", lit("mine"))
    result_df = PartitionIndex.build(vectors_df, partitions=3).search(vectors_df)
    assert collect_sorted_rows(result_df) == brute_force_knn(
        vectors, vectors, 10, math.dist, 1
    )


def test_empty_input_returns_no_matches(table):
    empty_df = table([], VECTORS_SCHEMA)
    single_row_df = table([(1, [1.0])], VECTORS_SCHEMA)
    assert (
        collect_sorted_rows(exact_top_k(single_row_df, empty_df, 3))
        == collect_sorted_rows(exact_top_k(empty_df, single_row_df, 3))
        == []
    )
    assert (
        collect_sorted_rows(PartitionIndex.build(empty_df).search(single_row_df)) == []
    )
