"""Test linking in oversized cells, using numbers that match within a maximum distance."""

import random

import numpy as np
import pytest

from placetally.llm.cells import Cells
from tests.support import collect_sorted_rows

MEMBERS_SCHEMA = "cell bigint, number bigint"


def make_distance_grouper(max_distance, rows_processed):
    def group_by_distance(batch):
        rows_processed.add(len(batch))
        tiles = batch["tile"].to_numpy()
        numbers = batch["number"].to_numpy()
        order = np.lexsort((numbers, tiles))
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = (np.diff(tiles[order]) != 0) | (
            np.diff(numbers[order]) > max_distance
        )
        roots = np.empty_like(order)
        roots[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
        return roots

    return group_by_distance


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }


def test_oversized_cells_preserve_connected_components(spark, table):
    max_distance, rng = 100, random.Random(20)
    cell_members = [
        # A dense cluster with a sparse tail, a second dense cluster, and outliers.
        [
            *range(150),
            *range(249, 2_000, max_distance),
            *range(5_000, 5_060),
            8_000,
            9_000,
        ],
        # A chain that needs every edge to stay connected.
        range(0, 12_000, max_distance),
        rng.sample(range(30_000), 200),
        [1, 2, 500],
        [7],
    ]
    rows = [
        (cell, 10**6 * cell + n)
        for cell, members in enumerate(cell_members)
        for n in members
    ]
    cells = Cells.of(table(rows, MEMBERS_SCHEMA), "number", tile_rows=20)
    edges = collect_sorted_rows(
        cells.links(
            make_distance_grouper(max_distance, spark.sparkContext.accumulator(0))
        )
    )
    numbers = [number for _, number in rows]
    all_pairs = [(a, b) for a in numbers for b in numbers if 0 < b - a <= max_distance]
    assert find_connected_components(numbers, edges) == find_connected_components(
        numbers, all_pairs
    )


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_rows_processed_scale_linearly_with_cluster_size(spark, table, size):
    outliers = [10**6 * n for n in range(1, 11)]
    numbers = [*range(size), *outliers]
    rows_processed = spark.sparkContext.accumulator(0)
    cells = Cells.of(
        table([(0, number) for number in numbers], MEMBERS_SCHEMA),
        "number",
        tile_rows=200,
    )
    edges = collect_sorted_rows(
        cells.links(make_distance_grouper(size, rows_processed))
    )
    assert sorted(map(len, find_connected_components(numbers, edges))) == [1] * len(
        outliers
    ) + [size]
    assert rows_processed.value < 4 * size
