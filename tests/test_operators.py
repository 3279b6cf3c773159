"""Test the generic operators against brute-force results on synthetic data with a hot key."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, sha2, spark_partition_id, xxhash64

from placetally.operators import graph, joins, similarity
from placetally.operators.graph import connected_components, find_nearest_source
from placetally.operators.joins import lookup_join, salted_join
from placetally.operators.ranking import number_rows
from placetally.operators.rows import split, update_where
from placetally.operators.similarity import find_similar_pairs
from placetally.operators.skew import HotKeys
from placetally.operators.timeline import runs, with_next_time
from placetally.sources.folders import list_folder, shared_folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
)

HOT_KEY = 7


@pytest.fixture(scope="module")
def skewed(table):
    """Return a DataFrame where a third of the rows are identical and a tenth have a null key."""
    rows = [(HOT_KEY, 0)] * 10_000 + [(None, n) for n in range(3_000)]
    return table(
        rows + [(n % 5_000, n) for n in range(17_000)], "key bigint, payload int"
    )


def test_salt_bucket_count_scales_with_key_frequency(skewed):
    bucket_counts_df = HotKeys.measure(skewed, ["key"]).with_pieces(
        skewed, ["key"], "pieces"
    )
    buckets_by_key = dict(
        collect_sorted_rows(
            bucket_counts_df.select("key", "pieces").filter("pieces > 1").distinct()
        )
    )
    assert buckets_by_key.keys() == {HOT_KEY, None}
    assert buckets_by_key[HOT_KEY] >= 8 > buckets_by_key[None]


def test_large_hot_key_set_uses_hash_lookups(skewed):
    hot_keys = HotKeys(dict.fromkeys(range(-5_000, 5_000), 2))
    assert "BroadcastHashJoin" in get_query_plan(
        hot_keys.with_pieces(skewed, ["key"], "pieces")
    )
    assert " INSET " in get_query_plan(
        skewed.sparkSession.range(9).filter(hot_keys.is_hot(["id"]))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, skewed, how):
    right_df = table(
        [(HOT_KEY, "a"), (HOT_KEY, "b"), (None, "c"), (8, "d"), (-1, "e")],
        "key bigint, tag string",
    )
    assert collect_sorted_rows(
        salted_join(skewed, right_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(right_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(table, skewed):
    right_df = table([(HOT_KEY, "a")], "key bigint, tag string").hint("merge")
    joined_df = salted_join(skewed, right_df, ["key"])
    conf = skewed.sparkSession.conf
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows_per_partition = collect_sorted_rows(
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    finally:
        conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows_per_partition) > 1


def test_salted_join_rejects_full_join_and_mismatched_key_types(table, skewed):
    with pytest.raises(ValueError, match="salted join"):
        salted_join(skewed, skewed, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, table([(1,)], "key int"), ["key"])


def test_lookup_join_falls_back_to_salting_above_broadcast_threshold(
    table, skewed, monkeypatch
):
    lookup_df = table([(HOT_KEY, "a"), (8, "b")], "key bigint, tag string")
    broadcast_join_df = lookup_join(skewed, lookup_df, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    salted_join_df = lookup_join(skewed, lookup_df, ["key"])
    assert "_piece" in get_query_plan(
        salted_join_df
    ) and "_piece" not in get_query_plan(broadcast_join_df)
    assert collect_sorted_rows(salted_join_df) == collect_sorted_rows(broadcast_join_df)


@pytest.mark.parametrize("step", [timedelta(days=1), timedelta(microseconds=1)])
@pytest.mark.parametrize("stickiness", [0.3, 0.9995])
def test_runs_merge_across_hot_key_time_slices(table, step, stickiness):
    rng = random.Random(3)
    rows, value = [], "a"
    for tick in range(9_000):
        value = (
            value if rng.random() < stickiness else rng.choice(["a", "b", "c", None])
        )
        rows.append((HOT_KEY, datetime(2001, 1, 1) + tick * 9 // 10 * step, value))
        rows.append((rng.randrange(8, 900), rows[-1][1], rng.choice(["a", "b", None])))
    runs_df = runs(
        table(rows, "key int, at timestamp_ntz, seen string"),
        "key",
        "at",
        F.max("seen"),
    )
    assert "slice" in get_query_plan(runs_df)
    assert collect_sorted_rows(runs_df) == sort_rows(brute_force.runs(rows))


@pytest.mark.parametrize("share_marked", [0.0005, 0.3])
def test_with_next_time_finds_marked_events_across_hot_key_time_slices(
    table, share_marked
):
    rng = random.Random(7)
    timestamps = [
        datetime(2001, 1, 1, microsecond=rng.randrange(5_000)) for _ in range(15_000)
    ]
    rows = [
        (rng.choice([HOT_KEY, rng.randrange(99)]), ts, rng.random() < share_marked)
        for ts in timestamps
    ]
    events_df = table(rows, "key int, at timestamp_ntz, marked boolean")
    result_df = with_next_time(events_df, ["key"], "at", col("marked"))
    marked_times = brute_force.group_by_key(
        sorted((key, ts) for key, ts, marked in rows if marked)
    )
    assert "slice" in get_query_plan(result_df)
    assert collect_sorted_rows(result_df) == sort_rows(
        (
            key,
            ts,
            marked,
            next(
                (marked_ts for marked_ts in marked_times[key] if marked_ts >= ts), None
            ),
        )
        for key, ts, marked in rows
    )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(200_000).select(
        xxhash64("id").alias("value"), sha2(F.hex("id"), 256)
    )
    numbered_rows = collect_sorted_rows(
        number_rows(df, [desc("value")], "position").select("position", "value")
    )
    assert [position for position, _ in numbered_rows] == list(range(1, 200_001))
    assert all(a[1] > b[1] for a, b in itertools.pairwise(numbered_rows))


def test_connected_components_on_chain_star_and_random_edges(table, monkeypatch):
    monkeypatch.setattr(graph, "TINY_TABLE_BYTES", 10_000)
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(-1_000, 1_000)]
    edges += [(50_000, n) for n in range(10_000, 16_000)]
    edges += [
        (rng.randrange(2_000, 6_000), rng.randrange(2_000, 6_000)) for _ in range(2_000)
    ]
    edges += [(2**40, 2**40), (1, 0), (1, 0), (None, 3)]
    result_df = connected_components(table(edges, "node bigint, other bigint"))
    expected_components = brute_force.find_connected_components(
        [edge for edge in edges if None not in edge]
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, min(c), len(c)) for c in expected_components if len(c) > 1 for n in c
    )


def test_nearest_source_stops_at_last_target_and_cleans_up_intermediate_data(
    spark, table
):
    chain_df = table(
        [(n + offset, n) for n in range(5_000) for offset in (0, 1)], "id int, home int"
    )
    initial_entry_count = len(list_folder(spark, shared_folder(spark)))
    sources_df = table([(0, "a")], "id int, label string")
    targets_df = table([(2,), (-1,)], "id int")
    result_df = find_nearest_source(
        chain_df, "id", ["home"], sources_df, [asc("label")], targets_df
    )
    assert collect_sorted_rows(result_df) == [(2, "a", 2)]
    assert len(list_folder(spark, shared_folder(spark))) == initial_entry_count + 1


@pytest.mark.parametrize(
    "small", [1, joins.MAX_BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_nearest_source_ranks_by_hops_then_preference(table, small, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", small)
    monkeypatch.setattr(graph, "TINY_TABLE_BYTES", small)
    rng = random.Random(5)
    memberships = [
        (rng.randrange(300), f"home {rng.randrange(120)}") for _ in range(500)
    ]
    memberships += [
        (1_000 + n + offset, f"link {n}") for n in range(9) for offset in (0, 1)
    ]
    memberships += [(n, "hostel") for n in range(2_000, 4_500)] + [(0, "hostel")]
    sources = {node: rng.choice("abc") for node in [*range(0, 300, 9), 1_000, 9_999]}
    result_df = find_nearest_source(
        table(memberships, "id int, home string"),
        "id",
        ["home"],
        table(sources.items(), "id int, label string"),
        [asc("label")],
        table(memberships, "id int, home string"),
    )
    expected = brute_force.nearest(memberships, sources)
    assert collect_sorted_rows(result_df.select("id", "hops", "label")) == sort_rows(
        (node, *hops_and_label)
        for node, hops_and_label in expected.items()
        if node not in sources
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_pairs_are_exactly_those_of_comparing_all(
    table, threshold, monkeypatch
):
    monkeypatch.setattr(similarity, "TEXTS_PER_PIECE", 10)
    rng = random.Random(6)
    blocking_keys = [1] * 12 + [None] * 4 + [2, 3, 4, 5]
    rows = [
        (rng.choice(blocking_keys), "".join(rng.choices("ab🏠 ", k=rng.randrange(12))))
        for _ in range(700)
    ]
    pairs_df = find_similar_pairs(
        table([*rows, (1, None)], "block int, line string"),
        ["block"],
        "line",
        threshold,
    )
    expected = [
        (block, a, b, brute_force.similarity(a, b))
        for (block, a), (other_block, b) in itertools.permutations(set(rows), 2)
        if block == other_block and a < b and brute_force.similarity(a, b) >= threshold
    ]
    assert_same_rows(collect_sorted_rows(pairs_df), sort_rows(expected))


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_pairs_in_large_blocks_match_brute_force(table, threshold, monkeypatch):
    monkeypatch.setattr(similarity, "LARGEST_SMALL_BLOCK", 50)
    test_similar_pairs_are_exactly_those_of_comparing_all(table, threshold, monkeypatch)


def test_small_blocks_are_not_shuffled_by_trigram(table, shuffled, shuffled_within):
    rng = random.Random(8)
    rows = [(1, "".join(rng.choices("abcdefgh", k=30))) for _ in range(200)]
    shuffled_row_counts = shuffled_within(similarity)
    pairs_df = find_similar_pairs(
        table(rows, "block int, line string"), ["block"], "line", 0.6
    )
    assert sum(shuffled_row_counts + shuffled(pairs_df)) < 5 * len(rows)


def test_update_where_reads_original_values_and_split_preserves_all_rows(table):
    df = table([(1, 2), (4, 3), (None, 5)], "a int, b int")
    is_ascending = col("a") < col("b")
    swapped_df = update_where(df, is_ascending, {"a": col("b"), "b": col("a")})
    assert collect_sorted_rows(swapped_df) == [(None, 5), (2, 1), (4, 3)]
    assert [collect_sorted_rows(split_df) for split_df in split(df, is_ascending)] == [
        [(1, 2)],
        [(None, 5), (4, 3)],
    ]
