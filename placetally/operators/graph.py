"""Connected components and shortest paths over graphs of ids that share keys.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to part of one iteration. Intermediate results are deleted once no longer needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from placetally.operators.joins import estimated_bytes, lookup_join, salted_join
from placetally.operators.ranking import first_per_key
from placetally.operators.rows import union_all
from placetally.operators.skew import HotKeys
from placetally.sources.folders import discard_materialized, materialize
from placetally.sources.slots import SLOT, Touched, get_key_slot, repartition_by_slot

# Skip hot key detection up to this size, as it would dominate the cost of the final iterations.
TINY_TABLE_BYTES = 100_000


def link_by_shared_key(members: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Build edges (``node``, ``other``) connecting ids that share the same keys.

    Each id is linked to the smallest id in its group. This gives the same connectivity as linking
    all pairs, with at most one edge per input row.
    """
    hubs_df = (
        members.groupBy(*keys)
        .agg(F.min(node).alias("other"), F.max(node).alias("greatest"))
        .filter(col("other") < col("greatest"))
    )
    return salted_join(members, hubs_df, keys).select(col(node).alias("node"), "other")


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component`` (smallest id) and component ``size``.

    Each iteration contracts nodes into a nearby leader, chosen by a new pseudo-random order, and
    keeps the edges between leaders. The graph shrinks by a constant factor each time, so even a
    long chain needs only logarithmically many iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges_df = materialize(_normalise_edges(links_df))
    leaders_by_level = []
    while not leaders_by_level or not edges_df.isEmpty():
        symmetric_edges_df = edges_df.unionByName(edges_df.toDF("other", "node"))
        hot = _detect_hot_keys(symmetric_edges_df, ["node"])
        leaders_by_level.append(
            materialize(_elect_leaders(symmetric_edges_df, len(leaders_by_level), hot))
        )
        previous_edges_df = edges_df
        edges_df = materialize(_contract_edges(edges_df, leaders_by_level[-1], hot))
        discard_materialized(previous_edges_df)

    roots_df = leaders_by_level[-1]
    for leaders_df in reversed(leaders_by_level[:-1]):
        hot = _detect_hot_keys(leaders_df, ["leader"])
        joined_df = salted_join(
            leaders_df, roots_df.toDF("leader", "root"), ["leader"], "left", hot
        )
        roots_df = joined_df.select("node", coalesce("root", "leader").alias("leader"))
    roots_df = materialize(roots_df)
    discard_materialized(edges_df, *leaders_by_level)
    components_df = roots_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(
        roots_df, components_df, ["leader"], hot=_detect_hot_keys(roots_df, ["leader"])
    ).drop("leader")


def find_nearest_source(
    members: DataFrame,
    node: str,
    keys: Sequence[str],
    sources_df: DataFrame,
    tie_breakers: Sequence[Column],
    targets_df: DataFrame,
) -> DataFrame:
    """Return each reachable target with its nearest source's columns and distance in ``hops``.

    Ids with the same keys are one hop apart. Among equally near sources, the first by
    ``tie_breakers`` is chosen. The breadth-first search runs one iteration per hop, traverses
    groups rather than pairs of their members, and stops when no reachable target remains.
    Memberships are partitioned both by id and by group, so a small frontier can prune its reads.
    """
    memberships_df = materialize(members.select(node, *keys).distinct())
    shared_keys_df = memberships_df.groupBy(*keys).count().filter(col("count") > 1)
    linked_df = salted_join(
        memberships_df,
        shared_keys_df,
        keys,
        "left_semi",
        _detect_hot_keys(memberships_df, keys),
    )
    by_group_df = materialize(repartition_by_slot(linked_df, get_key_slot(keys)))
    by_node_df = materialize(
        repartition_by_slot(by_group_df.drop(SLOT), get_key_slot([node]))
    )
    target_ids_df = targets_df.select(node).join(sources_df, node, "left_anti")
    target_ids_df = materialize(target_ids_df.intersect(by_node_df.select(node)))

    def expand(
        frontier_df: DataFrame, index_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return lookup_join(
            Touched.by(frontier_df, join_keys).nearby(index_df),
            frontier_df,
            join_keys,
            "inner",
        ).drop(*join_keys)

    frontiers = [materialize(sources_df.withColumn("hops", lit(0)))]
    result_dfs = [frontiers[0].limit(0)]
    remaining_count = target_ids_df.count()
    while remaining_count:
        groups_df = materialize(
            first_per_key(expand(frontiers[-1], by_node_df, [node]), keys, tie_breakers)
        )
        neighbours_df = first_per_key(
            expand(groups_df, by_group_df, keys), [node], tie_breakers
        )
        # Edges are undirected, so any visited neighbour is in one of the last two frontiers.
        neighbours_df = neighbours_df.join(
            union_all(*frontiers).select(node), node, "left_anti"
        )
        frontiers.append(materialize(neighbours_df.withColumn("hops", col("hops") + 1)))
        flagged_df = frontiers[-1].join(
            target_ids_df.withColumn("_wanted", lit(True)), node, "left"
        )
        frontier_size, found_count = flagged_df.agg(
            count("*"), count("_wanted")
        ).first()
        if found_count:
            result_dfs.append(
                materialize(frontiers[-1].join(target_ids_df, node, "left_semi"))
            )
        discard_materialized(groups_df, *frontiers[:-2])
        del frontiers[:-2]
        remaining_count = remaining_count - found_count if frontier_size else 0
    discard_materialized(
        memberships_df, by_group_df, by_node_df, target_ids_df, *frontiers
    )
    return union_all(*result_dfs)


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    is_tiny = estimated_bytes(df) <= TINY_TABLE_BYTES
    return HotKeys() if is_tiny else HotKeys.measure(df, keys)


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter(col("node") != col("other"))
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _elect_leaders(symmetric_edges_df: DataFrame, seed: int, hot: HotKeys) -> DataFrame:
    """Map each node to its lowest-hash neighbour, or to that neighbour's own choice if lower."""

    def seeded_hash(name: str) -> Column:
        return xxhash64(lit(seed), name)

    candidates_df = symmetric_edges_df.groupBy("node").agg(
        min_by("other", seeded_hash("other")).alias("pick")
    )
    two_hop_df = salted_join(
        candidates_df, candidates_df.toDF("pick", "onward"), ["pick"], "left", hot
    )
    leader = when(seeded_hash("onward") < seeded_hash("pick"), col("onward")).otherwise(
        col("pick")
    )
    return two_hop_df.select("node", leader.alias("leader"))


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, hot: HotKeys
) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("node", "other"):
        joined_df = salted_join(
            edges_df, leaders_df.toDF(endpoint, "leader"), [endpoint], hot=hot
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _normalise_edges(edges_df)
