"""Find connected components within cells of any size, using tiles that each fit in one task.

An ordinary cell is one tile. A hot (``crowded``) cell is usually dominated by one large component
of near-duplicates, whose members need no comparison once they are known to be connected. It is
hashed into buckets (``lot``) of half a tile, and the largest component of the first bucket becomes
its core. Non-core members are then compared against a growing number of buckets per pass, and any
member that links to the core is added to it.

No connection is missed: for any two members, either one is compared against the other's bucket, or
both are already in the core. The cost scales with the cell's size times its non-core fraction. For
near-duplicates that is a few bucket comparisons per member, and only a hot cell without a dominant
component compares all its buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from placetally.llm.arrays import runs
from placetally.llm.tasks import map_partitions, rebatch_by_key
from placetally.operators.joins import lookup_join
from placetally.operators.rows import union_all
from placetally.sources.folders import discard_materialized, materialize

TILE_ROWS = 16_384
# Each pass over a hot cell multiplies the number of buckets processed so far by this factor.
GROWTH_FACTOR = 8

# Maps each row in a batch of complete tiles to the row index of its component's root.
GroupingFunction = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class Cells:
    """Members split into ``ordinary`` cells, keyed by ``tile``, and hot (``crowded``) cells."""

    ordinary: DataFrame
    crowded: DataFrame | None
    key: str

    @classmethod
    def of(
        cls,
        members: DataFrame,
        key: str,
        tile_rows: int = TILE_ROWS,
        weight: Column | int = 1,
    ) -> "Cells":
        """Build from rows with a ``cell`` column and a ``key`` that is unique within each cell.

        Each member counts as ``weight`` rows of a tile. ``members`` is read several times.
        """
        bucket_fraction = lit(weight) * 2 / tile_rows
        bucket_counts = members.groupBy("cell").agg(
            ceil(F.sum(bucket_fraction)).alias("lots")
        )
        bucket_counts = materialize(bucket_counts.filter(col("lots") > 2))
        hot_members = None
        if not bucket_counts.isEmpty():
            bucket_columns = {
                "lot": pmod(xxhash64(key), col("lots")),
                "share": bucket_fraction,
            }
            hot_members = lookup_join(
                members, bucket_counts, ["cell"], "inner"
            ).withColumns(bucket_columns)
            members = lookup_join(members, bucket_counts, ["cell"], "left_anti")
        return cls(members.withColumnRenamed("cell", "tile"), hot_members, key)

    def links(self, grouping: GroupingFunction, min_bytes: int = 0) -> DataFrame:
        """Return edges (``node``, ``other``) giving the same components as grouping whole cells."""
        schema = f"node {self._key_type}, other {self._key_type}"
        find_edges = partial(_spanning_edges, self.key, grouping)
        edges = map_tiles(self.ordinary, find_edges, schema, min_bytes)
        if self.crowded is None:
            return edges
        return edges.union(self.crowded_links(grouping).drop("cell"))

    def crowded_links(self, grouping: GroupingFunction) -> DataFrame:
        """Return the edges of hot cells only, each with its ``cell``."""
        members = materialize(self.crowded.withColumn("in_core", lit(False)))
        max_buckets = members.agg(F.max("lots")).first()[0]
        node_schema = f"cell bigint, node {self._key_type}"
        edge_schema = f"{node_schema}, other {self._key_type}, to_core boolean"
        first_buckets = members.filter(col("lot") == 0).withColumn("tile", col("cell"))
        new_core_nodes = map_tiles(
            first_buckets,
            partial(_largest_group_seeds, self.key, grouping),
            node_schema,
        )
        find_edges = partial(_non_core_edges, self.key, grouping)
        edge_dfs, buckets = [], range(1)
        while buckets.start < max_buckets:
            previous_members = members
            members = materialize(self._admit(members, new_core_nodes))
            discard_materialized(previous_members)
            edge_dfs.append(
                materialize(
                    map_tiles(self._visits(members, buckets), find_edges, edge_schema)
                )
            )
            new_core_nodes = edge_dfs[-1].filter("to_core")
            buckets = range(buckets.stop, buckets.stop * GROWTH_FACTOR)
        discard_materialized(members)
        return union_all(*edge_dfs).filter(col("node") != col("other")).drop("to_core")

    @property
    def _key_type(self) -> str:
        return self.ordinary.schema[self.key].dataType.simpleString()

    def _admit(self, members: DataFrame, new_core_nodes: DataFrame) -> DataFrame:
        core_flags = new_core_nodes.select(
            "cell", col("node").alias(self.key), lit(True).alias("joins")
        )
        flagged = members.join(core_flags.distinct(), ["cell", self.key], "left")
        return flagged.withColumn("in_core", coalesce("joins", "in_core")).drop("joins")

    def _visits(self, members: DataFrame, buckets: range) -> DataFrame:
        """Build a ``tile`` per given bucket and bucket-sized chunk of its cell's non-core members."""
        non_core = members.filter(~col("in_core") & (col("lots") > buckets.start))
        chunk_counts = materialize(
            non_core.groupBy("cell").agg(ceil(F.sum("share")).alias("parties"))
        )
        bucket_members = members.filter(
            col("lot").between(buckets.start, buckets.stop - 1)
        )
        chunk_ids = sequence(lit(0), col("parties") - 1)
        bucket_ids = sequence(lit(buckets.start), least("lots", lit(buckets.stop)) - 1)
        targets = lookup_join(
            bucket_members, chunk_counts, ["cell"], "inner"
        ).withColumn("party", explode(chunk_ids))
        probes = (
            lookup_join(non_core, chunk_counts, ["cell"], "inner")
            .withColumn("party", pmod(xxhash64("cell", self.key), col("parties")))
            .withColumn("lot", explode(bucket_ids))
        )
        tiles = targets.unionByName(probes).withColumn(
            "tile", xxhash64("cell", "lot", "party")
        )
        return tiles.select("cell", "in_core", *self.ordinary.columns)


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    min_bytes: int = 0,
) -> DataFrame:
    """Apply ``func`` to batches in which the rows of each ``tile`` are complete and contiguous.

    Set ``min_bytes`` to an approximate batch size to amortise high per-batch overhead.
    """
    tiles = df.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(
        tiles,
        lambda batches: map(func, rebatch_by_key(batches, "tile", min_bytes)),
        schema,
    )


def _spanning_edges(
    key: str, grouping: GroupingFunction, batch: pa.RecordBatch
) -> pa.RecordBatch:
    roots, keys = grouping(batch), batch[key]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": keys.take(non_roots), "other": keys.take(roots[non_roots])}
    )


def _largest_group_seeds(
    key: str, grouping: GroupingFunction, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one member of each tile's largest component."""
    tiles = batch["tile"].to_numpy()
    size_order = np.lexsort(
        (-np.bincount(grouping(batch), minlength=len(batch)), tiles)
    )
    seeds = size_order[runs(tiles[size_order])[0]]
    return pa.record_batch(
        {"cell": batch["cell"].take(seeds), "node": batch[key].take(seeds)}
    )


def _non_core_edges(
    key: str, grouping: GroupingFunction, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Link each non-core member to its component's representative, preferring a core member."""
    roots = grouping(batch)
    keys = batch[key]
    row_idx = np.arange(len(batch))
    in_core = batch["in_core"].to_numpy(zero_copy_only=False)
    representative_by_root = row_idx.copy()
    representative_by_root[roots[in_core]] = row_idx[in_core]
    source_idx = np.flatnonzero(~in_core & (representative_by_root[roots] != row_idx))
    representatives = representative_by_root[roots[source_idx]]
    return pa.record_batch(
        {
            "cell": batch["cell"].take(source_idx),
            "node": keys.take(source_idx),
            "other": keys.take(representatives),
            "to_core": in_core[representatives],
        }
    )
