"""Exact top-k search using tiled matrix multiplication, per-tile selection and a tree merge.

Queries are partitioned into blocks and candidates into shards. Each tile is a (block, shard)
pair, so neither side is broadcast and task memory is independent of the size of either table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from placetally.llm.arrays import concat_ranges, runs, to_list_array
from placetally.llm.tasks import ship_package
from placetally.sources.folders import materialize

SHARD_ROWS = 32_768
BLOCK_ROWS = 8_192
# Below this size, the overhead of more shards outweighs the extra parallelism.
MIN_SHARD_ROWS = 512
MERGE_FAN_IN = 16
# Maximum number of scores a task holds in memory at once.
MAX_PRODUCT_CELLS = 2_000_000

# Query indices, candidate indices and exact costs of the shortlisted pairs in a tile.
Shortlist = tuple[np.ndarray, np.ndarray, np.ndarray]


def _select_smallest_per_row(
    costs: np.ndarray, count: int, tolerance: np.ndarray | int = 0
) -> tuple:
    """Return indices of costs at most ``tolerance`` above their row's ``count``-th smallest."""
    kth = min(count, costs.shape[1]) - 1
    thresholds = np.partition(costs, kth, axis=1)[:, kth] + tolerance
    return np.nonzero(~(costs > thresholds[:, None]))


def _shortlist_by_inner_product(
    queries: np.ndarray, shard: np.ndarray, count: int
) -> Shortlist:
    costs = -(queries @ shard.T)
    rows, columns = _select_smallest_per_row(costs, count)
    return rows, columns, costs[rows, columns]


def _shortlist_by_integer_product(
    queries: np.ndarray, shard: np.ndarray, count: int
) -> Shortlist:
    left = queries.astype(np.float64)
    right = shard.astype(np.float64)
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        >= 2**52
    ):
        # These sums could lose precision in float64, so use arbitrary-precision integers.
        left = queries.astype(object)
        right = shard.astype(object)
    rows, columns, costs = _shortlist_by_inner_product(left, right, count)
    return rows, columns, np.clip(costs, 1 - 2**63, 2**63 - 1).astype(np.int64)


def _shortlist_by_distance(
    queries: np.ndarray, shard: np.ndarray, count: int
) -> Shortlist:
    """Shortlist pairs by matrix product with a rounding tolerance, then compute exact distances."""
    centroid = shard.mean(axis=0)
    left, right = queries - centroid, shard - centroid
    squared_norms = np.square(right).sum(axis=1)
    relative_error = 8 * np.finfo(np.float64).eps * (shard.shape[1] + 2)
    tolerance = relative_error * (np.square(left).sum(axis=1) + squared_norms.max())
    rows, columns = _select_smallest_per_row(
        squared_norms - 2 * left @ right.T, count, tolerance
    )
    squared_distances = np.zeros(len(rows))
    for dim in range(shard.shape[1]):
        squared_distances += np.square(queries[rows, dim] - shard[columns, dim])
    return rows, columns, np.sqrt(squared_distances)


@dataclass(frozen=True)
class Metric:
    """A search metric. Pairs are ranked by ascending cost, defined as ``score * sign``."""

    shortlist: Callable[[np.ndarray, np.ndarray, int], Shortlist]
    number_type: str
    sign: int


INNER_PRODUCT = Metric(_shortlist_by_inner_product, "double", -1)
INTEGER_INNER_PRODUCT = Metric(_shortlist_by_integer_product, "bigint", -1)
EUCLIDEAN = Metric(_shortlist_by_distance, "double", 1)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = INNER_PRODUCT,
    *,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` and are cleaned by ``filter_valid_vectors``.
    Candidates with the query's own id or a different dimension are excluded. Ties are broken by
    ascending id. A query with fewer than ``k`` candidates returns all of them, or no rows if it
    has none. Integer scores are clamped to the 64-bit range.
    """
    queries = materialize(filter_valid_vectors(queries, metric))
    candidates = materialize(filter_valid_vectors(candidates, metric))
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_candidates = candidates.count()
    target_shards = math.ceil(
        2 * queries.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    num_shards = max(
        math.ceil(num_candidates / shard_rows),
        min(target_shards, num_candidates // MIN_SHARD_ROWS),
        1,
    )
    shard_results = search_tiles(
        queries, candidates, [], lit(num_blocks), lit(num_shards), k, metric
    )
    return merge_shard_results(shard_results, num_shards, k, metric)


def filter_valid_vectors(df: DataFrame, metric: Metric) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows, dropping all other columns.

    Rows with a null id, a null vector, or a null or non-finite component are filtered out.
    The result is deduplicated by id, keeping the smallest vector.
    """
    vector = col("embedding").cast(f"array<{metric.number_type}>")
    return (
        df.where(col("vec_id").isNotNull() & is_finite(col("embedding")))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def is_finite(vector: Column) -> Column:
    """Check that every component is finite. Relies on Spark ordering NaN above infinity."""
    return forall(vector, lambda component: F.abs(component.cast("double")) < math.inf)


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    group_keys: list[str],
    num_blocks: Column,
    num_shards: Column,
    k: int,
    metric: Metric,
) -> DataFrame:
    """Return the ``best`` candidates per ``query_id`` and ``shard``, matching on ``group_keys``."""

    def hash_bucket(count: Column) -> Column:
        return pmod(xxhash64("vec_id"), count.cast("bigint"))

    def explode_buckets(count: Column) -> Column:
        return explode(sequence(lit(0), count.cast("bigint") - 1))

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tile_columns = {"length": size("embedding"), "block": block, "shard": shard}
        tiled_df = df.withColumns(tile_columns).select(
            "vec_id", "embedding", *group_keys, *tile_columns
        )
        return tiled_df.toDF(*tiled_df.columns).groupBy(*group_keys, *tile_columns)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, metric)

    ship_package(queries.sparkSession)
    top_k_type = f"array<struct<cost: {metric.number_type}, vec_id: bigint>>"
    return (
        group_by_tile(queries, hash_bucket(num_blocks), explode_buckets(num_shards))
        .cogroup(
            group_by_tile(
                candidates, explode_buckets(num_blocks), hash_bucket(num_shards)
            )
        )
        .applyInArrow(search, f"query_id bigint, shard bigint, best {top_k_type}")
    )


def merge_shard_results(
    shard_results: DataFrame, num_shards: int, k: int, metric: Metric
) -> DataFrame:
    """Merge each query's results, ``MERGE_FAN_IN`` shards at a time, and rank the final top k."""
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    parent_shard = floor(col("shard") / MERGE_FAN_IN).alias("shard")
    while True:
        shard_results = shard_results.groupBy("query_id", parent_shard).agg(merged)
        num_shards = math.ceil(num_shards / MERGE_FAN_IN)
        if num_shards <= 1:
            break
    return shard_results.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (col("col.cost") * metric.sign).alias("score"),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))


def _search_tile(block: pa.Table, shard: pa.Table, k: int, metric: Metric) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    cost_type = block["embedding"].type.value_type.to_pandas_dtype()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, cost_type))]
    if len(block) and len(shard):
        queries = as_matrix(block["embedding"])
        # Keep k + 1 candidates at each step, since one may be the query itself.
        ids, vectors = _prune_duplicate_vectors(shard.sort_by("vec_id"), k + 1)
        shortlist = partial(metric.shortlist, shard=vectors, count=k + 1)
        batch_size = max(MAX_PRODUCT_CELLS // len(ids), 1)
        for start in range(0, len(queries), batch_size):
            rows, columns, costs = shortlist(queries[start : start + batch_size])
            order = np.lexsort((ids[columns], costs, rows))
            order = order[query_ids[start + rows[order]] != ids[columns[order]]]
            order = order[concat_ranges(0, runs(rows[order])[1]) < k]
            results.append((start + rows[order], ids[columns[order]], costs[order]))
    rows, ids, costs = map(np.concatenate, zip(*results))
    hits = pa.StructArray.from_arrays([costs, ids], ["cost", "vec_id"])
    top_hits = to_list_array(hits, np.bincount(rows, minlength=len(block)))
    return pa.table({"query_id": query_ids, "shard": block["shard"], "best": top_hits})


def _prune_duplicate_vectors(
    shard: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors of each vector's first ``count`` copies; later ones lose the tie."""
    vectors = as_matrix(shard["embedding"])
    seen: dict[bytes, int] = {}
    group_ids = np.array(
        [seen.setdefault(vector.tobytes(), len(seen)) for vector in vectors]
    )
    order = np.argsort(group_ids, kind="stable")
    keep_indices = order[concat_ranges(0, runs(group_ids[order])[1]) < count]
    return shard["vec_id"].to_numpy()[keep_indices], vectors[keep_indices]
