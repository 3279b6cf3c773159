"""Approximate nearest neighbour search using learned partitions of the vector space.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier learns
to assign any vector to them (Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions
for nearest neighbor search", 2020). Every row is stored in its most probable partition. A query
probes several of its most probable partitions and ranks their rows by exact distance.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, mode, posexplode, size

from placetally.llm import top_k
from placetally.llm.arrays import (
    list_lengths,
    parent_indices,
    concat_ranges,
    runs,
    to_list_array,
)
from placetally.llm.tables import draw
from placetally.llm.tasks import Columns, with_computed_columns
from placetally.llm.top_k import EUCLIDEAN, exact_top_k
from placetally.sources.folders import materialize

# Limits on the training sample for the partitions and classifier: rows and total vector components.
SAMPLE_ROWS = 20_000
SAMPLE_COMPONENTS = 10_000_000
MAX_PARTITIONS = 512
GRAPH_NEIGHBOURS = 10
# Number of indexed rows whose exact neighbours are used to calibrate the probe count.
CALIBRATION_QUERIES = 300
TARGET_RECALL = 0.97

MAX_IMBALANCE = 1.05
PROPAGATION_SWEEPS = 12
HIDDEN_UNITS = 128
TRAINING_STEPS = 600
TRAINING_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that ranks the partitions for a vector."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, targets: np.ndarray) -> "Router":
        """Minimise cross-entropy against ``targets`` using mini-batch SGD with momentum."""
        rng = np.random.default_rng(0)
        input_dim = points.shape[1] + 1
        centre = points.mean(axis=0)
        router = cls(
            centre,
            float(np.std(points - centre)) or 1.0,
            rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_UNITS)),
            np.zeros((input_dim + HIDDEN_UNITS, targets.shape[1])),
        )
        layers = (router.hidden, router.output)
        velocities = [np.zeros_like(layer) for layer in layers]
        for learning_rate in np.linspace(0.2, 0.0, TRAINING_STEPS):
            batch = rng.integers(len(points), size=TRAINING_BATCH)
            features = router._features(points[batch])
            logits = features @ router.output
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
            ) / TRAINING_BATCH
            hidden_error = (error @ router.output[input_dim:].T) * (
                features[:, input_dim:] > 0
            )
            gradients = (features[:, :input_dim].T @ hidden_error, features.T @ error)
            for layer, velocity, gradient in zip(layers, velocities, gradients):
                velocity[:] = 0.9 * velocity + gradient / max(
                    np.linalg.norm(gradient), 1.0
                )
                layer -= learning_rate * velocity
        return router

    @property
    def partitions(self) -> int:
        return self.output.shape[1]

    def route(
        self, vectors: DataFrame, count: int, coverage: np.ndarray | None = None
    ) -> DataFrame:
        """Emit a row for each of a vector's top ``count`` partitions, with zero-based rank ``probe``.

        ``coverage`` is the fraction of the required candidates that each partition holds. If given,
        further partitions are probed until their total coverage reaches 1.
        """
        coverage = np.ones(self.partitions) if coverage is None else coverage

        def rank_partitions(embeddings: pa.ListArray) -> Columns:
            logits = (
                self._features(_pad_or_truncate(embeddings, len(self.centre)))
                @ self.output
            )
            order = np.argsort(-logits, axis=1, kind="stable")
            preceding_coverage = coverage[order].cumsum(axis=1) - coverage[order]
            is_probed = (np.arange(self.partitions) < count) | (preceding_coverage < 1)
            return [to_list_array(order[is_probed], is_probed.sum(axis=1))]

        ranked = with_computed_columns(
            vectors, "embedding", rank_partitions, "likeliest array<bigint>"
        )
        return ranked.select(
            "vec_id", "embedding", posexplode("likeliest").alias("probe", "partition")
        )

    def _features(self, points: np.ndarray) -> np.ndarray:
        inputs = np.column_stack(
            [(points - self.centre) / self.scale, np.ones(len(points))]
        )
        return np.column_stack([inputs, np.maximum(inputs @ self.hidden, 0)])


@dataclass(frozen=True)
class PartitionIndex:
    """Vectors indexed by ``partition``, with the calibrated ``probes`` and measured ``recall``.

    Inputs need ``vec_id`` and ``embedding``; other columns are ignored. Zero vectors and rows
    rejected by ``top_k.filter_valid_vectors`` are excluded, and ids are deduplicated.
    """

    router: Router
    rows: DataFrame
    probes: int
    recall: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        *,
        target_recall: float = TARGET_RECALL,
        sample_rows: int = SAMPLE_ROWS,
        partitions: int | None = None,
    ) -> "PartitionIndex":
        """Fit on at most ``sample_rows`` rows, index all vectors, and tune for ``k`` neighbours."""
        vectors = materialize(_filter_searchable_vectors(vectors))
        num_rows, dim = vectors.agg(F.count("*"), mode(size("embedding"), True)).first()
        partitions = partitions or min(
            max(math.isqrt(num_rows) // 2, 1), MAX_PARTITIONS
        )
        if num_rows:
            truncated = vectors.withColumn("embedding", F.slice("embedding", 1, dim))
            sample = draw(
                truncated,
                "vec_id",
                min(sample_rows, SAMPLE_COMPONENTS // dim),
                num_rows,
            )
            # Deduplicate so identical vectors do not fill partitions the router cannot distinguish.
            distinct = sample.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
            router = _train_router(materialize(distinct), dim, partitions)
        else:
            router = Router.fit(np.zeros((1, 1)), np.ones((1, 1)))
        rows = router.route(vectors, 1).drop("probe").sortWithinPartitions("partition")
        index = cls(router, materialize(rows), router.partitions, 1.0)
        calibration_queries = materialize(
            draw(vectors, "vec_id", CALIBRATION_QUERIES, num_rows, seed=1)
        )
        recalls = index.recall_by_probes(calibration_queries, k)
        last_probe = int(np.argmax(recalls >= target_recall))
        return replace(index, probes=last_probe + 1, recall=float(recalls[last_probe]))

    def search(
        self, queries: DataFrame, k: int = 10, *, shard_rows: int = top_k.SHARD_ROWS
    ) -> DataFrame:
        """Return the approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and distance ``score``.

        Vectors with the query's id or a different dimension are excluded, and ties go to the smaller
        id. Partitions with many rows or queries are split into tiles. The result is empty if there
        are no queries or no indexed rows.
        """
        row_counts = dict(self.rows.groupBy("partition").count().collect())
        # Probe enough partitions to cover k other rows, even if the top-ranked ones are small.
        coverage = np.array(
            [row_counts.get(i, 0) for i in range(self.router.partitions)]
        ) / (k + 1)
        routed_queries = materialize(
            self.router.route(
                _filter_searchable_vectors(queries), self.probes, coverage
            )
        )
        query_counts = dict(routed_queries.groupBy("partition").count().collect())

        def count_splits(counts: dict[int, int], max_rows: int) -> list[int]:
            return [
                math.ceil(counts.get(i, 1) / max_rows)
                for i in range(self.router.partitions)
            ]

        shard_counts = count_splits(row_counts, shard_rows)
        shard_results = top_k.search_tiles(
            routed_queries,
            self.rows,
            ["partition"],
            lit(count_splits(query_counts, top_k.BLOCK_ROWS))[col("partition")],
            lit(shard_counts)[col("partition")],
            k,
            EUCLIDEAN,
        )
        return top_k.merge_shard_results(shard_results, max(shard_counts), k, EUCLIDEAN)

    def recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Compute recall@k against brute-force search for 1, 2, ... probes."""
        ground_truth = exact_top_k(queries, self.rows, k, EUCLIDEAN)
        routed_queries = self.router.route(queries, self.router.partitions)
        hits_by_probe = (
            ground_truth.join(self.rows.select("vec_id", "partition"), "vec_id")
            .join(
                routed_queries.withColumnRenamed("vec_id", "query_id"),
                ["query_id", "partition"],
            )
            .groupBy("probe")
            .count()
        )
        hits = dict(hits_by_probe.collect())
        cumulative_hits = np.cumsum(
            [hits.get(i, 0) for i in range(self.router.partitions)]
        )
        return (
            cumulative_hits / cumulative_hits[-1]
            if hits
            else np.ones(len(cumulative_hits))
        )


def balanced_partition(
    points: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign points to roughly balanced partitions while keeping the edge cut small.

    Initialise with balanced k-means, then use label propagation to move each point to the partition
    holding most of its neighbours, subject to capacity. Return the labels with the smallest cut.
    """
    capacity = math.ceil(MAX_IMBALANCE * len(points) / num_partitions)
    rng = np.random.default_rng(0)
    centroids = points[
        rng.choice(len(points), num_partitions, replace=len(points) < num_partitions)
    ]
    for _ in range(4):
        similarity = (
            2 * points @ centroids.T - np.square(centroids).sum(axis=1)
        ).astype(np.float32)
        labels = _assign_with_capacity(similarity.copy(), capacity)
        for partition in np.unique(labels):
            centroids[partition] = points[labels == partition].mean(axis=0)
    # Rescale similarity so it only breaks ties between partitions with equal neighbour counts.
    similarity /= 2 * np.ptp(similarity) or 1.0

    symmetric_edges = np.concatenate([edges, edges[:, ::-1]])
    history = [labels]
    for _ in range(PROPAGATION_SWEEPS):
        gains = (
            _neighbour_votes(symmetric_edges, history[-1], num_partitions) + similarity
        )
        # Freeze a random half of the points so connected pairs do not oscillate between partitions.
        frozen = np.flatnonzero(rng.random(len(points)) < 0.5)
        gains[frozen, history[-1][frozen]] = len(symmetric_edges) + 1
        history.append(_assign_with_capacity(gains, capacity))
    return min(
        history,
        key=lambda candidate: np.sum(candidate[edges[:, 0]] != candidate[edges[:, 1]]),
    )


def _assign_with_capacity(gains: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each point to its best partition with spare capacity, prioritising higher gains."""
    labels = np.full(len(gains), -1)
    free_slots = np.full(gains.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        available = np.flatnonzero(free_slots)
        preferred = available[gains[np.ix_(unassigned, available)].argmax(axis=1)]
        order = np.lexsort((-gains[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = concat_ranges(0, runs(preferred)[1]) < free_slots[preferred]
        labels[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return labels


def _neighbour_votes(
    edges: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    votes = np.zeros((len(labels), num_partitions), np.float32)
    np.add.at(votes, (edges[:, 0], labels[edges[:, 1]]), 1)
    return votes


def _train_router(sample: DataFrame, dim: int, partitions: int) -> Router:
    knn_graph = exact_top_k(sample, sample, GRAPH_NEIGHBOURS, EUCLIDEAN).select(
        "query_id", "vec_id"
    )
    table = sample.toArrow().sort_by("vec_id")
    points = _pad_or_truncate(table["embedding"].combine_chunks(), dim)
    endpoint_ids = np.column_stack(
        [column.to_numpy() for column in knn_graph.toArrow().columns]
    )
    edges = np.searchsorted(table["vec_id"].to_numpy(), endpoint_ids)
    labels = balanced_partition(points, edges, partitions)
    # Use the neighbours' partitions as soft labels, since those are the ones a query must probe.
    targets = _neighbour_votes(edges, labels, partitions)
    targets[np.arange(len(points)), labels] += 1
    return Router.fit(points, targets / targets.sum(axis=1, keepdims=True))


def _filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    nonzero = vectors.filter(exists("embedding", lambda component: component != 0))
    return top_k.filter_valid_vectors(nonzero, EUCLIDEAN)


def _pad_or_truncate(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Build the classifier's input matrix, zero-padding or truncating each vector to ``dim``."""
    lengths = list_lengths(vectors)
    columns = concat_ranges(0, lengths)
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[parent_indices(lengths)[in_bounds], columns[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    return matrix
