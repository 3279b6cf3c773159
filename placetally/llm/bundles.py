"""Group records by cell, packing them into bundles to reduce Spark's per-row shuffle overhead.

A search assigns each item to many cells, most of which contain no other item. Each member is a
NumPy record with a ``cell`` field. Many cells hash to one tile, and a task packs its records for
each tile into a single row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placetally.llm import arrays
from placetally.llm.tasks import Batches, map_partitions, rebatch_by_key
from placetally.operators.skew import repartition_by_load

RECORDS_PER_TILE = 65_536
RECORDS_PER_BATCH = 500_000
RECORDS_PER_TASK = 3_000_000
# Expected sample size for a cell at the hot key threshold. The size estimate only affects how
# a cell's records are shuffled; all of them are compared regardless.
HOT_KEY_SAMPLE_SIZE = 128

# Maps the records' cell keys to the indices of the records to keep, in output order.
KeyFilter = Callable[[np.ndarray], np.ndarray]
# Yields a partition's selected records, filtering about ``RECORDS_PER_BATCH`` at a time.
RecordEmitter = Callable[[Batches, KeyFilter], Iterator[np.ndarray]]


@dataclass(frozen=True)
class Bundles:
    """Records emitted by ``file`` from ``rows``, and hot cells (``crowded``) too large to bundle."""

    rows: DataFrame
    file: RecordEmitter
    member: np.dtype
    tiles: int
    crowded: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        emit: RecordEmitter,
        dtype: np.dtype,
        num_records: int,
        crowd: int | None,
    ) -> "Bundles":
        """Plan bundles for about ``num_records`` records. Cells larger than ``crowd`` are hot.

        ``df`` is read several times. If ``crowd`` is None, every cell must fit in one task.
        """
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(max(num_records // RECORDS_PER_TASK, parallelism))
        num_tiles = num_records // RECORDS_PER_TILE + 1
        if crowd is None:
            return cls(df, emit, dtype, num_tiles, np.empty(0, np.int64))
        fraction = min(HOT_KEY_SAMPLE_SIZE / crowd, 1)

        def sample_cells(batches: Batches) -> Batches:
            random = np.random.default_rng(0).random
            for records in emit(
                batches, lambda cells: np.flatnonzero(random(len(cells)) < fraction)
            ):
                yield pa.record_batch({"cell": records["cell"].astype(np.int64)})

        sample_counts = (
            map_partitions(df, sample_cells, "cell bigint").groupBy("cell").count()
        )
        hot_cells = (
            sample_counts.filter(col("count") > crowd * fraction)
            .toArrow()["cell"]
            .to_numpy()
        )
        return cls(df, emit, dtype, num_tiles, hot_cells)

    def map_ordinary(
        self, func: Callable[[np.ndarray], pa.RecordBatch], schema: str, tiles: range
    ) -> DataFrame:
        """Apply ``func`` to all the records of each tile in ``tiles``, excluding hot cells."""
        emit = self.file
        dtype = self.member
        count = self.tiles
        hot_cells = self.crowded

        def select_by_tile(cells: np.ndarray) -> np.ndarray:
            tile_ids = _hash_to_tiles(cells, count)
            selected = np.flatnonzero(
                (tile_ids >= tiles.start) & (tile_ids < tiles.stop)
            )
            selected = selected[~np.isin(cells[selected], hot_cells)]
            return selected[arrays.stable_argsort(tile_ids[selected])]

        def pack(batches: Batches) -> Batches:
            for records in emit(batches, select_by_tile):
                tile_ids = _hash_to_tiles(records["cell"], count)
                starts, sizes = arrays.runs(tile_ids)
                packed = arrays.to_binary_array(
                    records.view(np.uint8), sizes * dtype.itemsize
                )
                yield pa.record_batch(
                    {"tile": tile_ids[starts].astype(np.int64), "members": packed}
                )

        def unpack(batches: Batches) -> Batches:
            for batch in rebatch_by_key(batches, "tile"):
                for packed in map(
                    batch["members"].slice, *arrays.runs(batch["tile"].to_numpy())
                ):
                    yield func(arrays.from_bytes(packed, dtype)[0])

        bundles = map_partitions(self.rows, pack, "tile bigint, members binary")
        bundles = repartition_by_load(bundles, "tile", len(tiles) * RECORDS_PER_TILE)
        return map_partitions(bundles.sortWithinPartitions("tile"), unpack, schema)

    def crowded_members(self) -> DataFrame:
        """Return one row per distinct record in a hot cell, with a column for each field."""
        emit = self.file
        dtype = self.member
        hot_cells = self.crowded
        field_types = {
            name: "binary" if dtype[name].shape else "bigint" for name in dtype.names
        }

        def to_column(values: np.ndarray) -> pa.Array | np.ndarray:
            if values.ndim == 1:
                return values.astype(np.int64)
            return arrays.to_binary_array(values.ravel(), np.full(*values.shape))

        def emit_hot_records(batches: Batches) -> Batches:
            for records in emit(
                batches, lambda cells: np.flatnonzero(np.isin(cells, hot_cells))
            ):
                yield pa.record_batch(
                    {name: to_column(records[name]) for name in field_types}
                )

        schema = ", ".join(map(" ".join, field_types.items()))
        return map_partitions(self.rows, emit_hot_records, schema).distinct()


def _hash_to_tiles(cells: np.ndarray, count: int) -> np.ndarray:
    return (cells.astype(np.uint32) * np.uint32(0x9E3779B1) >> 1) // np.uint32(
        2**31 // count + 1
    )
