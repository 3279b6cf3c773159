"""A stream's full event history, partitioned so each batch reads only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from placetally.operators.rows import union_all
from placetally.sources.folders import list_folder, materialize
from placetally.sources.sinks import create_overwrite_writer
from placetally.sources.slots import SLOT, Touched, add_slot_field

# Number of same-size segments that are compacted into one segment of the next tier.
MERGE_FACTOR = 8


class EventLog:
    """Segments of consecutive batches, each split into partitions of ``slots_per_part`` slots.

    The segment layout depends only on the batch number, so a retried batch simply overwrites its
    own segment. Segment count and write amplification grow logarithmically with the number of
    batches. Segments superseded by compaction are left in place for separate cleanup.
    """

    def __init__(
        self, folder: str, keys: Sequence[str], slot: Column, slots_per_part: int
    ) -> None:
        self.folder = folder
        self.keys = keys
        self.slot = slot
        self.slots_per_part = slots_per_part

    def add(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Append a batch and return all events logged so far for the keys it contains."""
        spark = batch.sparkSession
        reader = spark.read.schema(add_slot_field(batch.schema)).option(
            "recursiveFileLookup", "true"
        )
        previous_segments = _compute_segment_ranges(batch_no)
        new_segment = _compute_segment_ranges(batch_no + 1)[-1]
        batch = materialize(batch)
        affected_keys = Touched.by(batch, self.keys, self.slot)

        dfs_to_compact = [
            reader.parquet(self._folder_of(segment))
            for segment in previous_segments
            if segment[0] in new_segment
        ]
        segment_df = union_all(batch.withColumn(SLOT, self.slot), *dfs_to_compact)
        segment_df = segment_df.withColumn(
            "part", floor(col(SLOT) / self.slots_per_part)
        )
        segment_df = segment_df.hint("rebalance", "part").sortWithinPartitions(
            "part", SLOT
        )
        folder = self._folder_of(new_segment)
        create_overwrite_writer(segment_df, folder).partitionBy("part").parquet(folder)

        affected_partitions = {
            f"part={slot // self.slots_per_part}" for slot in affected_keys.slots
        }
        partition_paths = [
            f"{folder}/{partition}"
            for folder in map(self._folder_of, previous_segments)
            for partition in affected_partitions.intersection(
                list_folder(spark, folder)
            )
        ]
        if not partition_paths:
            return batch
        return batch.unionByName(
            materialize(affected_keys.among(reader.parquet(*partition_paths)))
        )

    def _folder_of(self, segment: range) -> str:
        return f"{self.folder}/{segment[0]:010d}-{segment[-1]:010d}"


def _compute_segment_ranges(num_batches: int) -> list[range]:
    """Return the segment ranges covering the first ``num_batches`` batches.

    Each digit of ``num_batches`` in base ``MERGE_FACTOR`` is the number of segments in that tier.
    """
    segments, size = [], 1
    while num_batches:
        if num_batches % (size * MERGE_FACTOR):
            segments.append(range(num_batches - size, num_batches))
            num_batches -= size
        else:
            size *= MERGE_FACTOR
    return segments[::-1]
