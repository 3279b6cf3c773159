"""Detect and mitigate data skew caused by keys with too many rows for one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from placetally.functions.columns import ColumnOrName
from placetally.sources.lists import inline_table

# Sampling fraction used to estimate row counts per key. The estimate only affects how work is
# distributed across tasks; every row is still processed.
ESTIMATE_FRACTION = 0.02
# Below this split size, the overhead of splitting a key outweighs the benefit.
MIN_PIECE_ROWS = 1_000
PIECES_PER_PARTITION = 4
ROWS_PER_TASK = 750_000


@dataclass(frozen=True)
class HotKeys:
    """Number of splits for each hot key, indexed by key hash. Other keys are not split."""

    pieces_by_hash: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[ColumnOrName]) -> "HotKeys":
        """Detect keys whose estimated row count exceeds their share of a shuffle partition.

        Returns at most ``PIECES_PER_PARTITION`` hot keys per partition, regardless of table
        size. Null is treated as a regular key.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        max_hot_keys = num_partitions * PIECES_PER_PARTITION
        largest_keys = (
            df.select(xxhash64(*keys).alias("key"))
            .sample(ESTIMATE_FRACTION, seed=0)
            .rollup("key")
            .agg((count("*") / ESTIMATE_FRACTION).alias("size"))
            .orderBy(desc("size"))
            .take(max_hot_keys + 1)
        )
        sizes = {row.key: row.size for row in largest_keys}
        split_size = max(sizes.pop(None, 0) / max_hot_keys, MIN_PIECE_ROWS)
        return cls(
            {
                key: math.ceil(size / split_size)
                for key, size in sizes.items()
                if size > split_size
            }
        )

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def total_pieces(self) -> int:
        return sum(self.pieces_by_hash.values())

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching hot keys. Spark evaluates long IN lists with a hash set."""
        if not self:
            return lit(False)
        hashes = ", ".join(f"{key}L" for key in self.pieces_by_hash)
        return expr(f"xxhash64({', '.join(f'`{key}`' for key in keys)}) IN ({hashes})")

    def with_pieces(
        self, df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a column with the split count for each row's key, which is 1 unless it is hot."""
        entries = self.pieces_by_hash.items()
        lookup_df = inline_table(
            df.sparkSession, entries, f"_hot_hash bigint, {output_col} int"
        )
        joined_df = df.join(
            broadcast(lookup_df), xxhash64(*keys) == col("_hot_hash"), "left"
        )
        return joined_df.drop("_hot_hash").withColumn(
            output_col, coalesce(output_col, lit(1))
        )


def repartition_by_load(df: DataFrame, key: str, expected_rows: int) -> DataFrame:
    """Repartition by a non-skewed key so that each partition can be sorted in memory.

    ``expected_rows`` is the number of rows the input will produce downstream, which cannot be
    inferred from its size in bytes.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(expected_rows / ROWS_PER_TASK), parallelism), key
    )
