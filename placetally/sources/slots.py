"""Cluster stored rows by key so that batch lookups can skip unrelated data.

Each row is assigned a slot (a hash bucket of its key), and rows in the same slot are stored
together. Filtering on a batch's slots lets Parquet prune all other row groups. The remaining rows
are filtered to the batch's keys before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from placetally.operators.joins import lookup_join

SLOT = "_slot"
KEY_SLOTS = 16_384


def get_key_slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_SLOTS)).cast("int")


def repartition_by_slot(df: DataFrame, slot: Column) -> DataFrame:
    """Add the slot column, then rebalance and sort by it for writing. Spark splits skewed slots."""
    return df.withColumn(SLOT, slot).hint("rebalance", SLOT).sortWithinPartitions(SLOT)


def add_slot_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(SLOT, IntegerType())])


@dataclass(frozen=True)
class Touched:
    """The keys and slots of a materialized batch, used to prune reads. Null keys never match."""

    batch: DataFrame
    keys: Sequence[str]
    slots: Sequence[int]

    @classmethod
    def by(
        cls, batch: DataFrame, keys: Sequence[str], slot: Column | None = None
    ) -> "Touched":
        slots_df = batch.select(get_key_slot(keys) if slot is None else slot).distinct()
        return cls(batch, keys, sorted(slots_df.toArrow()[0].to_pylist()))

    def __bool__(self) -> bool:
        return bool(self.slots)

    def nearby(self, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to the batch's slots, unless there are too many to prune usefully."""
        if not self:
            return stored_df.limit(0).drop(SLOT)
        if len(self.slots) <= KEY_SLOTS // 8:
            stored_df = stored_df.filter(
                f"{SLOT} IN ({', '.join(map(str, self.slots))})"
            )
        return stored_df.drop(SLOT)

    def among(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in the batch."""
        keys_df = self.batch.select(*self.keys).distinct()
        pruned_df = self.nearby(stored_df)
        # Spark would push a semi join below the projection and shuffle the wider input.
        matched_df = lookup_join(
            pruned_df, keys_df, self.keys, "inner", sized_by=self.batch
        )
        return matched_df.select(*pruned_df.columns)
