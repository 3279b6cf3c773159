"""A table of current addresses, maintained incrementally through batch upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, when
from pyspark.sql.types import StructType

from placetally.functions.dates import epoch_seconds
from placetally.operators.joins import fits_broadcast, lookup_join
from placetally.plans.history import ADDRESSES
from placetally.sources.folders import materialize, scratch_scope
from placetally.sources.schemas import DATE_ADDED_COLUMN, SCHEMAS
from placetally.sources.versioned import VersionedTable

_SCHEMA = StructType(
    [SCHEMAS["addresses"][name] for name in ("pmi_id", *ADDRESSES.columns)]
)


class CurrentAddresses:
    """The latest valid address for each person across all merged batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, ["pmi_id"], _SCHEMA)

    def merge(self, batch: DataFrame) -> int:
        """Upsert a batch of addresses and return the new table version.

        Only newer addresses overwrite stored ones, so late or replayed batches are safe.
        """
        with scratch_scope(batch.sparkSession):
            self.table.upsert(self.newer_than_stored(batch))
        return self.table.latest_version()

    def newer_than_stored(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert, reading stored rows only for people in the batch."""
        incoming_df = materialize(ADDRESSES.per_person(batch))
        existing_df = self.table.look_up(
            incoming_df, having=_build_recency_filter(incoming_df)
        )
        return (
            incoming_df.join(_as_struct(existing_df, "stored"), "pmi_id", "left")
            .filter(ADDRESSES.beats("address", "stored"))
            .select("pmi_id", "address.*")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def compared_with(self, version: int) -> DataFrame:
        """Return all rows with an ``outcome`` since ``version``: inserted, updated or unchanged."""
        written_df = self.table.written_since(version)
        change_type = when(col("earlier").isNull(), "inserted").when(
            col("earlier") != col("now"), "updated"
        )
        if not fits_broadcast(written_df):
            outcome = change_type.otherwise("unchanged").alias("outcome")
            return self.table.read_beside(version).select("now.*", outcome)
        current_df = _as_struct(self.table.look_up(written_df), "now")
        previous_df = _as_struct(self.table.look_up(written_df, version), "earlier")
        changes = current_df.join(previous_df, "pmi_id", "left").select(
            "pmi_id", change_type.alias("outcome")
        )
        result_df = lookup_join(self.read(), changes, ["pmi_id"], sized_by=written_df)
        return result_df.fillna({"outcome": "unchanged"})


def _build_recency_filter(batch: DataFrame) -> Column | None:
    """Match stored rows no older than the earliest batch row; None if empty or any date is null."""
    null_date_count, min_timestamp = batch.agg(
        count_if(isnull(f"address.{DATE_ADDED_COLUMN}")),
        F.min(epoch_seconds(f"address.{DATE_ADDED_COLUMN}")),
    ).first()
    return (
        None
        if null_date_count or min_timestamp is None
        else epoch_seconds(DATE_ADDED_COLUMN) >= min_timestamp
    )


def _as_struct(addresses: DataFrame, name: str) -> DataFrame:
    return addresses.select("pmi_id", struct(*ADDRESSES.columns).alias(name))
