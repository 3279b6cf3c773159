"""A keyed Parquet table that can be updated safely while it is being read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    max_by,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from placetally.functions.columns import all_of
from placetally.operators.joins import fits_broadcast
from placetally.operators.ranking import first_per_key
from placetally.sources.folders import is_complete, list_folder
from placetally.sources.lists import inline_table
from placetally.sources.sinks import create_overwrite_writer
from placetally.sources.slots import (
    Touched,
    get_key_slot,
    repartition_by_slot,
    add_slot_field,
)

# Compact into a full snapshot after this many delta versions to keep reads cheap.
MAX_CHANGE_VERSIONS = 12

_FULL, _CHANGES = "full", "changes"


class VersionedTable:
    """A merge-on-read table of numbered Parquet folders, each a full snapshot or a delta.

    A version becomes visible only once committed, so an interrupted write leaves the previous
    version readable. Upserts write only changed rows, and rows are clustered by key so that lookups
    can skip unrelated data. Earlier versions are never modified or deleted; those before the latest
    snapshot may be removed by a separate cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        chain = self._chain(None)
        return _parse_version_number(chain[-1]) if chain else -1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Empty before the first commit."""
        chain = self._chain(version)
        if not chain:
            return inline_table(self.spark, [], self.schema)
        snapshot_df = self._load(chain[:1]).select(*self.schema.names)
        if len(chain) == 1:
            return snapshot_df
        changes_df = self._load(chain[1:])
        changed_keys = changes_df.select(*self.keys)
        if not fits_broadcast(changes_df):
            return self._newest(self._load(chain))
        keys_match = all_of(
            col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys
        )
        unchanged_df = snapshot_df.alias("old").join(
            broadcast(changed_keys.alias("new")), keys_match, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(changes_df))

    def look_up(
        self,
        batch: DataFrame,
        version: int | None = None,
        *,
        having: Column | None = None,
    ) -> DataFrame:
        """Return the rows matching a materialized batch's keys, filtering before merging versions.

        ``having`` is an additional pre-merge filter. If it is true for a row, it must also be true
        for all later versions of that row.
        """
        chain = self._chain(version)
        if not chain:
            return inline_table(self.spark, [], self.schema)
        stored_df = (
            self._load(chain) if having is None else self._load(chain).filter(having)
        )
        matched_df = Touched.by(batch, self.keys).among(stored_df)
        return (
            self._newest(matched_df)
            if len(chain) > 1
            else matched_df.select(*self.schema.names)
        )

    def read_beside(self, version: int) -> DataFrame:
        """Return two row structs per key: ``now`` (current) and ``earlier`` (as of ``version``)."""
        chain = self._chain(None)
        row = struct(*self.schema.names)
        row_version = col("_version")
        if not chain:
            return self.read().select(row.alias("now"), row.alias("earlier"))
        return (
            self._load(sorted({*chain, *self._chain(version)}))
            .repartition(*self.keys)
            .groupBy(*self.keys)
            .agg(
                max_by(
                    row,
                    when(row_version >= _parse_version_number(chain[0]), row_version),
                ).alias("now"),
                max_by(row, when(row_version <= version, row_version)).alias("earlier"),
            )
            .filter(col("now").isNotNull())
            .select("now", "earlier")
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the stored rows that may have changed since ``version``."""
        newer_versions = [
            name for name in self._chain(None) if _parse_version_number(name) > version
        ]
        return (
            self._load(newer_versions)
            if newer_versions
            else inline_table(self.spark, [], self.schema)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        self._write(
            df, self.latest_version() + 1 if version is None else version, _FULL
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key; ``df`` must not contain duplicate keys.

        Pass an explicit ``version`` if the last write may be retried, e.g. after a stream restart.
        The retry then overwrites the first attempt.
        """
        version = self.latest_version() + 1 if version is None else version
        previous_chain = self._chain(version - 1)
        self._write(df, version, _CHANGES if previous_chain else _FULL)
        if len(previous_chain) > MAX_CHANGE_VERSIONS:
            compacted_df = self._newest(
                self._load([*previous_chain, _format_version_name(version, _CHANGES)])
            )
            self._write(compacted_df, version, _FULL)

    def _chain(self, version: int | None) -> list[str]:
        """List the folders that make up a version: its base snapshot and subsequent deltas."""
        chain = []
        for name in reversed(list_folder(self.spark, self.folder)):
            if not name.endswith((_FULL, _CHANGES)):
                continue
            in_range = version is None or _parse_version_number(name) <= version
            if in_range and is_complete(self.spark, f"{self.folder}/{name}"):
                chain.append(name)
                if name.endswith(_FULL):
                    break
        return chain[::-1]

    def _load(self, version_names: Sequence[str]) -> DataFrame:
        folders = [f"{self.folder}/{name}" for name in version_names]
        df = self.spark.read.schema(add_slot_field(self.schema)).parquet(*folders)
        relative_path = substring_index("_metadata.file_path", "/", -2)
        return df.withColumn(
            "_version", substring_index(relative_path, ".", 1).cast("bigint")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [desc("_version")]).select(
            *self.schema.names
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.folder}/{_format_version_name(version, kind)}"
        df = repartition_by_slot(df.select(*self.schema.names), get_key_slot(self.keys))
        create_overwrite_writer(df, folder).parquet(folder)


def _format_version_name(version: int, kind: str) -> str:
    return f"{version:010d}.{kind}"


def _parse_version_number(name: str) -> int:
    return int(name.partition(".")[0])
