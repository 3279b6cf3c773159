"""Helpers for running the streaming queries that maintain live tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placetally.sources.folders import list_folder, scratch_scope
from placetally.sources.register import SchemaError
from placetally.sources.schemas import SCHEMAS, find_schema_mismatches
from placetally.sources.versioned import VersionedTable

# Use RocksDB: state is never evicted, so Spark's default store would outgrow the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by streaming queries. ``read`` returns its current snapshot."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, all are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_stream(
    spark: SparkSession,
    table_name: str,
    input_folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the source table's schema.

    If the folder already has files, validate the last one and raise ``SchemaError`` on a mismatch.
    """
    if existing_files := [
        name
        for name in list_folder(spark, input_folder)
        if not name.startswith(("_", "."))
    ]:
        actual_schema = spark.read.parquet(
            f"{input_folder}/{existing_files[-1]}"
        ).schema
        if mismatches := find_schema_mismatches(table_name, actual_schema):
            raise SchemaError("; ".join(mismatches))
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_folder)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_folder: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent.

    ``every`` is a trigger interval such as ``"5 minutes"``. If it is None, the query processes the
    available files and terminates, which suits a nightly schedule.
    """

    def write_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            write_batch(batch, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch_with_cleanup)
        .trigger(**trigger)
    )
    with _apply_state_settings(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint_folder).start()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_SETTINGS`` to queries started in the block, skipping keys already set."""
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition has its own state store, and the default 200 is wasteful on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize_aggregate(
    updates: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> LiveTable:
    """Materialize a streaming aggregate as a table. Each batch upserts only the changed rows."""
    table = VersionedTable(
        updates.sparkSession, f"{folder}/table", keys, updates.schema
    )
    query = for_each_batch(updates, table.upsert, f"{folder}/progress", every)
    return LiveTable([query], table.read)
