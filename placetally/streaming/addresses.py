"""Live tables maintained from the address stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp

from placetally.operators.rows import split
from placetally.plans.history import ADDRESSES
from placetally.plans.places import PLACE_COLUMNS
from placetally.plans.rules import classify_addresses
from placetally.sources.lists import AddressRule
from placetally.sources.sinks import append_batch, read_table
from placetally.streaming.runner import LiveTable, for_each_batch, materialize_aggregate


def track_current_addresses(
    addresses: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each person's latest usable address and usable row count (``rows_seen``).

    State is one row per person, regardless of history length.
    """
    by_person = ADDRESSES.usable(addresses).groupBy("pmi_id")
    latest_df = by_person.agg(ADDRESSES.newest(), count("*").alias("rows_seen"))
    return materialize_aggregate(
        latest_df.select("pmi_id", "address.*", "rows_seen"), ["pmi_id"], folder, every
    )


def ingest_addresses(
    addresses: DataFrame,
    rules: Sequence[AddressRule],
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Classify new addresses using ``rules`` and append them to a table partitioned by route.

    Accepted rows are deduplicated. Rows without an ID are written to ``<folder>/quarantine``.
    """
    valid_df, missing_id_df = split(addresses, col("pmi_id").isNotNull())
    accepted_df = classify_addresses(deduplicate_stream(valid_df), rules).select(
        *addresses.columns, "route", *PLACE_COLUMNS
    )

    def write_accepted(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, f"{folder}/accepted", batch_id, ["route"])

    def write_quarantined(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, f"{folder}/quarantine", batch_id)

    queries = [
        for_each_batch(
            accepted_df, write_accepted, f"{folder}/progress/accepted", every
        ),
        for_each_batch(
            missing_id_df, write_quarantined, f"{folder}/progress/quarantine", every
        ),
    ]
    spark = addresses.sparkSession
    return LiveTable(
        queries, lambda: read_table(spark, f"{folder}/accepted", accepted_df.schema)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is constant within a micro-batch, even
    on replay, so a row is new if and only if its first and last arrival timestamps are equal.
    """
    return (
        stream_df.withColumn("arrived", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("arrived") == F.max("arrived")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
