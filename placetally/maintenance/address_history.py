"""Deduplicate the address history and derive periods of residence from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64, year

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.text import match_key
from placetally.operators.ranking import nulls_last
from placetally.operators.rows import split
from placetally.operators.skew import HotKeys, repartition_by_load
from placetally.operators.timeline import runs
from placetally.sources.folders import output_folder
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN
from placetally.sources.sinks import overwrite_table


def deduplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Deduplicate addresses, ignoring case and trailing spaces, and add a ``copies`` count.

    Keeps the smallest row of each group with its original values. This requires a sort, so rows
    are first repartitioned into fixed-size tasks, regardless of how well the input compresses.
    """
    text_columns = (*ADDRESS_LINE_COLUMNS, "postal_code")
    dedup_keys = [
        "pmi_id",
        DATE_ADDED_COLUMN,
        "is_active",
        *map(match_key, text_columns),
    ]
    hashed_df = addresses.select(
        *dedup_keys[:3], *text_columns, xxhash64(*dedup_keys).alias("set")
    )
    counted_df = hashed_df.withColumn("count", lit(1).cast("bigint"))
    if hot_keys := HotKeys.measure(hashed_df, ["set"]):
        # Pre-aggregate identical rows of hot keys map-side so that no task is overloaded.
        hot_df, cold_df = split(counted_df, hot_keys.is_hot(["set"]))
        counted_df = cold_df.unionByName(hot_df.groupBy(*hashed_df.columns).count())
    return (
        repartition_by_load(counted_df, "set", addresses.count())
        .groupBy("set", *dedup_keys)
        .agg(F.min(struct(*text_columns)).alias("kept"), F.sum("count").alias("copies"))
        .select(
            "pmi_id",
            "kept.*",
            "is_active",
            DATE_ADDED_COLUMN,
            "copies",
            year(DATE_ADDED_COLUMN).alias("added_year"),
        )
    )


def build_residence_spells(addresses: DataFrame) -> DataFrame:
    """Return one row per person and continuous stay at a first address line and postal code.

    Inactive rows are included because they record past addresses. Ties on the timestamp are
    broken by the smallest postal code, then address line.
    """
    valid_df = addresses.filter(
        f"pmi_id IS NOT NULL AND postal_code IS NOT NULL AND {DATE_ADDED_COLUMN} IS NOT NULL"
    )
    min_address = F.min(nulls_last("postal_code", "address_line1"))
    address = struct(
        *(
            match_key(min_address[name]).alias(name)
            for name in ("address_line1", "postal_code")
        )
    )
    return runs(valid_df, "pmi_id", DATE_ADDED_COLUMN, address).select(
        "pmi_id",
        col("run_no").alias("spell_no"),
        "value.*",
        col("start").alias("valid_from"),
        col("end").alias("valid_to"),
        col("length").alias("sightings"),
    )


def address_history_compaction(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated address history, partitioned by year."""
    compacted_df = deduplicate_addresses(Register.of(spark, source).addresses)
    output_path = output_folder(spark, out_dir, "compacted_addresses")
    # Rebalance so that small partitions get one file while large ones are split across tasks.
    return overwrite_table(
        compacted_df.hint("rebalance", "added_year"), output_path, ["added_year"]
    )


def address_spells(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Write the address history as contiguous, non-overlapping validity intervals."""
    addresses = Register.of(spark, source).addresses
    return overwrite_table(
        build_residence_spells(addresses),
        output_folder(spark, out_dir, "address_spells"),
    )
