"""Incremental ingestion of delimited address history extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from placetally.functions.columns import is_true
from placetally.operators.rows import split
from placetally.sources.delimited import reader_options
from placetally.sources.schemas import SCHEMAS
from placetally.sources.sinks import append_batch, read_table

_ADDRESS_SCHEMA = SCHEMAS["addresses"]
_RAW_ADDRESS_SCHEMA = StructType(
    [*_ADDRESS_SCHEMA, StructField("raw_text", StringType())]
)
_QUARANTINE_SCHEMA = StructType(
    [*_RAW_ADDRESS_SCHEMA, StructField("reject_reason", StringType())]
)


class AddressExtracts:
    """A table of ingested addresses and a quarantine table of invalid rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def load(self, input_dir: str) -> None:
        """Ingest new files from ``input_dir``. A header mismatch fails the load.

        Spark's file source checkpoints the files it has processed, so the directory need not be
        emptied and an interrupted load can safely be rerun.
        """
        reader = self.spark.readStream.schema(_RAW_ADDRESS_SCHEMA).options(
            **reader_options(), mode="PERMISSIVE", columnNameOfCorruptRecord="raw_text"
        )
        (
            reader.csv(input_dir)
            .writeStream.foreachBatch(self._store)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def accepted(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/accepted", _ADDRESS_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return rejected rows with their ``reject_reason`` and, if malformed, ``raw_text``."""
        return read_table(self.spark, f"{self.folder}/quarantine", _QUARANTINE_SCHEMA)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        reject_reason = (
            when(col("raw_text").isNotNull(), "unreadable")
            .when(col("pmi_id").isNull(), "null_id")
            .when(~is_true(col("is_active").isin(0, 1)), "bad_flag")
        )
        validated_df = batch_df.withColumn("reject_reason", reject_reason).persist()
        try:
            accepted_df, rejected_df = split(
                validated_df, col("reject_reason").isNull()
            )
            append_batch(rejected_df, f"{self.folder}/quarantine", batch_id)
            append_batch(
                accepted_df.select(*_ADDRESS_SCHEMA.names),
                f"{self.folder}/accepted",
                batch_id,
            )
        finally:
            validated_df.unpersist()
