"""Write results to Parquet folders and catalog tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, length, lit, raise_error, when
from pyspark.sql.types import StructType

from placetally.sources.folders import discard_materialized, list_folder, materialize
from placetally.sources.lists import inline_table

_CHAR_TYPE_PATTERN = re.compile(r"(?:var)?char\((\d+)\)", re.IGNORECASE)
# Spark reads CHAR/VARCHAR columns as strings and stores the declared type under this metadata key.
_DECLARED_TYPE_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
# Matches Spark output: data files, partition folders, markers, staging folders and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|_|\.spark-staging|\..*\.crc")


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Invalid or oversized values fail the job."""
    return df.select(
        *(_strict_cast(name, sql_type).alias(name) for name, sql_type in schema.items())
    )


def _strict_cast(col_name: str, sql_type: str) -> Column:
    string_col = col(col_name).cast("string")
    if char_match := _CHAR_TYPE_PATTERN.fullmatch(sql_type):
        cast_col = string_col
        is_invalid = length(string_col) > int(char_match[1])
    else:
        cast_col = col(col_name).try_cast(sql_type)
        is_invalid = cast_col.isNull() & col(col_name).isNotNull()
    error_message = concat(lit(f"{col_name} does not fit {sql_type}: "), string_col)
    return when(is_invalid, raise_error(error_message)).otherwise(cast_col)


def create_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Create an overwrite-mode writer, raising if ``folder`` contains non-Spark files."""
    for name in list_folder(df.sparkSession, folder):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"will not replace {folder}: {name} is not part of a table"
            )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or fully overwrite a Parquet table, then read it back."""
    create_overwrite_writer(df, folder).partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def append_batch(
    df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch to a Parquet table idempotently.

    The table is partitioned by batch ID, so a retry overwrites only that batch's partitions.
    """
    batch_df = df.withColumn("batch_no", lit(batch_id))
    writer = batch_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_by, "batch_no").parquet(folder)


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if it does not exist."""
    if not list_folder(spark, folder):
        return inline_table(spark, [], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def overwrite_catalog_table(
    df: DataFrame, table_name: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite a catalog table, creating it with ``schema`` if it does not exist.

    An existing table keeps its definition. Columns are matched by name, and those missing from the
    input get their default value or null. Existing data is preserved if the table is missing an
    input column or a value does not fit its target type.
    """
    spark = df.sparkSession
    schema = schema or dict(df.dtypes)
    if spark.catalog.tableExists(table_name):
        target_types = {
            field.name.lower(): field.metadata.get(
                _DECLARED_TYPE_METADATA_KEY, field.dataType.simpleString()
            )
            for field in spark.table(table_name).schema
        }
        if missing_cols := [
            column for column in schema if column.lower() not in target_types
        ]:
            raise ValueError(f"{table_name} lacks the columns {missing_cols}")
        schema = {column: target_types[column.lower()] for column in schema}
    conformed_df = materialize(conform_to_schema(df, schema))
    column_ddl = ", ".join(
        f"`{column}` {sql_type}" for column, sql_type in schema.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({column_ddl}) USING parquet",
        [table_name],
    )
    column_list = ", ".join(f"`{column}`" for column in schema)
    insert_sql = (
        f"INSERT OVERWRITE IDENTIFIER(?) ({column_list}) SELECT * FROM {{fitted}}"
    )
    spark.sql(insert_sql, [table_name], fitted=conformed_df)
    discard_materialized(conformed_df)
    return spark.table(table_name)
