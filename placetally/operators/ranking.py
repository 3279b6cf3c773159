"""Top-N selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from placetally.functions.columns import ColumnOrName
from placetally.sources.folders import materialize


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders by each column in turn, ascending with nulls last.

    Its ``min`` selects a group's first row as a regular aggregate, which allows partial
    aggregation before the shuffle and works on streams.
    """
    return expr(f"struct({', '.join(f'isnull({name}), {name}' for name in columns)})")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark pushes limits of up to 1,000 below the shuffle, so a hot key shuffles only ``count``
    rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def number_summary_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add 1-based row numbers to an aggregated DataFrame, using a single partition."""
    return df.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add 1-based row numbers to a DataFrame of any size. The ordering must have no ties.

    Range partitions are numbered in parallel, then offset by the row counts of the preceding
    partitions. The offset table has one row per shuffle partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .select("_range", (rows_before - col("first") + 1).alias("_shift"))
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        (col("_serial") + col("_shift")).alias(output_col), *df.columns
    )
