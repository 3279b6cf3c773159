"""Table statistics from mergeable sketches, computed in a single scan with minimal shuffle."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    rtrim,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from placetally.operators.rows import union_all

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 256
# A frequent-items sketch that tracks k texts overcounts by less than 3 / k of all rows.
_ERROR_PER_TRACKED_TEXT = 3


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null and blank counts and an approximate distinct count per column."""

    def build_metrics(name: str, dtype: str) -> Column:
        is_blank = rtrim(name) == "" if dtype == "string" else lit(False)
        # Hash the values first, as the sketch supports neither dates nor empty strings.
        value_hash = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_rows"),
            count_if(is_blank).alias("blank_rows"),
            hll_sketch_agg(value_hash, SKETCH_PRECISION).alias("sketch"),
        )

    column_metrics = array(*(build_metrics(*column) for column in df.dtypes)).alias(
        "columns"
    )
    partials_df = _by_merge_group(df).agg(column_metrics).select("columns")
    zero_counts_df = df.limit(0).agg(column_metrics)
    return (
        union_all(partials_df, zero_counts_df)
        .select(inline("columns"))
        .groupBy("column_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_rows", "blank_rows")
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def frequent_texts(
    df: DataFrame, text: Column, share: float, tolerance: float
) -> DataFrame:
    """Return each ``text`` found in at least ``share`` of non-empty rows, with its ``rows`` count.

    Counts may be overestimated by up to ``tolerance`` times the row count but are never
    underestimated, so a text that falls short by less than that may also be returned.
    """
    max_tracked = math.ceil(_ERROR_PER_TRACKED_TEXT / tolerance)
    top_k = min(math.ceil(1 / (share - tolerance)), max_tracked)
    texts_df = df.select(text.alias("text")).filter(col("text") != "")
    partials_df = _by_merge_group(texts_df).agg(
        expr(f"approx_top_k_accumulate(text, {max_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged_df = partials_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {top_k})")
    estimates_df = merged_df.select("total", inline(top_items).alias("text", "rows"))
    return estimates_df.filter(col("rows") / col("total") >= share).drop("total")


def _by_merge_group(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
