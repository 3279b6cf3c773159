"""Skew-aware window operations over each key's rows, ordered by a non-null time column.

Non-skewed keys need one shuffle. A hot key's rows are split into time slices of similar size,
processed in parallel and merged at the slice boundaries. If given, ``sized_by`` is used to estimate
key sizes; it should be a cheaper DataFrame with the same key and time columns.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from placetally.functions.dates import epoch_seconds
from placetally.operators.rows import split
from placetally.operators.skew import ESTIMATE_FRACTION, HotKeys
from placetally.sources.folders import materialize


def runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_agg: Column,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return one row per run of consecutive equal values for each key (gaps and islands).

    ``value_agg`` is an aggregate that selects one value per key and timestamp. The result contains
    the key, ``run_no`` (1-based), ``value``, the ``previous`` run's value, ``start``, ``end`` (the
    next run's start) and ``length`` (the number of distinct timestamps).
    """

    def aggregate_by_time(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(key, col(time_col).alias("start")).agg(
            value_agg.alias("value")
        )

    sizing_df = df if sized_by is None else sized_by
    hot_keys = HotKeys.measure(sizing_df, [key])
    is_hot = hot_keys.is_hot([key])
    regular_runs_df = _collapse_runs(
        aggregate_by_time(df.filter(~is_hot).repartition(key)), [key]
    )
    if not hot_keys:
        return regular_runs_df
    boundaries = _compute_slice_boundaries(
        sizing_df.filter(is_hot), time_col, hot_keys.total_pieces
    )
    sliced_df = _with_slice(aggregate_by_time(df.filter(is_hot)), "start", boundaries)
    slice_runs_df = materialize(_collapse_runs(sliced_df, [key, "slice"]))
    return regular_runs_df.unionByName(_merge_runs_across_slices(slice_runs_df, key))


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``next_time``, the key's earliest time at or after this row's that meets ``condition``.

    The value is null if there is no such row.
    """
    earliest_match = F.min(when(condition, col(time_col)))

    def add_next_time(subset_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        descending_window = Window.partitionBy(*partition_cols).orderBy(desc(time_col))
        return subset_df.withColumn("next_time", earliest_match.over(descending_window))

    sizing_df = df if sized_by is None else sized_by
    hot_keys = HotKeys.measure(sizing_df, keys)
    if not hot_keys:
        return add_next_time(df, keys)
    is_hot = hot_keys.is_hot(keys)
    slice_keys = [*keys, "slice"]
    boundaries = _compute_slice_boundaries(
        sizing_df.filter(is_hot), time_col, hot_keys.total_pieces
    )
    sliced_df = materialize(_with_slice(df.filter(is_hot), time_col, boundaries))
    later_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_matches_df = sliced_df.groupBy(*slice_keys).agg(
        F.min(earliest_match).over(later_slices_window).alias("beyond")
    )
    hot_result_df = (
        add_next_time(sliced_df, slice_keys)
        .join(later_matches_df, slice_keys)
        .select(*df.columns, coalesce("next_time", "beyond").alias("next_time"))
    )
    return add_next_time(df.filter(~is_hot), keys).unionByName(hot_result_df)


def _collapse_runs(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    time_window = Window.partitionBy(*partition_cols).orderBy("start")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts_df = df.withColumns(
        {
            "previous": lag("value").over(time_window),
            "position": row_number().over(time_window),
            "past_last": count("*").over(full_window) + 1,
        }
    ).filter((col("position") == 1) | ~col("value").eqNullSafe(col("previous")))
    next_position = coalesce(lead("position").over(time_window), "past_last")
    return run_starts_df.select(
        *partition_cols,
        row_number().over(time_window).cast("bigint").alias("run_no"),
        "value",
        "previous",
        "start",
        lead("start").over(time_window).alias("end"),
        (next_position - col("position")).alias("length"),
    )


def _compute_slice_boundaries(
    df: DataFrame, time_col: str, num_slices: int
) -> list[float]:
    sample_df = df.sample(ESTIMATE_FRACTION, seed=0).select(
        _to_epoch_seconds(time_col).alias("seconds")
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        set(sample_df.approxQuantile("seconds", probabilities, 0.1 / num_slices))
    ) or [0.0]


def _with_slice(df: DataFrame, time_col: str, boundaries: Sequence[float]) -> DataFrame:
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketizer = Bucketizer(
        splits=splits, inputCol="seconds", outputCol="bucket", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("seconds", _to_epoch_seconds(time_col))
    )
    return bucketed_df.select(*df.columns, col("bucket").cast("int").alias("slice"))


def _to_epoch_seconds(time_col: str) -> Column:
    return epoch_seconds(time_col).cast("double")


def _merge_runs_across_slices(slice_runs_df: DataFrame, key: str) -> DataFrame:
    """Renumber per-slice runs within each key and merge runs that span a slice boundary."""
    slice_summary_df = slice_runs_df.groupBy(key, "slice").agg(
        min_by("value", "start").alias("first"),
        max_by("value", "start").alias("last"),
        F.min("start").alias("opens"),
        count("*").alias("runs"),
    )
    slice_window = Window.partitionBy(key).orderBy("slice")
    previous_value = lag("last").over(slice_window)
    continues_run = (row_number().over(slice_window) > 1) & col("first").eqNullSafe(
        previous_value
    )
    boundaries_df = slice_summary_df.select(
        key,
        "slice",
        "runs",
        previous_value.alias("carried"),
        lead("opens").over(slice_window).alias("closes"),
        (col("runs") - continues_run.cast("int")).alias("new_runs"),
    ).withColumn("shift", F.sum("new_runs").over(slice_window) - col("runs"))
    is_first = col("run_no") == 1
    renumbered_df = slice_runs_df.join(boundaries_df, [key, "slice"]).select(
        key,
        (col("run_no") + col("shift")).alias("run_no"),
        "value",
        when(is_first, col("carried")).otherwise(col("previous")).alias("previous"),
        "start",
        coalesce("end", "closes").alias("end"),
        "length",
        (is_first | isnull("end")).alias("at_seam"),
    )
    boundary_runs_df, interior_runs_df = split(renumbered_df, col("at_seam"))
    merged_df = boundary_runs_df.groupBy(key, "run_no").agg(
        *(min_by(name, "start").alias(name) for name in ("value", "previous", "start")),
        max_by("end", "start").alias("end"),
        F.sum("length").alias("length"),
    )
    return merged_df.unionByName(interior_runs_df.drop("at_seam"))
