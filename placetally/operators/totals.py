"""Aggregation helpers for counts, subtotals and proportions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from placetally.functions.columns import sum_where
from placetally.sources.lists import inline_table


def count_by(
    df: DataFrame, keys: Sequence[Column | str], output_col: str = "people"
) -> DataFrame:
    """Count the rows for each distinct combination of keys."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def labelled_totals(
    counts_df: DataFrame,
    scopes: Mapping[str, Column],
    label_col: str,
    measure_col: str = "people",
) -> DataFrame:
    """Return each scope's label, sum and ``share`` of the grand total, including zero sums.

    Scopes may overlap and are all aggregated in a single pass.
    """
    sums_df = counts_df.agg(
        F.sum(measure_col).alias("_whole"),
        *(
            sum_where(condition, measure_col).alias(name)
            for name, condition in scopes.items()
        ),
    )
    totals_df = sums_df.unpivot("_whole", list(scopes), label_col, measure_col)
    return totals_df.select(
        label_col, measure_col, try_divide(measure_col, "_whole").alias("share")
    )


def with_subtotals(
    counts_df: DataFrame,
    scopes: Sequence[tuple[Mapping[str, str], Column]],
    category_col: str,
    categories: Sequence[str],
    measure_col: str,
) -> DataFrame:
    """Add a subtotal row for each scope and listed category, including zero subtotals.

    Each scope pairs the labels for the remaining columns with a predicate selecting the rows to
    sum. Each row is expanded into its matching subtotals, so the input is computed only once.
    Unlike a rollup, this emits subtotals for empty input and omits them for unlisted categories.
    """
    label_cols = [
        name for name in counts_df.columns if name not in (category_col, measure_col)
    ]
    is_listed = col(category_col).isin(*categories)
    subtotal_keys = [
        when(
            is_listed & condition,
            struct(*(lit(labels[name]).alias(name) for name in label_cols)),
        )
        for labels, condition in scopes
    ]
    grouping_keys = array_compact(array(struct(*label_cols), *subtotal_keys))
    zero_rows = [
        (value, 0, *map(labels.get, label_cols))
        for labels, _ in scopes
        for value in categories
    ]
    expanded_df = counts_df.select(category_col, measure_col, inline(grouping_keys))
    return (
        expanded_df.unionByName(
            inline_table(counts_df.sparkSession, zero_rows, expanded_df.schema)
        )
        .groupBy(*label_cols, category_col)
        .agg(F.sum(measure_col).alias(measure_col))
        .select(*counts_df.columns)
    )


def share_within(keys: Sequence[Column | str], measure_col: str = "people") -> Column:
    """Return each row's measure as a fraction of its group total. Expects pre-aggregated counts."""
    return col(measure_col) / F.sum(measure_col).over(Window.partitionBy(*keys))
