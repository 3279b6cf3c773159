"""Conditional updates, splits and unions of DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from placetally.functions.columns import is_true


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns on matching rows. All expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into matching and non-matching rows. A null condition counts as non-matching."""
    return df.filter(condition), df.filter(~is_true(condition))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name and deduplicate, treating nulls as equal."""
    return union_all(*dfs).distinct()
