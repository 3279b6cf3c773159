"""Salted and broadcast joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from placetally.operators.skew import HotKeys

MAX_BROADCAST_BYTES = 10 * 1024 * 1024
_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left_df.join(right_df, keys, how)``, salting hot keys to spread them over tasks.

    A hot key's rows in ``left_df`` are split across salt buckets, and its rows in ``right_df``,
    which should be few, are replicated to every bucket. Unless ``hot`` is given, detecting hot
    keys takes an extra scan of ``left_df``, so it should be cheap to compute.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(
            f"a salted join is one of {_SUPPORTED_JOIN_TYPES}, not {how!r}"
        )
    if left_df.select(*keys).dtypes != right_df.select(*keys).dtypes:
        raise TypeError(
            f"the join keys {list(keys)} must have the same types on both sides"
        )
    if hot is None and not left_df.isStreaming:
        hot = HotKeys.measure(left_df, keys)
    if not hot:
        return left_df.join(right_df, list(keys), how)
    # Including the partition id spreads even identical rows. Unlike a random salt, it is
    # deterministic across task retries, regardless of row order.
    row_hash = xxhash64(spark_partition_id(), *_hashable_columns(left_df))
    num_salts = col("_piece")
    left_df, right_df = (
        hot.with_pieces(df, keys, "_piece") for df in (left_df, right_df)
    )
    salted_df = left_df.withColumn("_piece", pmod(row_hash, num_salts).cast("int"))
    replicated_df = right_df.withColumn(
        "_piece", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_piece"], how).drop("_piece")


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join to a lookup table if it is known to be small, otherwise use a salted join.

    Spark overestimates the size of joins and aggregates, so for a derived lookup, pass a stored
    table that bounds its size as ``sized_by``.
    """
    if fits_broadcast(lookup_df if sized_by is None else sized_by):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= MAX_BROADCAST_BYTES


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the total file size, or a huge value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
