"""Small helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnull, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def all_null(columns: Iterable[ColumnOrName]) -> Column:
    return all_of(isnull(column) for column in columns)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so filtering on its negation keeps those rows."""
    return coalesce(condition, lit(False))


def typed_literal(value: list | Mapping[str, object], data_type: str) -> Column:
    """Build a typed nested literal from a single JSON string, which Spark constant-folds once."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_hash_bucket(
    key: Column, entries: Sequence[tuple[str, object]], value_type: str
) -> Column:
    """Return the values in the key's hash bucket in entry order, including any hash collisions.

    The lookup takes constant time, whereas Spark scans a map literal linearly.
    """
    buckets: list[list] = [[] for _ in range(2 * len(entries) + 1)]
    for entry_key, value in entries:
        buckets[crc32(entry_key.encode()) % len(buckets)].append(value)
    bucket_index = F.crc32(key.cast("binary")) % len(buckets)
    return typed_literal(buckets, f"array<array<{value_type}>>")[
        bucket_index.cast("int")
    ]


def sum_where(condition: Column, measure: ColumnOrName) -> Column:
    """Sum ``measure`` over the rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(measure))), lit(0))
