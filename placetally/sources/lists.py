"""Manually maintained lookup tables that configure the jobs, as Python values and DataFrames."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Name fixes and address rules are compiled into expressions. A table above this limit is too large
# to be a manually maintained lookup, and is rejected before it can exhaust driver memory.
MAX_LOOKUP_ROWS = 100_000


class NameFix(NamedTuple):
    """A place name cleaning step: ``remove`` a phrase, or ``rename`` a whole name."""

    fix_id: int
    place_level: str
    fix_kind: str
    find_text: str
    new_text: str = ""


class AddressRule(NamedTuple):
    """A rule assigning a place when any listed address line contains a substring in ``needles``."""

    rule_id: int
    line_numbers: Sequence[int]
    needles: Sequence[str]
    district: str
    subdistrict: str
    overwrites: bool = False


def collect_lookup_rows(
    df: DataFrame, name: str, max_rows: int = MAX_LOOKUP_ROWS
) -> list[Row]:
    """Collect a lookup table sorted by its first column, raising if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{name} has over {max_rows} rows, too many for a hand-kept list"
        )
    return sorted(rows, key=lambda row: row[0])


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a typed DataFrame of literal rows, inlined in the plan so Spark knows its exact size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
