"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placetally.llm.arrays import list_lengths, lengths_to_offsets, runs
from placetally.sources.folders import scratch_folder, write_file

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray]

ARCHIVE_NAME = "placetally-tasks.zip"
# Text processing uses a few dozen times the input size, and that should fit in the CPU cache.
SLICE_BYTES = 300_000


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    if any(name.endswith(ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The library runs from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # The archive must persist because a replacement executor may fetch it at any time.
    archive_path = f"{scratch_folder(spark, lasting=True)}/{ARCHIVE_NAME}"
    spark.sparkContext.addPyFile(write_file(spark, archive_path, buffer.getvalue()))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library to the executors first."""

    def run_with_cleanup(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_with_cleanup, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_slices(
    df: DataFrame,
    sized_by: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows. It must return the columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, sized_by, slice_bytes):
            yield pa.RecordBatch.from_arrays(list(func(batch)), schema=arrow_schema)

    return map_partitions(df, process_batches, schema)


def with_computed_columns(
    df: DataFrame,
    input_column: str,
    compute: Callable[[pa.Array], Columns],
    added: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute the ``added`` columns from ``input_column``, replacing any with the same name."""
    added_schema = StructType.fromDDL(added)
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *added_schema])

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.select(passthrough_indices).columns,
            *compute(batch[input_column]),
        ]

    return map_slices(df, input_column, append_columns, schema, slice_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices that exceed ``slice_bytes`` by at most one row.

    The ``sized_by`` column contains text, bytes, numeric lists, or an integer row size.
    """
    for batch in batches:
        column = batch[sized_by]
        if pa.types.is_list(column.type):
            sizes = list_lengths(column) * column.type.value_type.byte_width
        elif pa.types.is_integer(column.type):
            sizes = column.to_numpy()
        else:
            sizes = pc.binary_length(column).fill_null(0).to_numpy()
        for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // slice_bytes)):
            yield batch.slice(start, length)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int = 0
) -> Batches:
    """Rebatch input sorted by an integer key so that no key is split across batches.

    Batches are buffered until at least ``min_bytes`` have been read.
    """
    pending: list[pa.RecordBatch] = []
    bytes_read = 0
    for batch in batches:
        keys = batch[key].to_numpy()
        bytes_read = bytes_read + batch.nbytes
        if (
            bytes_read >= min_bytes
            and len(keys)
            and (last_key_start := np.searchsorted(keys, keys[-1]))
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
            bytes_read = 0
            batch = batch.slice(last_key_start)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
