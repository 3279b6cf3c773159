"""CSV reader and writer for lossless round trips.

The dialect is RFC 4180 in UTF-8, with a header. Null is an empty field and the empty string is a
pair of quotes, so no null sentinel is reserved. Rows are written with LF line endings. Files with
CRLF line endings can also be read; a CRLF inside their values is normalised to LF.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placetally.sources.sinks import create_overwrite_writer

# Multiline CSV files are not splittable (one task per file), so cap their size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def reader_options() -> dict[str, str]:
    """Return options for a batch or streaming reader. Every file's header must match the schema."""
    # Spark reads every field that equals ``nullValue`` as null, quoted or not. A random sentinel
    # that never occurs in the data ensures that only unquoted empty fields are read as null.
    null_sentinel = uuid.uuid4().hex
    return {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": null_sentinel,
    }


def write_delimited(
    df: DataFrame, folder: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write the DataFrame as CSV, overwriting the files in the folder."""
    writer = create_overwrite_writer(df, folder).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_cols).csv(folder, lineSep="\n")


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the folder's CSV files recursively, failing on a header mismatch or malformed row."""
    options = {**reader_options(), "mode": "FAILFAST", "recursiveFileLookup": "true"}
    return spark.read.schema(schema).options(**options).csv(folder)
