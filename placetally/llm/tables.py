"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from placetally.operators.ranking import first_per_key

DOCUMENT_KEY = "struct<id: bigint, content: bigint>"


def document_key() -> Column:
    """Build a document key that handles duplicate or null ids and sorts by id, nulls last."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    # The cast makes the fields nullable to match a stored key. Otherwise a join would add the cast
    # itself and shuffle the texts a second time.
    return struct(doc_id, xxhash64("doc_id", "text")).cast(DOCUMENT_KEY)


def deduplicate_by_document_key(documents: DataFrame) -> DataFrame:
    """Deduplicate on id and text, returning one ``row`` struct of all columns per ``doc`` key.

    Nesting the caller's columns in a struct avoids name collisions with an operator's columns.
    """
    keyed = documents.select(document_key().alias("doc"), struct("*").alias("row"))
    return first_per_key(keyed, ["doc"], [col("row").dropFields("text").cast("string")])


def flatten_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def draw(
    df: DataFrame, key: str, count: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample ``count`` of ``total_rows`` rows, ordered by a seeded key hash."""
    scaled_hash = pmod(xxhash64(lit(seed), key), lit(2**53)) / 2**53
    return (
        df.filter(scaled_hash * total_rows < 2 * count + 100)
        .orderBy(scaled_hash, key)
        .limit(count)
    )
