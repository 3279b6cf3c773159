"""Fuzzy matching to find spelling variants of the same street address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from placetally.functions.text import digits, match_key
from placetally.operators.similarity import find_similar_pairs
from placetally.sources.register import Register, Source


def find_spelling_variants(addresses: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of similar first address lines with the same postal code and digits."""
    lines = addresses.select(
        match_key("postal_code").alias("postal_code"),
        digits("address_line1").alias("number"),
        match_key("address_line1").alias("line"),
    ).filter((col("postal_code") != "") & (col("number") != "") & (length("line") >= 3))
    pairs = find_similar_pairs(lines, ["postal_code", "number"], "line", threshold)
    return pairs.drop("number").withColumnsRenamed(
        {"first": "line_a", "second": "line_b"}
    )


def similar_addresses(
    spark: SparkSession, source: Source, *, threshold: float = 0.6
) -> DataFrame:
    """Find spelling variants of the same street address within a postal code."""
    return find_spelling_variants(Register.of(spark, source).addresses, threshold)
