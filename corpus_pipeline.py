"""Convert raw documents to packed training sequences in five stages, persisting each output.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage but the last preserves the document schema.
See each stage's operator for how it handles nulls, empty and long texts, duplicate rows, empty
tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from placetally.llm.line_dedup import deduplicate_lines
from placetally.llm.near_duplicates import drop_near_duplicates
from placetally.llm.packing import pack_documents
from placetally.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_table,
    training_labels,
)
from placetally.llm.secret_scan import SecretScanner
from placetally.llm.toxicity import ToxicityScorer
from placetally.session import build_session
from placetally.sources.folders import scratch_folder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by models trained on the labelled documents."""
    training_docs = read_table(spark, sf_dir, "documents")
    return ToxicityScorer.fit(
        training_docs, training_labels(spark, sf_dir)
    ).keep_ordinary(docs)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line. The next stage drops documents left empty."""
    return _with_char_count(deduplicate_lines(docs, listed_in=None))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return _with_char_count(
        SecretScanner.for_corpus(docs).redact(docs, path_column="source")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids and a checksum of the ids."""
    segments = pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, passing data between them as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = f"{scratch_folder(spark)}/rows"
        # A stage's intermediate files are deleted as soon as its output is written.
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("to", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.to)
