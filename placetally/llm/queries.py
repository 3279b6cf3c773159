"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    format_string,
    length,
    lit,
    sha2,
    transform,
)

from placetally.llm.learned_partitions import PartitionIndex
from placetally.llm.line_dedup import deduplicate_lines
from placetally.llm.near_duplicates import group_near_duplicates
from placetally.llm.packing import pack_documents
from placetally.llm.pieces import encode_pieces
from placetally.llm.secret_scan import SecretScanner
from placetally.llm.top_k import INTEGER_INNER_PRODUCT, exact_top_k, is_finite
from placetally.llm.toxicity import THRESHOLD, ToxicityScorer

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quantised_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantised in steps of 1/64."""
    quantised = transform(
        "embedding", lambda component: floor(component.cast("double") * 64)
    )
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_finite(col("embedding")))
        .select("vec_id", quantised.alias("embedding"))
    )
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return exact_top_k(queries, vectors, 20, INTEGER_INNER_PRODUCT)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th embedding, with the index recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = PartitionIndex.build(vectors, k=10)
    neighbours = index.search(vectors.filter(col("vec_id") % 100 == 0), k=10)
    return neighbours.withColumn("index_recall", lit(index.recall))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the document ids."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scorer = ToxicityScorer.fit(documents, training_labels(spark, data_dir))
    return scorer.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = pack_documents(documents, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each secret's position in its document, reporting a digest instead of the value."""
    documents = read_table(spark, data_dir, "documents")
    findings = SecretScanner.for_corpus(documents).scan(documents, path_column="source")
    return findings.filter("is_secret").select(
        "doc_id",
        "start",
        length("value").cast("bigint").alias("length"),
        sha2("value", 256).alias("secret_sha256"),
        "probability",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate lines, and the removed line numbers."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with parity and round-trip checks."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(documents).drop("text")
