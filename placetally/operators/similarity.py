"""Exact text similarity self-join that avoids a full pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from placetally.functions.text import jaccard_similarity, trigrams
from placetally.operators.joins import salted_join
from placetally.operators.rows import split
from placetally.operators.totals import count_by
from placetally.sources.folders import materialize

# Up to this block size, comparing all signatures is cheaper than shuffling the block's trigrams.
LARGEST_SMALL_BLOCK = 5_000
# Texts sharing a trigram are salted into buckets of about this size, each compared in its own task.
TEXTS_PER_PIECE = 500
# Keeps floating-point error from ruling out a pair that lies exactly on the threshold.
_EPSILON = 1e-9
_SIGNATURE_COLUMNS = ("low_bits", "high_bits")


def find_similar_pairs(
    df: DataFrame, block: Sequence[str], text: str, threshold: float
) -> DataFrame:
    """Find all pairs of distinct texts per block whose trigram similarity meets the threshold.

    Returns the block columns, ``first`` and ``second`` in code point order, and the exact Jaccard
    ``similarity``. Small blocks select candidates by bitmap signature. Large blocks use prefix
    filtering: with trigrams in a consistent order, two similar texts must share one of their
    first few, so only those are joined. There are no false negatives (Xiao, Wang, Lin and Yu,
    "Efficient similarity joins for near duplicate detection", 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts_df = materialize(_prepare_comparable_texts(df, block, text))
    small_blocks_df, large_blocks_df = split(
        texts_df, col("texts") <= LARGEST_SMALL_BLOCK
    )
    signatures_df = small_blocks_df.select(
        "bucket", "block", "text", "size", *_SIGNATURE_COLUMNS
    )
    pairs_df = signatures_df.join(
        _prefix_other_columns(signatures_df).hint("merge"),
        col("bucket") == col("other_bucket"),
    )
    pairs_df = pairs_df.filter(
        _signatures_within_threshold(threshold) & (col("text") < col("other_text"))
    )
    pairs_df = pairs_df.select("block", "text", "other_block", "other_text")
    if not large_blocks_df.isEmpty():
        candidates_df = _generate_candidate_pairs(
            materialize(_select_prefix_trigrams(large_blocks_df, threshold)), threshold
        )
        lookup_df = large_blocks_df.select("id", "block", "text")
        large_block_pairs_df = candidates_df.join(lookup_df, "id").join(
            _prefix_other_columns(lookup_df), "other_id"
        )
        pairs_df = pairs_df.union(large_block_pairs_df.select(*pairs_df.columns))
    # Emit trigrams through a generator so they are computed once per pair, not once per reference.
    trigram_pair = struct(
        trigrams("text").alias("grams"), trigrams("other_text").alias("other_grams")
    )
    return (
        pairs_df.filter(col("block") == col("other_block"))
        .select("*", inline(array(trigram_pair)))
        .select(
            "block.*",
            least("text", "other_text").alias("first"),
            greatest("text", "other_text").alias("second"),
            jaccard_similarity("grams", "other_grams").alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _prepare_comparable_texts(
    df: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    """Deduplicate texts, drop singleton blocks, and add an id, ``size`` and bitmap signature.

    Each trigram flips one bit of the signature, so the Hamming distance between two signatures is
    a lower bound on the number of trigrams in which the texts differ.
    """
    distinct_df = materialize(
        df.select(*block, col(text).alias("text"))
        .distinct()
        .select(struct(*block).alias("block"), xxhash64(*block).alias("bucket"), "text")
    )
    block_sizes_df = count_by(distinct_df, ["bucket"], "texts").filter(col("texts") > 1)
    texts_df = salted_join(distinct_df, block_sizes_df, ["bucket"]).withColumn(
        "grams", trigrams("text")
    )

    def build_signature_half(half: int) -> Column:
        def flip_bit(acc: Column, gram: Column) -> Column:
            is_in_half = (F.hash(gram).bitwiseAND(64) == 64 * half).cast("bigint")
            return acc.bitwiseXOR(call_function("shiftleft", is_in_half, F.hash(gram)))

        return aggregate("grams", lit(0).cast("bigint"), flip_bit)

    return texts_df.withColumns(
        {
            "id": monotonically_increasing_id(),
            "size": size("grams"),
            **{
                name: build_signature_half(half)
                for half, name in enumerate(_SIGNATURE_COLUMNS)
            },
        }
    ).drop("grams")


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _signatures_within_threshold(threshold: float) -> Column:
    """Check that the signatures' Hamming distance is within the bound implied by the threshold."""
    low_distance, high_distance = (
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _SIGNATURE_COLUMNS
    )
    max_distance_ratio = (1 - threshold) / (1 + threshold) + _EPSILON
    return (
        low_distance + high_distance
        <= (col("size") + col("other_size")) * max_distance_ratio
    )


def _select_prefix_trigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text's prefix: the trigrams that could be its first match with a similar text.

    Any ordering is correct if it is consistent within a block. Rare trigrams come first to reduce
    the number of candidates. ``room`` counts the text's trigrams from this one onward, an upper
    bound on the overlap, and ``texts`` is the trigram's document frequency.
    """
    metadata_cols = ["id", "size", *_SIGNATURE_COLUMNS]
    trigrams_df = texts.select("id", "bucket", explode(trigrams("text")).alias("gram"))
    tokens_df = trigrams_df.select("id", xxhash64("bucket", "gram").alias("token"))
    shared_tokens_df = count_by(tokens_df, ["token"], "texts").filter(col("texts") > 1)
    tokens_by_frequency_desc = sort_array(
        collect_list(struct("texts", "token")), asc=False
    )
    return (
        salted_join(tokens_df, shared_tokens_df, ["token"])
        .groupBy("id")
        .agg(tokens_by_frequency_desc.alias("ranked"))
        .join(texts.select(*metadata_cols), "id")
        .select(*metadata_cols, posexplode("ranked").alias("behind", "entry"))
        .select(*metadata_cols, "entry.*", (col("behind") + 1).alias("room"))
        .filter(col("room") >= col("size") * (threshold - _EPSILON))
    )


def _generate_candidate_pairs(prefixes_df: DataFrame, threshold: float) -> DataFrame:
    """Return distinct id pairs that share a prefix trigram and could reach the required overlap."""
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    num_partitions = int(
        prefixes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = least(ceil(col("texts") / TEXTS_PER_PIECE), lit(num_partitions))
    longer_df = prefixes_df.withColumn("piece", pmod(xxhash64("id"), num_salts))
    shorter_df = prefixes_df.filter(
        col("room") >= 2 * col("size") * min_overlap_ratio
    ).select(
        "token",
        explode(sequence(lit(0), num_salts - 1)).alias("piece"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("id", "size", *_SIGNATURE_COLUMNS, "room")
        ),
    )
    combined_size = col("size") + col("other_size")
    return (
        longer_df.join(shorter_df.hint("merge"), ["token", "piece"])
        .filter(col("id") != col("other_id"))
        .filter(_signatures_within_threshold(threshold))
        .filter(least("room", "other_room") >= combined_size * min_overlap_ratio)
        .filter(struct("other_size", "other_id") < struct("size", "id"))
        .select("id", "other_id")
        .distinct()
    )
