"""Near-duplicate document detection using SimHash and covering-code anchor points.

Every bit string is within a covering code's radius R of some codeword. Two strings within Hamming
distance t are therefore both within R + t of a common anchor, which serves as the join key (Afrati,
Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012).

A single code over all 64 bits would replicate each fingerprint to thousands of anchors. Instead,
the bits are split into enough blocks that near duplicates differ by at most one bit in some block,
and each block is covered by a Hamming code. At distance 4, the replication factor is about 44.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from placetally.functions.columns import typed_literal
from placetally.llm import arrays, hamming
from placetally.llm.cells import TILE_ROWS, Cells
from placetally.llm.hamming import FINGERPRINT_BITS, to_bitmask
from placetally.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    deduplicate_by_document_key,
    flatten_row_struct,
)
from placetally.llm.tasks import Columns, map_slices
from placetally.operators.graph import connected_components
from placetally.operators.joins import salted_join
from placetally.sources.folders import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code over a range of fingerprint bits, lengthened by repeating parity-check columns.

    Every nonzero syndrome corresponds to a single-bit error, so the covering radius is 1.
    """

    bits: range
    radius = 1

    @property
    def checks(self) -> int:
        return (len(self.bits) + 1).bit_length() - 1

    @property
    def size(self) -> int:
        """The number of codewords."""
        return 2 ** (len(self.bits) - self.checks)

    def syndrome_of(self, fingerprint: Column) -> Column:
        def compute_parity(check: int) -> Column:
            parity_mask = to_bitmask(
                bit for bit in self.bits if self._column(bit) >> check & 1
            )
            return bit_count(fingerprint.bitwiseAND(parity_mask)) % 2 * 2**check

        return reduce(add, map(compute_parity, range(self.checks)))

    def flips_to_anchors(self, threshold: int) -> list[list[int]]:
        """Return, per syndrome, the XOR masks to all codewords within ``radius + threshold``."""
        flip_masks: list[list[int]] = [[] for _ in range(2**self.checks)]
        for weight in range(self.radius + threshold + 1):
            for flipped_bits in combinations(self.bits, weight):
                flip_masks[reduce(xor, map(self._column, flipped_bits), 0)].append(
                    to_bitmask(flipped_bits)
                )
        return flip_masks

    def _column(self, bit: int) -> int:
        """Return the parity-check column for ``bit``, i.e. the syndrome of flipping it."""
        return (bit - self.bits.start) % (2**self.checks - 1) + 1


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    component is labelled with its smallest id. Text is split on ASCII whitespace, and only A-Z are
    lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and long
    texts are not truncated. Null or empty text has fingerprint 0, which is matched like any other.
    Duplicate rows are preserved. Rows with a null id are matched normally but never supply the
    component label. Other columns are ignored, and empty input returns an empty result.
    """
    members_df = materialize(
        _assign_groups(documents, shingle_words, max_distance, tile_rows)
    )
    labels_df = members_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return salted_join(members_df, labels_df, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) per ``group_near_duplicates`` group."""
    members_df = _assign_groups(documents, shingle_words, max_distance, TILE_ROWS)
    canonical_df = members_df.groupBy("group").agg(F.min("doc").alias("doc"))
    return flatten_row_struct(
        deduplicate_by_document_key(documents).join(canonical_df, "doc", "left_semi")
    )


def build_fingerprint_edges(
    df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``node``, ``other``) that give the same components as an all-pairs comparison."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"fingerprints can be 0 to {FINGERPRINT_BITS - 1} bits apart, not {max_distance}"
        )

    def cluster_batch(batch: pa.RecordBatch) -> np.ndarray:
        fingerprints = batch["fingerprint"].to_numpy()
        roots = hamming.cluster_by_hamming_distance(
            batch["tile"].to_numpy(), fingerprints, max_distance
        )
        # A matching pair shares many anchors; only those covering one of the two are needed.
        has_covered_member = np.zeros(len(roots), bool)
        has_covered_member[roots[batch["covered"].to_numpy(zero_copy_only=False)]] = (
            True
        )
        return np.where(has_covered_member[roots], roots, np.arange(len(roots)))

    cells_df = _assign_anchor_cells(
        materialize(df.select("fingerprint").distinct()), max_distance, tile_rows
    )
    return Cells.of(cells_df, "fingerprint", tile_rows).links(cluster_batch)


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash from the XXH64 of its space-joined shingles, including repeats."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    word_counts = arrays.row_sums(is_word, arrays.list_lengths(word_lists))
    delimited_words = pc.binary_join_element_wise(
        words.filter(is_word).cast(pa.string()), "", " "
    )
    text_bytes, word_lengths = arrays.from_bytes(delimited_words, np.uint8)
    word_starts = arrays.lengths_to_offsets(word_lengths)

    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    first_word_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts)[:-1], shingle_counts
    )
    shingle_ends = (
        word_starts[first_word_indices + np.repeat(shingle_widths, shingle_counts)] - 1
    )
    spans = map(
        slice, memoryview(word_starts[first_word_indices]), memoryview(shingle_ends)
    )
    hashes = map(
        xxh64_intdigest, map(text_bytes.tobytes().__getitem__, spans), repeat(HASH_SEED)
    )
    return hamming.simhash(
        np.fromiter(hashes, np.uint64, len(first_word_indices)), shingle_counts
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Assign each row a ``fingerprint`` and a ``group``, labelled by a representative fingerprint."""
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc"],
            batch["doc_id"],
            fingerprint_texts(batch["text"], shingle_words),
        )

    texts_df = documents.select(
        document_key().alias("doc"), col("doc_id").cast("bigint"), "text"
    )
    schema = f"doc {DOCUMENT_KEY}, doc_id bigint, fingerprint bigint"
    fingerprints_df = materialize(
        map_slices(texts_df, "text", fingerprint_batch, schema)
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance, tile_rows)
    )
    groups_df = components_df.select(col("node").alias("fingerprint"), "component")
    return salted_join(fingerprints_df, groups_df, ["fingerprint"], "left").select(
        "doc",
        "doc_id",
        "fingerprint",
        coalesce("component", "fingerprint").alias("group"),
    )


def _assign_anchor_cells(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Replicate each fingerprint to a ``cell`` of every nearby anchor, flagging those that cover it.

    The number of anchors is fixed, so above roughly 100 million fingerprints each anchor is
    subpartitioned by masks over the bits outside its block. Every matching pair agrees on some mask.
    """
    num_blocks = max_distance // 2 + 1
    num_fingerprints = fingerprints_df.count()
    fingerprint = col("fingerprint")
    block_structs, estimated_rows = [], 0
    for start, end in pairwise(
        FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)
    ):
        code = CoveringCode(range(start, end))
        flip_masks = code.flips_to_anchors(max_distance // num_blocks)
        block_rows = num_fingerprints * sum(map(len, flip_masks)) // len(flip_masks)
        other_bits = [*range(start), *range(end, FINGERPRINT_BITS)]
        masks = hamming.pigeonhole_masks(
            other_bits, max_distance, 2 * block_rows / code.size / tile_rows
        )
        estimated_rows += block_rows * len(masks)
        fields = {
            "block": lit(to_bitmask(code.bits)).cast("bigint"),
            "flips": typed_literal(flip_masks, "array<array<bigint>>")[
                code.syndrome_of(fingerprint)
            ],
            "masks": typed_literal(masks, "array<bigint>"),
        }
        block_structs.append(
            struct(*(value.alias(name) for name, value in fields.items()))
        )
    key_mask = col("block").bitwiseOR(col("mask"))
    anchor_key = fingerprint.bitwiseXOR(col("flip")).bitwiseAND(key_mask)
    return (
        hamming.repartition_for_fanout(fingerprints_df, estimated_rows)
        .select("fingerprint", inline(array(*block_structs)))
        .withColumn("flip", explode("flips"))
        .withColumn("mask", explode("masks"))
        .select(
            xxhash64(key_mask, anchor_key).alias("cell"),
            "fingerprint",
            (bit_count("flip") <= CoveringCode.radius).alias("covered"),
        )
    )
