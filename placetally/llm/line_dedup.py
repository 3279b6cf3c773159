"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised and exact duplicates are collapsed first, so boilerplate adds no extra work.
Distinct lines are joined on pigeonhole blocks of their SimHash and, since a few edits can flip many
bits, on shared passages. Text is fetched only for candidate matches, which are verified by edit
similarity alone. The first occurrence in each connected component is kept.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from placetally.llm import arrays, hamming, passages
from placetally.llm.bundles import RECORDS_PER_BATCH, Bundles, KeyFilter
from placetally.llm.cells import TILE_ROWS, Cells, GroupingFunction, map_tiles
from placetally.llm.edits import cluster_similar_lines
from placetally.llm.hamming import FINGERPRINT_BITS
from placetally.llm.tables import (
    document_key,
    deduplicate_by_document_key,
    flatten_row_struct,
)
from placetally.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
)
from placetally.llm.words import FoldedWords, to_strings
from placetally.operators.graph import connected_components
from placetally.operators.joins import lookup_join
from placetally.operators.rows import union_all
from placetally.sources.folders import discard_materialized, materialize

MAX_HAMMING_DISTANCE = 6
MIN_SIMILARITY = 0.8
# Bytes of text that count as one extra tile row, so tiles of very long lines stay bounded too.
BYTES_PER_TILE_ROW = 4_096
# Bytes of line text per batch. An edit-distance column costs about the same for few pairs as many.
VERIFY_BATCH_BYTES = 12_000_000
# Each line-length level is hashed separately, so batches must be large enough to amortise that.
HASH_BATCH_BYTES = 700_000
# A line's location: the two document key fields and its zero-based line number.
LINE_LOCATION_TYPE = "struct<id: bigint, content: bigint, line: int>"
LINE_KEY_COLUMNS = ["digest", "fingerprint"]
# Multiple ``BLOCK_RECORD_DTYPE`` records packed into one row.
MEMBERS_SCHEMA = "members binary"
_SKETCH_FIELDS = [("fingerprint", "i8"), ("sketch", "u1", passages.SKETCH_BYTES)]
# Unused anchor slots are padded with the entry's last anchor.
ENTRY_DTYPE = np.dtype([("anchors", "i4", passages.MAX_ANCHORS), *_SKETCH_FIELDS])
ANCHOR_RECORD_DTYPE = np.dtype([("cell", "i4"), *_SKETCH_FIELDS])
BLOCK_RECORD_DTYPE = np.dtype([("cell", "i8"), ("fingerprint", "i8")])
# The same byte layout, reinterpreted so that the fingerprint is the partition key.
MEMBERSHIP_DTYPE = np.dtype([("group", "i8"), ("cell", "i8")])
# Large anchor sets are searched in passes, so only one pass's shuffle data is on disk at a time.
ANCHORS_PER_PASS = 4_000_000
MAX_PASSES = 4
PACKED_FINGERPRINTS = 2_048


def deduplicate_lines(
    documents: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    *,
    listed_in: str | None = "removed_lines",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Remove duplicate lines from each document's ``text`` and report their zero-based numbers.

    Lines are compared in lower case, without punctuation and with all digits treated as equal. Two
    lines match if their edit similarity is at least ``min_similarity``. They are compared if the
    SimHashes of their word sets differ in at most ``max_distance`` bits, or if they share
    ``passages``; both searches can miss a copy with an edit every few characters throughout. Each
    connected component keeps its first line in the document with the smallest id, null ids last.
    Removed line numbers are written to the column named by ``listed_in``, if set.

    Lines without a letter or digit are always kept. Null and empty texts are unchanged, a text with
    every line removed becomes empty, and lines are never truncated for comparison. Rows are
    deduplicated by id and text. Other columns pass through, except that an existing ``listed_in``
    column is replaced. Empty input gives an empty result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"lines can be 0 to {FINGERPRINT_BITS // 2 - 1} bits apart, not {max_distance}"
        )
    texts = documents.select(document_key().alias("doc"), "text")
    schema = (
        f"place {LINE_LOCATION_TYPE}, fingerprint bigint, digest bigint, entries binary"
    )
    hash_lines = partial(_hash_lines, min_similarity=min_similarity)
    hashed_lines = materialize(
        map_slices(texts, "text", hash_lines, schema, HASH_BATCH_BYTES)
    )
    has_multiple_digests = (F.min("digest") < F.max("digest")).alias("varies")
    fingerprint_stats = materialize(
        hashed_lines.groupBy("fingerprint").agg(
            count("*").alias("uses"), has_multiple_digests
        )
    )
    cells = [
        *_simhash_cells(fingerprint_stats, max_distance, tile_rows),
        *_passage_cells(hashed_lines, tile_rows),
    ]
    members = materialize(_cells_by_fingerprint(union_all(*cells)))

    # Most lines have no exact duplicate or candidate match, so filter them out early.
    duplicate_keys = fingerprint_stats.filter(col("uses") > 1).select("fingerprint")
    candidate_keys = materialize(members.select("fingerprint").union(duplicate_keys))
    lines = materialize(
        lookup_join(
            hashed_lines.drop("entries"), candidate_keys, ["fingerprint"], "left_semi"
        )
    )
    discard_materialized(hashed_lines, fingerprint_stats, candidate_keys)
    distinct_lines = materialize(
        lines.groupBy(*LINE_KEY_COLUMNS).agg(
            F.min("place").alias("first"), count("*").alias("uses")
        )
    )
    exact_duplicates = materialize(distinct_lines.filter(col("uses") > 1))
    locations = distinct_lines.select("fingerprint", col("first").alias("place"))
    candidates = materialize(
        _assign_node_ids(lookup_join(locations, members, ["fingerprint"], "inner"))
    )
    candidate_lines = materialize(_with_line_text(candidates, documents))
    edges = _verified_edges(candidate_lines, min_similarity, tile_rows)
    near_duplicates = connected_components(edges).filter(
        col("node") != col("component")
    )
    discard_materialized(candidate_lines)
    removals = (
        lookup_join(lines, exact_duplicates, LINE_KEY_COLUMNS, "inner")
        .filter(col("place") != col("first"))
        .select("place")
        .union(candidates.join(near_duplicates, "node", "left_semi").select("place"))
        .groupBy(_document_key("place").alias("doc"))
        .agg(sort_array(collect_set("place.line")).alias("removed"))
    )
    rows = deduplicate_by_document_key(documents).join(
        materialize(removals), "doc", "left"
    )
    extra_columns = (
        {listed_in: coalesce("removed", array().cast("array<int>"))}
        if listed_in
        else {}
    )
    return flatten_row_struct(
        rows, text=_remove_lines(col("row.text"), col("removed")), **extra_columns
    )


def fingerprint_lines(words: FoldedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return a SimHash of each line's distinct words and an order-sensitive digest of all its words."""
    hashes = words.hashes()
    positional_hashes = arrays.mix64(
        hashes + arrays.concat_ranges(0, words.counts).view(np.uint64)
    )
    # Deduplicate words so that common ones do not give all long lines the same fingerprint.
    line_keys = np.arange(len(words.counts) + 1, dtype=np.uint64) << 32
    pairs = arrays.sorted_distinct(
        np.repeat(line_keys[:-1], words.counts) | hashes >> 32
    )
    distinct_counts = np.diff(pairs.searchsorted(line_keys))
    fingerprints = hamming.simhash(
        arrays.mix64(pairs.astype(np.uint32)), distinct_counts
    )
    return fingerprints, arrays.row_sums(positional_hashes, words.counts).view(np.int64)


def _hash_lines(batch: pa.RecordBatch, min_similarity: float) -> Columns:
    lines_by_document = [text.split("\n") for text in to_strings(batch["text"])]
    line_counts = np.fromiter(map(len, lines_by_document), np.int64)
    words = FoldedWords.split([line for lines in lines_by_document for line in lines])
    has_words = words.counts > 0
    keys = batch["doc"].take(arrays.parent_indices(line_counts)[has_words]).flatten()
    line_numbers = arrays.concat_ranges(0, line_counts)[has_words].astype(np.int32)
    locations = pa.StructArray.from_arrays(
        [*keys, line_numbers], ["id", "content", "line"]
    )
    fingerprints, digests = (column[has_words] for column in fingerprint_lines(words))
    code_points, lengths = words.spaced()
    entries = _build_entries(
        passages.compute_signatures(code_points, lengths[has_words], min_similarity),
        fingerprints,
    )
    # Store all of the batch's entries on its first row so Spark transfers them as one value.
    packed = arrays.to_binary_array(entries.view(np.uint8), np.array([entries.nbytes]))
    entries_column = pa.concat_arrays([packed, pa.nulls(len(locations), pa.binary())])[
        : len(locations)
    ]
    return locations, fingerprints, digests, entries_column


def _build_entries(
    signatures: Sequence[np.ndarray], fingerprints: np.ndarray
) -> np.ndarray:
    rows, sketches, counts, anchors = signatures
    anchor_indices = np.minimum(np.arange(passages.MAX_ANCHORS), counts[:, None] - 1)
    entries = np.empty(len(rows), ENTRY_DTYPE)
    entries["fingerprint"], entries["sketch"] = fingerprints[rows], sketches
    entries["anchors"] = anchors[
        arrays.lengths_to_offsets(counts)[:-1, None] + anchor_indices
    ]
    return entries


def _simhash_cells(
    fingerprint_stats: DataFrame, max_distance: int, tile_rows: int
) -> list[DataFrame]:
    """Group similar fingerprints into small cells, so every pair within ``max_distance`` shares one."""
    num_fingerprints = fingerprint_stats.count()
    masks = np.array(
        hamming.pigeonhole_masks(
            range(FINGERPRINT_BITS),
            max_distance,
            max(2 * num_fingerprints / tile_rows, 2),
        )
    )

    def pack_fingerprints(batches: Batches) -> Batches:
        columns = (batch["fingerprint"].to_numpy() for batch in batches)
        for chunk in arrays.rechunk(columns, PACKED_FINGERPRINTS):
            packed = arrays.to_binary_array(chunk, np.array([len(chunk)]))
            yield pa.record_batch({"fingerprint": chunk[:1], "packed": packed})

    def emit_block_records(batches: Batches, choose: KeyFilter) -> Iterator[np.ndarray]:
        columns = (arrays.from_bytes(batch["packed"], np.int64)[0] for batch in batches)
        for fingerprints in arrays.rechunk(
            columns, RECORDS_PER_BATCH // len(masks) + 1
        ):
            block_hashes = arrays.mix64(fingerprints[:, None] & masks).view(np.int64)
            cells = (block_hashes ^ masks).ravel()
            selected = choose(cells)
            members = np.empty(len(selected), BLOCK_RECORD_DTYPE)
            members["cell"] = cells[selected]
            members["fingerprint"] = fingerprints[selected // len(masks)]
            yield members

    def cluster_batch(batch: pa.RecordBatch) -> np.ndarray:
        fingerprints = batch["fingerprint"].to_numpy()
        return hamming.cluster_by_hamming_distance(
            batch["tile"].to_numpy(), fingerprints, max_distance
        )

    def cluster_bundle(members: np.ndarray) -> np.ndarray:
        return hamming.cluster_by_hamming_distance(
            members["cell"], members["fingerprint"].copy(), max_distance
        )

    # Fingerprints are read several times, so pack many per row and partition by the first one.
    rows = map_partitions(
        fingerprint_stats.select("fingerprint"),
        pack_fingerprints,
        "fingerprint bigint, packed binary",
    )
    rows = hamming.repartition_for_fanout(
        materialize(rows), num_fingerprints * len(masks)
    )
    blocks = Bundles.of(
        rows,
        emit_block_records,
        BLOCK_RECORD_DTYPE,
        num_fingerprints * len(masks),
        tile_rows,
    )
    collisions = fingerprint_stats.filter("varies").select(
        col("fingerprint").alias("cell"), "fingerprint"
    )
    return [
        *_search_blocks(blocks, 1, cluster_bundle, cluster_batch, tile_rows),
        materialize(_pack_member_rows(collisions)),
    ]


def _passage_cells(hashed_lines: DataFrame, tile_rows: int) -> list[DataFrame]:
    """Group fingerprints into cells when their lines share an anchor and have similar sketches."""

    def cluster_batch(batch: pa.RecordBatch) -> np.ndarray:
        sketches = arrays.from_bytes(batch["sketch"], np.uint8)[0]
        tiles = arrays.parent_indices(arrays.runs(batch["tile"].to_numpy())[1])
        return passages.cluster_similar_sketches(
            tiles, sketches.reshape(-1, passages.SKETCH_BYTES)
        )

    def cluster_bundle(members: np.ndarray) -> np.ndarray:
        return passages.cluster_similar_sketches(
            members["cell"].copy(), members["sketch"]
        )

    max_records = hashed_lines.count() * passages.MAX_ANCHORS
    num_passes = min(math.ceil(max_records / ANCHORS_PER_PASS), MAX_PASSES)
    entries = hashed_lines.select("entries").filter(col("entries").isNotNull())
    bundles = Bundles.of(
        entries, _emit_anchor_records, ANCHOR_RECORD_DTYPE, max_records, tile_rows
    )
    return _search_blocks(bundles, num_passes, cluster_bundle, cluster_batch, tile_rows)


def _emit_anchor_records(batches: Batches, choose: KeyFilter) -> Iterator[np.ndarray]:
    buffers = (arrays.from_bytes(batch["entries"], np.uint64)[0] for batch in batches)
    entry_width = ENTRY_DTYPE.itemsize // 8
    for chunk in arrays.rechunk(
        buffers, RECORDS_PER_BATCH // passages.MAX_ANCHORS * entry_width
    ):
        entries = _deduplicate_rows(chunk.reshape(-1, entry_width)).view(ENTRY_DTYPE)[
            :, 0
        ]
        anchors = entries["anchors"].ravel()
        selected = choose(anchors)
        rows = selected // passages.MAX_ANCHORS
        cells = anchors[selected]
        is_new = (selected == rows * passages.MAX_ANCHORS) | (
            cells != anchors[selected - 1]
        )
        # From its last anchor onward, an entry has the same layout as ``ANCHOR_RECORD_DTYPE``.
        tails = entries.view(np.uint8).reshape(len(entries), -1)[
            :, -ANCHOR_RECORD_DTYPE.itemsize :
        ]
        members = tails.take(rows[is_new], axis=0).view(ANCHOR_RECORD_DTYPE)[:, 0]
        members["cell"] = cells[is_new]
        yield members


def _deduplicate_rows(rows: np.ndarray) -> np.ndarray:
    """Deduplicate rows of 64-bit words. Duplicates can remain only where hashes collide."""
    hashes = arrays.mix64(np.einsum("ij->i", rows)).astype(np.int32)
    order = arrays.stable_argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    previous = order[hash_matches]
    current = order[hash_matches + 1]
    is_new = np.ones(len(rows), bool)
    is_new[current] = (rows[previous] != rows[current]).any(axis=1)
    return rows.take(np.flatnonzero(is_new), axis=0)


def _search_blocks(
    blocks: Bundles,
    num_passes: int,
    cluster_bundle: Callable[[np.ndarray], np.ndarray],
    group: GroupingFunction,
    tile_rows: int,
) -> list[DataFrame]:
    """Return each ``fingerprint`` with a near match in its block, with the group id as ``cell``."""

    def find_groups(members: np.ndarray) -> pa.RecordBatch:
        return _multi_member_groups(cluster_bundle(members), members["fingerprint"])

    results = []
    for tile_bounds in pairwise(
        [0, *(blocks.tiles * (i + 1) // num_passes for i in range(num_passes))]
    ):
        results.append(
            materialize(
                blocks.map_ordinary(find_groups, MEMBERS_SCHEMA, range(*tile_bounds))
            )
        )
    if len(blocks.crowded):
        large_blocks = Cells.of(
            materialize(blocks.crowded_members()), "fingerprint", tile_rows
        )
        results.append(materialize(_search_large_blocks(large_blocks, group)))
    return results


def _multi_member_groups(roots: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
    """Return the packed members of groups with more than one distinct fingerprint."""
    matched = np.flatnonzero(np.bincount(roots, minlength=len(roots))[roots] > 1)
    distinct, codes = np.unique_inverse(fingerprints[matched])
    pairs = arrays.sorted_distinct(roots[matched] << 32 | codes)
    sizes = arrays.runs(pairs >> 32)[1]
    fingerprints = distinct[pairs.astype(np.uint32)]
    # Derive the id from the members, so a group found in several blocks is verified only once.
    group_ids = (arrays.row_sums(arrays.mix64(fingerprints), sizes) >> 8).view(np.int64)
    # Larger groups sort first, so their subsets can skip verification.
    group_ids |= -(8 * np.log2(sizes)).astype(np.int64).clip(0, 127) << 56
    in_group = np.repeat(sizes > 1, sizes)
    return _pack_members(np.repeat(group_ids, sizes)[in_group], fingerprints[in_group])


def _pack_members(
    cells: np.ndarray | pa.Array, fingerprints: np.ndarray | pa.Array
) -> pa.RecordBatch:
    members = np.stack([cells, fingerprints], axis=1).ravel()
    return pa.record_batch(
        {"members": arrays.to_binary_array(members, np.array([len(members)]))}
    )


def _pack_member_rows(members: DataFrame) -> DataFrame:
    """Pack (cell, fingerprint) rows into ``MEMBERS_SCHEMA``."""
    return map_partitions(
        members,
        lambda batches: (_pack_members(*batch.columns) for batch in batches),
        MEMBERS_SCHEMA,
    )


def _cells_by_fingerprint(members: DataFrame) -> DataFrame:
    """Aggregate ``MEMBERS_SCHEMA`` rows into sorted, distinct ``cells`` per ``fingerprint``.

    Near duplicates match again on most of their anchors, so the records are shuffled in bundles.
    """

    def emit_memberships(batches: Batches, choose: KeyFilter) -> Iterator[np.ndarray]:
        records = (
            arrays.from_bytes(batch["members"], MEMBERSHIP_DTYPE)[0]
            for batch in batches
        )
        for chunk in arrays.rechunk(records, RECORDS_PER_BATCH):
            yield chunk.take(choose(chunk["cell"]))

    def aggregate_cells(tile: np.ndarray) -> pa.RecordBatch:
        fingerprints, fingerprint_codes = np.unique_inverse(tile["cell"])
        groups, group_codes = np.unique_inverse(tile["group"])
        pairs = arrays.sorted_distinct(fingerprint_codes << 32 | group_codes)
        cells = arrays.to_list_array(
            groups[pairs.astype(np.uint32)], np.bincount(pairs >> 32)
        )
        return pa.record_batch({"fingerprint": fingerprints, "cells": cells})

    num_records = (
        members.agg(F.sum(length("members"))).first()[0] or 0
    ) // BLOCK_RECORD_DTYPE.itemsize
    bundles = Bundles.of(
        members, emit_memberships, MEMBERSHIP_DTYPE, num_records, crowd=None
    )
    return bundles.map_ordinary(
        aggregate_cells, "fingerprint bigint, cells array<bigint>", range(bundles.tiles)
    )


def _search_large_blocks(blocks: Cells, group: GroupingFunction) -> DataFrame:
    """Find groups of near matches in blocks that may be too large for one task."""

    def find_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _multi_member_groups(group(batch), batch["fingerprint"].to_numpy())

    def scope_to_block(endpoint: str) -> Column:
        return struct("cell", col(endpoint).alias("fingerprint")).alias(endpoint)

    matches = map_tiles(blocks.ordinary, find_groups, MEMBERS_SCHEMA)
    if blocks.crowded is None:
        return matches
    edges = blocks.crowded_links(group).select(
        scope_to_block("node"), scope_to_block("other")
    )
    components = connected_components(edges)
    return matches.union(
        _pack_member_rows(components.select(xxhash64("component"), "node.fingerprint"))
    )


def _assign_node_ids(candidates: DataFrame) -> DataFrame:
    """Return each ``place`` and its ``cells`` with a ``node`` id that increases in location order.

    Spark can hash-aggregate and hash-join on numeric ids, whereas struct keys need repeated sorts.
    """
    sorted_candidates = candidates.orderBy("place.id", "place.content", "place.line")
    return sorted_candidates.select(
        monotonically_increasing_id().alias("node"), "place", "cells"
    )


def _with_line_text(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ``node`` with its sorted ``cells`` and ``line`` text, splitting each document once."""
    nodes_by_document = candidates.groupBy("place.id", "place.content").agg(
        collect_list(struct("node", "place.line")).alias("nodes")
    )
    texts = documents.select(document_key().alias("doc"), "text").select(
        "doc.*", "text"
    )

    def fetch_line(candidate: Column) -> Column:
        return struct(
            candidate.node.alias("node"), col("lines")[candidate.line].alias("line")
        )

    return (
        lookup_join(texts, materialize(nodes_by_document), ["id", "content"], "inner")
        .withColumn("lines", split("text", "\n"))
        .select(inline(transform("nodes", fetch_line)))
        .repartition("node")
        .dropDuplicates(["node"])
        .join(candidates.select("node", "cells"), "node")
    )


def _verified_edges(
    candidates: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    def verify(batch: pa.RecordBatch) -> np.ndarray:
        tiles = batch["tile"].to_numpy()
        roots = np.arange(len(batch))
        cell_masks = earlier_cell_bitmasks(tiles, batch["earlier"])
        # Skip tiles fully contained in an earlier cell, which already covers all their pairs.
        starts, sizes = arrays.runs(tiles)
        pending = np.flatnonzero(
            np.repeat(np.bitwise_and.reduceat(cell_masks, starts) == 0, sizes)
        )
        lines = [
            line
            for chunk in slice_batches([batch.select(["line"]).take(pending)], "line")
            for line in FoldedWords.split(to_strings(chunk["line"])).texts()
        ]
        roots[pending] = pending[
            cluster_similar_lines(
                tiles[pending], lines, min_similarity, cell_masks[pending]
            )
        ]
        return roots

    members = candidates.select("*", posexplode("cells").alias("turn", "cell")).select(
        "cell", "node", "line", F.slice("cells", 1, col("turn")).alias("earlier")
    )
    weight = 1 + octet_length("line") / BYTES_PER_TILE_ROW
    return Cells.of(members, "node", tile_rows, weight).links(
        verify, VERIFY_BATCH_BYTES
    )


def earlier_cell_bitmasks(tiles: np.ndarray, earlier_cells: pa.ListArray) -> np.ndarray:
    """Return a bitmask of each line's ``earlier_cells``, limited to its tile's 64 most frequent.

    Lines that share a passage co-occur under many anchors, but only need comparing under the first.
    """
    counts = arrays.list_lengths(earlier_cells)
    tiles = np.repeat(tiles, counts)
    keys = arrays.mix64(tiles).view(np.int64) ^ earlier_cells.flatten().to_numpy()
    _, first_indices, codes, frequencies = np.unique_all(keys)
    order = np.lexsort((-frequencies, tiles[first_indices]))
    ranks = arrays.concat_ranges(0, arrays.runs(tiles[first_indices[order]])[1]).astype(
        np.uint64
    )
    bits = np.zeros(len(order), np.uint64)
    bits[order[ranks < FINGERPRINT_BITS]] = (
        np.uint64(1) << ranks[ranks < FINGERPRINT_BITS]
    )
    return arrays.row_sums(bits[codes], counts)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    # Wrap the split in a single-element array so it is evaluated once rather than once per line.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(line_numbers.isNull(), text).otherwise(filtered_text)


def _document_key(location_column: str) -> Column:
    return struct(f"{location_column}.id", f"{location_column}.content")
