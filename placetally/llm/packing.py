"""Pack lexically similar documents into training sequences.

Documents are tokenised once, then sharded by topic (assigned by clustering on all their words) and
within each topic by MinHash, which co-locates near duplicates. Each shard builds a BM25 inverted
index. A window starts with a seed document and is filled with the seed's highest-scoring unused
neighbours in that shard. A document that overflows the window is split, and its remainder seeds
the next window, so only the last sequence in a shard can be short.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from placetally.functions.columns import typed_literal
from placetally.llm import arrays
from placetally.llm.bm25 import CorpusStatistics, Postings, ShardIndex
from placetally.llm.tables import draw
from placetally.llm.tasks import Columns, map_slices, release_memory
from placetally.llm.token_encoder import TokenEncoder
from placetally.llm.vocabularies import read_vocabulary
from placetally.llm.topics import Topics
from placetally.llm.words import MEMO_SLICE_BYTES
from placetally.operators.joins import lookup_join
from placetally.sources.folders import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WINDOWS_PER_SHARD = 400
TOPICS_PER_SHARD = 4
# Term counts are aggregated by hash range. Each range gets about this many shards' worth of terms.
SHARDS_PER_RANGE = 4
# Approximate batch size in tokens, chosen so that the working set fits in the CPU cache.
TOKENS_PER_BATCH = 32_768
# Limits on the sample used to fit the topic model. Topic assignment uses the full documents.
SAMPLE_DOCUMENTS = 4_096
SAMPLE_TOKENS = 1_024
COUNTS_SCHEMA = "shard bigint, range bigint, terms binary, documents binary"
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, bm25 double"
)


def pack_documents(
    documents: DataFrame,
    window_size: int,
    eos_id: int,
    tokenizer_path: str | Path | None = None,
    *,
    windows_per_shard: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Pack documents into sequences of at most ``window_size`` tokens, one row per document piece.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` ids in total.
    A piece stores ``length`` of them from ``start`` as little-endian uint32 ``ids``, and is located
    at ``offset`` in sequence ``sequence_id``. ``bm25`` is its score against the sequence's seed, or
    null for the seed itself. Sequence ids are unique but not consecutive.

    All rows are packed, including duplicates and null ids. Null or empty text encodes to just
    ``eos_id``, and long texts span as many sequences as needed. Ties are broken by the smaller id.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns an empty result.
    """
    if window_size < 1:
        raise ValueError(f"a window holds at least one token, not {window_size}")
    tokenizer_json = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER).decode()
    lexicon = Lexicon.of(tokenizer_json, eos_id)
    encoded_df = materialize(
        _encode(documents, TokenEncoder(tokenizer_json), lexicon, eos_id)
    )
    num_docs, num_tokens = encoded_df.agg(
        count("*"), coalesce(F.sum("doc_tokens"), lit(0))
    ).first()
    sharded_df = _assign_shards(
        encoded_df, lexicon, num_docs, num_tokens, window_size * windows_per_shard
    )
    num_ranges = num_tokens // (window_size * windows_per_shard * SHARDS_PER_RANGE) + 1
    doc_freqs_df = materialize(_document_frequencies(sharded_df, lexicon, num_ranges))

    def pack(shard: pa.Table, shared_counts: pa.Table) -> pa.Table:
        terms, doc_freqs, _ = _unpack_counts(shared_counts.sort_by("range"))
        statistics = CorpusStatistics(terms, doc_freqs, num_docs, num_tokens / num_docs)
        pieces = _pack_shard(shard, lexicon, statistics, window_size)
        release_memory()
        return pieces

    return (
        sharded_df.groupBy("shard")
        .cogroup(doc_freqs_df.groupBy("shard"))
        .applyInArrow(pack, PIECES_SCHEMA)
    )


@dataclass(frozen=True)
class Lexicon:
    """Derives search terms from token ids, so the raw text is never stored or shuffled.

    A term is the sum of a word's token hashes. ``marked`` flags the tokens that end a word or,
    if the vocabulary has no end-of-word suffix, the tokens that start one.
    """

    id_type: type
    token_hashes: np.ndarray
    marked: np.ndarray
    marks_ends: bool

    @classmethod
    def of(cls, tokenizer_json: str, eos_id: int) -> "Lexicon":
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        is_boundary = np.zeros(max(eos_id, *vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_boundary[token_id] = (
                token.endswith(suffix) if suffix else token.startswith(("Ġ", "▁"))
            )
        id_type = np.uint16 if len(is_boundary) <= 2**16 else np.uint32
        hashes = arrays.mix64(np.arange(len(is_boundary))).astype(np.uint32)
        return cls(id_type, hashes, is_boundary, bool(suffix))

    def terms(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return all terms, the token count per term and the term count per document."""
        is_word_end = np.roll(self.marked.take(ids), 0 if self.marks_ends else -1)
        document_starts = arrays.lengths_to_offsets(lengths)
        is_word_end[document_starts[1:] - 1] = True
        word_ends = np.flatnonzero(is_word_end)
        prefix_sums = np.cumsum(self.token_hashes.take(ids), dtype=np.uint32)[word_ends]
        terms = np.diff(prefix_sums, prepend=np.uint32(0))
        return (
            terms,
            np.diff(word_ends, prepend=-1),
            np.diff(np.searchsorted(word_ends, document_starts)),
        )

    def postings(self, ids: np.ndarray, lengths: np.ndarray) -> Postings:
        batches = []
        for first_doc, (terms, _, term_counts) in self._terms_in_parts(ids, lengths):
            batch = Postings.count(terms, term_counts)
            batches.append((batch.documents + first_doc, batch.terms, batch.counts))
        return Postings(*map(np.concatenate, zip(*batches)))

    def frequencies(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and their document frequencies."""
        batches = self._terms_in_parts(ids, lengths)
        posting_terms = [
            Postings.count(terms, term_counts).terms
            for _, (terms, _, term_counts) in batches
        ]
        return np.unique(np.concatenate(posting_terms), return_counts=True)

    def key_terms(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's MinHash term, favouring multi-token words because they are rarer."""
        minhashes = []
        for _, (terms, token_counts, term_counts) in self._terms_in_parts(ids, lengths):
            weighted_hashes = (terms / (2 * token_counts * token_counts)).astype(
                np.int64
            ) << 32 | terms
            minhashes.append(
                np.minimum.reduceat(
                    weighted_hashes, arrays.lengths_to_offsets(term_counts)[:-1]
                )
            )
        return np.concatenate(minhashes)

    def _terms_in_parts(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the first document index and the ``terms`` result for each batch of whole documents."""
        offsets = arrays.lengths_to_offsets(lengths)
        for start, num_docs in zip(*arrays.runs(offsets[:-1] // TOKENS_PER_BATCH)):
            end = start + num_docs
            yield start, self.terms(
                ids[offsets[start] : offsets[end]], lengths[start:end]
            )


def _encode(
    documents: DataFrame, encoder: TokenEncoder, lexicon: Lexicon, eos_id: int
) -> DataFrame:
    # Broadcast the encoder so that its word cache is reused across tasks.
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, lengths = broadcast_encoder.value.encode(batch["text"])
        ids = np.insert(ids.astype(lexicon.id_type), np.cumsum(lengths), eos_id)
        lengths = lengths + 1
        packed_ids = arrays.to_binary_array(ids, lengths)
        return batch["doc_id"], packed_ids, lengths, lexicon.key_terms(ids, lengths)

    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, ids binary, doc_tokens bigint, key_term bigint"
    encoded_df = map_slices(texts_df, "text", encode_batch, schema, MEMO_SLICE_BYTES)
    return encoded_df.withColumn("serial", monotonically_increasing_id())


def _document_frequencies(
    sharded_df: DataFrame, lexicon: Lexicon, num_ranges: int
) -> DataFrame:
    """Compute global document frequencies for each shard's terms that also occur in other shards.

    Shuffle cost scales with row count, so each row packs a shard's ``terms`` for one hash ``range``.
    """

    def count_shard_terms(shard: pa.Table) -> pa.Table:
        ids, lengths = arrays.from_bytes(shard["ids"].combine_chunks(), lexicon.id_type)
        terms, local_freqs = lexicon.frequencies(ids, lengths)
        release_memory()
        range_ids = terms.astype(np.int64) * num_ranges >> 32
        starts, sizes = arrays.runs(range_ids)
        shard_ids = np.full(len(starts), shard["shard"][0].as_py())
        return _build_counts_table(
            shard_ids, range_ids[starts], terms, local_freqs, sizes
        )

    def merge_counts(table: pa.Table) -> pa.Table:
        terms, local_freqs, sizes = _unpack_counts(table)
        order = arrays.stable_argsort(terms)
        global_freqs = np.empty_like(local_freqs)
        shards_per_term = arrays.runs(terms[order])[1]
        global_freqs[order] = np.repeat(
            arrays.row_sums(local_freqs[order], shards_per_term), shards_per_term
        )
        is_shared = global_freqs > local_freqs
        sizes = arrays.row_sums(is_shared, sizes)
        return _build_counts_table(
            table["shard"],
            table["range"],
            terms[is_shared],
            global_freqs[is_shared],
            sizes,
        )

    counts_df = sharded_df.groupBy("shard").applyInArrow(
        count_shard_terms, COUNTS_SCHEMA
    )
    return counts_df.groupBy("range").applyInArrow(merge_counts, COUNTS_SCHEMA)


def _build_counts_table(
    shard_ids: ArrayLike,
    range_ids: ArrayLike,
    terms: np.ndarray,
    doc_freqs: np.ndarray,
    sizes: np.ndarray,
) -> pa.Table:
    terms, doc_freqs = (
        arrays.to_binary_array(values, sizes) for values in (terms, doc_freqs)
    )
    return pa.table(
        {"shard": shard_ids, "range": range_ids, "terms": terms, "documents": doc_freqs}
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the flattened terms, their document frequencies and the term count per row."""
    terms, sizes = arrays.from_bytes(table["terms"].combine_chunks(), np.uint32)
    return (
        terms,
        arrays.from_bytes(table["documents"].combine_chunks(), np.int64)[0],
        sizes,
    )


def _assign_shards(
    encoded_df: DataFrame,
    lexicon: Lexicon,
    size: int,
    tokens: int,
    tokens_per_shard: int,
) -> DataFrame:
    """Range-partition documents by topic into shards with roughly equal token counts.

    Documents with the same key term are co-located within their most common topic. Key terms that
    would fill more than a quarter of a shard are salted to limit skew.
    """
    num_shards = math.ceil(tokens / tokens_per_shard)
    if num_shards <= 1:
        return encoded_df.select(lit(0).cast("bigint").alias("shard"), "doc_id", "ids")
    key_topics_df = materialize(
        _assign_topics(encoded_df, lexicon, size, num_shards)
        .groupBy("key_term")
        .agg(mode("topic", True).alias("topic"), F.sum("doc_tokens").alias("tokens"))
    )
    tokens_by_topic = dict(key_topics_df.groupBy("topic").sum("tokens").collect())
    topic_sizes = [
        tokens_by_topic.get(topic, 0) for topic in range(max(tokens_by_topic) + 1)
    ]
    topic_start, topic_size = (
        typed_literal(values, "array<bigint>")[col("topic")]
        for values in (arrays.lengths_to_offsets(topic_sizes).tolist(), topic_sizes)
    )
    salt = pmod(xxhash64("serial"), ceil(col("tokens") * 4 / tokens_per_shard))
    position = topic_start + pmod(xxhash64("key_term", salt), topic_size)
    return lookup_join(encoded_df, key_topics_df, ["key_term"]).select(
        floor(position / tokens * num_shards).alias("shard"), "doc_id", "ids"
    )


def _assign_topics(
    encoded_df: DataFrame, lexicon: Lexicon, size: int, num_shards: int
) -> DataFrame:
    """Fit topics on a sample and return each document's ``key_term``, ``doc_tokens`` and ``topic``."""
    ids_prefix = substring("ids", 1, SAMPLE_TOKENS * np.dtype(lexicon.id_type).itemsize)
    keyed_df = encoded_df.select(
        xxhash64("doc_id", "ids").alias("key"), ids_prefix.alias("ids")
    )
    sample = (
        draw(keyed_df, "key", SAMPLE_DOCUMENTS, size).toArrow()["ids"].combine_chunks()
    )
    sample_postings = lexicon.postings(*arrays.from_bytes(sample, lexicon.id_type))
    topic_model = Topics.fit(
        sample_postings, len(sample), TOPICS_PER_SHARD * num_shards
    )
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(topic_model)

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        postings = lexicon.postings(*arrays.from_bytes(batch["ids"], lexicon.id_type))
        return (
            batch["key_term"],
            batch["doc_tokens"],
            broadcast_model.value.assign(postings, len(batch)),
        )

    return map_slices(
        encoded_df, "ids", assign_batch, "key_term bigint, doc_tokens bigint, topic int"
    )


def _pack_shard(
    shard: pa.Table, lexicon: Lexicon, statistics: CorpusStatistics, window_size: int
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids, lengths = arrays.from_bytes(shard["ids"].combine_chunks(), lexicon.id_type)
    index = ShardIndex(lexicon.postings(ids, lengths), lengths, statistics)
    pieces = _fill_windows(index, lengths.tolist(), window_size)
    doc_indices, starts, sizes, scores = map(np.array, zip(*pieces))
    source_offsets = arrays.lengths_to_offsets(lengths)[doc_indices] + starts
    packed_ids = np.concatenate(
        [ids[pos : pos + n] for pos, n in zip(source_offsets, sizes)], dtype="<u4"
    )
    sequence_indices, offsets = np.divmod(
        arrays.lengths_to_offsets(sizes)[:-1], window_size
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts,
            "length": sizes,
            "ids": arrays.to_binary_array(packed_ids, sizes),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_indices,
            "offset": offsets,
            "bm25": pa.array(scores, mask=offsets == 0),
        }
    )


def _fill_windows(
    index: ShardIndex, lengths: list[int], window_size: int
) -> Iterator[tuple[int, int, int, float]]:
    """Yield the document index, start, length and score of each piece, in sequence order."""
    is_used = np.zeros(len(lengths), bool)
    num_unused = len(lengths)
    doc_index, remaining_tokens = 0, 0
    while remaining_tokens or num_unused:
        if not remaining_tokens:
            doc_index = int(is_used.argmin())
            is_used[doc_index], num_unused, remaining_tokens = (
                True,
                num_unused - 1,
                lengths[doc_index],
            )
        capacity, scores, score = window_size, None, 0.0
        while True:
            piece_length = min(remaining_tokens, capacity)
            yield doc_index, lengths[doc_index] - remaining_tokens, piece_length, score
            remaining_tokens = remaining_tokens - piece_length
            capacity = capacity - piece_length
            if not capacity or not num_unused:
                break
            if scores is None:
                index.retire(is_used)
                scores = np.where(is_used, -1.0, index.scores(doc_index))
            doc_index = int(scores.argmax())
            score, scores[doc_index] = scores[doc_index], -1.0
            is_used[doc_index], num_unused, remaining_tokens = (
                True,
                num_unused - 1,
                lengths[doc_index],
            )
