"""Test that sequence packing preserves token IDs and groups related documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from placetally.llm import bm25
from placetally.llm.packing import DEFAULT_TOKENIZER, pack_documents
from placetally.llm.queries import packed_sequences
from placetally.llm.token_encoder import LETTERS, PUNCTUATION, TokenEncoder
from tests.brute_force import group_by_key
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    query_duckdb,
    get_tokenizer_path,
)

TOKENIZER_JSON = get_tokenizer_path(DEFAULT_TOKENIZER).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = TokenEncoder(TOKENIZER_JSON)


def encode_with_eos(text, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def get_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aΣİ's \n\x01\x85\u0301") | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, lengths = ENCODER.encode(pa.array(texts, pa.string()))
    expected = [encode_with_eos(text)[:-1] for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoder_matches_tokenizer_for_all_letters_and_punctuation():
    rng = random.Random(5)
    words = [
        "".join([*rng.choices(LETTERS, k=n % 7), *rng.choices(PUNCTUATION, k=n % 3)])
        for n in range(20_000)
    ]
    text = " ".join([*words, *LETTERS])
    assert ENCODER.encode(pa.array([text]))[0].tolist() == encode_with_eos(text)[:-1]


def test_index_scores_match_bm25_formula():
    rng = random.Random(6)
    documents = [
        [int(rng.paretovariate(0.5)) % 999 for _ in range(n + 1)] for n in range(80)
    ]
    lengths = np.array([len(terms) for terms in documents])
    postings = bm25.Postings.count(np.concatenate(documents).astype(np.uint32), lengths)
    corpus_stats = bm25.CorpusStatistics(
        *np.unique_counts(postings.terms), 80, lengths.mean()
    )

    def compute_bm25_weight(term, terms):
        doc_freq = sum(term in document for document in documents)
        term_freq = terms.count(term)
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / lengths.mean())
        idf = math.log(1 + (80 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + length_norm)

    expected = [
        sum(compute_bm25_weight(term, terms) for term in set(documents[79]))
        for terms in documents[:79]
    ]
    actual = bm25.ShardIndex(postings, lengths, corpus_stats).scores(79)[:79]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_scores_use_global_document_frequencies_across_shards(table):
    rng = random.Random(18)
    words = [
        token[:-4] for token in sorted(TOKENIZER.get_vocab()) if token.endswith("</w>")
    ]
    words = [
        word
        for word in words
        if word.isascii() and word.isalpha() and len(encode_with_eos(word)) == 2
    ]
    texts = [
        " ".join(rng.sample(words, 150) + rng.sample(words[:99], 9)) for _ in range(200)
    ]
    terms_by_doc = [set(encode_with_eos(text)) for text in texts]
    doc_freqs = Counter(term for terms in terms_by_doc for term in terms)
    documents_df = table(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    pieces = pack_documents(documents_df, 512, 2, windows_per_shard=16).collect()
    seed_terms = {
        piece.sequence_id: terms_by_doc[piece.doc_id]
        for piece in pieces
        if not piece.offset
    }
    assert len({sequence_id >> 32 for sequence_id in seed_terms}) > 1
    for piece in (piece for piece in pieces if piece.offset):
        expected = sum(
            math.log(201 / (doc_freqs[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + 1.2)
            for term, term_freq in Counter(encode_with_eos(texts[piece.doc_id])).items()
            if term in seed_terms[piece.sequence_id]
        )
        assert piece.bm25 == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_each_token_exactly_once_for_edge_case_rows(table, name):
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 5_000), *(prose(rng, n) for n in range(60))]
    rows = [*enumerate(texts), (None, "no id"), *[(500, prose(rng, 30))] * 40]
    documents_df = table(rows, DOCUMENTS_SCHEMA).withColumns(
        {"ids": lit(1), "shard": lit(2)}
    )
    pieces = pack_documents(
        documents_df, 64, 2, get_tokenizer_path(name), windows_per_shard=30
    ).collect()

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoded = [(doc_id, encode_with_eos(text, tokenizer)) for doc_id, text in rows]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    lengths = get_sequence_lengths(pieces)
    shards = {piece.sequence_id >> 32 for piece in pieces}
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= len(shards)
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 500}) > 1


def test_packs_same_topic_documents_together(table):
    rng = random.Random(8)
    topics = [prose(rng, 30).split() for _ in range(20)]
    rows = [(n, " ".join(rng.sample(topics[n % 20], 15))) for n in range(600)]
    pieces = pack_documents(
        table(rows, DOCUMENTS_SCHEMA), 128, 2, windows_per_shard=50
    ).collect()
    topics_by_sequence = group_by_key(
        (piece.sequence_id, piece.doc_id % 20) for piece in pieces
    )
    assert (
        np.mean([len(set(topic_ids)) == 1 for topic_ids in topics_by_sequence.values()])
        > 0.65
    )
    assert all((piece.bm25 is None) == (piece.offset == 0) for piece in pieces)


def test_topics_are_colocated_in_few_shards(table):
    rng = random.Random(19)
    words = sorted(set(prose(rng, 9_000).split()))
    rows = [(n, " ".join(rng.sample(words[n % 10 :: 10], 40))) for n in range(600)]
    pieces = pack_documents(
        table(rows, DOCUMENTS_SCHEMA), 1024, 2, windows_per_shard=3
    ).collect()
    shards_by_topic = group_by_key(
        (piece.doc_id % 10, piece.sequence_id >> 32) for piece in pieces
    )
    shards = {piece.sequence_id >> 32 for piece in pieces}
    assert len(shards) >= 20
    assert (
        np.mean([len(set(shard_ids)) for shard_ids in shards_by_topic.values()])
        < len(shards) / 5
    )


def test_empty_input_returns_no_pieces(table):
    assert pack_documents(table([], DOCUMENTS_SCHEMA), 64, 2).collect() == []


def test_packs_sample_corpus_with_under_one_percent_padding(spark, sample_dir):
    rows = query_duckdb("SELECT doc_id, text FROM documents", sample_dir, "documents")
    ids_by_doc = {
        doc_id: np.array(encode_with_eos(text), "<u4") for doc_id, text in rows
    }
    pieces = packed_sequences(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 4096 * len(lengths)
    )
