"""Test that packing avoids redundant per-word work without changing its output."""

import random

import numpy as np
import pyarrow as pa

from placetally.llm import packing, token_encoder, words
from placetally.llm.bm25 import Postings
from placetally.llm.topics import Topics
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.llm.test_packing import TOKENIZER_JSON, encode_with_eos


def test_bpe_runs_once_per_word_regardless_of_case_and_trailing_punctuation(
    monkeypatch,
):
    stems = sorted(filter(str.isascii, set(prose(random.Random(1), 500).split())))
    case_variants = [
        variant for stem in stems for variant in (stem, stem.title(), stem.upper())
    ]
    text = " ".join(
        variant + suffix for variant in case_variants for suffix in ("", ".", ",", "?!")
    )
    encoded_words = []
    original_flatten = token_encoder._flatten

    def spy_flatten(ids):
        encoded_words.extend(ids)
        return original_flatten(ids)

    monkeypatch.setattr(token_encoder, "_flatten", spy_flatten)
    ids, _ = token_encoder.TokenEncoder(TOKENIZER_JSON).encode(pa.array([text]))
    assert ids.tolist() == encode_with_eos(text)[:-1]
    assert len(encoded_words) <= len(stems) + 3


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        words, "_byte_hashes", lambda batch: np.zeros(len(batch), np.int64)
    )
    cache = words.WordCache(lambda batch: batch)
    for batch in (["a", "b"], ["b", "", "a"], [], ["a longer word", "b"]):
        assert cache(pa.array(batch, pa.string())).to_pylist() == batch


def test_topic_assignment_matches_only_known_terms():
    known_terms = np.array([0, 1, 2, 70_000, 70_001, 2**31, 2**32 - 9], np.uint32)
    topics = Topics(known_terms, np.eye(8, dtype=np.float32)[1:])
    terms = np.array([*known_terms, 3, 69_999, 2**32 - 1], np.uint32)
    actual = topics.assign(Postings.count(terms, np.ones(10, np.int64)), 10)
    assert actual.tolist() == [1, 2, 3, 4, 5, 6, 7, 0, 0, 0]


def test_shuffle_row_count_is_bounded_by_document_count(table, shuffled_within):
    rng = random.Random(2)
    texts = [prose(rng, 100) for _ in range(200)]
    shuffle_row_counts = shuffled_within(packing)
    documents_df = table(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    pieces = packing.pack_documents(documents_df, 512, 2, windows_per_shard=8).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(encode_with_eos(text)) for text in texts
    )
    assert max(shuffle_row_counts) <= len(texts)
