"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from placetally.llm import hamming
from placetally.llm.near_duplicates import (
    drop_near_duplicates,
    fingerprint_texts,
    group_near_duplicates,
    build_fingerprint_edges,
)
from placetally.llm.queries import near_duplicate_groups
from tests import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    hamming_distance,
    find_component_representatives,
    prose,
    query_duckdb,
    replace_random_word,
)
from tests.support import sort_rows, collect_sorted_rows

TEXTS = st.text("aBÉ \n\xa0") | st.sampled_from([*EDGE_CASE_TEXTS, "x y " * 400])


def plain_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return hamming.as_signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def close_firsts(fingerprints, max_bits):
    return find_component_representatives(
        len(fingerprints),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= max_bits,
    )


def flip_random_bits(rng, fingerprint, count, positions=range(64)):
    for bit in rng.sample(positions, count):
        fingerprint ^= hamming.as_signed(1 << bit)
    return fingerprint


@settings(max_examples=200)
@given(st.lists(TEXTS), st.integers(1, 5))
def test_fingerprints_match_reference_simhash(texts, width):
    actual = fingerprint_texts(pa.array(texts, pa.string()), width)
    assert actual.tolist() == [plain_simhash(text, width) for text in texts]


@pytest.mark.parametrize(
    ("max_bits", "cells_per_anchor"), [(1, 1), (3, 1), (4, 1), (4, 1_000)]
)
def test_edges_connect_all_near_duplicates_with_skewed_buckets(
    table, monkeypatch, max_bits, cells_per_anchor
):
    original_masks = hamming.pigeonhole_masks
    monkeypatch.setattr(
        hamming,
        "pigeonhole_masks",
        lambda bits, max_distance, _: original_masks(
            bits, max_distance, cells_per_anchor
        ),
    )
    rng = random.Random(max_bits)
    base_fingerprints = [hamming.as_signed(rng.getrandbits(64)) for _ in range(300)]
    fingerprints = base_fingerprints + [
        flip_random_bits(rng, fingerprint, max_bits + n % 2)
        for n, fingerprint in enumerate(base_fingerprints)
    ]
    fingerprints += [
        flip_random_bits(rng, -1, rng.randint(0, 9), range(40, 64)) for _ in range(300)
    ]
    edges_df = build_fingerprint_edges(
        table(zip(fingerprints), "fingerprint bigint"), max_bits, tile_rows=150
    )
    expected = map(
        set,
        brute_force.group_by_key(
            zip(close_firsts(fingerprints, max_bits), fingerprints)
        ).values(),
    )
    actual = brute_force.find_connected_components(
        collect_sorted_rows(edges_df.distinct())
    )
    assert set(map(frozenset, actual)) == {
        frozenset(group) for group in expected if len(group) > 1
    }


def test_clusters_dense_group_without_enumerating_pairs():
    fingerprints = np.arange(16_000)
    assert not hamming.cluster_by_hamming_distance(
        np.zeros_like(fingerprints), fingerprints, 4
    ).any()


def test_groups_and_deduplicates_edge_case_rows(table):
    rng = random.Random(9)
    long_text = prose(rng, 30_000)
    other_text = prose(rng, 50)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, replace_random_word(rng, long_text)])
    ]
    rows += [
        (None, "ONE"),
        (None, other_text),
        (3, "one"),
        (3, "same id but another text"),
    ]
    documents_df = table(rows, DOCUMENTS_SCHEMA).withColumns(
        {"doc": lit("a"), "group": lit("b")}
    )
    expected_group_ids = [0, 0, 0, 3, 4, 5, 6, 7, 7, 3, None, 3, 3]
    assert collect_sorted_rows(group_near_duplicates(documents_df)) == sort_rows(
        (doc_id, plain_simhash(text), group_id)
        for (doc_id, text), group_id in zip(rows, expected_group_ids)
    )
    expected_rows = sort_rows((*rows[i], "a", "b") for i in (0, 3, 4, 5, 6, 7, 10, 12))
    assert collect_sorted_rows(drop_near_duplicates(documents_df)) == expected_rows


def test_empty_input_returns_no_groups(table):
    assert collect_sorted_rows(group_near_duplicates(table([], DOCUMENTS_SCHEMA))) == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *query_duckdb("SELECT doc_id, text FROM documents", sample_dir, "documents")
    )
    fingerprints = list(map(plain_simhash, texts))
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_dir)) == [
        (doc_id, f"{fingerprint % 2**64:016x}", doc_ids[representative])
        for doc_id, fingerprint, representative in zip(
            doc_ids, fingerprints, close_firsts(fingerprints, 4)
        )
    ]
