"""Test that line deduplication is cheap per line without losing accuracy. All lines are synthetic."""

import random

import numpy as np
import pytest

from placetally.llm import arrays, edits, hamming, line_dedup, passages
from placetally.llm.edit_scripts import LinePairBuffer
from placetally.llm.words import FOLD_BATCH_SIZE, NUM_CACHED_POWERS, FoldedWords
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    find_component_representatives,
    prose,
    replace_random_word,
)
from tests.support import collect_sorted_rows


def test_does_not_shuffle_a_row_per_anchor_or_block(table, shuffled_within):
    rng = random.Random(1)
    lines = [prose(rng, 30) for _ in range(1_000)]
    documents = table(
        list(enumerate([*lines, replace_random_word(rng, lines[5])])), DOCUMENTS_SCHEMA
    )
    shuffle_counts = shuffled_within(line_dedup)
    actual = collect_sorted_rows(line_dedup.deduplicate_lines(documents))
    assert [doc_id for doc_id, _, removed in actual if removed] == [1_000]
    assert max(shuffle_counts) < 2 * len(lines)


def test_most_near_duplicates_are_verified_without_an_edit_distance_matrix(monkeypatch):
    rng = random.Random(2)
    lines = []
    for original in (prose(rng, 80) for _ in range(200)):
        lines += [
            replace_random_word(rng, original),
            replace_random_word(rng, original),
        ]
    comparison_counts = []
    original_maybe_within = edits._maybe_within

    def maybe_within_spy(lines, pairs, max_distances):
        comparison_counts.append(len(max_distances))
        return original_maybe_within(lines, pairs, max_distances)

    monkeypatch.setattr(edits, "_maybe_within", maybe_within_spy)
    tiles = np.arange(400) // 2
    assert (
        edits.cluster_similar_lines(tiles, lines, 0.8).tolist() == (2 * tiles).tolist()
    )
    assert sum(comparison_counts) < 20


@pytest.mark.parametrize("length", [1, 31, 64, 130, 700])
def test_both_distance_checks_are_correct_at_the_threshold(length):
    rng = random.Random(length)

    def generate_text(num_chars):
        return "".join(rng.choices("abéè🏠🏡 ", k=num_chars))

    lines = []
    for _ in range(200):
        line = variant = generate_text(rng.randint(1, length))
        for _ in range(rng.randrange(8)):
            pos = rng.randint(0, len(variant))
            max_deleted = rng.choice([2, 2, 9, length])
            variant = (
                variant[:pos]
                + generate_text(rng.randrange(3))
                + variant[pos + rng.randint(0, max_deleted) :]
            )
        lines += sorted([line, variant], key=len, reverse=True)
    pairs = np.arange(400).reshape(-1, 2).T
    distances = np.array([edits.edit_distance(lines[a], lines[b]) for a, b in pairs.T])
    assert not LinePairBuffer(lines).surely_within(pairs, distances - 1).any()
    for subset in np.array_split(np.argsort(distances), 5):
        assert len(
            edits._maybe_within(lines, pairs[:, subset], distances[subset])[0]
        ) == len(subset)
    length_diffs = np.array([len(lines[a]) - len(lines[b]) for a, b in pairs.T])
    subset = distances > length_diffs
    assert not len(
        edits._maybe_within(lines, pairs[:, subset], distances[subset] - 1)[0]
    )


def test_anchors_are_the_smallest_distinct_hashes_per_line():
    rng = np.random.default_rng(3)
    hash_pools = [
        rng.integers(2**32, size=size, dtype=np.uint32) for size in [1, 9, 20, 900] * 25
    ]
    rows = [rng.choice(pool, rng.integers(1, 400)) for pool in hash_pools]
    counts, anchors = passages._select_anchors(
        np.concatenate(rows), np.array(list(map(len, rows)))
    )
    actual = np.split(anchors.view(np.uint32), arrays.lengths_to_offsets(counts)[1:-1])
    assert [row_anchors.tolist() for row_anchors in actual] == [
        np.unique(row)[:16].tolist() for row in rows
    ]


def test_sketch_clustering_matches_brute_force():
    rng = np.random.default_rng(4)
    keys = rng.integers(-15, 15, size=400)
    sketches = rng.integers(9, size=(400, passages.SKETCH_BYTES), dtype=np.uint8)

    def is_similar(a, b):
        return (
            keys[a] == keys[b]
            and sum(sketches[a] == sketches[b]) >= passages.MIN_EQUAL_BYTES
        )

    assert passages.cluster_similar_sketches(
        keys, sketches
    ).tolist() == find_component_representatives(400, is_similar)


def test_near_duplicates_are_not_shuffled_once_per_shared_anchor(
    table, shuffled_within
):
    rng = random.Random(5)
    lines = [prose(rng, 60) for _ in range(300)]
    lines += [replace_random_word(rng, line) for line in lines]
    shuffle_counts = shuffled_within(line_dedup)
    actual = collect_sorted_rows(
        line_dedup.deduplicate_lines(table(list(enumerate(lines)), DOCUMENTS_SCHEMA))
    )
    assert [doc_id for doc_id, _, removed in actual if removed] == [*range(300, 600)]
    assert max(shuffle_counts) < 2 * len(lines)


def test_is_similar_exits_early_for_long_unrelated_lines():
    slices_read = []

    class ReadTrackingStr(str):
        def __iter__(self):
            return iter(self[:])

        def __getitem__(self, index):
            slices_read.append(super().__getitem__(index))
            return slices_read[-1]

    rng = random.Random(6)
    a, b = (ReadTrackingStr(prose(rng, 4_000)[:10_000]) for _ in range(2))
    assert not edits.is_similar(a, b, 0.8)
    assert 0 < sum(map(len, slices_read)) < (len(a) + len(b)) / 2


@pytest.mark.parametrize("length", [1, 127, 128, 129, 700])
def test_bounded_edit_distance_is_exact_up_to_the_limit(length):
    rng = random.Random(length)

    def reference_edit_distance(a, b):
        row = offsets = np.arange(len(b) + 1)
        b_chars = np.array(list(b), str)
        for i, char in enumerate(a, start=1):
            row = np.append(i, np.minimum(row[:-1] + (b_chars != char), row[1:] + 1))
            row = np.minimum.accumulate(row - offsets) + offsets
        return int(row[-1])

    for _ in range(40):
        line = variant = "".join(rng.choices("abcdé🏠 ", k=length))
        for _ in range(rng.randrange(5)):
            pos = rng.choice([0, rng.randint(0, len(variant)), len(variant)])
            num_inserted, num_deleted = (
                rng.choice([0, 1, length // 5]) for _ in range(2)
            )
            variant = variant[:pos] + "x" * num_inserted + variant[pos + num_deleted :]
        distance = reference_edit_distance(line, variant)
        for limit in (None, distance, distance + 1):
            assert edits.edit_distance(line, variant, limit) == distance
        assert edits.edit_distance(variant, line, distance - 1) >= distance


@pytest.mark.parametrize("similarity", [0.05, 0.8])
def test_line_signatures_are_independent_of_batching(similarity):
    rng = random.Random(7)
    lines = [
        "a",
        "漢字 ab",
        *(prose(rng, num_words) for num_words in (1, 3, 9, 20, 5_000, 60)),
        "b",
    ]

    def get_signature_entries(batch):
        signatures = passages.compute_signatures(
            *FoldedWords.split(batch).spaced(), similarity
        )
        rows, sketches, counts, anchors = signatures
        entries = zip(rows, sketches.tolist(), np.split(anchors, np.cumsum(counts)))
        return [
            (batch[row], sketch, entry_anchors.tolist())
            for row, sketch, entry_anchors in entries
        ]

    assert sorted(get_signature_entries(lines)) == sorted(
        entry for line in lines for entry in get_signature_entries([line])
    )


def test_word_hash_is_independent_of_position():
    words = [
        "ab",
        "c" * (FOLD_BATCH_SIZE - 5),
        "défg",
        "h" * (NUM_CACHED_POWERS + 1),
        "ab",
    ]
    expected = [FoldedWords.split([word]).hashes()[0] for word in words]
    assert FoldedWords.split([", ".join(words)]).hashes().tolist() == expected


def test_identical_bit_flips_in_both_fingerprint_halves_do_not_cancel():
    fingerprints = np.array([0, 0b1111 << 32 | 0b1111, 0b111 << 40 | 0b111 << 8])
    assert hamming.cluster_by_hamming_distance(
        np.zeros(3, np.int64), fingerprints, 6
    ).tolist() == [0, 1, 0]
