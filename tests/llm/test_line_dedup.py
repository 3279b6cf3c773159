"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from placetally.llm.edits import edit_distance, is_similar, cluster_similar_lines
from placetally.llm.hamming import pigeonhole_masks
from placetally.llm.line_dedup import (
    MAX_HAMMING_DISTANCE,
    fingerprint_lines,
    earlier_cell_bitmasks,
    deduplicate_lines,
)
from placetally.llm.words import FoldedWords
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    hamming_distance,
    find_component_representatives,
    prose,
    replace_random_word,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@settings(max_examples=500)
@given(
    st.text("ab🏠 ", max_size=80),
    st.text("ab🏠 ", max_size=80),
    st.sampled_from([2, 5, 8]),
)
def test_edit_distance_and_similarity_match_reference(a, b, threshold_tenths):
    distance = reference_edit_distance(a, b)
    assert edit_distance(a, b) == distance
    assert is_similar(a, b, threshold_tenths / 10) == (
        10 * distance <= (10 - threshold_tenths) * max(len(a), len(b))
    )


@pytest.mark.parametrize(
    ("cells", "copies"), [(1, 1), (2, 4), (10**5, 10), (10**9, 20)]
)
def test_any_three_bit_flips_leave_a_pigeonhole_block_unchanged(cells, copies):
    masks = pigeonhole_masks(range(64), 3, cells)
    assert len(masks) == copies
    for bits in itertools.combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)


def test_deduplication_matches_brute_force_in_oversized_cells(table):
    rng = random.Random(10)
    originals = [prose(rng, 60) for _ in range(30)]
    lines = originals + [replace_random_word(rng, line) for line in originals * 3]
    lines += [replace_random_word(rng, originals[0]) for _ in range(80)] + originals[
        :1
    ] * 90
    # Reordering the words gives the same SimHash but a large edit distance.
    lines += [" ".join(rng.sample(line.split(), 60)) for line in originals[:10]]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[5 * n :][:5])) for n in range(60)]

    texts = FoldedWords.split(lines).texts()

    def is_near_duplicate(a, b):
        return edit_distance(texts[a], texts[b]) <= 0.2 * max(
            len(texts[a]), len(texts[b])
        )

    representatives = set(find_component_representatives(len(lines), is_near_duplicate))
    assert 40 <= len(representatives) < 55
    assert collect_sorted_rows(
        deduplicate_lines(table(rows, DOCUMENTS_SCHEMA), tile_rows=24)
    ) == [
        (
            n,
            "\n".join(
                lines[5 * n + i] for i in range(5) if 5 * n + i in representatives
            ),
            [i for i in range(5) if 5 * n + i not in representatives],
        )
        for n in range(60)
    ]


def add_typos(rng, line, num_edits):
    # Generate synthetic typos by deleting, substituting or inserting a character.
    for _ in range(num_edits):
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice(["", "x", f"q{line[pos]}"]) + line[pos + 1 :]
    return line


def test_removes_near_duplicates_regardless_of_simhash_distance(table):
    rng = random.Random(17)
    originals = [prose(rng, num_words) for num_words in (2, 3, 5, 10, 20, 40, 80) * 4]
    lines = originals + [
        add_typos(rng, line, len(line) // 20 + 1) for line in originals
    ]
    for line in originals:
        for _ in range(line.count(" ") // 6 + 1):
            line = replace_random_word(rng, line)
        lines.append(line)

    words = FoldedWords.split(lines)
    fingerprints = fingerprint_lines(words)[0]
    texts = words.texts()
    representatives = find_component_representatives(
        len(lines), lambda a, b: is_similar(texts[a], texts[b], 0.8)
    )
    assert (
        sum(
            hamming_distance(a, b) > MAX_HAMMING_DISTANCE
            for a, b in zip(fingerprints, fingerprints[representatives])
        )
        > 30
    )
    assert collect_sorted_rows(
        deduplicate_lines(table(list(enumerate(lines)), DOCUMENTS_SCHEMA))
    ) == [
        (n, line, []) if representatives[n] == n else (n, "", [0])
        for n, line in enumerate(lines)
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("words", [3, 11, 30, 70])
def test_batch_clustering_matches_pairwise_comparison(words, similarity):
    rng = random.Random(words)
    lines = []
    for original in (prose(rng, words) for _ in range(40)):
        max_edits = int((1 - similarity) * len(original))
        num_deleted = max_edits + rng.randrange(2)
        lines += [
            original,
            original[num_deleted:],
            add_typos(rng, original, max_edits + rng.randrange(3)),
        ]
    representatives = find_component_representatives(
        120, lambda a, b: is_similar(lines[a], lines[b], similarity)
    )
    actual = cluster_similar_lines(np.repeat([7, 9], 120), lines * 2, similarity)
    assert actual.tolist() == representatives + [
        120 + index for index in representatives
    ]


def test_pair_is_compared_only_in_its_first_shared_cell():
    tiles = np.array([1, 1, 2, 2, 2, 3, 3])
    lines = ["abcdefghij", "abcdefghiz", "abcdefghij", "abcdefghiz", "xxcdefghiz"]
    lines += ["abcdefghij", "yycdefghij"]
    earlier_cells = pa.array([[], [], [1], [1], [], [1, 2], []], pa.list_(pa.int64()))
    clusters = cluster_similar_lines(
        tiles, lines, 0.8, earlier_cell_bitmasks(tiles, earlier_cells)
    )
    assert clusters.tolist() == [0, 0, 2, 3, 3, 5, 5]


def test_edge_cases_match_hand_computed_results(table):
    long_line = prose(random.Random(11), 20_000)
    cases = [
        (
            1,
            "Page 12 of 30\n\n}\n}\nKeep me\nkeep  ME!\n",
            "Page 12 of 30\n\n}\n}\nKeep me\n",
            [5],
        ),
        (2, "PAGE 13 OF 30.\r\nOwn line", "Own line", [0]),
        (2, "Same id, other text", "Same id, other text", []),
        (3, "own line", "", [0]),
        (4, None, None, []),
        (5, "", "", []),
        (6, long_line, long_line, []),
        (7, f"Start\n{long_line} more", "Start", [1]),
        (None, "Start\nNo id", "No id", [0]),
    ]
    documents = table(
        [case[:2] for case in cases + cases[:2]], DOCUMENTS_SCHEMA
    ).withColumns({"row": lit("mine"), "removed_lines": lit("old")})
    expected = sort_rows(
        (doc_id, remaining_text, "mine", removed)
        for doc_id, _, remaining_text, removed in cases
    )
    documents.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deduplicated = deduplicate_lines(documents)
        assert (
            get_query_plan(deduplicated).count("Exchange") == 2
        ), "the texts and the cuts, once each"
    finally:
        documents.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert collect_sorted_rows(deduplicated) == expected


def test_empty_input_returns_no_rows(table):
    assert collect_sorted_rows(deduplicate_lines(table([], DOCUMENTS_SCHEMA))) == []
