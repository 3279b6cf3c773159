"""Test candidate pair pruning with edit distance lower bounds. All lines are synthetic."""

import random

import numpy as np
import pytest

from placetally.llm import edits
from placetally.llm.edit_bounds import edit_distance_lower_bounds
from tests.llm.corpus import prose


@pytest.mark.parametrize("length", [0, 2, 9, 40, 300, 1_600])
def test_lower_bound_never_prunes_pairs_within_max_distance(length):
    rng = random.Random(length)

    def generate_text(num_chars):
        return "".join(rng.choices("abcdefghé🏠 ", k=num_chars))

    def apply_random_edits(line):
        shift = rng.randrange(length // 8 + 2)
        line = line[shift:] + generate_text(rng.choice([0, shift]))
        for _ in range(rng.randrange(length // 8 + 1)):
            pos = rng.randrange(len(line))
            line = line[:pos] + generate_text(rng.randrange(3)) + line[pos + 1 :]
        return line

    original = generate_text(length)
    variants = [apply_random_edits(original) for _ in range(64)]
    for i, variant in enumerate(variants):
        distance = edits.edit_distance(original, variant)
        assert (
            edit_distance_lower_bounds([original], variants, distance)[0, i] <= distance
        )
        assert (
            edit_distance_lower_bounds([variant], [original], distance)[0, 0]
            <= distance
        )


def test_prunes_most_pairs_that_share_only_one_passage(monkeypatch):
    rng = random.Random(3)
    shared_passage = prose(rng, 8)
    lines = [f"{prose(rng, 30)} {shared_passage} {prose(rng, 30)}" for _ in range(400)]
    comparison_counts = []
    original_maybe_within = edits._maybe_within

    def maybe_within_spy(lines, pairs, max_distances):
        comparison_counts.append(len(max_distances))
        return original_maybe_within(lines, pairs, max_distances)

    monkeypatch.setattr(edits, "_maybe_within", maybe_within_spy)
    clusters = edits.cluster_similar_lines(
        np.zeros(401, np.int64), [*lines, lines[7][40:]], 0.8
    )
    assert clusters.tolist() == [*range(400), 7]
    assert sum(comparison_counts) < 5 * len(lines)


def test_long_outliers_do_not_loosen_the_bound_for_other_lines(monkeypatch):
    rng = random.Random(4)
    lines = [prose(rng, num_words) for num_words in [60] * 60 + [600] * 3]
    comparison_counts = []
    original_maybe_within = edits._maybe_within

    def maybe_within_spy(lines, pairs, max_distances):
        comparison_counts.append(len(max_distances))
        return original_maybe_within(lines, pairs, max_distances)

    monkeypatch.setattr(edits, "_maybe_within", maybe_within_spy)
    assert edits.cluster_similar_lines(np.zeros(63, np.int64), lines, 0.8).tolist() == [
        *range(63)
    ]
    assert sum(comparison_counts) < 3 * len(lines)
