"""Test association rule mining against brute-force enumeration of all itemsets."""

import itertools
import random

import pytest

from placetally.llm.association_rules import RuleMiner
from tests.support import collect_sorted_rows

TOKENS = "abcdefg"
EXAMPLES_SCHEMA = "key int, held array<string>, label boolean"


def find_minimal_rules(examples, min_positives, min_confidence):
    rules = []
    for size in range(1, len(TOKENS) + 1):
        for itemset in map(set, itertools.combinations(TOKENS, size)):
            labels = [label for _, basket, label in examples if itemset <= set(basket)]
            is_strong = sum(labels) >= max(min_positives, min_confidence * len(labels))
            if is_strong and not any(itemset > set(tokens) for tokens, *_ in rules):
                rules.append((sorted(itemset), len(labels), sum(labels)))
    return sorted(rules)


@pytest.mark.parametrize("tree_depth", [4, len(TOKENS)])
def test_rules_match_brute_force_regardless_of_tree_depth(table, tree_depth):
    rng = random.Random(20)
    examples = []
    for key in range(400):
        basket = [
            token for token in TOKENS if rng.random() < (0.1 if token == "g" else 0.5)
        ]
        matches_rule = any(set(rule) <= set(basket) for rule in ("g", "ab", "cde"))
        examples.append((key, basket, matches_rule != (rng.random() < 0.05)))
    expected = find_minimal_rules(examples, 12, 0.875)
    assert {len(tokens) for tokens, *_ in expected} >= {1, 2, 3}
    rules = RuleMiner(12, 0.875, tree_depth).mine(table(examples, EXAMPLES_SCHEMA))
    assert collect_sorted_rows(rules.select("tokens", "rows", "positives")) == expected
