"""String comparison that matches the collation of the register's database.

Case and trailing spaces are ignored. Leading spaces, tabs, non-breaking spaces and accents are
significant.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_size,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    try_divide,
)

from placetally.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    typed_literal,
    lookup_hash_bucket,
    is_true,
)

# Longer lists of rewrites run as a loop, because deeply nested expressions overflow the stack.
MAX_NESTED_REWRITES = 32
# Anything outside printable ASCII, plus I, K and S, which have non-ASCII case variants
# (e.g. the dotless i).
_AMBIGUOUS_CASE_PATTERN = "[^ -~]|[IKSiks]"


def match_key(text: ColumnOrName) -> Column:
    """Normalise text to a key with the same equality semantics as the source database."""
    return lower(rtrim(text))


def contains_any(columns: Iterable[ColumnOrName], terms: Sequence[str]) -> Column:
    """Check whether any column contains any of the literal terms, ignoring case. Never null."""
    return is_true(
        any_of(
            lower(column).contains(term.lower()) for column in columns for term in terms
        )
    )


class RewriteRule(NamedTuple):
    """A case-insensitive literal find-and-replace rule.

    If ``new`` is None, every occurrence of ``find`` is removed. Otherwise, the whole string is
    replaced when it equals ``find``, ignoring trailing spaces.
    """

    find: str
    new: str | None = None

    def as_regex(self) -> tuple[str, str]:
        """Return the rule as a Java regex pattern and replacement string."""
        if self.new is None:
            return f"(?iu){_quote_regex(self.find)}", ""
        replacement = self.new.replace("\\", "\\\\").replace("$", "\\$")
        return rf"(?iu)\A{_quote_regex(self.find.rstrip(' '))} *\z", replacement


def apply_rewrites(text: ColumnOrName, rules: Sequence[RewriteRule]) -> Column:
    """Apply the rewrite rules in order, each to the previous rule's output."""
    last_removal = max(
        (i for i, rule in enumerate(rules, 1) if rule.new is None), default=0
    )
    if len(rules) - last_removal > MAX_NESTED_REWRITES:
        return _apply_renames(
            apply_rewrites(text, rules[:last_removal]), rules[last_removal:]
        )
    result = as_column(text)
    regex_pairs = [rule.as_regex() for rule in rules]
    if len(regex_pairs) > MAX_NESTED_REWRITES:
        return _apply_regex_replacements(
            result, typed_literal(regex_pairs, "array<array<string>>")
        )
    for pattern, replacement in regex_pairs:
        result = regexp_replace(result, pattern, replacement)
    return result


def _apply_renames(text: Column, rules: Sequence[RewriteRule]) -> Column:
    """Apply only the rename rules that could match the text, directly or after an earlier rename.

    Candidates are looked up by a blocking key, which is shared by all strings a rule matches.
    """

    def blocking_key(name: str) -> str:
        return re.sub(_AMBIGUOUS_CASE_PATTERN, "?", name).rstrip(" ").lower()

    rule_ids: dict[str, set[int]] = defaultdict(set)
    for i, rule in reversed(list(enumerate(rules))):
        rule_ids[blocking_key(rule.find)] |= {i, *rule_ids[blocking_key(rule.new)]}
    chains = [
        (key, {"outline": key, "steps": sorted(ids)}) for key, ids in rule_ids.items()
    ]
    regex_pairs = typed_literal(
        [rule.as_regex() for rule in rules], "array<array<string>>"
    )

    def apply_candidate_rules(name: Column) -> Column:
        key = match_key(regexp_replace(name, _AMBIGUOUS_CASE_PATTERN, "?"))
        bucket = lookup_hash_bucket(
            key, chains, "struct<outline: string, steps: array<int>>"
        )
        candidate_ids = flatten(
            F.filter(bucket, lambda chain: chain["outline"] == key)["steps"]
        )
        return _apply_regex_replacements(
            name, transform(candidate_ids, lambda i: regex_pairs[i])
        )

    # Wrap the text in a single-element array so it is evaluated once, not once per reference.
    return transform(array(text), apply_candidate_rules)[0]


def _apply_regex_replacements(text: Column, regex_pairs: Column) -> Column:
    return aggregate(
        regex_pairs, text, lambda acc, pair: regexp_replace(acc, pair[0], pair[1])
    )


def strip_phrases(text: ColumnOrName, phrases: Iterable[str]) -> Column:
    """Remove each phrase in order, without trimming or changing case."""
    return apply_rewrites(text, [RewriteRule(phrase) for phrase in phrases])


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct substrings of three code points, without padding."""
    # The lookahead finds overlapping matches in a single pass, regardless of text length.
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return intersection over union for two duplicate-free arrays; null if both are empty."""
    overlap = array_size(array_intersect(left, right))
    return try_divide(overlap, array_size(left) + array_size(right) - overlap)


def _quote_regex(literal: str) -> str:
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"
