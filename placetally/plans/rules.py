"""Apply free-text matching rules to addresses the geocoder and postal map could not resolve."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    sequence,
    sort_array,
    transform,
    when,
)

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.columns import (
    all_null,
    any_of,
    typed_literal,
    lookup_hash_bucket,
)
from placetally.plans.places import PLACE_COLUMNS
from placetally.settings import (
    OUTSIDE_PROVINCE,
    PLACEHOLDER,
    UNKNOWN_DISTRICT,
    UNKNOWN_SUBDISTRICT,
    Route,
)
from placetally.sources.lists import AddressRule
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN

# Rule sets up to this size compile to generated code. Larger sets match patterns by hash lookup.
MAX_COMPILED_RULES = 64

_FOLDED_LINES = tuple(f"_folded_{line}" for line in ADDRESS_LINE_COLUMNS)
_OUTCOME_FIELDS = ("route", "rule_id", *PLACE_COLUMNS)
_OUTCOMES_TYPE = "array<struct<route: string, rule_id: bigint, district: string, subdistrict: string>>"


def sort_by_precedence(rules: Iterable[AddressRule]) -> list[AddressRule]:
    """Sort rules so that taking the first match is equivalent to applying them sequentially.

    The last matching overwrite rule takes precedence. If there is none, the earliest match applies.
    """
    return sorted(
        rules, key=lambda r: (0, -r.rule_id) if r.overwrites else (1, r.rule_id)
    )


def assign_routes(df: DataFrame, rules: Iterable[AddressRule]) -> DataFrame:
    """Assign each row a place, a ``route`` and, if a rule was applied, its ``rule_id``.

    Rows that already have a ``district`` keep their place and skip text matching. This is a
    projection, so it requires no shuffle and supports streaming DataFrames.
    """
    sorted_rules = sort_by_precedence(rules)
    outcomes = [
        *(
            (Route.RULE, rule.rule_id, rule.district, rule.subdistrict)
            for rule in sorted_rules
        ),
        (Route.RESOLVED, None, None, None),
        (Route.NO_ADDRESS, None, UNKNOWN_DISTRICT, UNKNOWN_SUBDISTRICT),
        (Route.OUTSIDE, None, OUTSIDE_PROVINCE, OUTSIDE_PROVINCE),
    ]
    resolved_idx, no_address_idx, outside_idx = range(len(sorted_rules), len(outcomes))
    is_unresolved = col("district").isNull()
    has_placeholder = any_of(col(line).contains(PLACEHOLDER) for line in _FOLDED_LINES)
    outcome_idx = (
        when(~is_unresolved, resolved_idx)
        .when(
            all_null([*ADDRESS_LINE_COLUMNS, "postal_code"]) | has_placeholder,
            no_address_idx,
        )
        .otherwise(
            coalesce(
                array_min(_matching_rule_positions(sorted_rules)), lit(outside_idx)
            )
        )
    )
    outcome_lookup = typed_literal(
        [dict(zip(_OUTCOME_FIELDS, outcome)) for outcome in outcomes], _OUTCOMES_TYPE
    )
    classified_df = _lowercase_lines(df, is_unresolved).withColumn(
        "_outcome", outcome_lookup[outcome_idx]
    )
    return classified_df.withColumns(
        {
            "route": col("_outcome.route"),
            "rule_id": col("_outcome.rule_id"),
            **{level: coalesce(level, f"_outcome.{level}") for level in PLACE_COLUMNS},
        }
    ).drop("_outcome", *_FOLDED_LINES)


def classify_addresses(
    addresses_df: DataFrame, rules: Iterable[AddressRule]
) -> DataFrame:
    """Apply ``assign_routes`` to raw addresses, treating every row as unresolved."""
    null_place_cols = dict.fromkeys(PLACE_COLUMNS, lit(None).cast("string"))
    return assign_routes(addresses_df.withColumns(null_place_cols), rules)


def with_matching_rules(
    addresses_df: DataFrame, rules: Iterable[AddressRule]
) -> DataFrame:
    """Add ``rule_ids``, the IDs of all rules matching the address, in order of precedence."""
    sorted_rules = sort_by_precedence(rules)
    rule_ids = typed_literal([rule.rule_id for rule in sorted_rules], "array<bigint>")
    matching_ids = transform(
        array_compact(_matching_rule_positions(sorted_rules)),
        lambda rule_idx: rule_ids[rule_idx],
    )
    return (
        _lowercase_lines(addresses_df, lit(True))
        .withColumn("rule_ids", matching_ids)
        .drop(*_FOLDED_LINES)
    )


def _lowercase_lines(df: DataFrame, condition: Column) -> DataFrame:
    """Lowercase each address line once, rather than once per search pattern."""
    return df.withColumns(
        {
            output_col: when(condition, lower(line))
            for output_col, line in zip(_FOLDED_LINES, ADDRESS_LINE_COLUMNS)
        }
    )


def _matching_rule_positions(rules: Sequence[AddressRule]) -> Column:
    """Return the ordered indices of rules matching the lowercased lines. May contain nulls."""
    lines = [col(line) for line in _FOLDED_LINES]
    patterns_by_rule = [
        [
            (line_number - 1, pattern.lower())
            for line_number in rule.line_numbers
            for pattern in rule.needles
        ]
        for rule in rules
    ]
    if len(rules) <= MAX_COMPILED_RULES:
        conditions = [
            any_of(lines[line_idx].contains(text) for line_idx, text in patterns)
            for patterns in patterns_by_rule
        ]
        return array(
            *(
                when(condition, rule_idx)
                for rule_idx, condition in enumerate(conditions)
            )
        ).cast("array<int>")

    matches = []
    for line_idx, line in enumerate(lines):
        line_patterns = [
            (text, rule_idx)
            for rule_idx, patterns in enumerate(patterns_by_rule)
            for i, text in patterns
            if i == line_idx
        ]
        matches.append(_match_rules_in_line(line, line_patterns))
    return sort_array(array_distinct(concat(*matches)))


def _match_rules_in_line(line: Column, patterns: Sequence[tuple[str, int]]) -> Column:
    """Return the rule index of each pattern found in the line.

    Every substring with the same byte length as a pattern is looked up by hash.
    """
    entries = [(text, {"text": text, "rule": rule_idx}) for text, rule_idx in patterns]
    pattern_lengths = typed_literal(
        sorted({len(text.encode()) for text, _ in patterns}), "array<int>"
    )

    def find_matches(line_bytes: Column) -> Column:
        def match_substring(substring: Column) -> Column:
            bucket = lookup_hash_bucket(
                substring, entries, "struct<text: string, rule: int>"
            )
            return F.filter(
                bucket, lambda entry: entry["text"].cast("binary") == substring
            )["rule"]

        def find_matches_of_length(length: Column) -> Column:
            starts = sequence(lit(1), F.length(line_bytes) - length + 1)
            return flatten(
                transform(
                    starts,
                    lambda start: match_substring(line_bytes.substr(start, length)),
                )
            )

        valid_lengths = F.filter(
            pattern_lengths, lambda length: length <= F.length(line_bytes)
        )
        return flatten(transform(valid_lengths, find_matches_of_length))

    # Cast to binary: byte offsets allow random access, while character offsets require a scan
    # from the start of the string.
    return transform(array(line.cast("binary")), find_matches)[0]


def classify_by_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each address by its text as missing, matched by a rule or outside the province."""
    register = Register.of(spark, source)
    classified_df = classify_addresses(register.addresses, register.address_rules)
    return classified_df.select(
        "pmi_id", DATE_ADDED_COLUMN, "route", "rule_id", *PLACE_COLUMNS
    )
