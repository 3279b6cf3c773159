"""Diagnostics and suggestions for maintaining name fixes and address rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    levenshtein,
    lower,
    posexplode,
    sequence,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from placetally.functions.addresses import has_placeholder
from placetally.functions.columns import sum_where
from placetally.operators.joins import lookup_join
from placetally.operators.totals import count_by
from placetally.plans.history import get_people_with_address
from placetally.plans.location import flatten_location, assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS, conform_places, spelling
from placetally.plans.rules import with_matching_rules
from placetally.settings import REPORTING_DATE, Route
from placetally.sources.register import Register, Source

# Thresholds for proposing a phrase as a rule, measured on children with a resolved place.
MIN_RULE_SUPPORT = 3
MIN_RULE_CONFIDENCE = 0.8


def find_unmatched_spellings(geocodes: DataFrame, register: Register) -> DataFrame:
    """Count rows and people for each cleaned subdistrict spelling that matches no official name."""
    official_names = register.places.select(lower("subdistrict").alias("spelling"))
    cleaned_names = geocodes.select(
        "pmi_id",
        spelling("subdistrict", "subdistrict", register.name_fixes).alias("spelling"),
    )
    return (
        lookup_join(cleaned_names, official_names, ["spelling"], "left_anti")
        .groupBy("spelling")
        .agg(count("*").alias("row_count"), count_distinct("pmi_id").alias("people"))
        .filter(col("spelling") != "")
    )


def suggest_names(spellings: DataFrame, places: DataFrame, max_edits: int) -> DataFrame:
    """Add the closest official name within ``max_edits`` edits, breaking ties by ``row_id``.

    Each edit changes the length by at most one, so length is used as a blocking key to compare
    spellings only with names of similar length.
    """
    length = F.length(lower("subdistrict"))
    official_names = places.select(
        "row_id",
        col("subdistrict").alias("suggestion"),
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
    )
    edit_distance = levenshtein("spelling", lower("suggestion"))
    candidate = struct(edit_distance.alias("edit_distance"), "row_id", "suggestion")
    spellings_with_length = spellings.withColumn("length", F.length("spelling"))
    return (
        lookup_join(spellings_with_length, official_names, ["length"], sized_by=places)
        .groupBy(*spellings.columns)
        .agg(F.min(when(edit_distance <= max_edits, candidate)).alias("nearest"))
        .select(*spellings.columns, "nearest.suggestion", "nearest.edit_distance")
    )


def score_rules(people: DataFrame, register: Register) -> DataFrame:
    """Compute each rule's match counts by outcome and its agreement rate with the geocoder."""
    rules = register.table("address_rules").select(
        "rule_id", col("subdistrict").alias("claimed")
    )
    addresses = conform_places(flatten_location(people), register)
    matches = with_matching_rules(addresses, register.address_rules).select(
        col("subdistrict").alias("geocoded"),
        has_placeholder().alias("is_blocked"),
        posexplode("rule_ids").alias("precedence", "rule_id"),
    )
    is_blocked = col("is_blocked")
    is_selected = ~is_blocked & (col("precedence") == 0)
    checked_count = sum_where(is_selected & col("geocoded").isNotNull(), "people")
    confirmed_count = sum_where(
        is_selected & (col("geocoded") == col("claimed")), "people"
    )
    return (
        rules.join(count_by(matches, matches.columns), "rule_id", "left")
        .groupBy("rule_id")
        .agg(
            zeroifnull(F.sum("people")).alias("matched"),
            sum_where(is_blocked, "people").alias("blocked"),
            sum_where(is_selected, "people").alias("won"),
            sum_where(~is_blocked & ~is_selected, "people").alias("shadowed"),
            checked_count.alias("checked"),
            try_divide(confirmed_count, checked_count).alias("confirmed_share"),
        )
    )


def mine_rules(
    placements: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine candidate rules from the suburb lines of people labelled outside the province.

    A phrase qualifies if it meets the support and confidence thresholds among resolved records.
    """
    phrase = lower(trim("address_line3"))
    is_resolved, is_outside = (
        col("route") == route for route in (Route.RESOLVED, Route.OUTSIDE)
    )
    counts = count_by(
        placements.filter(phrase != ""),
        [phrase.alias("phrase"), "route", *PLACE_COLUMNS],
    )
    phrase_stats = counts.groupBy("phrase").agg(
        F.max(when(is_resolved, struct("people", *PLACE_COLUMNS))).alias("commonest"),
        sum_where(is_outside, "people").alias("outside_people"),
        sum_where(is_resolved, "people").alias("resolved_people"),
    )
    return phrase_stats.select(
        "phrase",
        *(f"commonest.{level}" for level in PLACE_COLUMNS),
        "outside_people",
        "resolved_people",
        try_divide("commonest.people", "resolved_people").alias("confidence"),
    ).filter(
        (col("outside_people") > 0)
        & (col("resolved_people") >= min_support)
        & (col("confidence") >= min_confidence)
    )


def place_name_suggestions(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """List spellings not found in the place hierarchy, with suggested official names."""
    register = Register.of(spark, source)
    unmatched = find_unmatched_spellings(register.geocodes, register)
    return suggest_names(unmatched, register.places, max_edits)


def rule_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often each address rule is matched, selected, shadowed and confirmed."""
    register = Register.of(spark, source)
    return score_rules(get_people_with_address(register), register)


def rule_candidates(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    min_support: int = MIN_RULE_SUPPORT,
    min_confidence: float = MIN_RULE_CONFIDENCE,
) -> DataFrame:
    """Propose address rules that would assign in-province places to children labelled outside."""
    placements = assign_cohort_places(Register.of(spark, source), run_date)
    return mine_rules(placements, min_support, min_confidence)
