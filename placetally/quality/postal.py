"""Accuracy checks for the postal code fallback and coverage checks for the postal map."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    rtrim,
    size,
    when,
    zeroifnull,
)

from placetally.functions.columns import sum_where
from placetally.functions.text import match_key
from placetally.operators.ranking import first_per_key
from placetally.operators.totals import count_by, share_within
from placetally.plans.history import get_people_with_address
from placetally.plans.location import (
    candidate_places,
    build_location_evidence,
    needs_fallback,
    flatten_location,
    join_location_lookups,
)
from placetally.plans.places import PLACE_COLUMNS, look_up_postal_code, placed_geocodes
from placetally.settings import REPORTING_DATE, UNKNOWN_SUBDISTRICT
from placetally.sources.register import Register, Source


def find_problem_postal_codes(evidence: DataFrame, register: Register) -> DataFrame:
    """Count people who need the fallback for each unmapped, unusable or ambiguous postal code."""
    fallback_rows = flatten_location(evidence).filter(
        needs_fallback() & col("postal_code").isNotNull()
    )
    counts = count_by(
        fallback_rows, [match_key("postal_code").alias("postal_code")], "children"
    )
    subdistrict_count = size("map_places").cast("bigint")
    problem = (
        when(col("map_rows") == 0, "unmapped")
        .when(subdistrict_count == 0, "unusable")
        .otherwise("ambiguous")
    )
    return (
        look_up_postal_code(counts, register)
        .filter(subdistrict_count != 1)
        .withColumns({"problem": problem, "subdistricts": subdistrict_count})
        .select("postal_code", "problem", "children", "map_rows", "subdistricts")
    )


def build_confusion_matrix(people: DataFrame, register: Register) -> DataFrame:
    """Count geocoded people by geocoded subdistrict and postal code subdistrict."""
    geocoded = join_location_lookups(people, register).filter(
        col("subdistrict").isNotNull()
    )
    mapped = coalesce("mapped.subdistrict", lit(UNKNOWN_SUBDISTRICT))
    keys = [
        col("subdistrict").alias("geocode_subdistrict"),
        mapped.alias("postal_subdistrict"),
    ]
    return count_by(geocoded, keys).withColumns(
        {
            "share": share_within(["geocode_subdistrict"]),
            "agrees": col("geocode_subdistrict") == col("postal_subdistrict"),
        }
    )


def infer_postal_code_places(geocodes: DataFrame, register: Register) -> DataFrame:
    """Find the most frequent geocoded place per postal code and compare it with the postal map.

    Each person is counted once per postal code and place.
    """
    person_places = (
        placed_geocodes(geocodes.filter(rtrim("postal_code") != ""), register)
        .select("pmi_id", match_key("postal_code").alias("postal_code"), *PLACE_COLUMNS)
        .distinct()
    )
    place_counts = count_by(
        person_places, ["postal_code", *PLACE_COLUMNS], "votes"
    ).withColumn("share", share_within(["postal_code"], "votes"))
    top_places = first_per_key(
        place_counts, ["postal_code"], [desc("votes"), "subdistrict"]
    )
    status = (
        when(col("map_rows") == 0, "new")
        .when(array_contains("map_places.subdistrict", col("subdistrict")), "confirmed")
        .otherwise("contradicted")
    )
    return look_up_postal_code(top_places, register).select(
        *top_places.columns, status.alias("status")
    )


def apportion_among_candidates(evidence: DataFrame, register: Register) -> DataFrame:
    """Compare each official place's reported count with an even split across candidate places."""
    # Pre-aggregate by candidate array so that only the few distinct arrays are exploded.
    counts = count_by(
        join_location_lookups(evidence, register), [candidate_places().alias("places")]
    )
    rank_window = Window.partitionBy("places").orderBy(desc("district"), "subdistrict")
    ranked = counts.select("places", "people", inline("places")).select(
        *PLACE_COLUMNS,
        "people",
        size("places").alias("candidates"),
        row_number().over(rank_window).alias("preference"),
    )
    return (
        ranked.unionByName(
            register.places.select(*PLACE_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*PLACE_COLUMNS)
        .agg(
            sum_where(col("preference") == 1, "people").alias("reported_people"),
            zeroifnull(F.sum(col("people") / col("candidates"))).alias("shared_people"),
            sum_where(col("candidates") > 1, "people").alias("ambiguous_people"),
        )
    )


def postal_code_gaps(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Find unmapped, unusable or ambiguous postal codes and count the affected children."""
    register = Register.of(spark, source)
    return find_problem_postal_codes(
        build_location_evidence(register, run_date), register
    )


def geocode_postal_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the postal fallback with the geocoder for people with an address and a geocode."""
    register = Register.of(spark, source)
    return build_confusion_matrix(get_people_with_address(register), register)


def postal_map_from_geocodes(spark: SparkSession, source: Source) -> DataFrame:
    """Derive a postal map from geocodes and compare it with the official one."""
    register = Register.of(spark, source)
    return infer_postal_code_places(register.geocodes, register)


def postal_share_allocation(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Measure the bias from assigning each ambiguous postal code to a single subdistrict."""
    register = Register.of(spark, source)
    return apportion_among_candidates(
        build_location_evidence(register, run_date), register
    )
