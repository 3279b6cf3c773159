"""Steps that assign one place to each child in the cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.columns import all_null
from placetally.functions.text import match_key
from placetally.operators.joins import lookup_join, salted_join
from placetally.operators.rows import split, union_all
from placetally.plans.cohort import MEMBER_COLUMNS, select_cohort
from placetally.plans.history import ADDRESSES
from placetally.plans.location import (
    CANDIDATE_COLUMNS,
    LOCALITY_COLUMNS,
    choose_candidate,
    build_location_evidence,
    list_candidates,
    needs_fallback,
    flatten_location,
    assign_cohort_places,
    resolve_locations,
    resolve_location,
)
from placetally.plans.places import PLACE_COLUMNS
from placetally.settings import REPORTING_DATE, Route
from placetally.sources.folders import materialize
from placetally.sources.register import Register, Source


def addresses_of_children(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Filter the address history to cohort members."""
    register = Register.of(spark, source)
    return salted_join(
        register.addresses, select_cohort(register, run_date), ["pmi_id"], "left_semi"
    )


def children_without_address(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return children who have no active address with a postal code."""
    register = Register.of(spark, source)
    ids_with_address = ADDRESSES.usable(register.addresses).select("pmi_id").distinct()
    return (
        select_cohort(register, run_date)
        .join(ids_with_address, "pmi_id", "left_anti")
        .select(*MEMBER_COLUMNS)
    )


def children_own_locations(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return each child's latest address lines and latest geocoded place names."""
    evidence = build_location_evidence(Register.of(spark, source), run_date)
    return flatten_location(evidence).select(*CANDIDATE_COLUMNS)


def children_postal_codes(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return each child's address and geocode postal codes, along with the one selected."""
    return flatten_location(
        build_location_evidence(Register.of(spark, source), run_date)
    ).select(
        "pmi_id",
        col("address.postal_code").alias("address_code"),
        col("geocode.postal_code").alias("geocode_code"),
        "postal_code",
    )


def postal_map_offers(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return all postal map candidates for children without a geocoded district."""
    register = Register.of(spark, source)
    join_key = match_key("postal_code").alias("code")
    fallback_df = flatten_location(build_location_evidence(register, run_date)).filter(
        needs_fallback()
    )
    lookup_df = register.postal_map.select(join_key, *LOCALITY_COLUMNS)
    return lookup_join(
        fallback_df.select("pmi_id", "postal_code", join_key), lookup_df, ["code"]
    ).drop("code")


def preferred_candidates(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the full row of each child's top-ranked location candidate."""
    register = Register.of(spark, source)
    candidates = list_candidates(build_location_evidence(register, run_date), register)
    return choose_candidate(candidates, register).select(*CANDIDATE_COLUMNS)


def resolved_and_unresolved(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Label each child as resolved if they have an official place, and unresolved otherwise."""
    locations_df = materialize(
        resolve_location(spark, source, run_date=run_date).select(
            "pmi_id", *PLACE_COLUMNS
        )
    )
    resolved_df, unresolved_df = split(
        locations_df, isnotnull("district") & isnotnull("subdistrict")
    )
    return union_all(
        resolved_df.withColumn("side", lit("resolved")),
        unresolved_df.withColumn("side", lit("unresolved")),
    )


def children_without_trace(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return children whose address lines, postal code and place columns are all null."""
    register = Register.of(spark, source)
    locations_df = resolve_locations(
        build_location_evidence(register, run_date), register
    )
    return locations_df.filter(
        all_null([*ADDRESS_LINE_COLUMNS, "postal_code", *PLACE_COLUMNS])
    ).select(*MEMBER_COLUMNS)


def children_of_unknown_place(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return unresolved children with a missing or placeholder address, including its text."""
    return _filter_by_routes(Register.of(spark, source), run_date, Route.NO_ADDRESS)


def list_children_routed_to_rules(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return children evaluated by the address rules, with the matched place or outside label."""
    return _filter_by_routes(
        Register.of(spark, source), run_date, Route.RULE, Route.OUTSIDE
    )


def _filter_by_routes(
    register: Register, run_date: date | None, *routes: str
) -> DataFrame:
    filtered_df = assign_cohort_places(register, run_date).filter(
        col("route").isin(*routes)
    )
    return filtered_df.select(
        "pmi_id", *ADDRESS_LINE_COLUMNS, "postal_code", *PLACE_COLUMNS
    )
