"""Resolve conflicting location sources to exactly one place per person.

A person's candidates are the place from their latest geocode and, if that has no district, every
place in the postal map for their postal code. Candidates are ranked by official district
descending, then subdistrict and suburb ascending, with nulls last.

``resolve_locations`` pre-aggregates the postal map to select the top candidate without enumerating
them all. ``list_candidates`` and ``choose_candidate`` produce the same result in two steps whose
output can be persisted and inspected.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.text import match_key
from placetally.operators.joins import lookup_join
from placetally.operators.ranking import first_per_key
from placetally.operators.rows import update_where
from placetally.plans.cohort import MEMBER_COLUMNS, select_cohort
from placetally.plans.history import ADDRESSES, GEOCODES, join_per_person
from placetally.plans.places import PLACE_COLUMNS, conform_places, look_up_postal_code
from placetally.plans.rules import assign_routes
from placetally.settings import CHILDREN, REPORTING_DATE, AgeRange
from placetally.sources.register import Register, Source

LOCALITY_COLUMNS = ("suburb", *PLACE_COLUMNS)
CANDIDATE_COLUMNS = (
    *MEMBER_COLUMNS,
    *ADDRESS_LINE_COLUMNS,
    "postal_code",
    "suburb_id",
    *LOCALITY_COLUMNS,
)
RESOLVED = (*MEMBER_COLUMNS, "postal_code", *LOCALITY_COLUMNS)
ASSIGNED_COLUMNS = (*MEMBER_COLUMNS, *PLACE_COLUMNS, "route")


def build_location_evidence(
    register: Register, run_date: date | None = None, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Join each cohort member to their latest ``address`` and ``geocode``."""
    return join_per_person(
        select_cohort(register, run_date, ages),
        ADDRESSES.per_person(register.addresses),
        GEOCODES.per_person(register.geocodes),
    )


def flatten_location(evidence_df: DataFrame) -> DataFrame:
    """Flatten the ``address`` and ``geocode`` structs, preferring the address's postal code."""
    return evidence_df.selectExpr(
        "*",
        *(f"address.{line}" for line in ADDRESS_LINE_COLUMNS),
        "coalesce(address.postal_code, geocode.postal_code) AS postal_code",
        *(f"geocode.{name}" for name in ("suburb_id", *LOCALITY_COLUMNS)),
    )


def needs_fallback() -> Column:
    """Return a predicate for rows that fall back to the postal map.

    Any non-null geocoded district, even an invalid one, disables the fallback.
    """
    return isnull("geocode.district")


def join_location_lookups(evidence_df: DataFrame, register: Register) -> DataFrame:
    """Add the geocode's official place and the postal map summary, keeping one row per person."""
    return look_up_postal_code(
        conform_places(flatten_location(evidence_df), register), register
    )


def candidate_places() -> Column:
    """Return the distinct official candidate places for a ``join_location_lookups`` row."""
    geocoded_places = when(
        col("district").isNotNull(), array(struct(*PLACE_COLUMNS))
    ).otherwise(array())
    return when(needs_fallback(), array_union(geocoded_places, "map_places")).otherwise(
        geocoded_places
    )


def resolve_locations(evidence_df: DataFrame, register: Register) -> DataFrame:
    """Add each person's top-ranked suburb and official place, or nulls. Requires no shuffle."""
    mapped_cols = {name: col(f"mapped.{name}") for name in LOCALITY_COLUMNS}
    map_is_preferred = expr("""
        CASE WHEN mapped.district IS DISTINCT FROM district
             THEN mapped.district = greatest(mapped.district, district)
             WHEN mapped.subdistrict <> subdistrict THEN mapped.subdistrict < subdistrict
             ELSE mapped.suburb = least(mapped.suburb, suburb) END
    """)
    joined_df = join_location_lookups(evidence_df, register)
    return update_where(joined_df, needs_fallback() & map_is_preferred, mapped_cols)


def place(evidence_df: DataFrame, register: Register) -> DataFrame:
    """Assign everyone a place with ``resolve_locations``, falling back to ``assign_routes``."""
    return assign_routes(
        resolve_locations(evidence_df, register), register.address_rules
    )


def assign_cohort_places(
    register: Register, run_date: date | None = None, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Return one row per cohort member with ``ASSIGNED_COLUMNS`` and the supporting source data.

    Each source is scanned once and shuffled at most once, by person. Spark prunes any columns
    the caller does not use.
    """
    return place(build_location_evidence(register, run_date, ages), register)


def list_candidates(evidence_df: DataFrame, register: Register) -> DataFrame:
    """Return each person's distinct candidate locations, with raw place names.

    A person who needs the fallback but has an unmatched postal code gets an empty candidate.
    """
    postal_lookup_df = register.postal_map.select(
        match_key("postal_code").alias("code"), struct(*LOCALITY_COLUMNS).alias("offer")
    ).distinct()
    from_map_flags = when(needs_fallback(), lit([False, True])).otherwise(lit([False]))
    from_map = col("from_map")
    exploded_df = (
        flatten_location(evidence_df)
        .select(*CANDIDATE_COLUMNS, explode(from_map_flags).alias("from_map"))
        .withColumn("code", when(from_map, match_key("postal_code")))
    )
    mapped_cols = {name: col(f"offer.{name}") for name in LOCALITY_COLUMNS}
    # The lookup is already deduplicated, so a match can only duplicate the person's geocode row.
    duplicates_geocode = struct(*mapped_cols.values()) == struct(*LOCALITY_COLUMNS)
    joined_df = lookup_join(
        exploded_df, postal_lookup_df, ["code"], sized_by=register.postal_map
    )
    deduplicated_df = joined_df.filter(~(from_map & duplicates_geocode))
    return update_where(deduplicated_df, from_map, mapped_cols).select(
        *CANDIDATE_COLUMNS
    )


def choose_candidate(candidates_df: DataFrame, register: Register) -> DataFrame:
    """Conform candidates to the official hierarchy and keep the top-ranked one per person."""
    sort_order = [
        desc_nulls_last("district"),
        asc_nulls_last("subdistrict"),
        asc_nulls_last("suburb"),
    ]
    return first_per_key(
        conform_places(candidates_df, register), ["pmi_id"], sort_order
    )


def location_candidates(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return all candidate locations for each child."""
    register = Register.of(spark, source)
    return list_candidates(build_location_evidence(register, run_date), register)


def resolve_location(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Resolve each child's official place from their geocode or postal code, where possible."""
    register = Register.of(spark, source)
    return resolve_locations(
        build_location_evidence(register, run_date), register
    ).select(*RESOLVED)


def assign_location(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return each child's reporting place and the ``route`` used to assign it."""
    return assign_cohort_places(Register.of(spark, source), run_date).select(
        *ASSIGNED_COLUMNS
    )
