"""Household aggregates and networks of people linked by shared homes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_if, desc, lit

from placetally.functions.addresses import (
    HOME_KEY_COLUMNS,
    has_home_key,
    home_key_columns,
)
from placetally.operators.graph import (
    connected_components,
    link_by_shared_key,
    find_nearest_source,
)
from placetally.operators.rows import split
from placetally.plans.cohort import select_cohort
from placetally.plans.history import ADDRESSES
from placetally.plans.location import assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.settings import REPORTING_DATE, Route
from placetally.sources.folders import materialize
from placetally.sources.register import Register, Source


def homes_given(addresses: DataFrame) -> DataFrame:
    """Return the person id and home key of every address row that has both."""
    valid_addresses = addresses.filter(col("pmi_id").isNotNull() & has_home_key())
    return valid_addresses.select("pmi_id", *home_key_columns())


def aggregate_households(cohort: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the counts and age range of cohort members per current home."""
    return (
        cohort.join(homes_given(ADDRESSES.latest(addresses)), "pmi_id")
        .groupBy(*HOME_KEY_COLUMNS)
        .agg(
            count("*").alias("children"),
            count_if(col("age_years") < 5).alias("under_five"),
            F.min("age_years").alias("youngest"),
            F.max("age_years").alias("oldest"),
        )
    )


def find_home_networks(addresses: DataFrame) -> DataFrame:
    """Label each person with the minimum id and size of their shared-home connected component."""
    components = connected_components(
        link_by_shared_key(homes_given(addresses), "pmi_id", HOME_KEY_COLUMNS)
    )
    person_ids = addresses.select("pmi_id").dropna().distinct()
    return person_ids.join(
        components.withColumnRenamed("node", "pmi_id"), "pmi_id", "left"
    ).select(
        "pmi_id",
        coalesce("component", "pmi_id").alias("network_id"),
        coalesce("size", lit(1)).alias("network_size"),
    )


def impute_places(cohort_places: DataFrame, addresses: DataFrame) -> DataFrame:
    """Impute each missing place from the nearest person with a place in the shared-home graph."""
    people = materialize(cohort_places.select("pmi_id", "route", *PLACE_COLUMNS))
    sources, unresolved = split(people, col("route").isin(Route.RESOLVED, Route.RULE))
    tie_breakers = [desc("district"), asc("subdistrict")]
    nearest = find_nearest_source(
        homes_given(addresses),
        "pmi_id",
        HOME_KEY_COLUMNS,
        sources.drop("route"),
        tie_breakers,
        unresolved,
    )
    imputed = unresolved.drop(*PLACE_COLUMNS).join(nearest, "pmi_id", "left")
    return imputed.select("pmi_id", "route", "hops", *PLACE_COLUMNS)


def children_per_home(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Group children by current home to identify crowded households and institutions."""
    register = Register.of(spark, source)
    return aggregate_households(select_cohort(register, run_date), register.addresses)


def shared_home_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Link people who ever reported the same home into networks for contact follow-up."""
    return find_home_networks(Register.of(spark, source).addresses)


def place_from_housemates(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Suggest a place for each child without one, based on children linked by shared homes."""
    register = Register.of(spark, source)
    return impute_places(assign_cohort_places(register, run_date), register.addresses)
