"""Rule-based detection of children who are likely registered more than once."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from placetally.functions.addresses import HOME_KEY_COLUMNS
from placetally.linkage.homes import homes_given
from placetally.operators.graph import connected_components, link_by_shared_key
from placetally.operators.joins import salted_join
from placetally.operators.skew import HotKeys
from placetally.plans.cohort import select_cohort
from placetally.plans.location import assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.settings import KNOWN_SEXES, REPORTING_DATE
from placetally.sources.folders import materialize
from placetally.sources.register import Register, Source


def possible_sexes() -> Column:
    """Return an array of the recorded sex, or both if unknown. Overlapping arrays are compatible."""
    sex = col("sex")
    return when(sex.isin(*KNOWN_SEXES), array(sex)).otherwise(lit(list(KNOWN_SEXES)))


def find_duplicate_groups(cohort: DataFrame, addresses: DataFrame) -> DataFrame:
    """Group records transitively linked by the same birth date, a shared home and compatible sex."""
    hot_keys = HotKeys.measure(addresses, ["pmi_id"])
    people = cohort.select("pmi_id", "sex", "date_of_birth")
    residents = salted_join(homes_given(addresses), people, ["pmi_id"], hot=hot_keys)
    match_keys = ["date_of_birth", *HOME_KEY_COLUMNS, "sex"]
    candidates = residents.withColumn("sex", explode(possible_sexes())).select(
        "pmi_id", *match_keys
    )
    groups = connected_components(
        link_by_shared_key(materialize(candidates), "pmi_id", match_keys)
    )
    return groups.toDF("pmi_id", "survivor_id", "group_size")


def count_deduplicated(cohort_places: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return raw and deduplicated counts per place, counting each group at its survivor's place."""
    people = materialize(
        cohort_places.select("pmi_id", "sex", "date_of_birth", *PLACE_COLUMNS)
    )
    duplicate_count = count_if(col("survivor_id") != col("pmi_id"))
    return (
        people.join(find_duplicate_groups(people, addresses), "pmi_id", "left")
        .groupBy(*PLACE_COLUMNS)
        .agg(
            count("*").alias("registered"),
            duplicate_count.alias("surplus"),
            (count("*") - duplicate_count).alias("people"),
        )
    )


def duplicate_registrations(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Group likely duplicate child registrations and select one survivor id per group."""
    register = Register.of(spark, source)
    return find_duplicate_groups(select_cohort(register, run_date), register.addresses)


def deduplicated_counts(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Report how much duplicate registrations inflate each subdistrict's child count."""
    register = Register.of(spark, source)
    return count_deduplicated(
        assign_cohort_places(register, run_date), register.addresses
    )
