"""Select the reporting cohort: living people within an age range."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from placetally.functions.dates import (
    add_years,
    age_in_years,
    latest_birth_date_for_age,
    resolve_run_date,
)
from placetally.functions.sex import recode_sex
from placetally.settings import CHILDREN, REPORTING_DATE, AgeRange
from placetally.sources.register import Register, Source

MEMBER_COLUMNS = ("pmi_id", "sex", "age_years")


def with_age_and_sex(persons_df: DataFrame, as_of_date: Column) -> DataFrame:
    """Recode ``sex`` and add ``age_years`` as of the given date."""
    return persons_df.withColumns(
        {
            "sex": recode_sex("sex"),
            "age_years": age_in_years("date_of_birth", as_of_date),
        }
    )


def is_in_age_range_during(start_date: date, end_date: date, ages: AgeRange) -> Column:
    """Return a predicate for people in the age range on any day between the dates, inclusive.

    Filters on birth date rather than computed age to allow predicate pushdown.
    """
    birth_date = col("date_of_birth")
    meets_min_age = birth_date <= latest_birth_date_for_age(ages.youngest, end_date)
    if ages.oldest is None:
        return meets_min_age
    return meets_min_age & (
        birth_date > latest_birth_date_for_age(ages.oldest + 1, start_date)
    )


def filter_by_age(
    persons_df: DataFrame, run_date: date | None, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Return people in the age range on the run date, including the deceased."""
    as_of_date = resolve_run_date(run_date)
    return with_age_and_sex(
        persons_df.filter(is_in_age_range_during(as_of_date, as_of_date, ages)),
        lit(as_of_date),
    )


def summarise_death_notices(mortality_df: DataFrame) -> DataFrame:
    """Aggregate death notices per ID: count, first and last date, and whether any is undated."""
    return (
        mortality_df.filter("pmi_id IS NOT NULL")
        .groupBy("pmi_id")
        .agg(
            count("*").alias("notices"),
            F.min("date_of_death").alias("first_date"),
            F.max("date_of_death").alias("last_date"),
            bool_or(isnull("date_of_death")).alias("any_undated"),
        )
    )


def select_cohort(
    register: Register, run_date: date | None = None, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Return ``MEMBER_COLUMNS`` and ``date_of_birth`` for living people in the age range.

    Any death date in the register excludes a person, even a future one. Death notices exclude a
    person only if all of them are dated; an undated notice leaves the death unconfirmed.
    """
    confirmed_deaths_df = summarise_death_notices(register.mortality).filter(
        "NOT any_undated"
    )
    return (
        filter_by_age(register.persons.filter("date_of_death IS NULL"), run_date, ages)
        .join(confirmed_deaths_df.hint("merge"), "pmi_id", "left_anti")
        .select(*MEMBER_COLUMNS, "date_of_birth")
    )


def living_cohort(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return living children with their recoded sex and age."""
    return select_cohort(Register.of(spark, source), run_date).select(*MEMBER_COLUMNS)


def age_and_sex_decode(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the recoded sex, age and next birthday of every person in the register."""
    persons_df = Register.of(spark, source).persons
    age = col("age_years")
    next_birthday = when(age >= 0, add_years("date_of_birth", age + 1))
    return with_age_and_sex(persons_df, lit(resolve_run_date(run_date))).select(
        *MEMBER_COLUMNS, next_birthday.alias("next_birthday")
    )
