"""Cohort selection bias: exclusions, unrecorded deaths and birth date heaping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from placetally.functions.dates import age_in_years, in_age_range, resolve_run_date
from placetally.operators.totals import count_by, labelled_totals
from placetally.plans.cohort import (
    select_cohort,
    summarise_death_notices,
    with_age_and_sex,
)
from placetally.plans.history import join_per_person
from placetally.settings import CHILDREN, REPORTING_DATE, AgeRange
from placetally.sources.register import Register, Source

DAYS_PER_YEAR = 365.25


def count_exclusions(
    register: Register, run_date: date, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Count registered people by their first matching exclusion reason or inclusion outcome."""
    outcomes = {
        "no_birth_date": isnull("age_years"),
        "not_yet_born": col("age_years") < 0,
        "other_age": ~in_age_range("age_years", ages),
        "dead_by_register": isnotnull("date_of_death"),
        "dead_by_notice": ~col("any_undated"),
        "counted_despite_notice": col("any_undated"),
        "counted": lit(True),
    }
    first_match = coalesce(
        *(when(condition, name) for name, condition in outcomes.items())
    )
    people = join_per_person(
        register.persons, summarise_death_notices(register.mortality)
    )
    counts = count_by(
        with_age_and_sex(people, lit(run_date)), [first_match.alias("first")]
    )
    return labelled_totals(
        counts, {name: col("first") == name for name in outcomes}, "outcome"
    )


def estimate_missed_deaths(
    register: Register, as_of: date, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Count deaths per year in the register and death notices, and estimate those missed by both.

    Uses Chapman's capture-recapture estimator: less overlap between independent sources implies
    more unrecorded deaths. It underestimates if the sources tend to miss the same deaths.
    """
    in_register = isnotnull("date_of_death")
    in_notices = isnotnull("first_date")
    death_date = coalesce("date_of_death", "first_date")
    estimated_missed = col("register_only") / (col("in_both") + 1) * col("notice_only")
    return (
        join_per_person(register.persons, summarise_death_notices(register.mortality))
        .filter(
            (death_date <= as_of)
            & in_age_range(age_in_years("date_of_birth", death_date), ages)
        )
        .groupBy(year(death_date).alias("death_year"))
        .agg(
            count_if(in_register & in_notices).alias("in_both"),
            count_if(~in_notices).alias("register_only"),
            count_if(~in_register).alias("notice_only"),
        )
        .withColumn("estimated_missed", estimated_missed)
    )


def measure_birth_date_heaping(cohort: DataFrame) -> DataFrame:
    """Count 1 January births by age and compute their ratio to the expected daily count."""
    jan_1_births = count_if(dayofyear("date_of_birth") == 1)
    return cohort.groupBy("age_years").agg(
        count("*").alias("people"),
        jan_1_births.alias("born_1_january"),
        (jan_1_births * DAYS_PER_YEAR / count("*")).alias("times_expected"),
    )


def cohort_exclusions(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Summarise the whole register by cohort inclusion or exclusion reason."""
    return count_exclusions(Register.of(spark, source), resolve_run_date(run_date))


def missed_child_deaths(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Estimate child deaths missing from both sources, which inflate the reported counts."""
    return estimate_missed_deaths(
        Register.of(spark, source), resolve_run_date(run_date)
    )


def birth_date_heaping(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Show which ages are affected by clerks entering 1 January for unknown birth dates."""
    return measure_birth_date_heaping(
        select_cohort(Register.of(spark, source), run_date)
    )
