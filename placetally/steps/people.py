"""Steps that derive the cohort from the register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from placetally.functions.dates import (
    add_years,
    age_in_years,
    resolve_run_date,
    year_diff,
)
from placetally.functions.sex import recode_sex
from placetally.operators.joins import lookup_join, salted_join
from placetally.operators.ranking import number_rows
from placetally.operators.rows import union_all
from placetally.operators.totals import count_by
from placetally.plans.cohort import MEMBER_COLUMNS, living_cohort, filter_by_age
from placetally.reports.population import AGE_BANDS
from placetally.settings import REPORTING_DATE
from placetally.sources.folders import materialize, output_folder
from placetally.sources.lists import inline_table
from placetally.sources.register import Register, Source
from placetally.sources.sinks import overwrite_table


def read_source_table(
    spark: SparkSession, source: Source, *, name: str = "addresses"
) -> DataFrame:
    """Read a register table with its declared schema."""
    return Register.of(spark, source).table(name)


def register_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw person columns, aliased to distinguish them from derived columns."""
    return Register.of(spark, source).persons.select(
        "pmi_id",
        col("sex").alias("recorded_sex"),
        col("date_of_birth").alias("recorded_birth"),
        lit("register").alias("source"),
    )


def born_by_run_date(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Add the run date to each person and flag whether they were born on or before it."""
    run_date_col = lit(resolve_run_date(run_date))
    return Register.of(spark, source).persons.select(
        "pmi_id",
        "date_of_birth",
        run_date_col.alias("run_date"),
        (col("date_of_birth") <= run_date_col).alias("is_born"),
    )


def ages_reached_in_run_year(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the age each person reaches in the run's calendar year, ignoring month and day."""
    persons = born_by_run_date(spark, source, run_date=run_date)
    age_reached = year_diff("date_of_birth", "run_date")
    return persons.select("pmi_id", "date_of_birth", age_reached.alias("age_reached"))


def birthdays_in_run_year(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return each person's birthday in the run's calendar year."""
    persons = ages_reached_in_run_year(spark, source, run_date=run_date)
    return persons.withColumn(
        "birthday", add_years("date_of_birth", col("age_reached"))
    )


def completed_ages(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return each person's age in completed years on the run date and, if deceased, at death."""
    return Register.of(spark, source).persons.select(
        "pmi_id",
        age_in_years("date_of_birth", lit(resolve_run_date(run_date))).alias(
            "age_years"
        ),
        age_in_years("date_of_birth", "date_of_death").alias("age_at_death"),
    )


def persons_of_child_age(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return persons aged 0 to 18 on the run date, before excluding the deceased."""
    persons = Register.of(spark, source).persons
    return filter_by_age(persons, run_date).select(*MEMBER_COLUMNS, "date_of_death")


def sex_code_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count persons by raw sex code and the report code it maps to."""
    persons = Register.of(spark, source).persons
    return count_by(
        persons, [col("sex").alias("recorded_sex"), recode_sex("sex").alias("sex")]
    )


def persons_with_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Left join persons to death notices (one row per notice), filling missing death dates."""
    register = Register.of(spark, source)
    notices = register.mortality.dropna(subset="pmi_id").toDF(
        "pmi_id", "notified_death"
    )
    matched_df = salted_join(notices, register.persons, ["pmi_id"]).withColumn(
        "date_of_death", coalesce("date_of_death", "notified_death")
    )
    unmatched_df = register.persons.join(
        notices.select("pmi_id").distinct(), "pmi_id", "left_anti"
    )
    return union_all(unmatched_df, matched_df.drop("notified_death"))


def children_by_age(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Sort the cohort by ascending age and assign each child a row number."""
    cohort = living_cohort(spark, source, run_date=run_date)
    return number_rows(cohort, ["age_years", "pmi_id"], "position")


def stored_cohort(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the cohort table with the cohort for the run date."""
    cohort = living_cohort(spark, source, run_date=run_date)
    return overwrite_table(cohort, output_folder(spark, out_dir, "cohort"))


def cohort_view_summary(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    view: str = "cohort_stage",
) -> DataFrame:
    """Materialize the cohort, register it as a temporary view and count it by sex and age."""
    materialize(
        living_cohort(spark, source, run_date=run_date)
    ).createOrReplaceTempView(view)
    return count_by(spark.table(view), ["sex", "age_years"])


def count_children_by_age_band(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Count the cohort by sex and planning age band, joined from an inline lookup table."""
    band_rows = [
        (age, band)
        for band, (low, high) in AGE_BANDS.items()
        for age in range(low, high + 1)
    ]
    bands_df = inline_table(spark, band_rows, "age_years int, age_band string")
    cohort = living_cohort(spark, source, run_date=run_date)
    return count_by(lookup_join(cohort, bands_df, ["age_years"]), ["age_band", "sex"])
