"""Vital statistics for children: births, deaths and mortality rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_date,
    sequence,
    struct,
    trunc,
)

from placetally.functions.columns import sum_where
from placetally.functions.dates import (
    add_years,
    age_in_years,
    as_date,
    in_age_range,
    resolve_run_date,
)
from placetally.operators.joins import salted_join
from placetally.operators.ranking import first_per_key
from placetally.operators.skew import HotKeys
from placetally.operators.totals import count_by
from placetally.plans.cohort import summarise_death_notices
from placetally.plans.places import PLACE_COLUMNS, sightings
from placetally.settings import (
    CHILDREN,
    HISTORY_START,
    REPORTING_DATE,
    UNKNOWN_DISTRICT,
    UNKNOWN_SUBDISTRICT,
    AgeRange,
)
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN

DAYS_PER_1000_YEARS = 365_250
PROMPT_PLACEMENT_DAYS = 90


def build_life_spans(register: Register) -> DataFrame:
    """Return each person's birth date (``born``) and death date (``died``), if any.

    The death date comes from the register, falling back to the first death notice. People with no
    birth date, or with a death date before it, are excluded.
    """
    life_spans = register.persons.join(
        summarise_death_notices(register.mortality), "pmi_id", "left"
    ).select(
        "pmi_id",
        col("date_of_birth").alias("born"),
        coalesce("date_of_death", "first_date").alias("died"),
    )
    return life_spans.filter("born IS NOT NULL AND (died IS NULL OR died >= born)")


def count_deaths_by_place(
    register: Register, end_date: date, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Count deaths by year and by the latest geocoded place as of the date of death."""
    deaths = (
        build_life_spans(register)
        .withColumn("age", age_in_years("born", "died"))
        .filter((col("died") <= end_date) & in_age_range("age", ages))
    )
    observations = _join_geocode_observations(deaths.select("pmi_id", "died"), register)
    valid_observations = observations.filter(as_date(DATE_ADDED_COLUMN) <= col("died"))
    latest = first_per_key(
        valid_observations,
        ["pmi_id"],
        [desc(DATE_ADDED_COLUMN), desc("district"), "subdistrict"],
    )
    return (
        deaths.join(latest.select("pmi_id", *PLACE_COLUMNS), "pmi_id", "left")
        .fillna({"district": UNKNOWN_DISTRICT, "subdistrict": UNKNOWN_SUBDISTRICT})
        .groupBy(F.year("died").alias("death_year"), *PLACE_COLUMNS)
        .agg(
            count("*").alias("deaths"), count_if(col("age") == 0).alias("infant_deaths")
        )
    )


def count_births_by_place(
    register: Register, start_date: date, end_date: date
) -> DataFrame:
    """Count births by month and first geocoded district, with the lag from birth to geocode."""
    births = register.persons.select("pmi_id", "date_of_birth").filter(
        col("date_of_birth").between(start_date, end_date)
    )
    lag_days = datediff(as_date(DATE_ADDED_COLUMN), "date_of_birth")
    valid_observations = (
        _join_geocode_observations(births, register)
        .filter(lag_days >= 0)
        .withColumn("wait", lag_days)
    )
    earliest = first_per_key(
        valid_observations, ["pmi_id"], [DATE_ADDED_COLUMN, desc("district")]
    )
    return (
        births.join(earliest.select("pmi_id", "district", "wait"), "pmi_id", "left")
        .fillna({"district": UNKNOWN_DISTRICT})
        .groupBy("district", trunc("date_of_birth", "month").alias("birth_month"))
        .agg(
            count("*").alias("births"),
            count_if(col("wait") <= PROMPT_PLACEMENT_DAYS).alias("placed_in_90_days"),
            avg("wait").alias("mean_days_to_place"),
        )
    )


def _join_geocode_observations(people: DataFrame, register: Register) -> DataFrame:
    hot_keys = HotKeys.measure(register.geocodes, ["pmi_id"])
    return salted_join(
        sightings(register.geocodes, register), people, ["pmi_id"], hot=hot_keys
    )


def death_rates(
    life_spans: DataFrame, first_year: int, last_year: int, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Compute person-days, deaths and deaths per 1,000 person-years by calendar year and age.

    People are pre-aggregated by birth and death date, so the number of rows exploded into years is
    bounded by the distinct date pairs rather than the size of the register.
    """
    born = col("born")
    died = col("died")
    year = col("calendar_year")
    entry_year = greatest(F.year(born) + ages.youngest, lit(first_year))
    exit_year = least(F.year(born) + lit(ages.oldest) + 1, F.year(died), lit(last_year))
    age_reached = year - F.year(born)
    birthday = add_years(born, age_reached)

    def build_interval(age: Column, start_date: Column, end_date: Column) -> Column:
        return struct(
            age.alias("age_years"),
            start_date.alias("first"),
            least(end_date, died).alias("last"),
        )

    exposure_intervals = array(
        build_interval(
            age_reached - 1, make_date(year, lit(1), lit(1)), date_sub(birthday, 1)
        ),
        build_interval(age_reached, birthday, make_date(year, lit(12), lit(31))),
    )
    exposure_days = datediff("last", "first") + 1
    return (
        count_by(life_spans.filter(entry_year <= exit_year), ["born", "died"])
        .withColumn("calendar_year", explode(sequence(entry_year, exit_year)))
        .select("calendar_year", "people", "died", inline(exposure_intervals))
        .filter(in_age_range("age_years", ages) & (exposure_days > 0))
        .groupBy("calendar_year", "age_years")
        .agg(
            F.sum(exposure_days * col("people")).alias("person_days"),
            sum_where(died == col("last"), "people").alias("deaths"),
        )
        .withColumn(
            "deaths_per_1000_years",
            col("deaths") * DAYS_PER_1000_YEARS / col("person_days"),
        )
    )


def deaths_by_place_at_death(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Count child deaths by year and last known place of residence."""
    return count_deaths_by_place(Register.of(spark, source), resolve_run_date(run_date))


def child_mortality_rates(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Compute child death rates by age for each full year, with person-time as the denominator."""
    life_spans = build_life_spans(Register.of(spark, source))
    return death_rates(
        life_spans, HISTORY_START.year, resolve_run_date(run_date).year - 1
    )


def births_by_first_place(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Count births by month and first known district, and report the time to first geocode."""
    register = Register.of(spark, source)
    return count_births_by_place(register, HISTORY_START, resolve_run_date(run_date))
