"""Short-term child population projections by place, for service planning."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    map_from_entries,
    struct,
    try_divide,
    zeroifnull,
)

from placetally.functions.columns import typed_literal
from placetally.functions.dates import resolve_run_date
from placetally.operators.totals import count_by
from placetally.plans.location import assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.reports.vital import death_rates, build_life_spans
from placetally.settings import CHILDREN, REPORTING_DATE
from placetally.sources.register import Register, Source

DAYS_PER_YEAR = 365.25


def yearly_hazards(rates: DataFrame) -> dict[int, float]:
    """Return deaths per person-year by age, pooled over the calendar years of ``death_rates``."""
    hazard = try_divide(DAYS_PER_YEAR * F.sum("deaths"), F.sum("person_days"))
    return dict(rates.groupBy("age_years").agg(zeroifnull(hazard)).collect())


def project_population(
    placements: DataFrame,
    hazards: Mapping[int, float],
    base_year: int,
    years_ahead: int,
) -> DataFrame:
    """Project the expected ``people`` count per place, year and age, including zeros.

    Assumes no migration and a constant number of newborns each year. Each birth cohort is reduced
    by the cumulative mortality hazard of the ages it passes through.
    """
    survival_rows = []
    for year_offset in range(years_ahead + 1):
        for age in range(CHILDREN.oldest + 1):
            start_age = max(age - year_offset, 0)
            survival = math.exp(
                -sum(hazards.get(prior_age, 0.0) for prior_age in range(start_age, age))
            )
            survival_rows.append(
                {
                    "year": base_year + year_offset,
                    "age": age,
                    "start": start_age,
                    "share": survival,
                }
            )
    base_counts = map_from_entries(collect_list(struct("age_years", "people")))
    survival_grid = typed_literal(
        survival_rows, "array<struct<year: int, age: int, start: int, share: double>>"
    )
    return (
        count_by(placements, [*PLACE_COLUMNS, "age_years"])
        .groupBy(*PLACE_COLUMNS)
        .agg(base_counts.alias("now"))
        .select("*", inline(survival_grid))
        .select(
            *PLACE_COLUMNS,
            col("year").alias("projection_year"),
            col("age").alias("age_years"),
            (zeroifnull(col("now")[col("start")]) * col("share")).alias("people"),
        )
    )


def child_population_projection(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    years_ahead: int = 5,
    years_observed: int = 5,
) -> DataFrame:
    """Project each subdistrict's child population by age, using death rates from the register."""
    register = Register.of(spark, source)
    year = resolve_run_date(run_date).year
    hazards = yearly_hazards(
        death_rates(build_life_spans(register), year - years_observed, year - 1)
    )
    return project_population(
        assign_cohort_places(register, run_date), hazards, year, years_ahead
    )
