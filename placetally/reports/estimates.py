"""Population denominators, with people of unknown place or sex redistributed over known cells."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from placetally.functions.columns import sum_where
from placetally.functions.sex import sex_or_unknown
from placetally.plans.location import assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.plans.report import CELL_COLUMNS, count_cells
from placetally.reports.population import build_empty_cells
from placetally.settings import (
    CHILDREN,
    KNOWN_SEXES,
    OUTSIDE_PROVINCE,
    REPORTED_SEXES,
    REPORTING_DATE,
    UNKNOWN_DISTRICT,
    UNKNOWN_SEX,
    AgeRange,
)
from placetally.sources.register import Register, Source


def redistribute_unknowns(
    cells: DataFrame, places: DataFrame, iterations: int, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Return ``observed`` and ``estimated`` counts for every official place, known sex and age.

    Uses expectation maximisation (EM) for a partially classified contingency table. Starting from
    uniform estimates, each iteration allocates every person across the cells that match their known
    attributes, in proportion to the previous estimates. Ages are independent, so each age is one
    row with an array element per place, and the iterations run within that row without a shuffle.
    """
    by_place = (
        cells.filter(col("district") != OUTSIDE_PROVINCE)
        .unionByName(build_empty_cells(places, KNOWN_SEXES, ages))
        .groupBy("age_years", *PLACE_COLUMNS)
        .agg(
            *(
                sum_where(sex_or_unknown("sex") == sex, "people").alias(sex)
                for sex in REPORTED_SEXES
            )
        )
    )
    is_unplaced = col("district") == UNKNOWN_DISTRICT
    place_counts = when(~is_unplaced, struct(*PLACE_COLUMNS, *REPORTED_SEXES))
    unplaced_counts = [sum_where(is_unplaced, sex).alias(sex) for sex in REPORTED_SEXES]
    by_age = by_place.groupBy("age_years").agg(
        sort_array(collect_list(place_counts)).alias("placed"),
        struct(*unplaced_counts).alias("unplaced"),
    )
    fitted = aggregate(
        array_repeat(lit(0), iterations),
        transform("placed", lambda _: _build_struct_by_sex(lambda sex: lit(1.0))),
        lambda estimates, _: _run_em_step(estimates, col("placed"), col("unplaced")),
    )
    per_sex = [
        struct(
            lit(sex).alias("sex"),
            col("placed")[sex].alias("observed"),
            col("fitted")[sex].alias("estimated"),
        )
        for sex in KNOWN_SEXES
    ]
    return (
        by_age.withColumn("fitted", fitted)
        .select("age_years", inline(arrays_zip("placed", "fitted")))
        .select("age_years", "placed.*", inline(array(*per_sex)))
        .select(*CELL_COLUMNS, "observed", "estimated")
    )


def _run_em_step(
    estimates: Column, place_counts: Column, unplaced_counts: Column
) -> Column:
    """Run one EM iteration: add each cell's share of the unknowns to its observed count."""

    def safe_ratio(value: Column, total: Column) -> Column:
        return zeroifnull(try_divide(value, total))

    def update_estimates(totals: Column) -> Column:
        def estimate_cell(estimate: Column, observed: Column, sex: str) -> Column:
            return (
                observed[sex]
                + observed[UNKNOWN_SEX]
                * safe_ratio(estimate[sex], estimate["F"] + estimate["M"])
                + unplaced_counts[sex] * safe_ratio(estimate[sex], totals[sex])
                + unplaced_counts[UNKNOWN_SEX]
                * safe_ratio(estimate[sex], totals["F"] + totals["M"])
            )

        return zip_with(
            estimates,
            place_counts,
            lambda est, obs: _build_struct_by_sex(
                lambda sex: estimate_cell(est, obs, sex)
            ),
        )

    return aggregate(
        estimates,
        _build_struct_by_sex(lambda sex: lit(0.0)),
        lambda acc, estimate: _build_struct_by_sex(
            lambda sex: acc[sex] + estimate[sex]
        ),
        update_estimates,
    )


def _build_struct_by_sex(value_fn: Callable[[str], Column]) -> Column:
    return struct(*(value_fn(sex).alias(sex) for sex in KNOWN_SEXES))


def estimate_unknown_cells(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    iterations: int = 20,
) -> DataFrame:
    """Estimate children by subdistrict, sex and age, including those of unknown place or sex."""
    register = Register.of(spark, source)
    cells = count_cells(assign_cohort_places(register, run_date))
    return redistribute_unknowns(cells, register.places, iterations)
