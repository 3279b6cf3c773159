"""Population reports: rollups, dense grids, age bands, rankings and ageing-out schedules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    expr,
    grouping,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from placetally.functions.columns import sum_where
from placetally.functions.dates import add_years, resolve_run_date
from placetally.functions.sex import sex_or_unknown
from placetally.functions.text import match_key
from placetally.operators.ranking import top_n_per_key
from placetally.operators.totals import count_by, share_within
from placetally.plans.location import (
    build_location_evidence,
    assign_cohort_places,
    resolve_locations,
)
from placetally.plans.places import PLACE_COLUMNS
from placetally.plans.report import CELL_COLUMNS, count_cells
from placetally.settings import (
    ALL_AGES,
    CHILDREN,
    OUTSIDE_PROVINCE,
    REPORTED_SEXES,
    REPORTING_DATE,
    UNKNOWN_DISTRICT,
    UNKNOWN_SUBDISTRICT,
    AgeRange,
)
from placetally.sources.folders import materialize
from placetally.sources.lists import inline_table
from placetally.sources.register import Register, Source

AGE_BANDS = {
    "age_0": (0, 0),
    "age_1_4": (1, 4),
    "age_5_9": (5, 9),
    "age_10_14": (10, 14),
    "age_15_18": (15, 18),
}
PYRAMID_STEP = 5
PYRAMID_TOP = 85


def roll_up(cells: DataFrame) -> DataFrame:
    """Return subdistrict, district and overall counts and shares, by sex and for all sexes."""
    sexes = explode(array(sex_or_unknown("sex"), lit("All")))
    level = (
        when(grouping("district") == 1, "all")
        .when(grouping("subdistrict") == 1, "district")
        .otherwise("subdistrict")
    )
    totals = (
        cells.withColumn("sex", sexes)
        .groupingSets(
            [["sex", *PLACE_COLUMNS], ["sex", "district"], ["sex"]],
            "sex",
            *PLACE_COLUMNS,
        )
        .agg(level.alias("place_level"), F.sum("people").alias("people"))
    )
    parent = when(col("place_level") == "subdistrict", col("district"))
    share = when(
        col("place_level") != "all", share_within(["place_level", parent, "sex"])
    )
    return totals.select(
        "place_level", *PLACE_COLUMNS, "sex", "people", share.alias("share_of_parent")
    )


def build_empty_cells(
    places: DataFrame, sexes: Sequence[str], ages: AgeRange
) -> DataFrame:
    """Return a zero-count row for every combination of place, sex and age."""
    return (
        places.select(*PLACE_COLUMNS, explode(lit(list(sexes))).alias("sex"))
        .withColumn(
            "age_years", explode(sequence(lit(ages.youngest), lit(ages.oldest)))
        )
        .withColumn("people", lit(0))
    )


def fill_grid(
    cells: DataFrame, places: DataFrame, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Zero-fill missing place, sex and age combinations and add a cumulative count by age."""
    fallback_places = [
        (UNKNOWN_DISTRICT, UNKNOWN_SUBDISTRICT),
        (OUTSIDE_PROVINCE, OUTSIDE_PROVINCE),
    ]
    official_places = places.select(*PLACE_COLUMNS)
    all_places = official_places.unionByName(
        inline_table(places.sparkSession, fallback_places, official_places.schema)
    )
    age_window = Window.partitionBy(*PLACE_COLUMNS, "sex").orderBy("age_years")
    return (
        cells.withColumn("sex", sex_or_unknown("sex"))
        .unionByName(build_empty_cells(all_places, REPORTED_SEXES, ages))
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("people").alias("people"))
        .withColumn("people_up_to_age", F.sum("people").over(age_window))
    )


def pivot_age_bands(cells: DataFrame) -> DataFrame:
    """Return one row per place with its counts by age band, sex ratio and median age."""
    age = col("age_years")
    place_window = Window.partitionBy(*PLACE_COLUMNS)
    median_reached = 2 * F.sum("people").over(place_window.orderBy(age)) >= F.sum(
        "people"
    ).over(place_window)
    males, females = (sum_where(col("sex") == sex, "people") for sex in ("M", "F"))
    bands = [
        sum_where(age.between(*AGE_BANDS[name]), "people").alias(name)
        for name in AGE_BANDS
    ]
    return (
        cells.withColumn("half_reached", median_reached)
        .groupBy(*PLACE_COLUMNS)
        .agg(
            *bands,
            F.sum("people").alias("people"),
            try_divide(100 * males, females).alias("males_per_100_females"),
            F.min(when(col("half_reached"), age)).alias("median_age"),
        )
    )


def build_population_pyramid(placements: DataFrame) -> DataFrame:
    """Count people by district, sex and five-year age band, with their share of the district."""
    age = col("age_years")
    age_from = least(age - age % PYRAMID_STEP, lit(PYRAMID_TOP))
    group_cols = [
        "district",
        sex_or_unknown("sex").alias("sex"),
        age_from.alias("age_from"),
    ]
    return count_by(placements, group_cols).withColumn(
        "share_of_district", share_within(["district"])
    )


def largest_suburbs(locations: DataFrame, top_n: int) -> DataFrame:
    """Return the most populous suburbs in each subdistrict, with their share of its population."""
    in_province = locations.filter(col("subdistrict").isNotNull())
    suburb_counts = materialize(
        count_by(in_province, [*PLACE_COLUMNS, match_key("suburb").alias("suburb")])
    )
    named_suburbs = suburb_counts.filter(col("suburb") != "")
    ranked_suburbs = top_n_per_key(
        named_suburbs, PLACE_COLUMNS, [desc("people"), "suburb"], top_n, "suburb_rank"
    )
    totals = suburb_counts.groupBy(*PLACE_COLUMNS).agg(F.sum("people").alias("total"))
    return ranked_suburbs.join(totals, list(PLACE_COLUMNS)).select(
        *PLACE_COLUMNS,
        "suburb_rank",
        "suburb",
        "people",
        (col("people") / col("total")).alias("share"),
    )


def count_ageing_out(
    placements: DataFrame, run_date: date, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Count people ageing out and people remaining, per district and month of the coming year."""
    exit_month = trunc(add_years("date_of_birth", ages.oldest + 1), "month")
    district_counts = (
        count_by(placements, ["district", exit_month.alias("month")])
        .groupBy("district")
        .agg(
            F.sum("people").alias("people"),
            map_from_entries(collect_list(struct("month", "people"))).alias("by_month"),
        )
    )
    as_of_date = lit(run_date)
    months = sequence(
        trunc(date_add(as_of_date, 1), "month"),
        add_years(as_of_date, 1),
        expr("INTERVAL 1 MONTH"),
    )
    cumulative_exits = F.sum("leaving").over(
        Window.partitionBy("district").orderBy("month_start")
    )
    return (
        district_counts.withColumn("month_start", explode(months))
        .withColumn("leaving", zeroifnull(col("by_month")[col("month_start")]))
        .select(
            "district",
            "month_start",
            "leaving",
            (col("people") - cumulative_exits).alias("remaining"),
        )
    )


def population_rollup(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Roll the child counts up the hierarchy, with each place's share of its parent."""
    return roll_up(
        count_cells(assign_cohort_places(Register.of(spark, source), run_date))
    )


def population_dense_grid(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return rate denominators: child counts for every place, sex and age, including zeros."""
    register = Register.of(spark, source)
    return fill_grid(
        count_cells(assign_cohort_places(register, run_date)), register.places
    )


def age_band_crosstab(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Pivot the child counts to one row per subdistrict, with age bands as columns."""
    return pivot_age_bands(
        count_cells(assign_cohort_places(Register.of(spark, source), run_date))
    )


def all_ages_pyramid(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Build each district's age-sex pyramid from all living people in the register."""
    return build_population_pyramid(
        assign_cohort_places(Register.of(spark, source), run_date, ALL_AGES)
    )


def top_suburbs(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    per_place: int = 5,
) -> DataFrame:
    """List the suburbs with the most children in each subdistrict."""
    register = Register.of(spark, source)
    return largest_suburbs(
        resolve_locations(build_location_evidence(register, run_date), register),
        per_place,
    )


def ageing_out_schedule(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Count the children per district who turn 19 in each month of the coming year."""
    run_date = resolve_run_date(run_date)
    return count_ageing_out(
        assign_cohort_places(Register.of(spark, source), run_date), run_date
    )
