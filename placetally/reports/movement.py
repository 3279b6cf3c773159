"""Reports on migration between places and cohort changes over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from placetally.functions.columns import sum_where
from placetally.functions.dates import as_date, resolve_run_date, subtract_years
from placetally.operators.sketches import SKETCH_PRECISION
from placetally.operators.timeline import runs
from placetally.operators.totals import count_by
from placetally.plans.places import PLACE_COLUMNS, sightings
from placetally.plans.snapshots import build_placement_snapshots
from placetally.settings import REPORTING_DATE
from placetally.sources.folders import output_folder
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN
from placetally.sources.sinks import overwrite_table


def district_moves(
    observations: DataFrame, *, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return each person's district changes, breaking timestamp ties by the maximum district."""
    stays = runs(
        observations, "pmi_id", DATE_ADDED_COLUMN, F.max("district"), sized_by=sized_by
    )
    return stays.filter(col("run_no") > 1).select(
        "pmi_id",
        col("previous").alias("from_district"),
        col("value").alias("to_district"),
        col("start").alias("moved_at"),
    )


def yearly_flows(moves: DataFrame) -> DataFrame:
    """Count moves, distinct people and net moves per year and origin-destination pair."""
    district_cols = ("from_district", "to_district")
    pair_window = Window.partitionBy(
        "move_year", least(*district_cols), greatest(*district_cols)
    )
    return (
        moves.groupBy(year("moved_at").alias("move_year"), *district_cols)
        .agg(count("*").alias("moves"), count_distinct("pmi_id").alias("people"))
        .withColumn("net_moves", 2 * col("moves") - F.sum("moves").over(pair_window))
    )


def flow_balance(
    register: Register, opening_date: date, closing_date: date
) -> DataFrame:
    """Reconcile each district's opening and closing child counts with its inflows and outflows."""

    def district_as_of(snapshot_date: date) -> Column:
        return F.max(when(col("snapshot_date") == snapshot_date, col("district")))

    def build_entry(district: Column, balance_type: str, event: Column) -> Column:
        return struct(
            district.alias("district"),
            array(lit(balance_type), event).alias("counts_as"),
        )

    transitions = (
        build_placement_snapshots(register, [opening_date, closing_date])
        .groupBy("pmi_id")
        .agg(
            district_as_of(opening_date).alias("before"),
            district_as_of(closing_date).alias("after"),
            bool_or(col("date_of_death") <= closing_date).alias("dead"),
        )
    )
    before, after = col("before"), col("after")
    exit_reason = when(col("dead"), "died").otherwise("aged_out")
    outflow = when(after.isNull(), exit_reason).when(after != before, "moved_out")
    inflow = when(before.isNull(), "born").when(after != before, "moved_in")
    entries = array(
        build_entry(before, "opening", outflow), build_entry(after, "closing", inflow)
    )
    metrics = (
        "opening",
        "born",
        "moved_in",
        "moved_out",
        "died",
        "aged_out",
        "closing",
    )
    return (
        count_by(transitions, ["before", "after", "dead"])
        .select("people", inline(entries))
        .filter(col("district").isNotNull())
        .groupBy("district")
        .agg(
            *(
                sum_where(array_contains("counts_as", m), "people").alias(m)
                for m in metrics
            )
        )
    )


def build_monthly_sketches(observations: DataFrame) -> DataFrame:
    """Return the observation count and a mergeable HLL sketch of people per place and month."""
    return observations.groupBy(
        *PLACE_COLUMNS, trunc(as_date(DATE_ADDED_COLUMN), "month").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("pmi_id", SKETCH_PRECISION).alias("sketch"),
    )


def estimate_rolling_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct people for each place and month with data."""
    is_current_month = col("months_on") == 0
    return (
        sketches.withColumn("months_on", explode(sequence(lit(0), lit(11))))
        .groupBy(
            *PLACE_COLUMNS, add_months("month_start", "months_on").alias("month_start")
        )
        .agg(
            sum_where(is_current_month, "row_count").alias("row_count"),
            sum_where(is_current_month, hll_sketch_estimate("sketch")).alias(
                "people_month"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people_12_months"),
        )
        .filter(col("row_count") > 0)
    )


def district_migration_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count each year's moves between districts from the geocode history."""
    register = Register.of(spark, source)
    observations = sightings(register.geocodes, register)
    return yearly_flows(district_moves(observations, sized_by=register.geocodes))


def cohort_flow_balance(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Break down the year-over-year change in each district's child population."""
    run_date = resolve_run_date(run_date)
    return flow_balance(
        Register.of(spark, source), subtract_years(run_date, 1), run_date
    )


def approx_rolling_people(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per subdistrict and estimate rolling 12-month distinct people."""
    register = Register.of(spark, source)
    sketches = build_monthly_sketches(sightings(register.geocodes, register))
    return estimate_rolling_distinct_people(
        overwrite_table(sketches, output_folder(spark, out_dir, "monthly_people"))
    )
