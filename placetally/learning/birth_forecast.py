"""Forecast monthly births per district.

Each forecast is an annual total times the month's seasonal share. The total comes from Holt's
linear smoothing of the district's history, using the smoothing parameters with the lowest
in-sample error. Seasonal shares are estimated per district and shrunk towards the provincial
shares where births are few.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    make_date,
    map_from_entries,
    month,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from placetally.functions.columns import typed_literal, sum_where
from placetally.functions.dates import resolve_run_date
from placetally.reports.vital import count_births_by_place
from placetally.settings import HISTORY_START, REPORTING_DATE
from placetally.sources.folders import materialize
from placetally.sources.register import Register, Source

LEVEL_RATES = (0.2, 0.35, 0.5, 0.65, 0.8, 0.95)
TREND_RATES = (0.0, 0.15, 0.3, 0.5)
# Weight of the provincial seasonality prior, as a pseudo-count of district births.
PROVINCE_PRIOR_WEIGHT = 5_000


def forecast_year(monthly_births: DataFrame, first_year: int, year: int) -> DataFrame:
    """Return ``actual``, ``year_before`` and ``forecast`` per district and month of ``year``.

    ``monthly_births`` has ``district``, ``birth_month`` and ``births``; missing months count as
    zero. The forecast uses only the years from ``first_year`` through ``year - 1``.
    """
    counts = monthly_births.select(
        "district",
        F.year("birth_month").alias("year"),
        month("birth_month").alias("month"),
        "births",
    )
    is_training_year = col("year").between(first_year, year - 1)
    annual_totals = _forecast_annual_totals(
        counts.filter(is_training_year), first_year, year - 1
    )
    monthly_stats = (
        annual_totals.withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(counts, ["district", "month"], "left")
        .groupBy("district", "month", "total")
        .agg(
            sum_where(col("year") == year, "births").alias("actual"),
            sum_where(col("year") == year - 1, "births").alias("year_before"),
            sum_where(is_training_year, "births").alias("past"),
        )
        .withColumn("province", F.sum("past").over(Window.partitionBy("month")) + 1)
    )
    district_window = Window.partitionBy("district")
    prior = (
        PROVINCE_PRIOR_WEIGHT
        * col("province")
        / F.sum("province").over(district_window)
    )
    share = (col("past") + prior) / (
        F.sum("past").over(district_window) + PROVINCE_PRIOR_WEIGHT
    )
    return monthly_stats.select(
        "district",
        make_date(lit(year), "month", lit(1)).alias("birth_month"),
        "actual",
        "year_before",
        (col("total") * share).alias("forecast"),
    )


def _forecast_annual_totals(
    history: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Forecast each district's ``total`` births for the year after ``last_year``."""
    births_by_year = map_from_entries(collect_list(struct("year", "births")))
    years = sequence(lit(first_year), lit(last_year))
    param_grid = typed_literal(
        [
            {"level": level, "trend": trend}
            for level in LEVEL_RATES
            for trend in TREND_RATES
        ],
        "array<struct<level: double, trend: double>>",
    )
    trials = (
        history.groupBy("district", "year")
        .agg(F.sum("births").cast("double").alias("births"))
        .groupBy("district")
        .agg(births_by_year.alias("by_year"))
        .withColumn(
            "series", transform(years, lambda year: zeroifnull(col("by_year")[year]))
        )
        .withColumn("rates", explode(param_grid))
    )
    best_fit = F.min(_holt_smooth(col("series"), col("rates")))
    total = greatest(best_fit["level"] + best_fit["trend"], lit(0.0))
    return trials.groupBy("district").agg(total.alias("total"))


def _holt_smooth(series: Column, rates: Column) -> Column:
    """Return the summed squared one-step-ahead ``error`` and the final ``level`` and ``trend``."""

    def make_state(error: Column, level: Column, trend: Column) -> Column:
        return struct(error.alias("error"), level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, births: Column) -> Column:
        forecast = state["level"] + state["trend"]
        residual = births - forecast
        return make_state(
            state["error"] + residual * residual,
            forecast + rates["level"] * residual,
            state["trend"] + rates["level"] * rates["trend"] * residual,
        )

    return aggregate(series, make_state(lit(0.0), series[0], lit(0.0)), update_state)


def learn_birth_forecast(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Backtest the birth forecast on the last full year, returning forecasts and actuals."""
    year = resolve_run_date(run_date).year - 1
    register = Register.of(spark, source)
    monthly_births = count_births_by_place(register, HISTORY_START, date(year, 12, 31))
    return forecast_year(materialize(monthly_births), HISTORY_START.year, year)
