"""Low-cost, approximate profiling of the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit, percentile_approx

from placetally.functions.dates import as_date, resolve_run_date
from placetally.functions.text import match_key
from placetally.operators.rows import union_all
from placetally.operators.sketches import frequent_texts, profile_columns
from placetally.plans.location import assign_cohort_places
from placetally.settings import PLACEHOLDER, REPORTING_DATE
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN, PERSON_TABLES


def address_age_percentiles(placements: DataFrame, run_date: date) -> DataFrame:
    """Compute the approximate p50, p90 and p99 address age in days for each district."""
    percents = (50, 90, 99)
    age_days = datediff(lit(run_date), as_date(f"address.{DATE_ADDED_COLUMN}"))
    percentiles = percentile_approx(age_days, [percent / 100 for percent in percents])
    return (
        placements.filter(age_days.isNotNull())
        .groupBy("district")
        .agg(
            count("*").alias("people"),
            *(
                percentiles[i].alias(f"p{percent}_days")
                for i, percent in enumerate(percents)
            ),
        )
    )


def approx_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the four large source tables."""
    register = Register.of(spark, source)
    return union_all(
        *(
            profile_columns(register.table(table)).select(
                lit(table).alias("table_name"), "*"
            )
            for table in PERSON_TABLES
        )
    )


def frequent_addresses(
    spark: SparkSession, source: Source, *, share: float = 0.0005
) -> DataFrame:
    """Find frequent ``address_line1`` values, which indicate institutions or placeholders."""
    addresses = Register.of(spark, source).addresses
    return frequent_texts(
        addresses, match_key("address_line1"), share, tolerance=share / 5
    ).select(
        col("text").alias("line_text"),
        col("rows").alias("rows_estimate"),
        col("text").contains(PLACEHOLDER).alias("is_placeholder"),
    )


def approx_address_age(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Estimate the age of the addresses used in the report, by district."""
    run_date = resolve_run_date(run_date)
    placements = assign_cohort_places(Register.of(spark, source), run_date)
    return address_age_percentiles(placements, run_date)
