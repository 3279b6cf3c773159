"""Steps that aggregate children with assigned places into report rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placetally.operators.ranking import number_summary_rows
from placetally.operators.totals import labelled_totals
from placetally.plans.location import assign_cohort_places
from placetally.plans.report import (
    REPORT_LAYOUT,
    count_cells,
    detail_rows,
    report_sort_order,
    report_rows,
    section_number,
    total_scopes,
)
from placetally.settings import REPORTING_DATE
from placetally.sources.register import Register, Source
from placetally.sources.sinks import conform_to_schema


def cell_counts(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Count children by place, sex and age. Empty groups are omitted."""
    return count_cells(assign_cohort_places(Register.of(spark, source), run_date))


def build_detail_rows(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the report's detail rows, with age cast to a string."""
    return detail_rows(cell_counts(spark, source, run_date=run_date))


def total_lines(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the report's nine total rows."""
    report_df = report_rows(cell_counts(spark, source, run_date=run_date))
    return report_df.filter(report_df.district.isin(*total_scopes()))


def totals_of_any_sex(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the province, outside and grand totals for all children, regardless of sex code."""
    return labelled_totals(
        cell_counts(spark, source, run_date=run_date), total_scopes(), "scope"
    )


def lines_by_section(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return detail and total rows with their section number and position in report order."""
    report_df = report_rows(cell_counts(spark, source, run_date=run_date))
    with_section_df = report_df.select(section_number().alias("section"), "*")
    return number_summary_rows(with_section_df, report_sort_order(), "position")


def numbered_details(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Number the detail rows in report order, for consumers that compute their own totals."""
    return number_summary_rows(
        build_detail_rows(spark, source, run_date=run_date),
        report_sort_order(),
        "row_id",
    )


def cast_to_report_schema(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Cast the counts to the report schema, with the same type and length checks as publishing."""
    counts_df = cell_counts(spark, source, run_date=run_date).withColumnRenamed(
        "people", "count"
    )
    return conform_to_schema(
        counts_df, {name: REPORT_LAYOUT[name] for name in counts_df.columns}
    )
