"""Build and publish the population report: sorted counts by place, sex and age, with totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from placetally.operators.ranking import number_summary_rows
from placetally.operators.totals import count_by, with_subtotals
from placetally.plans.location import assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.settings import (
    CHILDREN,
    GRAND_TOTAL,
    OUTSIDE_PROVINCE,
    OUTSIDE_TOTAL,
    PROVINCE_TOTAL,
    REPORTED_SEXES,
    REPORTING_DATE,
    AgeRange,
)
from placetally.sources.folders import materialize, output_folder
from placetally.sources.register import Register, Source
from placetally.sources.sinks import (
    conform_to_schema,
    overwrite_catalog_table,
    overwrite_table,
)

REPORT_TABLE = "population_report"
CELL_COLUMNS = (*PLACE_COLUMNS, "sex", "age_years")

# Schema of the published table: column order, types and widths.
REPORT_LAYOUT = {
    "row_id": "int",
    "district": "varchar(100)",
    "subdistrict": "varchar(100)",
    "sex": "varchar(10)",
    "age_years": "varchar(50)",
    "count": "bigint",
}
# ``district`` labels of the sections that follow the in-province detail rows.
CLOSING_SECTIONS = (PROVINCE_TOTAL, OUTSIDE_PROVINCE, OUTSIDE_TOTAL, GRAND_TOTAL)


def count_cells(assigned_df: DataFrame) -> DataFrame:
    """Count people by place, sex and age. Output cardinality does not grow with the register."""
    return count_by(assigned_df, CELL_COLUMNS)


def total_scopes() -> dict[str, Column]:
    """Return the filter predicate for each total. Unknown places count as in-province."""
    is_outside = col("district") == OUTSIDE_PROVINCE
    return {
        PROVINCE_TOTAL: ~is_outside,
        OUTSIDE_TOTAL: is_outside,
        GRAND_TOTAL: lit(True),
    }


def detail_rows(counts_df: DataFrame) -> DataFrame:
    """Format counts as detail rows, casting age to string to match the totals' age range label."""
    return counts_df.select(
        *PLACE_COLUMNS,
        "sex",
        col("age_years").cast("string"),
        col("people").alias("count"),
    )


def section_number() -> Column:
    """Return 0 for in-province detail rows and 1 to 4 for the ``CLOSING_SECTIONS``."""
    return array_position(lit(list(CLOSING_SECTIONS)), col("district"))


def report_sort_order() -> list[Column | str]:
    """Return the report's sort keys. Ages sort lexicographically, so 10 comes before 2."""
    return [section_number(), *PLACE_COLUMNS, "age_years", "sex"]


def report_rows(counts_df: DataFrame, ages: AgeRange = CHILDREN) -> DataFrame:
    """Return the detail rows and nine total rows. Totals exclude invalid and missing sex codes."""
    scopes = [
        ({"district": label, "subdistrict": label, "age_years": ages.label}, condition)
        for label, condition in total_scopes().items()
    ]
    return with_subtotals(
        detail_rows(counts_df), scopes, "sex", REPORTED_SEXES, "count"
    )


def format_report(counts_df: DataFrame, ages: AgeRange = CHILDREN) -> DataFrame:
    """Build the report rows and assign ``row_id`` in report sort order."""
    return number_summary_rows(
        report_rows(counts_df, ages), report_sort_order(), "row_id"
    )


def build_report(
    register: Register, run_date: date | None = None, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Build the report for ``run_date``, which defaults to today."""
    return format_report(
        count_cells(assign_cohort_places(register, run_date, ages)), ages
    )


def publish(report_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the report table at ``output_path`` and return the written data.

    The report is validated and materialized first, so a failed computation leaves the existing
    table intact. The final write is not atomic: if it is interrupted, no report is available until
    the job is rerun. Use ``AuditedPublisher``, which keeps versions, if readers cannot accept that.
    """
    return overwrite_table(
        materialize(conform_to_schema(report_df, REPORT_LAYOUT)), output_path
    )


def publish_to_catalog(report_df: DataFrame, table_name: str) -> DataFrame:
    """Overwrite a catalog table's rows using an explicit column list and return the written data."""
    return overwrite_catalog_table(report_df, table_name, REPORT_LAYOUT)


def refresh_report(
    register: Register,
    output_path: str,
    run_date: date | None = None,
    ages: AgeRange = CHILDREN,
) -> DataFrame:
    """Build and publish the report for ``run_date``, which defaults to today."""
    return publish(build_report(register, run_date, ages), output_path)


def population_report(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Compute the report without publishing it."""
    return build_report(Register.of(spark, source), run_date)


def population_report_refresh(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Count living children by place, sex and age, and overwrite the published report."""
    output_path = output_folder(spark, out_dir, REPORT_TABLE)
    return refresh_report(Register.of(spark, source), output_path, run_date)
