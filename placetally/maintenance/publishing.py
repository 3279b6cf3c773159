"""Report publishing with an audit log of route counts from the same run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from placetally.functions.columns import sum_where
from placetally.functions.dates import resolve_run_date
from placetally.operators.totals import count_by
from placetally.plans.location import assign_cohort_places
from placetally.plans.report import (
    CELL_COLUMNS,
    REPORT_LAYOUT,
    REPORT_TABLE,
    format_report,
)
from placetally.quality.audit import ReconciliationError, count_routes
from placetally.settings import CHILDREN, AgeRange
from placetally.sources.folders import materialize, scratch_scope
from placetally.sources.register import Register
from placetally.sources.sinks import conform_to_schema
from placetally.sources.versioned import VersionedTable

_REPORT_SCHEMA = """
    row_id int, district string, subdistrict string, sex string, age_years string, count bigint
"""
_AUDIT_LOG_SCHEMA = """
    run_date date, bucket string, people bigint, share double,
    report_rows bigint, report_people bigint
"""


class AuditedPublisher:
    """Publishes the report with an audit log, keyed by run date, for reconciling each publication.

    The two tables share version numbers. The log is written last and determines the published
    report version, so a failure at any point leaves both tables complete and consistent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._reports = VersionedTable(
            spark, f"{folder}/{REPORT_TABLE}", ["row_id"], _REPORT_SCHEMA
        )
        self._log = VersionedTable(
            spark, f"{folder}/route_log", ["run_date", "bucket"], _AUDIT_LOG_SCHEMA
        )

    def publish(
        self,
        register: Register,
        run_date: date | None = None,
        ages: AgeRange = CHILDREN,
    ) -> DataFrame:
        """Overwrite the report, upsert the run date's log rows, and return the report.

        Both are derived from counts computed in a single read of the sources. If the written
        report's total differs from the cohort size, ``ReconciliationError`` is raised and the
        report is not published.
        """
        run_date = resolve_run_date(run_date)
        version = self._log.latest_version() + 1
        with scratch_scope(register.spark):
            placements_df = assign_cohort_places(register, run_date, ages)
            counts_df = materialize(count_by(placements_df, [*CELL_COLUMNS, "route"]))
            cell_counts_df = counts_df.groupBy(*CELL_COLUMNS).agg(
                F.sum("people").alias("people")
            )
            self._reports.replace(
                conform_to_schema(format_report(cell_counts_df, ages), REPORT_LAYOUT),
                version,
            )

            detail_total = sum_where(col("age_years") != ages.label, "count")
            row_count, people_count = (
                self._reports.read(version).agg(count("*"), detail_total).first()
            )
            route_counts_df = count_routes(counts_df)
            if people_count != (
                cohort_size := route_counts_df.filter(col("bucket") == "cohort")
                .first()
                .people
            ):
                raise ReconciliationError(
                    f"the report counts {people_count} of {cohort_size} people"
                )
            run_metadata = {
                "run_date": run_date,
                "report_rows": row_count,
                "report_people": people_count,
            }
            audit_df = route_counts_df.withColumns(
                {name: lit(value) for name, value in run_metadata.items()}
            )
            self._log.upsert(audit_df.to(self._log.schema), version)
        return self.report()

    def report(self) -> DataFrame:
        return self._reports.read(self._log.latest_version()).orderBy("row_id")

    def log(self) -> DataFrame:
        return self._log.read()
