"""Backfill the history table of report counts for past dates."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetally.functions.dates import resolve_run_date, subtract_years
from placetally.operators.totals import count_by
from placetally.plans.report import CELL_COLUMNS
from placetally.plans.snapshots import build_placement_snapshots
from placetally.session import run_concurrently
from placetally.settings import REPORTING_DATE
from placetally.sources.folders import (
    is_complete,
    list_folder,
    materialize,
    output_folder,
)
from placetally.sources.lists import inline_table
from placetally.sources.register import Register, Source
from placetally.sources.sinks import overwrite_table

# Each date in a pass widens the shuffled rows, so long backfills run in multiple passes.
DAYS_PER_PASS = 12

_SCHEMA = """
    snapshot_date date, district string, subdistrict string, sex string, age_years int,
    people bigint
"""


class ReportHistory:
    """Counts by location, sex and age, with one replaceable partition per ``snapshot_date``."""

    def __init__(self, register: Register, folder: str) -> None:
        self.register = register
        self.folder = folder

    def rebuild(self, dates: Iterable[date]) -> None:
        """Recompute and overwrite the partitions for the given dates, leaving others unchanged."""
        dates = sorted(set(dates))
        for start in range(0, len(dates), DAYS_PER_PASS):
            self._rebuild_together(dates[start : start + DAYS_PER_PASS])

    def fill(self, dates: Iterable[date]) -> list[date]:
        """Backfill the dates whose partitions are missing or incomplete, and return those dates."""
        missing_dates = [
            day
            for day in dates
            if not is_complete(self.register.spark, self._slice(day))
        ]
        self.rebuild(missing_dates)
        return missing_dates

    def read(self) -> DataFrame:
        """Read all complete partitions."""
        spark = self.register.spark
        partition_paths = [
            f"{self.folder}/{name}" for name in list_folder(spark, self.folder)
        ]
        complete_paths = [path for path in partition_paths if is_complete(spark, path)]
        if not complete_paths:
            return inline_table(spark, [], _SCHEMA)
        df = (
            spark.read.schema(_SCHEMA)
            .option("basePath", self.folder)
            .parquet(*complete_paths)
        )
        return df.select("snapshot_date", *CELL_COLUMNS, "people")

    def _rebuild_together(self, dates: Sequence[date]) -> None:
        snapshots = build_placement_snapshots(self.register, dates)
        counts = materialize(count_by(snapshots, ["snapshot_date", *CELL_COLUMNS]))

        def write_partition(snapshot_date: date) -> None:
            partition_df = counts.filter(col("snapshot_date") == snapshot_date).drop(
                "snapshot_date"
            )
            overwrite_table(partition_df, self._slice(snapshot_date))

        run_concurrently(self.register.spark, write_partition, dates)

    def _slice(self, snapshot_date: date) -> str:
        return f"{self.folder}/snapshot_date={snapshot_date.isoformat()}"


def report_history_backfill(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
    years: int = 5,
) -> DataFrame:
    """Backfill report counts for the run date and the same date in previous years."""
    output_path = output_folder(spark, out_dir, "report_history")
    history = ReportHistory(Register.of(spark, source), output_path)
    end_date = resolve_run_date(run_date)
    history.fill(subtract_years(end_date, years_ago) for years_ago in range(years))
    return history.read()
