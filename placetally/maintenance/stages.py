"""The report job as checkpointed stages, so runs can be inspected or resumed after a failure."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.dates import resolve_run_date
from placetally.operators.rows import union_all
from placetally.plans.cohort import MEMBER_COLUMNS, select_cohort
from placetally.plans.history import ADDRESSES, GEOCODES, join_per_person
from placetally.plans.location import (
    ASSIGNED_COLUMNS,
    RESOLVED,
    choose_candidate,
    list_candidates,
)
from placetally.plans.report import (
    REPORT_LAYOUT,
    REPORT_TABLE,
    count_cells,
    format_report,
)
from placetally.plans.rules import assign_routes
from placetally.settings import REPORTING_DATE
from placetally.sources.folders import output_folder
from placetally.sources.lists import inline_table
from placetally.sources.register import Register, Source
from placetally.sources.sinks import conform_to_schema, read_table, overwrite_table

StageReader = Callable[[str], DataFrame]


def _build_cohort_stage(
    register: Register, run_date: date, stored: StageReader
) -> DataFrame:
    return select_cohort(register, run_date).select(*MEMBER_COLUMNS)


def _build_candidates_stage(
    register: Register, run_date: date, stored: StageReader
) -> DataFrame:
    latest_dfs = ADDRESSES.per_person(register.addresses), GEOCODES.per_person(
        register.geocodes
    )
    return list_candidates(
        join_per_person(stored("living_cohort"), *latest_dfs), register
    )


def _build_resolution_stage(
    register: Register, run_date: date, stored: StageReader
) -> DataFrame:
    return choose_candidate(stored("location_candidates"), register).select(*RESOLVED)


def _build_assignment_stage(
    register: Register, run_date: date, stored: StageReader
) -> DataFrame:
    address_lines_df = (
        stored("location_candidates").select("pmi_id", *ADDRESS_LINE_COLUMNS).distinct()
    )
    people_df = stored("resolve_location").join(address_lines_df, "pmi_id")
    return assign_routes(people_df, register.address_rules).select(*ASSIGNED_COLUMNS)


def _build_report_stage(
    register: Register, run_date: date, stored: StageReader
) -> DataFrame:
    return conform_to_schema(
        format_report(count_cells(stored("assign_location"))), REPORT_LAYOUT
    )


STAGES: Mapping[str, Callable[[Register, date, StageReader], DataFrame]] = {
    "living_cohort": _build_cohort_stage,
    "location_candidates": _build_candidates_stage,
    "resolve_location": _build_resolution_stage,
    "assign_location": _build_assignment_stage,
    "population_report_refresh": _build_report_stage,
}

# One row with a null stage at the start of each attempt, then one row per completed stage.
_JOURNAL_SCHEMA = "run_no int, attempt int, run_date date, stage string"


class StagedRun:
    """Manages a folder with the latest run's stage outputs, its journal and the published report."""

    def __init__(self, register: Register, folder: str) -> None:
        self.register = register
        self.spark = register.spark
        self.folder = folder

    def start(
        self, run_date: date | None = None, stop_after: str | None = None
    ) -> None:
        """Start a new run without reusing output from previous runs."""
        previous_entries = self._latest_run()
        run_no = previous_entries[0].run_no + 1 if previous_entries else 1
        self._attempt(run_no, 1, resolve_run_date(run_date), set(), stop_after)

    def resume(self, stop_after: str | None = None) -> None:
        """Resume the latest run with its original run date, rerunning any incomplete stage."""
        entries = self._latest_run()
        if not entries:
            raise FileNotFoundError(f"there is no run to resume in {self.folder}")
        attempt = max(entry.attempt for entry in entries) + 1
        completed_stages = {entry.stage for entry in entries}
        self._attempt(
            entries[0].run_no,
            attempt,
            entries[0].run_date,
            completed_stages,
            stop_after,
        )

    def stage(self, name: str) -> DataFrame:
        """Read a stage's output from the latest run.

        Raises ``FileNotFoundError`` if that run has not completed the stage, as it may be stale.
        """
        if name not in {entry.stage for entry in self._latest_run()}:
            raise FileNotFoundError(
                f"the latest run in {self.folder} has not finished {name}"
            )
        return self._stored(name)

    def report(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{REPORT_TABLE}")

    def status(self) -> DataFrame:
        """Return the row count and attempt number of each completed stage in the latest run."""
        attempt_by_stage = {entry.stage: entry.attempt for entry in self._latest_run()}
        status_dfs = [
            self._stored(name).agg(
                lit(stage_no), lit(name), count("*"), lit(attempt_by_stage[name])
            )
            for stage_no, name in enumerate(STAGES, start=1)
            if name in attempt_by_stage
        ]
        empty_df = inline_table(
            self.spark, [], "stage_no int, stage string, row_count bigint, attempt int"
        )
        return union_all(empty_df, *(df.toDF(*empty_df.columns) for df in status_dfs))

    def _attempt(
        self,
        run_no: int,
        attempt: int,
        run_date: date,
        completed_stages: set[str],
        stop_after: str | None,
    ) -> None:
        if stop_after is not None and stop_after not in STAGES:
            raise ValueError(f"{stop_after!r} is not one of the stages {list(STAGES)}")
        self._record(run_no, attempt, run_date, None)
        for name, build_stage in STAGES.items():
            if name not in completed_stages:
                stage_df = build_stage(self.register, run_date, self._stored)
                overwrite_table(stage_df, f"{self.folder}/stages/{name}")
                self._record(run_no, attempt, run_date, name)
            if name == stop_after:
                return
        overwrite_table(
            self._stored("population_report_refresh"), f"{self.folder}/{REPORT_TABLE}"
        )

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/stages/{name}")

    def _record(self, *entry: object) -> None:
        entry_df = inline_table(self.spark, [entry], _JOURNAL_SCHEMA)
        entry_df.write.mode("append").parquet(f"{self.folder}/journal")

    def _latest_run(self) -> list[Row]:
        journal_df = read_table(
            self.spark, f"{self.folder}/journal", StructType.fromDDL(_JOURNAL_SCHEMA)
        )
        return journal_df.filter(
            col("run_no") == journal_df.agg(F.max("run_no")).scalar()
        ).collect()


def staged_run_restart(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
    stop_after: str = "resolve_location",
) -> DataFrame:
    """Simulate a recovery: run through ``stop_after``, resume, and return each stage's status."""
    register = Register.of(spark, source)
    folder = output_folder(spark, out_dir, "staged_run")
    StagedRun(register, folder).start(run_date, stop_after)
    restarted_run = StagedRun(register, folder)
    restarted_run.resume()
    return restarted_run.status()
