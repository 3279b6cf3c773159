"""Pre-run validation of the source tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    lit,
    size,
    when,
)

from placetally.functions.columns import is_true, sum_where
from placetally.functions.dates import as_date, resolve_run_date
from placetally.functions.sex import recode_sex
from placetally.operators.joins import salted_join
from placetally.operators.rows import union_all
from placetally.operators.skew import HotKeys
from placetally.operators.totals import count_by
from placetally.session import run_concurrently
from placetally.settings import REPORTED_SEXES, REPORTING_DATE
from placetally.sources.folders import output_folder
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN
from placetally.sources.sinks import overwrite_table

REPEATED_ROW = "repeated_row"
ORPHAN_ID = "orphan_id"


def checks_by_table(run_date: date) -> dict[str, dict[str, Column]]:
    """Return each source table's checks as conditions that are true for invalid rows."""
    is_duplicate = col("copies") > 1

    def build_history_checks(date_column: str) -> dict[str, Column]:
        return {
            "null_id": col("pmi_id").isNull(),
            ORPHAN_ID: col("is_orphan"),
            "undated": col(date_column).isNull(),
            "future_date": as_date(date_column) > run_date,
            REPEATED_ROW: is_duplicate,
        }

    return {
        "persons": {
            "no_birth_date": col("date_of_birth").isNull(),
            "future_birth": col("date_of_birth") > run_date,
            "death_before_birth": col("date_of_death") < col("date_of_birth"),
            "unexpected_sex": ~is_true(recode_sex("sex").isin(*REPORTED_SEXES)),
        },
        "mortality": build_history_checks("date_of_death"),
        "addresses": build_history_checks(DATE_ADDED_COLUMN),
        "geocodes": build_history_checks(DATE_ADDED_COLUMN),
        "postal_map": {
            "null_code": col("postal_code").isNull(),
            REPEATED_ROW: is_duplicate,
        },
    }


def validate(
    register: Register, folder: str, run_date: date | None = None
) -> DataFrame:
    """Quarantine each source's invalid rows under ``folder`` and count failures per check.

    A quarantined row is stored once, with ``copies`` and ``failed_checks`` columns. A source with
    a missing column or wrong data type raises ``SchemaError`` before anything is written.
    """
    all_checks = checks_by_table(resolve_run_date(run_date))
    register.check_schemas(all_checks)

    def validate_table(table: str) -> DataFrame:
        checks = all_checks[table]
        quarantine = overwrite_table(
            _find_failing_rows(register, table, checks), f"{folder}/{table}"
        )
        return _summarise_failures(
            quarantine, table, checks, register.table(table).count()
        )

    return union_all(*run_concurrently(register.spark, validate_table, all_checks))


def _find_failing_rows(
    register: Register, table: str, checks: Mapping[str, Column]
) -> DataFrame:
    source = register.table(table)
    if REPEATED_ROW in checks:
        df = count_by(source, source.columns, "copies")
    else:
        df = source.withColumn("copies", lit(1).cast("bigint"))
    if ORPHAN_ID in checks:
        ids = source.select("pmi_id").dropna().distinct()
        orphan_ids = ids.join(register.persons, "pmi_id", "left_anti")
        orphan_flags = orphan_ids.withColumn("is_orphan", lit(True))
        df = salted_join(
            df, orphan_flags, ["pmi_id"], "left", HotKeys.measure(source, ["pmi_id"])
        )
    failed_checks = array_compact(
        array(*(when(cond, name) for name, cond in checks.items()))
    )
    checked = df.select(*source.columns, "copies", failed_checks.alias("failed_checks"))
    return checked.filter(size("failed_checks") > 0)


def _summarise_failures(
    quarantine: DataFrame, table: str, checks: Mapping, total_rows: int
) -> DataFrame:
    def count_failures(check: str) -> Column:
        # The duplicate check counts only the extra copies, not the first occurrence.
        copies = col("copies") - 1 if check == REPEATED_ROW else col("copies")
        return sum_where(array_contains("failed_checks", check), copies).alias(check)

    failure_counts = quarantine.agg(*map(count_failures, checks))
    return failure_counts.unpivot([], None, "check_name", "failed_rows").select(
        lit(table).alias("table_name"),
        "*",
        lit(total_rows).cast("bigint").alias("total_rows"),
    )


def source_validation(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate the five source tables and quarantine invalid rows for inspection."""
    folder = output_folder(spark, out_dir, "source_quarantine")
    return validate(Register.of(spark, source), folder, run_date)
