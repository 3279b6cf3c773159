"""Run audits: counts by route, report reconciliation and sampling for manual review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when, xxhash64, zeroifnull

from placetally.functions.columns import sum_where
from placetally.functions.dates import resolve_run_date
from placetally.operators.ranking import top_n_per_key
from placetally.operators.totals import count_by, labelled_totals
from placetally.plans.cohort import select_cohort
from placetally.plans.location import assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.plans.report import REPORT_TABLE, refresh_report
from placetally.settings import (
    CHILDREN,
    GRAND_TOTAL,
    OUTSIDE_TOTAL,
    PROVINCE_TOTAL,
    REPORTING_DATE,
    AgeRange,
    Route,
)
from placetally.sources.folders import materialize, output_folder
from placetally.sources.register import Register, Source

STRATUM_COLUMNS = ("district", "route")


class ReconciliationError(RuntimeError):
    """Raised when the published report is inconsistent with its cohort or its own totals."""


def count_routes(counts: DataFrame) -> DataFrame:
    """Aggregate counts by ``route`` into a total and cohort share for each pipeline branch."""
    route = col("route")
    bucket_conditions = {
        "cohort": lit(True),
        Route.RESOLVED: route == Route.RESOLVED,
        "unresolved": route != Route.RESOLVED,
        Route.NO_ADDRESS: route == Route.NO_ADDRESS,
        "sent_to_rules": route.isin(Route.RULE, Route.OUTSIDE),
        Route.RULE: route == Route.RULE,
        Route.OUTSIDE: route == Route.OUTSIDE,
    }
    return labelled_totals(counts, bucket_conditions, "bucket")


def reconcile(
    cohort: DataFrame, report: DataFrame, ages: AgeRange = CHILDREN
) -> DataFrame:
    """Reconcile a report with its cohort by sex, raising ``ReconciliationError`` on a mismatch.

    ``left_out`` is not an error: it counts people excluded from totals by an unexpected sex code.
    """
    total_labels = {
        "province_total": PROVINCE_TOTAL,
        "outside_total": OUTSIDE_TOTAL,
        "grand_total": GRAND_TOTAL,
    }
    by_sex = (
        report.unionByName(count_by(cohort, ["sex"]), allowMissingColumns=True)
        .groupBy("sex")
        .agg(
            zeroifnull(F.sum("people")).alias("cohort_people"),
            sum_where(col("age_years") != ages.label, "count").alias("detail_people"),
            *(
                F.sum(when(col("district") == label, col("count"))).alias(name)
                for name, label in total_labels.items()
            ),
        )
        .withColumn("left_out", col("cohort_people") - zeroifnull("grand_total"))
    )
    by_sex = materialize(by_sex)
    is_valid = (col("cohort_people") == col("detail_people")) & col(
        "grand_total"
    ).eqNullSafe(col("province_total") + col("outside_total"))
    if (mismatch := by_sex.filter(~is_valid).first()) is not None:
        raise ReconciliationError(f"the report does not add up: {mismatch.asDict()}")
    return by_sex


def draw_stratified_sample(
    placements: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Sample up to ``per_stratum`` people per district and route, and add sampling weights.

    Rows are ordered by a hash of the seed and ID, so the sample is independent of partitioning.
    """
    people = materialize(placements.select("pmi_id", *PLACE_COLUMNS, "route"))
    sort_key = xxhash64(lit(seed), "pmi_id")
    sample = top_n_per_key(
        people, STRATUM_COLUMNS, [sort_key, "pmi_id"], per_stratum, "draw"
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(
        count_by(people, STRATUM_COLUMNS, "stratum_size"), list(STRATUM_COLUMNS)
    ).select(*people.columns, "stratum_size", weight.alias("weight"))


def route_audit(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Count the children in each branch of the location pipeline."""
    return count_routes(
        count_by(assign_cohort_places(Register.of(spark, source), run_date), ["route"])
    )


def report_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the report, read it back and reconcile it with the cohort."""
    register = Register.of(spark, source)
    run_date = resolve_run_date(run_date)
    published = refresh_report(
        register, output_folder(spark, out_dir, REPORT_TABLE), run_date
    )
    return reconcile(select_cohort(register, run_date), published)


def audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    per_stratum: int = 25,
    seed: int = 1,
) -> DataFrame:
    """Draw a reproducible stratified sample of children's place assignments for manual review."""
    placements = assign_cohort_places(Register.of(spark, source), run_date)
    return draw_stratified_sample(placements, per_stratum, seed)
