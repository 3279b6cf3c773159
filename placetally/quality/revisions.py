"""Impact analysis of suggested lookup table additions before they are adopted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from placetally.operators.ranking import number_summary_rows
from placetally.operators.totals import count_by
from placetally.plans.cohort import MEMBER_COLUMNS
from placetally.plans.location import place, assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.quality.list_upkeep import (
    MIN_RULE_CONFIDENCE,
    MIN_RULE_SUPPORT,
    mine_rules,
    place_name_suggestions,
)
from placetally.quality.postal import infer_postal_code_places
from placetally.session import run_concurrently
from placetally.settings import REPORTING_DATE
from placetally.sources.folders import materialize, output_folder
from placetally.sources.register import Register, Source
from placetally.sources.sinks import overwrite_table

# Minimum geocode support and agreement required to add a postal code to the map.
MIN_VOTES = 3
MIN_SHARE = 0.8
_PLACEMENT_COLUMNS = ("route", *PLACE_COLUMNS)


def build_revised_lookups(
    register: Register, placements: DataFrame
) -> dict[str, DataFrame]:
    """Return the postal map, name fixes and address rules with suggested rows appended."""
    new_codes = infer_postal_code_places(register.geocodes, register).filter(
        (col("status") == "new")
        & (col("votes") >= MIN_VOTES)
        & (col("share") >= MIN_SHARE)
    )
    name_suggestions = place_name_suggestions(register.spark, register).dropna(
        subset="suggestion"
    )
    new_fixes = _number_additions(
        register.name_fixes, name_suggestions, "spelling"
    ).select("number", lit("subdistrict"), lit("rename"), "spelling", "suggestion")
    phrases = mine_rules(placements, MIN_RULE_SUPPORT, MIN_RULE_CONFIDENCE)
    new_rules = _number_additions(register.address_rules, phrases, "phrase").select(
        "number", lit([3]), array("phrase"), *PLACE_COLUMNS, lit(False)
    )
    new_mappings = new_codes.select("postal_code", *PLACE_COLUMNS)
    return {
        "postal_map": register.postal_map.unionByName(
            new_mappings, allowMissingColumns=True
        ),
        "name_fixes": register.table("name_fixes").union(new_fixes),
        "address_rules": register.table("address_rules").union(new_rules),
    }


def _number_additions(
    existing: list[tuple], additions: DataFrame, order_by: str
) -> DataFrame:
    last_id = existing[-1][0] if existing else 0
    numbered = number_summary_rows(additions, [order_by], "number")
    return numbered.withColumn("number", col("number").cast("bigint") + last_id)


def evaluate_revision(
    register: Register, folder: str, run_date: date | None = None
) -> DataFrame:
    """Count children by their placement under the current and revised lookups.

    Writes the revised lookups to ``folder`` as register tables, along with a ``changes`` table of
    children whose place or route would differ. The sources are joined only once.
    """
    baseline = materialize(assign_cohort_places(register, run_date))
    lookups = build_revised_lookups(register, baseline)

    def write_lookup(name: str) -> DataFrame:
        return overwrite_table(lookups[name], f"{folder}/{name}.parquet")

    saved_tables = run_concurrently(register.spark, write_lookup, lookups)
    evidence = baseline.select(
        *MEMBER_COLUMNS, "address", "geocode", struct(*_PLACEMENT_COLUMNS).alias("old")
    )
    comparison = place(
        evidence, register.with_tables(**dict(zip(lookups, saved_tables)))
    ).select(
        "pmi_id",
        *(col(f"old.{name}").alias(f"old_{name}") for name in _PLACEMENT_COLUMNS),
        *(col(name).alias(f"new_{name}") for name in _PLACEMENT_COLUMNS),
        (col("old") != struct(*_PLACEMENT_COLUMNS)).alias("differs"),
    )
    comparison = materialize(comparison)
    overwrite_table(comparison.filter("differs").drop("differs"), f"{folder}/changes")
    return count_by(comparison, comparison.drop("pmi_id", "differs").columns)


def lookup_revision_trial(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Preview the impact of adopting the suggested postal codes, name fixes and rules."""
    folder = output_folder(spark, out_dir, "lookup_revision")
    return evaluate_revision(Register.of(spark, source), folder, run_date)
