"""Exports of child records for district offices and clerical review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.plans.location import (
    ASSIGNED_COLUMNS,
    needs_fallback,
    assign_cohort_places,
)
from placetally.settings import REPORTING_DATE, Route
from placetally.sources.delimited import read_delimited, write_delimited
from placetally.sources.folders import materialize, output_folder
from placetally.sources.register import Register, Source
from placetally.sources.sinks import overwrite_table

MANIFEST = "_manifest"


def export_by_district(assigned_df: DataFrame, folder: str) -> DataFrame:
    """Write CSV files partitioned by district and return their manifest.

    The manifest is computed by reading the files back. It is written last, inside the export
    folder, so overwriting an export removes it and its presence marks the export as complete.
    """
    write_delimited(
        assigned_df.withColumn("office", col("district")), folder, ["office"]
    )
    exported_df = read_delimited(assigned_df.sparkSession, folder, assigned_df.schema)
    manifest_df = materialize(
        exported_df.groupBy("district").agg(
            count("*").alias("people"),
            count_distinct("subdistrict").alias("subdistricts"),
            count_if(col("sex").isNull()).alias("null_sex"),
            F.min("pmi_id").alias("first_id"),
            F.max("pmi_id").alias("last_id"),
        )
    )
    write_delimited(manifest_df, f"{folder}/{MANIFEST}")
    return manifest_df


def list_unresolved(placements_df: DataFrame) -> DataFrame:
    """Return the people not resolved by geocode or postal map, each with the ``cause``."""
    cause = (
        when(~needs_fallback(), "geocode_unmatched")
        .when(col("postal_code").isNull(), "no_postal_code")
        .when(col("map_rows") == 0, "code_unmapped")
        .otherwise("map_name_unmatched")
    )
    unresolved_df = placements_df.filter(col("route") != Route.RESOLVED)
    return unresolved_df.select(
        "pmi_id", "route", cause.alias("cause"), *ADDRESS_LINE_COLUMNS, "postal_code"
    )


def district_extract_export(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each district office's list of children, with a manifest to verify completeness."""
    assigned_df = assign_cohort_places(Register.of(spark, source), run_date).select(
        *ASSIGNED_COLUMNS
    )
    return export_by_district(
        assigned_df, output_folder(spark, out_dir, "district_extracts")
    )


def unresolved_worklist(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the clerical worklist of unresolved children, partitioned by route."""
    worklist_df = list_unresolved(
        assign_cohort_places(Register.of(spark, source), run_date)
    )
    return overwrite_table(
        worklist_df, output_folder(spark, out_dir, "unresolved_worklist"), ["route"]
    )
