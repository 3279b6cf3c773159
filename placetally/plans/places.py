"""Map raw place names and postal codes to the official place hierarchy."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from placetally.functions.columns import ColumnOrName
from placetally.functions.text import RewriteRule, match_key, apply_rewrites
from placetally.operators.joins import fits_broadcast, lookup_join
from placetally.operators.ranking import nulls_last
from placetally.operators.totals import count_by
from placetally.sources.lists import NameFix
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN

PLACE_COLUMNS = ("district", "subdistrict")


def clean_name(name: ColumnOrName, level: str, fixes: Iterable[NameFix]) -> Column:
    """Apply the name fixes for one level (``district`` or ``subdistrict``) in order."""
    return apply_rewrites(name, _build_rewrites(level, fixes))


def spelling(name: ColumnOrName, level: str, fixes: Iterable[NameFix]) -> Column:
    """Clean and normalise a raw name into a join key for matching official names."""
    return match_key(clean_name(name, level, fixes))


def _build_rewrites(level: str, fixes: Iterable[NameFix]) -> list[RewriteRule]:
    return [
        RewriteRule(fix.find_text, fix.new_text if fix.fix_kind == "rename" else None)
        for fix in fixes
        if fix.place_level == level
    ]


def conform_places(df: DataFrame, register: Register) -> DataFrame:
    """Replace ``district`` and ``subdistrict`` with the official names, or nulls if unmatched.

    The cleaned subdistrict is the only join key, because source districts are too often missing,
    outdated or inconsistent to be reliable.
    """
    official_df = register.places.select(
        match_key("subdistrict").alias("_spelling"), *PLACE_COLUMNS
    )
    keyed_df = df.withColumn(
        "_spelling", spelling("subdistrict", "subdistrict", register.name_fixes)
    ).drop(*PLACE_COLUMNS)
    return lookup_join(keyed_df, official_df, ["_spelling"]).drop("_spelling")


def placed_geocodes(geocodes_df: DataFrame, register: Register) -> DataFrame:
    """Conform geocodes to official places, dropping rows with a null ID or no match."""
    identified_df = geocodes_df.filter(col("pmi_id").isNotNull())
    return conform_places(identified_df, register).filter(
        col("subdistrict").isNotNull()
    )


def sightings(geocodes_df: DataFrame, register: Register) -> DataFrame:
    """Return the person ID, date added and official place of each dated, matched geocode."""
    dated_df = geocodes_df.filter(col(DATE_ADDED_COLUMN).isNotNull())
    return placed_geocodes(dated_df, register).select(
        "pmi_id", DATE_ADDED_COLUMN, *PLACE_COLUMNS
    )


def summarise_postal_map(register: Register) -> DataFrame:
    """Aggregate the postal map to one row per ``code`` to prevent join fan-out.

    ``map_rows`` is the code's row count and ``map_places`` lists its distinct official places.
    ``mapped`` is its top-ranked row by district descending, then subdistrict and suburb ascending.
    """
    postal_df = conform_places(
        register.postal_map.filter("postal_code IS NOT NULL"), register
    )
    if fits_broadcast(register.postal_map):
        # Aggregate a small postal map in a single partition to avoid two shuffles.
        postal_df = postal_df.coalesce(1)
    top_ranked = F.min(nulls_last("subdistrict", "suburb"))
    per_district_df = postal_df.groupBy(
        match_key("postal_code").alias("code"), "district"
    ).agg(
        top_ranked["subdistrict"].alias("subdistrict"),
        top_ranked["suburb"].alias("suburb"),
        count("*").alias("rows"),
        collect_set(when(isnotnull("district"), struct(*PLACE_COLUMNS))).alias(
            "places"
        ),
    )
    return per_district_df.groupBy("code").agg(
        F.max(struct(*PLACE_COLUMNS, "suburb")).alias("mapped"),
        F.sum("rows").alias("map_rows"),
        flatten(collect_list("places")).alias("map_places"),
    )


def look_up_postal_code(df: DataFrame, register: Register) -> DataFrame:
    """Join the postal map summary on ``postal_code``. Unmatched codes get an empty summary."""
    keyed_df = df.withColumn("code", match_key("postal_code"))
    summary_df = summarise_postal_map(register)
    joined_df = lookup_join(
        keyed_df, summary_df, ["code"], sized_by=register.postal_map
    )
    return joined_df.drop("code").withColumns(
        {
            "map_rows": coalesce("map_rows", lit(0)),
            "map_places": coalesce("map_places", array()),
        }
    )


def clean_place_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct pair of raw geocoded names with its cleaned names and row count."""
    register = Register.of(spark, source)
    cleaned_cols = [
        clean_name(level, level, register.name_fixes).alias(f"clean_{level}")
        for level in PLACE_COLUMNS
    ]
    return count_by(register.geocodes, PLACE_COLUMNS, "row_count").select(
        *PLACE_COLUMNS, *cleaned_cols, "row_count"
    )


def conform_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each geocode's official place and a ``status`` comparing it with the source names."""
    register = Register.of(spark, source)
    district_key, subdistrict_key = (
        coalesce(spelling(f"given.{level}", level, register.name_fixes), lit(""))
        for level in PLACE_COLUMNS
    )
    rejection_reason = when(subdistrict_key == "", "missing").otherwise("unmatched")
    status = (
        when(isnull("subdistrict"), rejection_reason)
        .when(col("given_district") == match_key("district"), "confirmed")
        .when(col("given_district") == "", "filled")
        .otherwise("overruled")
    )
    geocodes_df = register.geocodes.withColumn("given", struct(*PLACE_COLUMNS))
    conformed_df = conform_places(geocodes_df, register).withColumn(
        "given_district", district_key
    )
    return conformed_df.select(
        "pmi_id", DATE_ADDED_COLUMN, *PLACE_COLUMNS, status.alias("status")
    )


def postal_fallback_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each address's place using only its postal code."""
    register = Register.of(spark, source)
    addresses_df = register.addresses.select("pmi_id", "postal_code", DATE_ADDED_COLUMN)
    return look_up_postal_code(addresses_df, register).select(
        *addresses_df.columns,
        "map_rows",
        "mapped.suburb",
        "mapped.district",
        "mapped.subdistrict",
    )
