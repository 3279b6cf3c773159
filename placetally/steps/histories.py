"""Steps that filter and clean the address and geocode histories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from placetally.functions.addresses import has_placeholder
from placetally.functions.dates import as_date, resolve_run_date
from placetally.functions.text import match_key, strip_phrases
from placetally.operators.rows import union_all, union_distinct, update_where
from placetally.operators.totals import count_by
from placetally.plans.history import GEOCODES
from placetally.plans.places import PLACE_COLUMNS, clean_name, conform_places
from placetally.settings import REPORTING_DATE
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN


def doubtful_addresses(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return addresses with a blank postal code or a future date, unless marked inactive."""
    is_suspect = (match_key("postal_code") == "") | (
        as_date(DATE_ADDED_COLUMN) > resolve_run_date(run_date)
    )
    addresses = Register.of(spark, source).addresses
    return addresses.filter(~col("is_active").eqNullSafe(0) & is_suspect)


def placeholder_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return addresses treated as missing because an address line contains the placeholder."""
    return Register.of(spark, source).addresses.filter(has_placeholder())


def informative_geocodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return geocodes that have an ID and either a district or a postal code."""
    return GEOCODES.usable(Register.of(spark, source).geocodes)


def geocodes_with_district_alias(spark: SparkSession, source: Source) -> DataFrame:
    """Return geocodes whose district is an alias that the name fixes replace."""
    register = Register.of(spark, source)
    aliases = [
        match_key(lit(text))
        for text in _get_fix_search_texts(register, "district", "rename")
    ]
    return register.geocodes.filter(match_key("district").isin(aliases))


def stripped_subdistricts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw subdistrict with its titles removed, before aliases are applied."""
    register = Register.of(spark, source)
    stripped_name = strip_phrases(
        "subdistrict", _get_fix_search_texts(register, "subdistrict", "remove")
    )
    counts_df = count_by(register.geocodes, ["subdistrict"], "row_count")
    return counts_df.withColumn("stripped", stripped_name)


def district_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each district name before and after applying the name fixes."""
    return _get_name_variants(Register.of(spark, source), "district")


def subdistrict_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subdistrict name before and after applying the name fixes."""
    return _get_name_variants(Register.of(spark, source), "subdistrict")


def cleaned_geocodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the geocode history with cleaned district and subdistrict names."""
    register = Register.of(spark, source)
    cleaned_cols = {
        level: clean_name(level, level, register.name_fixes) for level in PLACE_COLUMNS
    }
    return register.geocodes.withColumns(cleaned_cols)


def corrected_geocodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the geocode history with official place names, falling back to the raw names."""
    register = Register.of(spark, source)
    conformed_df = conform_places(
        register.geocodes.withColumn("raw", struct(*PLACE_COLUMNS)), register
    )
    raw_cols = {level: col(f"raw.{level}") for level in PLACE_COLUMNS}
    return update_where(conformed_df, isnull("district"), raw_cols).select(
        *register.geocodes.columns
    )


def postal_code_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw postal code with its normalized lookup key."""
    counts_df = count_by(
        Register.of(spark, source).addresses, ["postal_code"], "row_count"
    )
    return counts_df.withColumn("lookup_key", match_key("postal_code"))


def known_localities(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct postal code and place name combinations from the geocodes and postal map."""
    register = Register.of(spark, source)
    return union_distinct(
        register.postal_map, register.geocodes.select(*register.postal_map.columns)
    )


def person_events(spark: SparkSession, source: Source) -> DataFrame:
    """Union all addresses, geocodes and death notices into one table of dated events."""
    register = Register.of(spark, source)

    def to_events(df: DataFrame, event_type: str, date_col: str) -> DataFrame:
        return df.select(
            "pmi_id", lit(event_type).alias("event"), as_date(date_col).alias("day")
        )

    return union_all(
        to_events(register.addresses, "address", DATE_ADDED_COLUMN),
        to_events(register.geocodes, "geocode", DATE_ADDED_COLUMN),
        to_events(register.mortality, "death notice", "date_of_death"),
    )


def _get_fix_search_texts(register: Register, level: str, kind: str) -> list[str]:
    fixes = register.name_fixes
    return [
        fix.find_text
        for fix in fixes
        if (fix.place_level, fix.fix_kind) == (level, kind)
    ]


def _get_name_variants(register: Register, level: str) -> DataFrame:
    counts_df = count_by(register.geocodes, [level], "row_count")
    return counts_df.withColumn(
        f"clean_{level}", clean_name(level, level, register.name_fixes)
    )
