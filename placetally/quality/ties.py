"""Checks for place assignments that depend on tie-breaking."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, sort_array, struct

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.columns import any_of, is_true
from placetally.functions.dates import interval_since_epoch
from placetally.functions.text import match_key
from placetally.plans.cohort import select_cohort
from placetally.plans.history import ADDRESSES, GEOCODES, HistorySpec, join_per_person
from placetally.plans.location import candidate_places, join_location_lookups
from placetally.plans.places import PLACE_COLUMNS
from placetally.settings import REPORTING_DATE
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN


def latest_rows_conflict(columns: Sequence[str]) -> Column:
    """Build an aggregate that is true if rows tied on the latest date differ in ``columns``.

    The rows differ if and only if their minimum and maximum differ, which avoids collecting a
    potentially large number of tied rows.
    """
    content = struct(*map(match_key, columns)).alias("content")
    min_row = F.min(
        struct(
            isnull(DATE_ADDED_COLUMN), -interval_since_epoch(DATE_ADDED_COLUMN), content
        )
    )
    max_row = F.max(struct(DATE_ADDED_COLUMN, content))
    return min_row["content"] != max_row["content"]


def find_ties(cohort: DataFrame, register: Register) -> DataFrame:
    """Return cohort members with tied addresses, geocodes or candidate places."""
    evidence = join_per_person(
        cohort,
        _get_latest_with_tie_flag(
            ADDRESSES, register.addresses, ["postal_code", *ADDRESS_LINE_COLUMNS]
        ),
        _get_latest_with_tie_flag(
            GEOCODES, register.geocodes, ["postal_code", *PLACE_COLUMNS]
        ),
    )
    districts = sort_array(candidate_places()["district"], asc=False)
    flags = {
        "address_tie": col("address_tie"),
        "geocode_tie": col("geocode_tie"),
        "candidate_tie": get(districts, 0) == get(districts, 1),
    }
    return (
        join_location_lookups(evidence, register)
        .select("pmi_id", *(is_true(flag).alias(name) for name, flag in flags.items()))
        .filter(any_of(map(col, flags)))
    )


def _get_latest_with_tie_flag(
    spec: HistorySpec, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    has_tie = latest_rows_conflict(columns).alias(f"{spec.name}_tie")
    return spec.usable(df).groupBy("pmi_id").agg(spec.newest(), has_tie)


def tie_exposure(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """List children whose reported place could change under different tie-breaking rules."""
    register = Register.of(spark, source)
    return find_ties(select_cohort(register, run_date), register)
