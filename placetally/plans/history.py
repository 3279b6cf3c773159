"""Deduplicate the address and geocode histories to the latest usable record per person."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    struct,
    when,
)

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.dates import start_of_day, interval_since_epoch
from placetally.operators.ranking import first_per_key, nulls_last
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN


@dataclass(frozen=True)
class HistorySpec:
    """Filter and ordering rules for selecting each person's latest record from a history table.

    Undated records rank after dated ones. Ties on date are resolved by ``tie_breaks``, which cover
    all remaining columns, so the result is deterministic regardless of input order.
    """

    name: str
    usable_if: str
    columns: tuple[str, ...]
    tie_breaks: tuple[str, ...]

    def usable(self, df: DataFrame) -> DataFrame:
        return df.filter(f"pmi_id IS NOT NULL AND ({self.usable_if})")

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest usable record for each person.

        Rows are reduced map-side first, so even a heavily skewed ID shuffles only one row per
        task.
        """
        sort_order = [
            desc_nulls_last(DATE_ADDED_COLUMN),
            *map(asc_nulls_last, self.tie_breaks),
        ]
        latest_df = first_per_key(self.usable(df), ["pmi_id"], sort_order)
        return latest_df.selectExpr("pmi_id", *self.columns)

    def per_person(self, df: DataFrame) -> DataFrame:
        """Return each person's ``latest`` record as a struct column named after the history."""
        return self.latest(df).selectExpr(
            "pmi_id", f"({', '.join(self.columns)}) AS {self.name}"
        )

    def newest(self, among: Column | None = None) -> Column:
        """Return the latest-record struct as an aggregate, for streaming or combined aggregations.

        The result is null if no row in the group satisfies the ``among`` predicate.
        """
        sort_key = self._sort_key()
        latest_row = F.min(sort_key if among is None else when(among, sort_key))["row"]
        record = struct(*(latest_row[name].alias(name) for name in self.columns))
        return (
            record if among is None else when(latest_row.isNotNull(), record)
        ).alias(self.name)

    def beats(self, candidate_col: str, current_col: str) -> Column:
        """Check whether the candidate struct outranks the current one. Any record outranks null."""
        is_newer = self._sort_key(f"{candidate_col}.") < self._sort_key(
            f"{current_col}."
        )
        return isnotnull(candidate_col) & (isnull(current_col) | is_newer)

    def _sort_key(self, prefix: str = "") -> Column:
        date_col = prefix + DATE_ADDED_COLUMN
        tie_break_key = nulls_last(
            *(prefix + name for name in self.tie_breaks), date_col
        )
        return struct(
            isnull(date_col),
            -interval_since_epoch(date_col),
            tie_break_key.alias("row"),
        )


ADDRESSES = HistorySpec(
    name="address",
    usable_if="is_active = 1 AND postal_code IS NOT NULL",
    columns=(*ADDRESS_LINE_COLUMNS, "postal_code", DATE_ADDED_COLUMN),
    tie_breaks=("postal_code", *ADDRESS_LINE_COLUMNS),
)
GEOCODES = HistorySpec(
    name="geocode",
    usable_if="district IS NOT NULL OR postal_code IS NOT NULL",
    columns=(
        "postal_code",
        "suburb_id",
        "suburb",
        "district",
        "subdistrict",
        DATE_ADDED_COLUMN,
    ),
    tie_breaks=("district", "subdistrict", "postal_code", "suburb_id", "suburb"),
)


def known_before(cutoff_date: date) -> Column:
    """Return a predicate for records added before the cutoff date. Undated records always match."""
    return col(DATE_ADDED_COLUMN).isNull() | (
        col(DATE_ADDED_COLUMN) < start_of_day(cutoff_date)
    )


def join_per_person(persons_df: DataFrame, *summary_dfs: DataFrame) -> DataFrame:
    """Left join per-person summaries on ``pmi_id``, leaving nulls where there is no match."""
    # The summaries are already partitioned and sorted by person, so the sort-merge join needs no
    # extra shuffle.
    for summary_df in summary_dfs:
        persons_df = persons_df.join(summary_df.hint("merge"), "pmi_id", "left")
    return persons_df


def get_people_with_address(register: Register) -> DataFrame:
    """Return ``address`` and a nullable ``geocode`` for every ID with a usable address.

    Includes IDs that are missing from the persons table.
    """
    return join_per_person(
        ADDRESSES.per_person(register.addresses), GEOCODES.per_person(register.geocodes)
    )


def latest_active_address(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's latest active address that has a postal code."""
    return ADDRESSES.latest(Register.of(spark, source).addresses)


def latest_usable_geocode(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's latest geocode that has a district or a postal code."""
    return GEOCODES.latest(Register.of(spark, source).geocodes)
