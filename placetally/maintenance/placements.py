"""Stored placements and counts, updated incrementally from new history rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from placetally.functions.dates import resolve_run_date, subtract_years
from placetally.operators.rows import split
from placetally.operators.totals import count_by
from placetally.plans.cohort import MEMBER_COLUMNS
from placetally.plans.history import (
    ADDRESSES,
    GEOCODES,
    HistorySpec,
    join_per_person,
    known_before,
)
from placetally.plans.location import place, assign_cohort_places
from placetally.plans.places import PLACE_COLUMNS
from placetally.plans.report import CELL_COLUMNS, REPORT_TABLE, format_report, publish
from placetally.settings import REPORTING_DATE
from placetally.sources.folders import materialize, output_folder
from placetally.sources.register import Register, Source
from placetally.sources.schemas import SCHEMAS
from placetally.sources.versioned import VersionedTable

PLACEMENT_COLUMNS = (*PLACE_COLUMNS, "route")
_COUNT_KEYS = (*CELL_COLUMNS, "route")


def _struct_type(history: HistorySpec, table: str) -> str:
    return f"struct<{','.join(SCHEMAS[table][name].simpleString() for name in history.columns)}>"


_CELL_SCHEMA = (
    "district string, subdistrict string, route string, sex string, age_years int"
)
_COUNTS_SCHEMA = f"{_CELL_SCHEMA}, people bigint"
_PEOPLE_SCHEMA = f"""
    pmi_id bigint, {_CELL_SCHEMA},
    address {_struct_type(ADDRESSES, "addresses")}, geocode {_struct_type(GEOCODES, "geocodes")}
"""


class PlacementStore:
    """Each child's placement with their latest address and geocode, plus aggregate counts.

    Storing the latest address and geocode lets an increment be applied without rereading the
    histories. The two tables share version numbers. ``people`` is written last and determines
    the committed version, so a failure between the writes leaves them consistent.
    """

    def __init__(self, register: Register, folder: str) -> None:
        self.register = register
        self.folder = folder
        self.people = VersionedTable(
            register.spark, f"{folder}/people", ["pmi_id"], _PEOPLE_SCHEMA
        )
        self._counts = VersionedTable(
            register.spark, f"{folder}/counts", _COUNT_KEYS, _COUNTS_SCHEMA
        )

    def start(self, run_date: date | None = None) -> None:
        """Run a full refresh of the cohort's placements from the register's histories."""
        version = self.people.latest_version() + 1
        placements_df = assign_cohort_places(self.register, run_date)
        placements_df = materialize(placements_df.select(*self.people.schema.names))
        self._counts.replace(count_by(placements_df, _COUNT_KEYS), version)
        self.people.replace(placements_df, version)

    def apply(self, addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
        """Upsert placements for children with newer rows and return those that changed.

        This is idempotent: rows that were already applied never supersede the stored ones.
        """
        version = self.people.latest_version() + 1
        if version == 0:
            raise FileNotFoundError(f"no placements have been stored in {self.folder}")
        placements_df = place(self.newer_evidence(addresses, geocodes), self.register)
        placements_df = materialize(
            placements_df.select("old", *self.people.schema.names)
        )
        changed_df = placements_df.filter(col("old") != struct(*PLACEMENT_COLUMNS))
        self._counts.replace(self._recount(changed_df), version)
        self.people.upsert(placements_df, version)
        return changed_df.select(
            "pmi_id",
            *(col(f"old.{name}").alias(f"old_{name}") for name in PLACEMENT_COLUMNS),
            *(col(name).alias(f"new_{name}") for name in PLACEMENT_COLUMNS),
        )

    def counts(self, group_keys: tuple[str, ...] = _COUNT_KEYS) -> DataFrame:
        """Return the stored counts, grouped by any subset of place, route, sex and age."""
        counts_df = self._counts.read(self.people.latest_version())
        return counts_df.groupBy(*group_keys).agg(F.sum("people").alias("people"))

    def publish_report(self) -> DataFrame:
        """Overwrite the store's report table using the stored counts."""
        return publish(
            format_report(self.counts(CELL_COLUMNS)), f"{self.folder}/{REPORT_TABLE}"
        )

    def newer_evidence(self, addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
        """Return the latest address and geocode of each stored person with a newer incoming row."""
        incoming_ids_df = ADDRESSES.usable(addresses).select("pmi_id")
        incoming_ids_df = materialize(
            incoming_ids_df.union(GEOCODES.usable(geocodes).select("pmi_id"))
        )
        incoming_dfs = (
            ADDRESSES.per_person(addresses).toDF("pmi_id", "new_address"),
            GEOCODES.per_person(geocodes).toDF("pmi_id", "new_geocode"),
        )
        has_newer_address = ADDRESSES.beats("new_address", "address")
        has_newer_geocode = GEOCODES.beats("new_geocode", "geocode")
        return (
            join_per_person(self.people.look_up(incoming_ids_df), *incoming_dfs)
            .filter(has_newer_address | has_newer_geocode)
            .select(
                *MEMBER_COLUMNS,
                struct(*PLACEMENT_COLUMNS).alias("old"),
                coalesce(when(has_newer_address, col("new_address")), "address").alias(
                    "address"
                ),
                coalesce(when(has_newer_geocode, col("new_geocode")), "geocode").alias(
                    "geocode"
                ),
            )
        )

    def _recount(self, changed_df: DataFrame) -> DataFrame:
        """Return the counts with each change subtracted from its old cell and added to the new."""
        decrement = struct("old.*", lit(-1).alias("people"))
        increment = struct(*PLACEMENT_COLUMNS, lit(1).alias("people"))
        deltas_df = changed_df.select(
            "sex", "age_years", inline(array(decrement, increment))
        )
        return (
            deltas_df.unionByName(self._counts.read(self.people.latest_version()))
            .groupBy(*_COUNT_KEYS)
            .agg(F.sum("people").alias("people"))
            .filter(col("people") != 0)
        )


def incremental_location_refresh(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Return the placement changes caused by history rows added on or after ``since``.

    The period defaults to the last year. The placements and report are first built from the
    earlier rows, then updated incrementally.
    """
    register = Register.of(spark, source)
    run_date = resolve_run_date(run_date)
    is_before_cutoff = known_before(
        since or subtract_years(run_date, 1) + timedelta(days=1)
    )
    old_addresses_df, new_addresses_df = split(register.addresses, is_before_cutoff)
    old_geocodes_df, new_geocodes_df = split(register.geocodes, is_before_cutoff)
    store = PlacementStore(
        register.with_tables(addresses=old_addresses_df, geocodes=old_geocodes_df),
        output_folder(spark, out_dir, "placements"),
    )
    store.start(run_date)
    store.publish_report()
    changes_df = store.apply(new_addresses_df, new_geocodes_df)
    store.publish_report()
    return changes_df
