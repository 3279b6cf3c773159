"""Live tables maintained from the geocode stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, date_sub, desc, weekday

from placetally.functions.dates import as_date
from placetally.maintenance.placements import PLACEMENT_COLUMNS, PlacementStore
from placetally.operators.joins import lookup_join
from placetally.operators.ranking import first_per_key
from placetally.plans.cohort import select_cohort
from placetally.plans.places import conform_places, sightings
from placetally.reports.movement import district_moves
from placetally.sources.event_log import EventLog
from placetally.sources.folders import materialize
from placetally.sources.lists import inline_table
from placetally.sources.register import Register
from placetally.sources.schemas import DATE_ADDED_COLUMN, SCHEMAS
from placetally.sources.slots import KEY_SLOTS, get_key_slot
from placetally.sources.versioned import VersionedTable
from placetally.streaming.runner import LiveTable, for_each_batch, materialize_aggregate

_LAST_MOVE_SCHEMA = (
    "pmi_id bigint, from_district string, to_district string, moved_at timestamp_ntz"
)
_NUM_ID_PARTITIONS = 16


def compute_weekly_quality(geocodes: DataFrame, register: Register) -> DataFrame:
    """Count conformed, postal-fallback and unusable geocodes per week (starting on Monday)."""
    date_added = as_date(DATE_ADDED_COLUMN)
    no_district = col("no_district")
    has_postal_code = col("postal_code").isNotNull()
    return (
        conform_places(
            geocodes.withColumn("no_district", col("district").isNull()), register
        )
        .groupBy(date_sub(date_added, weekday(date_added)).alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            count("subdistrict").alias("conformed"),
            count_if(no_district & has_postal_code).alias("needs_fallback"),
            count_if(no_district & ~has_postal_code).alias("unusable"),
        )
        .withColumn("conformed_share", col("conformed") / col("row_count"))
    )


def monitor_geocode_quality(
    geocodes: DataFrame, register: Register, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain ``compute_weekly_quality`` as a live table. Late rows update their original week."""
    return materialize_aggregate(
        compute_weekly_quality(geocodes, register), ["week_start"], folder, every
    )


def track_population(
    geocodes: DataFrame,
    register: Register,
    folder: str,
    run_date: date | None = None,
    every: str | None = None,
) -> LiveTable:
    """Maintain child counts per place and route, based on the geocodes received so far.

    The first run initializes the cohort's placements without geocodes. Each batch then reassigns
    the children whose latest geocode changed, so the counts always sum to the cohort size.
    """
    spark = register.spark
    empty_geocodes = inline_table(spark, [], SCHEMAS["geocodes"])
    empty_addresses = inline_table(spark, [], SCHEMAS["addresses"])
    store = PlacementStore(register.with_tables(geocodes=empty_geocodes), folder)
    if store.people.latest_version() < 0:
        store.start(run_date)

    def update_placements(batch: DataFrame, batch_id: int) -> None:
        store.apply(empty_addresses, batch)

    query = for_each_batch(geocodes, update_placements, f"{folder}/progress", every)
    return LiveTable([query], lambda: store.counts(PLACEMENT_COLUMNS))


def track_district_moves(
    geocodes: DataFrame,
    register: Register,
    folder: str,
    run_date: date | None = None,
    every: str | None = None,
) -> LiveTable:
    """Maintain each child's most recent change of district.

    A late row can invalidate any move and restore an earlier one, so all sightings must be kept.
    They are stored in a log partitioned by id, because per-person streaming state would grow too
    large for the catch-all id. Each batch reads and reprocesses only the children it contains.
    """
    spark = register.spark
    children = VersionedTable(spark, f"{folder}/children", ["pmi_id"], "pmi_id bigint")
    if children.latest_version() < 0:
        children.replace(select_cohort(register, run_date))
    event_log = EventLog(
        f"{folder}/sightings",
        ["pmi_id"],
        get_key_slot(["pmi_id"]),
        KEY_SLOTS // _NUM_ID_PARTITIONS,
    )
    moves_table = VersionedTable(
        spark, f"{folder}/table", ["pmi_id"], _LAST_MOVE_SCHEMA
    )

    def upsert_moves(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        affected_children = children.look_up(batch)
        history = event_log.add(
            lookup_join(batch, affected_children, ["pmi_id"], "inner", sized_by=batch),
            batch_id,
        )
        latest_moves = first_per_key(
            district_moves(history), ["pmi_id"], [desc("moved_at")]
        )
        # A child without a move gets a row of nulls, which retracts any previously published move.
        moves_table.upsert(
            affected_children.join(latest_moves, "pmi_id", "left"), batch_id
        )

    stream = sightings(geocodes, register).drop("subdistrict")
    query = for_each_batch(stream, upsert_moves, f"{folder}/progress", every)
    return LiveTable(
        [query], lambda: moves_table.read().filter(col("moved_at").isNotNull())
    )
