"""A live table maintained from the death notice stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from placetally.plans.cohort import filter_by_age, summarise_death_notices
from placetally.sources.folders import materialize
from placetally.sources.versioned import VersionedTable
from placetally.streaming.runner import LiveTable, for_each_batch

_CHILD_SCHEMA = "pmi_id bigint, age_years int"
_REMOVALS_SCHEMA = f"{_CHILD_SCHEMA}, date_of_death date, notices bigint, status string"


def track_death_removals(
    notices: DataFrame,
    persons: DataFrame,
    folder: str,
    run_date: date | None = None,
    every: str | None = None,
) -> LiveTable:
    """Maintain a table of children who are registered as alive but have a dated death notice.

    A child is ``removed`` from the count if all their notices are dated. Any undated notice,
    however late it arrives, sets the status to ``disputed`` and keeps the child in the cohort.
    """
    spark = persons.sparkSession
    children_table = VersionedTable(
        spark, f"{folder}/children", ["pmi_id"], _CHILD_SCHEMA
    )
    if children_table.latest_version() < 0:
        children_table.replace(
            filter_by_age(persons.filter(col("date_of_death").isNull()), run_date)
        )
    removals_table = VersionedTable(
        spark, f"{folder}/table", ["pmi_id"], _REMOVALS_SCHEMA
    )

    def upsert_removals(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        removals_table.upsert(
            updates_df.join(children_table.look_up(updates_df), "pmi_id"), batch_id
        )

    summaries = (
        summarise_death_notices(notices)
        .filter(col("first_date").isNotNull())
        .select(
            "pmi_id",
            col("first_date").alias("date_of_death"),
            "notices",
            when(col("any_undated"), "disputed").otherwise("removed").alias("status"),
        )
    )
    query = for_each_batch(summaries, upsert_removals, f"{folder}/progress", every)
    return LiveTable([query], removals_table.read)
