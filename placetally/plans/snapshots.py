"""Build point-in-time snapshots of the cohort and its place assignments."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from placetally.functions.columns import any_of
from placetally.functions.dates import in_age_range
from placetally.plans.cohort import (
    is_in_age_range_during,
    summarise_death_notices,
    with_age_and_sex,
)
from placetally.plans.history import (
    ADDRESSES,
    GEOCODES,
    HistorySpec,
    join_per_person,
    known_before,
)
from placetally.plans.location import place
from placetally.plans.places import PLACE_COLUMNS
from placetally.settings import CHILDREN, AgeRange
from placetally.sources.register import Register


def build_placement_snapshots(
    register: Register, snapshot_dates: Iterable[date], ages: AgeRange = CHILDREN
) -> DataFrame:
    """Return each person's place on every ``snapshot_date`` they were alive and in the age range.

    A snapshot includes deaths and history records dated up to the end of that day, plus undated
    history records. ``date_of_death`` is the earliest date across all sources.

    All snapshots share one scan and one shuffle of each table. A person's place is resolved for
    the first date and recomputed only for dates by which a newer record had arrived.
    """
    snapshot_dates = sorted(set(snapshot_dates))
    persons_df = join_per_person(
        register.persons.filter(
            is_in_age_range_during(snapshot_dates[0], snapshot_dates[-1], ages)
        ),
        summarise_death_notices(register.mortality),
        _get_latest_per_period(snapshot_dates, ADDRESSES, register.addresses),
        _get_latest_per_period(snapshot_dates, GEOCODES, register.geocodes),
    ).withColumn("date_of_death", least("date_of_death", "first_date"))
    person_cols = register.persons.columns
    evidence_df = persons_df.select(
        *person_cols, inline(_stretches(len(snapshot_dates)))
    ).filter("is_new")

    snapshot_date = col("snapshot_date")
    death_date = col("date_of_death")
    interval_dates = F.slice(
        lit(snapshot_dates), col("first") + 1, col("past_last") - col("first")
    )
    snapshots_df = place(evidence_df, register).select(
        explode(interval_dates).alias("snapshot_date"),
        *person_cols,
        *PLACE_COLUMNS,
        "route",
    )
    living_df = with_age_and_sex(
        snapshots_df.filter(death_date.isNull() | (death_date > snapshot_date)),
        snapshot_date,
    )
    return living_df.filter(in_age_range("age_years", ages))


def _get_latest_per_period(
    snapshot_dates: Sequence[date], spec: HistorySpec, df: DataFrame
) -> DataFrame:
    """Return each person's latest record added in each snapshot period, or null if none was."""
    cutoff_filters = [known_before(day + timedelta(days=1)) for day in snapshot_dates]
    period_filters = [
        cutoff_filters[0],
        *(current & ~previous for previous, current in pairwise(cutoff_filters)),
    ]
    latest_aggs = [
        spec.newest(in_period).alias(f"{spec.name}_{i}")
        for i, in_period in enumerate(period_filters)
    ]
    return (
        spec.usable(df).filter(cutoff_filters[-1]).groupBy("pmi_id").agg(*latest_aggs)
    )


def _stretches(num_snapshots: int) -> Column:
    """Build an array of each snapshot's effective records, ``is_new`` flag and validity interval."""
    history_names = (ADDRESSES.name, GEOCODES.name)
    is_new = [lit(True)] + [
        any_of(isnotnull(f"{name}_{i}") for name in history_names)
        for i in range(1, num_snapshots)
    ]
    intervals, end_idx = [], lit(num_snapshots)
    for i in reversed(range(num_snapshots)):
        effective_records = [
            coalesce(*(f"{name}_{j}" for j in range(i, -1, -1))).alias(name)
            for name in history_names
        ]
        bounds = [lit(i).alias("first"), end_idx.alias("past_last")]
        intervals.append(struct(is_new[i].alias("is_new"), *bounds, *effective_records))
        end_idx = when(is_new[i], i).otherwise(end_idx)
    return array(*intervals)
