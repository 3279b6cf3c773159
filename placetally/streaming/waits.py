"""Match the address stream with the geocode stream.

A stream-stream join could emit unmatched addresses only after the watermark passes, and would pair
every address of a hot id with each of its geocodes. Instead, both streams are unioned into one
timeline per id and postal code, where each address only needs to find the next geocode.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    when,
)

from placetally.functions.dates import epoch_seconds
from placetally.functions.text import match_key
from placetally.operators.rows import split
from placetally.operators.skew import HotKeys
from placetally.operators.timeline import with_next_time
from placetally.sources.event_log import EventLog
from placetally.sources.folders import materialize
from placetally.sources.schemas import DATE_ADDED_COLUMN
from placetally.sources.versioned import VersionedTable
from placetally.streaming.runner import LiveTable, for_each_batch

MAX_WAIT = timedelta(days=30)

_PERIOD_KEYS = ["pmi_id", "postal_code", "period"]
_PERIODS_PER_PARTITION = 12
_WAIT_KEYS = ["pmi_id", "postal_code", "address_added"]
_WAITS_SCHEMA = """
    pmi_id bigint, postal_code string, address_added timestamp_ntz, geocode_added timestamp_ntz
"""


def build_events(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Union addresses and geocodes into events, bucketed into periods of length ``MAX_WAIT``.

    Each geocode is emitted for its own period and the previous one, so a period contains every
    candidate match for its addresses. This bounds the results that a late row can affect.
    """

    def to_events(df: DataFrame, is_geocode: bool) -> DataFrame:
        period = floor(epoch_seconds(DATE_ADDED_COLUMN) / MAX_WAIT.total_seconds())
        periods = array(period, period - 1) if is_geocode else array(period)
        return df.dropna(subset=["pmi_id", "postal_code", DATE_ADDED_COLUMN]).select(
            "pmi_id",
            match_key("postal_code").alias("postal_code"),
            explode(periods).alias("period"),
            DATE_ADDED_COLUMN,
            lit(is_geocode).alias("is_geocode"),
        )

    return to_events(addresses, False).unionByName(to_events(geocodes, True))


def match_events(events: DataFrame) -> DataFrame:
    """Match each distinct address to the first geocode from 0 to ``MAX_WAIT`` later, if any."""
    within_max_wait = col("next_time") - col(DATE_ADDED_COLUMN) <= make_dt_interval(
        lit(MAX_WAIT.days)
    )
    # Duplicates are dropped within their timeline's partition. Only hot keys justify an extra shuffle.
    event_keys = [*_PERIOD_KEYS, DATE_ADDED_COLUMN]
    if hot_keys := HotKeys.measure(events, event_keys):
        hot_events, other_events = split(events, hot_keys.is_hot(event_keys))
        events = other_events.unionByName(materialize(hot_events.distinct()))
    return (
        with_next_time(events, _PERIOD_KEYS, DATE_ADDED_COLUMN, col("is_geocode"))
        .filter(~col("is_geocode"))
        .distinct()
        .select(
            "pmi_id",
            "postal_code",
            col(DATE_ADDED_COLUMN).alias("address_added"),
            when(within_max_wait, col("next_time")).alias("geocode_added"),
        )
    )


def track_geocode_waits(
    addresses: DataFrame, geocodes: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain a table of addresses and their geocode times, which are null until matched.

    Either side may arrive first. Each batch reads and rematches only the affected periods.
    """
    spark = addresses.sparkSession
    waits_table = VersionedTable(spark, f"{folder}/table", _WAIT_KEYS, _WAITS_SCHEMA)
    event_log = EventLog(
        f"{folder}/events",
        _PERIOD_KEYS,
        col("period").cast("int"),
        _PERIODS_PER_PARTITION,
    )

    def upsert_waits(batch: DataFrame, batch_id: int) -> None:
        waits_table.upsert(match_events(event_log.add(batch, batch_id)), batch_id)

    query = for_each_batch(
        build_events(addresses, geocodes), upsert_waits, f"{folder}/progress", every
    )
    return LiveTable([query], waits_table.read)
