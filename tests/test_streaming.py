"""Test that streaming tables match batch results after a restart, batch replay and late files."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from placetally.settings import REPORTING_DATE
from placetally.streaming.addresses import ingest_addresses, track_current_addresses
from placetally.streaming.deaths import track_death_removals
from placetally.streaming.geocodes import (
    monitor_geocode_quality,
    track_district_moves,
    track_population,
)
from placetally.streaming.runner import read_stream
from placetally.streaming.waits import track_geocode_waits
from tests.brute_force import group_by_key
from tests.messy import generate_messy_tables
from tests.support import (
    address,
    assert_same_rows,
    get_expected_rows,
    geocode,
    sort_rows,
    parse_timestamp,
    person,
    collect_sorted_rows,
    write_table,
)

ROWS = generate_messy_tables(seed=1)


class StreamFeeder:
    """Writes input files for streaming sources and holds the output table's path."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.store = str(root / "store")
        self.delivered = 0

    def stream(self, table):
        return read_stream(self.spark, table, str(self.root / table), files_per_batch=1)

    def deliver(self, table, rows):
        self.delivered += 1
        write_table(self.root / table / f"{self.delivered}.parquet", table, rows)

    def run_with_a_stop(self, start_stream, *tables):
        """Stream each table in random order as three files, restarting before the third.

        The second micro-batch's checkpoint commit is deleted to force a replay on restart.
        """
        shuffled = {
            name: random.Random(8).sample(ROWS[name], len(ROWS[name]))
            for name in tables
        }
        for name, rows in shuffled.items():
            self.deliver(name, rows[0::3])
            self.deliver(name, rows[1::3])
        self.before_stop = collect_sorted_rows(start_stream().wait())
        commit_files = [
            *self.root.rglob("commits/1"),
            *self.root.rglob("commits/.1.crc"),
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        for name, rows in shuffled.items():
            self.deliver(name, rows[2::3])
        return collect_sorted_rows(start_stream().wait())


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFeeder(spark, tmp_path)


def test_current_addresses_match_batch(feed, messy_dir):
    actual = feed.run_with_a_stop(
        lambda: track_current_addresses(feed.stream("addresses"), feed.store),
        "addresses",
    )
    address_counts = Counter(
        row[0] for row in get_expected_rows("usable_addresses", messy_dir)
    )
    assert actual == [
        (*row, address_counts[row[0]])
        for row in get_expected_rows("latest_active_address", messy_dir)
    ]


def test_uses_rocksdb_state_store_and_preserves_session_conf(spark, feed):
    feed.deliver("addresses", [address(1)])
    original_conf = spark.conf.getAll
    live_table = track_current_addresses(feed.stream("addresses"), feed.store)
    live_table.wait()
    assert (
        "rocksdbPutCount"
        in live_table.queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_address_ingestion_matches_batch(spark, feed, messy, messy_dir):
    actual = feed.run_with_a_stop(
        lambda: ingest_addresses(
            feed.stream("addresses"), messy.address_rules, feed.store
        ),
        "addresses",
    )
    classified = get_expected_rows("classified_addresses", messy_dir)
    assert actual == sort_rows(
        {row[:9] + row[10:] for row in classified if row[0] is not None}
    )
    quarantined_df = spark.read.parquet(f"{feed.store}/quarantine").drop("batch_no")
    assert collect_sorted_rows(quarantined_df) == sort_rows(
        row for row in ROWS["addresses"] if row[0] is None
    )


def test_death_removals_match_batch(feed, messy, messy_dir):
    def start_stream():
        return track_death_removals(
            feed.stream("mortality"), messy.persons, feed.store, REPORTING_DATE
        )

    actual = feed.run_with_a_stop(start_stream, "mortality")
    ages = {
        pmi_id: age
        for pmi_id, _, age, died in get_expected_rows("persons_of_child_age", messy_dir)
        if not died
    }
    assert actual == sort_rows(
        (
            pmi_id,
            ages[pmi_id],
            min(filter(None, dates)),
            len(dates),
            "removed" if all(dates) else "disputed",
        )
        for pmi_id, dates in group_by_key(ROWS["mortality"]).items()
        if pmi_id in ages and any(dates)
    )
    removed_ids = {row[0] for row in actual if row[4] == "removed"}
    assert ages.keys() - removed_ids == {
        row[0] for row in get_expected_rows("living_cohort", messy_dir)
    }


def test_geocode_quality_matches_batch(feed, messy, messy_dir):
    actual = feed.run_with_a_stop(
        lambda: monitor_geocode_quality(feed.stream("geocodes"), messy, feed.store),
        "geocodes",
    )
    official_names = {row[0] for row in get_expected_rows("official_places", messy_dir)}
    flags_by_week = group_by_key(
        (
            added and added.date() - timedelta(added.weekday()),
            (
                1,
                name in official_names,
                district is None and code is not None,
                district is code is None,
            ),
        )
        for _, code, _, _, district, name, added in ROWS["geocodes"]
    )
    weekly_totals = [
        (week, *map(sum, zip(*flags))) for week, flags in flags_by_week.items()
    ]
    assert_same_rows(
        actual, sort_rows((*row, row[2] / row[1]) for row in weekly_totals)
    )


def test_population_counts_match_batch(feed, messy, messy_dir):
    actual = feed.run_with_a_stop(
        lambda: track_population(
            feed.stream("geocodes"), messy, feed.store, REPORTING_DATE
        ),
        "geocodes",
    )
    location_counts = Counter(
        row[3:] for row in get_expected_rows("assign_location", messy_dir)
    )
    assert actual == sort_rows(
        (*location, count) for location, count in location_counts.items()
    )
    assert actual != feed.before_stop
    assert sum(row[3] for row in feed.before_stop) == location_counts.total()


def test_district_moves_match_batch(feed, messy, messy_dir):
    actual = feed.run_with_a_stop(
        lambda: track_district_moves(
            feed.stream("geocodes"), messy, feed.store, REPORTING_DATE
        ),
        "geocodes",
    )
    child_ids = {row[0] for row in get_expected_rows("living_cohort", messy_dir)}
    moves = sorted(
        get_expected_rows("district_moves", messy_dir), key=lambda move: move[3]
    )
    assert actual == sort_rows(
        {move[0]: move for move in moves if move[0] in child_ids}.values()
    )


def test_late_row_retracts_published_move(feed, messy, table):
    register = messy.with_tables(
        persons=table([person(1)], "persons"), mortality=table([], "mortality")
    )
    feed.deliver(
        "geocodes", [geocode(1, "Vale", "2020-01-01"), geocode(1, "Bay", "2021-01-01")]
    )
    live_table = track_district_moves(
        feed.stream("geocodes"), register, feed.store, REPORTING_DATE, "1 second"
    )
    try:
        live_table.queries[0].processAllAvailable()
        assert collect_sorted_rows(live_table.read()) == [
            (1, "Hills", "Coast", parse_timestamp("2021-01-01"))
        ]
        feed.deliver("geocodes", [geocode(1, "Vale", "2021-01-01")])
        live_table.queries[0].processAllAvailable()
        assert collect_sorted_rows(live_table.read()) == []
    finally:
        live_table.stop()


def test_geocode_waits_match_batch(feed):
    actual = feed.run_with_a_stop(
        lambda: track_geocode_waits(
            feed.stream("addresses"), feed.stream("geocodes"), feed.store
        ),
        "addresses",
        "geocodes",
    )

    def extract_events(rows, code_index):
        complete_rows = [
            row for row in rows if None not in (row[0], row[code_index], row[-1])
        ]
        return {
            ((row[0], row[code_index].rstrip(" ").lower()), row[-1])
            for row in complete_rows
        }

    geocode_times = group_by_key(extract_events(ROWS["geocodes"], 1))
    max_wait = timedelta(hours=720)
    assert actual == sort_rows(
        (
            *key,
            added,
            min(
                (ts for ts in geocode_times[key] if added <= ts <= added + max_wait),
                default=None,
            ),
        )
        for key, added in extract_events(ROWS["addresses"], 5)
    )


def test_query_failure_raises_and_stops_sibling_query(spark, feed, messy):
    feed.deliver("addresses", [address(1)])
    # Write an intentionally corrupt Parquet file.
    (feed.root / "addresses" / "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        ingest_addresses(
            feed.stream("addresses"), messy.address_rules, feed.store
        ).wait()
    assert spark.streams.active == []
