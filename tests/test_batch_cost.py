"""Test that the cost of a small batch depends on its size, not on the amount of stored data."""

import pytest
from pyspark.sql.functions import col, expr

from placetally.maintenance import placements
from placetally.maintenance.current_addresses import CurrentAddresses
from placetally.maintenance.placements import PlacementStore
from placetally.settings import REPORTING_DATE
from placetally.sources import event_log
from placetally.sources.event_log import EventLog
from placetally.sources.register import Register
from placetally.streaming.geocodes import track_district_moves
from placetally.streaming.runner import read_stream
from placetally.streaming.waits import track_geocode_waits
from tests.support import (
    address,
    geocode,
    parse_timestamp,
    person,
    collect_sorted_rows,
    write_table,
)

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plain_plans(spark):
    """Disable auto-broadcast joins and AQE so Spark does not adapt plans to the small test data."""
    original_conf = {key: spark.conf.get(key) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def collect_with_metrics(df):
    """Run a query and return its rows and the row counts of its largest scan and shuffle."""
    rows = df.collect()
    max_rows = {"Scan parquet": 0, "Exchange": 0}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if (node_name := node.nodeName().strip()) in max_rows:
            metric = (
                "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
            )
            max_rows[node_name] = max(
                max_rows[node_name], node.metrics().apply(metric).value()
            )
    return rows, *max_rows.values()


def corrupt_files(files):
    """Corrupt the files so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_text("not Parquet")


def test_single_address_merge_prunes_scan_and_does_not_shuffle_stored_rows(
    request, spark, table, tmp_path
):
    store = CurrentAddresses(spark, str(tmp_path))
    seed_df = table([address(0)], "addresses")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.merge(seed_df.withColumn("pmi_id", expr("explode(sequence(1L, 20000L))")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    store.merge(table([address(7, added="2022-01-01")], "addresses"))
    request.getfixturevalue("plain_plans")

    batch_df = table([address(7, "2 New Rd", added="2023-01-01")], "addresses")
    rows, max_scanned, max_shuffled = collect_with_metrics(
        store.newer_than_stored(batch_df)
    )
    assert [row.address_line1 for row in rows] == ["2 New Rd"]
    assert 0 < max_scanned < 5_000 and 0 < max_shuffled <= 2
    rows, _, max_shuffled = collect_with_metrics(store.compared_with(0))
    assert len(rows) == 20_000 and max_shuffled <= 2


def test_increment_shuffles_only_affected_people(
    spark, sample_dir, table, tmp_path, plain_plans
):
    store = PlacementStore(Register.from_folder(spark, sample_dir), str(tmp_path))
    store.start(REPORTING_DATE)
    child_id = store.people.read().first().pmi_id
    increment = table([], "addresses"), table(
        [geocode(child_id, "Bay", "2999-01-01")], "geocodes"
    )
    rows, _, max_shuffled = collect_with_metrics(store.newer_evidence(*increment))
    assert len(rows) == max_shuffled == 1


def test_increment_is_shuffled_once(messy, table, tmp_path, shuffled, shuffled_within):
    store = PlacementStore(messy, str(tmp_path))
    store.start(REPORTING_DATE)
    unmatched_df = table([geocode(10**12 + n, "Bay") for n in range(100)], "geocodes")
    shuffle_counts = shuffled_within(placements)
    evidence_df = store.newer_evidence(table([], "addresses"), unmatched_df)
    assert (
        sum(shuffle_counts + shuffled(evidence_df)) == 200
    ), "the rows once, and their bare ids once"


def test_geocode_waits_batch_does_not_read_other_periods(spark, tmp_path):
    def run_stream():
        sources = [(name, str(tmp_path / name)) for name in ("addresses", "geocodes")]
        streams = [read_stream(spark, *source) for source in sources]
        return collect_sorted_rows(
            track_geocode_waits(*streams, str(tmp_path / "store")).wait()
        )

    write_table(
        tmp_path / "addresses/1.parquet", "addresses", [address(1, added="2010-01-01")]
    )
    write_table(tmp_path / "geocodes/1.parquet", "geocodes", [])
    run_stream()
    corrupt_files(list((tmp_path / "store/events").rglob("*.parquet")))
    write_table(
        tmp_path / "addresses/2.parquet", "addresses", [address(1, added="2020-01-01")]
    )
    assert [row[2].year for row in run_stream()] == [2010, 2020]


def test_district_moves_batch_does_not_read_other_children(
    spark, messy, table, tmp_path
):
    register = messy.with_tables(
        persons=table([person(1), person(2)], "persons"),
        mortality=table([], "mortality"),
    )

    def ingest_geocodes(child_id):
        rows = [geocode(child_id, "Vale", "2020-01-01"), geocode(child_id, "Bay")]
        write_table(tmp_path / f"inbox/{child_id}.parquet", "geocodes", rows)
        stream = read_stream(spark, "geocodes", str(tmp_path / "inbox"))
        live_table = track_district_moves(
            stream, register, str(tmp_path / "store"), REPORTING_DATE
        )
        return collect_sorted_rows(live_table.wait())

    ingest_geocodes(1)
    corrupt_files(list((tmp_path / "store/sightings").rglob("*.parquet")))
    assert ingest_geocodes(2) == [
        (child_id, "Hills", "Coast", parse_timestamp("2021-01-01"))
        for child_id in (1, 2)
    ]


def test_event_log_compacts_and_handles_replayed_batches(table, tmp_path, monkeypatch):
    monkeypatch.setattr(event_log, "MERGE_FACTOR", 2)
    log = EventLog(str(tmp_path), ["key"], col("key"), slots_per_part=1)

    def add_and_check_batch(batch_id):
        batch_df = table([(1, batch_id), (batch_id + 2, -1)], "key int, value int")
        assert collect_sorted_rows(log.add(batch_df, batch_id))[:-1] == [
            (1, n) for n in range(batch_id + 1)
        ]

    for batch_id in (0, 1, 1, 2, 3, 3):
        add_and_check_batch(batch_id)
    compacted_files = set(tmp_path.glob("0000000000-0000000003/*/*.parquet"))
    corrupt_files(set(tmp_path.rglob("*.parquet")) - compacted_files)
    add_and_check_batch(4)
