"""Test reruns, replays and failure recovery for the jobs that maintain stored tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from placetally.maintenance.address_history import (
    address_history_compaction,
    deduplicate_addresses,
)
from placetally.maintenance.backfill import ReportHistory
from placetally.maintenance.current_addresses import CurrentAddresses
from placetally.maintenance.deaths import DeathRegister
from placetally.maintenance.exports import (
    MANIFEST,
    export_by_district,
    unresolved_worklist,
)
from placetally.maintenance.extracts import AddressExtracts
from placetally.maintenance.placements import PlacementStore
from placetally.maintenance.stages import STAGES, StagedRun
from placetally.plans.location import ASSIGNED_COLUMNS
from placetally.plans.report import CELL_COLUMNS
from placetally.settings import REPORTING_DATE
from placetally.sources.delimited import write_delimited
from placetally.sources.schemas import SCHEMAS
from tests.messy import generate_messy_tables
from tests.support import (
    address,
    get_expected_rows,
    sort_rows,
    person,
    collect_sorted_rows,
)

ROWS = generate_messy_tables(seed=1)
HEADER = ",".join(SCHEMAS["addresses"].names)


def list_part_files(folder):
    return sorted(path for path in folder.rglob("part-*"))


def list_subfolders(folder):
    return sorted(path.name for path in folder.iterdir() if path.is_dir())


def test_resume_skips_completed_stages_and_reruns_incomplete_stages(
    messy, messy_dir, table, tmp_path
):
    StagedRun(messy, str(tmp_path)).start(REPORTING_DATE, stop_after="resolve_location")
    completed_files = list_part_files(tmp_path / "stages")
    table([(1,)], "half_written int").write.parquet(
        str(tmp_path / "stages" / "assign_location")
    )
    assert "population_report" not in list_subfolders(tmp_path)

    # With an empty persons table, recomputing a completed stage would produce no rows.
    run = StagedRun(messy.with_tables(persons=table([], "persons")), str(tmp_path))
    run.resume()

    assert set(completed_files) < set(list_part_files(tmp_path / "stages"))
    for name in STAGES:
        assert collect_sorted_rows(run.stage(name)) == get_expected_rows(
            name, messy_dir
        )
    assert collect_sorted_rows(run.report()) == get_expected_rows(
        "population_report", messy_dir
    )

    run.start(REPORTING_DATE, stop_after="living_cohort")
    assert collect_sorted_rows(run.status()) == [(1, "living_cohort", 0, 1)]
    with pytest.raises(FileNotFoundError, match="has not finished assign_location"):
        run.stage("assign_location")
    assert collect_sorted_rows(run.report()) == get_expected_rows(
        "population_report", messy_dir
    )


def test_resume_fails_without_previous_run(messy, tmp_path):
    with pytest.raises(FileNotFoundError, match="no run to resume"):
        StagedRun(messy, str(tmp_path)).resume()


def test_extracts_are_loaded_intact_and_exactly_once(spark, messy, tmp_path):
    inbox = tmp_path / "inbox"
    write_delimited(messy.addresses, str(inbox))
    extracts = AddressExtracts(spark, str(tmp_path / "store"))
    extracts.load(str(inbox))
    # The second row of this synthetic file is deliberately malformed.
    late_rows = [
        "77,1 Test Rd,,,,0001,1,2021-01-01 00:00:00",
        "seventy,a,,,,0001,1,",
        "78,short",
    ]
    (inbox / "late.csv").write_text("\n".join([HEADER, *late_rows, ""]))
    extracts.load(str(inbox))
    extracts.load(str(inbox))

    valid_rows = [
        row for row in ROWS["addresses"] if row[0] is not None and row[6] in (0, 1)
    ]
    assert collect_sorted_rows(extracts.accepted()) == sort_rows(
        [*valid_rows, address(77)]
    )
    rejected_rows = collect_sorted_rows(
        extracts.quarantined().select("reject_reason", "raw_text")
    )
    assert len(rejected_rows) == len(ROWS["addresses"]) - len(valid_rows) + 2
    assert {reason for reason, _ in rejected_rows} == {
        "null_id",
        "bad_flag",
        "unreadable",
    }
    assert {text.strip() for _, text in rejected_rows if text} == set(late_rows[1:])


@pytest.mark.parametrize("corrected_name", ["extract.csv", "corrected.csv"])
def test_load_fails_on_swapped_columns_until_file_is_replaced(
    spark, tmp_path, corrected_name
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    swapped_header = HEADER.replace(
        "address_line1,address_line2", "address_line2,address_line1"
    )
    (inbox / "extract.csv").write_text(f"{swapped_header}\n1,,1 Test Rd,,,0001,1,\n")
    extracts = AddressExtracts(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="header"):
        extracts.load(str(inbox))
    assert collect_sorted_rows(extracts.accepted()) == []

    (inbox / "extract.csv").unlink()
    (inbox / corrected_name).write_text(f"{HEADER}\n1,1 Test Rd,,,,0001,1,\n")
    extracts.load(str(inbox))
    assert collect_sorted_rows(extracts.accepted()) == [address(1, added=None)]


def test_loads_extract_with_crlf_and_millisecond_timestamps(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    row = '1,"two\r\nlines",,,,0001,1,2021-01-01 10:00:00.123'
    (tmp_path / "inbox" / "extract.csv").write_bytes(f"{HEADER}\r\n{row}\r\n".encode())
    extracts = AddressExtracts(spark, str(tmp_path / "store"))
    extracts.load(str(tmp_path / "inbox"))
    expected = address(1, "two\nlines", added="2021-01-01 10:00:00.123")
    assert collect_sorted_rows(extracts.accepted()) == [expected]


def test_address_merge_is_order_independent_and_idempotent(
    spark, table, messy_dir, tmp_path
):
    store = CurrentAddresses(spark, str(tmp_path))
    for offset in (2, 0, 1):
        version = store.merge(table(ROWS["addresses"][offset::3], "addresses"))
    store.merge(table(ROWS["addresses"][0::3], "addresses"))
    expected = [
        (*row, "unchanged")
        for row in get_expected_rows("latest_active_address", messy_dir)
    ]
    assert collect_sorted_rows(store.compared_with(version)) == expected


def test_merge_upserts_only_newer_active_addresses(spark, table, tmp_path):
    store = CurrentAddresses(spark, str(tmp_path))
    initial_version = store.merge(
        table([address(1), address(2), address(3)], "addresses")
    )
    batch = [
        address(1, "Newer Rd", added="2022-01-01"),
        address(2, "Older Rd", added="2020-01-01"),
        address(3, "Inactive Rd", added="2022-01-01", active=0),
        address(4, added=None),
    ]
    store.merge(table(batch, "addresses"))
    outcomes = collect_sorted_rows(
        store.compared_with(initial_version).select("pmi_id", "outcome")
    )
    assert outcomes == [
        (1, "updated"),
        (2, "unchanged"),
        (3, "unchanged"),
        (4, "inserted"),
    ]


def test_death_merge_is_incremental_and_idempotent(
    spark, messy, table, messy_dir, tmp_path
):
    store = DeathRegister(spark, str(tmp_path))
    store.start(messy.persons)
    for offset in (1, 0):
        store.merge(table(ROWS["mortality"][offset::2], "mortality"))
    assert collect_sorted_rows(store.people.read()) == get_expected_rows(
        "register_death_merge", messy_dir
    )

    for _ in range(2):
        store.merge(messy.mortality)
    assert collect_sorted_rows(store.people.read()) == get_expected_rows(
        "register_death_merge", messy_dir
    )
    known_ids = {row[0] for row in ROWS["persons"]}
    quarantined_rows = [
        row[:2]
        for row in collect_sorted_rows(store.quarantine.read())
        for _ in range(row[2])
    ]
    assert (
        quarantined_rows
        == sort_rows(row for row in ROWS["mortality"] if row[0] not in known_ids)
        != []
    )


def test_compaction_counts_every_row_and_leaves_no_duplicates(
    spark, messy_dir, tmp_path
):
    compacted_df = address_history_compaction(spark, messy_dir, out_dir=str(tmp_path))
    assert compacted_df.agg(F.sum("copies")).first()[0] == len(ROWS["addresses"])
    assert deduplicate_addresses(compacted_df).count() == compacted_df.count()
    assert "added_year=1900" in list_subfolders(tmp_path / "compacted_addresses")


def test_history_is_backfilled_and_rebuilt_per_date_partition(
    messy, messy_dir, table, tmp_path
):
    snapshot_dates = [date(year, 2, 28) for year in range(2019, 2024)]
    expected = get_expected_rows("report_history_backfill", messy_dir)
    history = ReportHistory(messy, str(tmp_path))
    history.fill(snapshot_dates[:2])
    (tmp_path / f"snapshot_date={snapshot_dates[2]}" / "_temporary").mkdir(parents=True)
    initial_files = list_part_files(tmp_path)

    assert history.fill(snapshot_dates) == snapshot_dates[2:]
    assert collect_sorted_rows(history.read()) == expected

    empty_cohort_register = messy.with_tables(
        persons=table([person(1, born=None)], "persons")
    )
    ReportHistory(empty_cohort_register, str(tmp_path)).rebuild([snapshot_dates[3]])
    assert collect_sorted_rows(history.read()) == [
        row for row in expected if row[0] != snapshot_dates[3]
    ]
    assert set(initial_files) < set(list_part_files(tmp_path))


def test_incremental_updates_match_full_recompute_after_failure(
    messy, messy_dir, table, tmp_path, monkeypatch
):
    def make_batch(offset):
        return {
            name: table(ROWS[name][offset::3], name)
            for name in ("addresses", "geocodes")
        }

    def fail_upsert(*_):
        raise OSError("power cut")

    store = PlacementStore(messy.with_tables(**make_batch(0)), str(tmp_path))
    store.start(REPORTING_DATE)
    initial_counts = collect_sorted_rows(store.counts(CELL_COLUMNS))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(store.people, "upsert", fail_upsert)
        store.apply(**make_batch(1))
    assert collect_sorted_rows(store.counts(CELL_COLUMNS)) == initial_counts

    assert collect_sorted_rows(store.apply(**make_batch(2))) and collect_sorted_rows(
        store.apply(**make_batch(1))
    )
    assert collect_sorted_rows(store.apply(**make_batch(1))) == []
    stored_df = store.people.read().select(*ASSIGNED_COLUMNS)
    assert collect_sorted_rows(stored_df) == get_expected_rows(
        "assign_location", messy_dir
    )
    assert collect_sorted_rows(store.publish_report()) == get_expected_rows(
        "population_report", messy_dir
    )


def test_export_removes_stale_district_partitions(table, tmp_path):
    schema = (
        "pmi_id bigint, sex string, age_years int, district string, subdistrict string"
    )
    export_by_district(table([(1, "F", 3, "Coast", "Bay")], schema), str(tmp_path))
    children = [(2, None, 4, "Hills", "Vale"), (3, "", 5, "Hills", 'Top, "End"')]
    manifest_df = export_by_district(table(children, schema), str(tmp_path))
    assert collect_sorted_rows(manifest_df) == [("Hills", 2, 2, 1, 2, 3)]
    assert list_subfolders(tmp_path) == [MANIFEST, "office=Hills"]
    headers = {
        path.read_text().splitlines()[0]
        for path in list_part_files(tmp_path / "office=Hills")
    }
    assert headers == {"pmi_id,sex,age_years,district,subdistrict"}


def test_worklist_overwrites_previous_output(spark, messy_dir, empty_dir, tmp_path):
    unresolved_worklist(spark, messy_dir, out_dir=str(tmp_path))
    partitions = list_subfolders(tmp_path / "unresolved_worklist")
    assert partitions == ["route=no_address", "route=outside", "route=rule"]
    assert (
        collect_sorted_rows(
            unresolved_worklist(spark, empty_dir, out_dir=str(tmp_path))
        )
        == []
    )


def test_compaction_sorts_a_bounded_number_of_rows_per_task(table, monkeypatch):
    monkeypatch.setattr("placetally.operators.skew.ROWS_PER_TASK", 100)
    compacted_df = deduplicate_addresses(
        table([address(n) for n in range(3_000)], "addresses")
    )
    partition_sizes_df = compacted_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in collect_sorted_rows(partition_sizes_df)) < 200


def test_skewed_duplicates_are_aggregated_before_shuffle(table, shuffled):
    rows = [address(1), address(1, "1 TEST RD ")] * 5_000 + [address(2)]
    compacted_df = deduplicate_addresses(table(rows, "addresses")).select(
        "pmi_id", "address_line1", "copies"
    )
    assert max(shuffled(compacted_df)) < 500
    assert collect_sorted_rows(compacted_df) == [
        (1, "1 TEST RD ", 10_000),
        (2, "1 Test Rd", 1),
    ]
