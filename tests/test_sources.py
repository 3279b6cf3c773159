import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest

from placetally.sources import versioned
from placetally.sources.delimited import read_delimited, write_delimited
from placetally.sources.folders import (
    list_folder,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from placetally.sources.register import Register
from placetally.sources.sinks import append_batch, read_table, overwrite_table
from placetally.sources.versioned import VersionedTable
from tests.support import sort_rows, parse_timestamp, collect_sorted_rows

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)


def test_delimited_files_round_trip_special_characters(spark, table, tmp_path):
    alphabet = '",\\\r\n \ta#\0\ufeff'
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    texts += [None, "NULL", "\\N", "0012", "é🏠" * 20_000]
    timestamps = [
        "1900-01-01",
        "2021-03-14 02:30:00.000001",
        "0001-01-01",
        "9999-12-31 23:59:59",
        None,
    ]
    rows = [
        (text, parse_timestamp(ts), text)
        for text, ts in zip(texts, itertools.cycle(timestamps))
    ]
    input_df = table(
        [*rows, (None, None, None)], "first string, at timestamp_ntz, last string"
    )
    write_delimited(input_df, str(tmp_path))
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), input_df.schema)
    ) == collect_sorted_rows(input_df)


def test_upserts_replace_by_key_and_old_versions_stay_readable(stored, table):
    assert (stored.latest_version(), collect_sorted_rows(stored.read())) == (-1, [])
    stored.upsert(table([(1, "a"), (2, "b"), (None, "c")], KEY_VALUE_SCHEMA))
    stored.upsert(table([(2, "B"), (3, "d")], KEY_VALUE_SCHEMA))
    stored.upsert(table([(None, "C"), (3, None)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(stored.read()) == [
        (None, "C"),
        (1, "a"),
        (2, "B"),
        (3, None),
    ]
    assert collect_sorted_rows(stored.read(1)) == [
        (None, "c"),
        (1, "a"),
        (2, "B"),
        (3, "d"),
    ]
    stored.replace(table([(9, "z")], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(stored.read()) == [(9, "z")]


def test_failed_upsert_preserves_last_committed_version(stored, table):
    stored.upsert(table([(1, "a")], KEY_VALUE_SCHEMA))
    failing_df = stored.read().selectExpr(
        "key", "string(raise_error('power cut')) AS value"
    )
    with pytest.raises(Exception, match="power cut"):
        stored.upsert(failing_df)
    assert collect_sorted_rows(stored.read()) == [(1, "a")]
    stored.upsert(table([(2, "b")], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(stored.read()) == [(1, "a"), (2, "b")]


def test_replayed_upserts_and_compaction_preserve_table_contents(
    stored, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_VERSIONS", 2)
    expected = {}
    for version in (0, 0, 1, 2, 3, 3, 4, 4):
        changes = {version: "new", version // 2: f"changed in {version}"}
        stored.upsert(table(changes.items(), KEY_VALUE_SCHEMA), version)
        expected |= changes
        assert collect_sorted_rows(stored.read()) == sort_rows(expected.items())
    scanned_dirs = {Path(file).parent.name for file in stored.read().inputFiles()}
    assert scanned_dirs == {"0000000003.full", "0000000004.changes"}


def test_append_batch_is_idempotent(spark, table, tmp_path):
    batches = [
        table([(1, "a"), (2, "b")], KEY_VALUE_SCHEMA),
        table([(3, "a")], KEY_VALUE_SCHEMA),
        table([], KEY_VALUE_SCHEMA),
    ]
    for batch_id in (0, 1, 1, 2):
        append_batch(batches[batch_id], str(tmp_path / "split"), batch_id, ["value"])
        append_batch(batches[batch_id], str(tmp_path / "plain"), batch_id)
        written_df = read_table(
            spark, f"{tmp_path}/plain/batch_no={batch_id}", batches[0].schema
        )
        assert collect_sorted_rows(written_df) == collect_sorted_rows(batches[batch_id])
    for name in ("split", "plain"):
        all_batches_df = read_table(spark, str(tmp_path / name), batches[0].schema)
        assert collect_sorted_rows(all_batches_df) == [(1, "a"), (2, "b"), (3, "a")]


def test_overwrite_rejects_directory_with_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        overwrite_table(table([(1, "a")], KEY_VALUE_SCHEMA), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_scope_removes_only_its_own_directories(spark, table):
    preexisting_df = materialize(table([(1, "a")], KEY_VALUE_SCHEMA))
    with scratch_scope(spark):
        parent, _, name = scratch_folder(spark).rpartition("/")
        assert parent == shared_folder(spark) and name in list_folder(spark, parent)
    assert name not in list_folder(spark, parent)
    assert collect_sorted_rows(preexisting_df) == [(1, "a")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_lists_are_ordered_and_enforce_row_limit(spark, messy, messy_dir):
    assert [fix.fix_id for fix in messy.name_fixes] == [1, 2, 3, 4, 5]
    limited_register = Register.from_folder(spark, messy_dir, max_list_rows=3)
    with pytest.raises(ValueError, match="address_rules has over 3 rows"):
        list(limited_register.with_tables().address_rules)
