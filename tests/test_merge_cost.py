"""Test the shuffle cost of merging address batches that are too large to broadcast."""

import pytest

from placetally.maintenance.current_addresses import CurrentAddresses
from placetally.operators import joins
from placetally.sources import versioned
from tests.support import address, collect_sorted_rows


@pytest.fixture
def current(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    store = CurrentAddresses(spark, str(tmp_path))
    store.merge(table([address(n) for n in range(100)], "addresses"))
    return store


def test_rows_older_than_entire_batch_are_not_shuffled(current, table, shuffled):
    newer_df = current.newer_than_stored(
        table([address(7, added="2022-01-01")], "addresses")
    )
    assert max(shuffled(newer_df)) == newer_df.count() == 1
    mixed_batch_df = table(
        [address(7, added="2022-01-01"), address(8, added=None)], "addresses"
    )
    assert collect_sorted_rows(
        current.newer_than_stored(mixed_batch_df).select("pmi_id")
    ) == [(7,)]


@pytest.mark.parametrize("change_versions", [0, 12], ids=["rewritten", "changes"])
def test_merge_outcomes_require_one_shuffle(
    current, table, shuffled, monkeypatch, change_versions
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_VERSIONS", change_versions)
    current.merge(
        table([address(n, added="2022-01-01") for n in (99, 100)], "addresses")
    )
    outcomes_df = current.compared_with(0).select("pmi_id", "outcome")
    assert len(shuffled(outcomes_df)) == 1
    assert collect_sorted_rows(outcomes_df) == list(
        enumerate(["unchanged"] * 99 + ["updated", "inserted"])
    )
