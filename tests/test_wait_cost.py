"""Test the shuffle cost of matching addresses to their geocodes."""

import pytest

from placetally.streaming.waits import build_events, match_events
from tests.support import address, geocode, parse_timestamp, collect_sorted_rows


@pytest.mark.parametrize(("copies", "moved"), [(3, 5), (20_000, 3)])
def test_shuffles_events_once_and_collapses_high_volume_duplicates(
    table, shuffled, copies, moved
):
    addresses_df = table([address(1)] * copies, "addresses")
    geocodes_df = table([geocode(1, "Bay", "2021-01-05", code="0001")], "geocodes")
    waits_df = match_events(build_events(addresses_df, geocodes_df))
    assert shuffled(waits_df) == [moved]
    assert collect_sorted_rows(waits_df) == [
        (1, "0001", parse_timestamp("2021-01-01"), parse_timestamp("2021-01-05"))
    ]
