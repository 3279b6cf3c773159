"""Test vote aggregation across address features in the place model."""

import pytest

from placetally.learning import place_model
from placetally.learning.place_model import SMOOTHING_VOTES, predict
from placetally.operators import joins
from tests.support import collect_sorted_rows

MODEL_SCHEMA = "clue bigint, votes array<struct<place: string, weight: bigint>>"
PEOPLE_SCHEMA = "pmi_id bigint, clues array<bigint>"
VOTES = [(1, [("Vale", 5), ("Bay", 5)]), (2, [("Vale", 3)])]


@pytest.mark.parametrize("room", [0, 2, 4])
def test_predictions_match_for_broadcast_and_shuffled_weights(table, monkeypatch, room):
    monkeypatch.setattr(place_model, "MAX_BROADCAST_WEIGHTS", room)
    people_df = table(enumerate([[1], [1, 2], [2, 9], [9], []]), PEOPLE_SCHEMA)
    assert collect_sorted_rows(
        predict(people_df, table(VOTES, MODEL_SCHEMA), "None")
    ) == [
        (0, "Bay", 5 / (10 + SMOOTHING_VOTES)),
        (1, "Vale", 8 / (13 + SMOOTHING_VOTES)),
        (2, "Vale", 3 / (3 + SMOOTHING_VOTES)),
        (3, "None", 0.0),
        (4, "None", 0.0),
    ]


def test_frequent_features_of_large_model_are_not_shuffled(
    table, monkeypatch, shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    people_df = table([(n, [1, 2]) for n in range(100)], PEOPLE_SCHEMA)
    assert sum(shuffled(predict(people_df, table(VOTES, MODEL_SCHEMA), "None"))) == 100
