"""Test the helpers that run inside Spark tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placetally.llm import tasks
from placetally.llm.tasks import slice_batches, rebatch_by_key
from placetally.llm.words import FoldedWords, WordCache, to_strings
from placetally.sources.folders import list_folder, scratch_scope


def test_shipped_package_survives_scratch_scope_cleanup(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ARCHIVE_NAME", "shipped-within-a-scope.zip")
    with scratch_scope(spark):
        tasks.ship_package(spark)
        tasks.ship_package(spark)
    [archive_path] = [
        name for name in spark.sparkContext.listFiles if tasks.ARCHIVE_NAME in name
    ]
    assert list_folder(spark, archive_path.rpartition("/")[0]) == [tasks.ARCHIVE_NAME]


def test_slice_batches_keeps_all_rows_intact():
    texts = ["a" * 4, None, "", "b" * 100, "c", "d" * 9]
    batches = slice_batches([pa.record_batch({"text": texts})], "text", 10)
    assert [batch["text"].to_pylist() for batch in batches] == [texts[:4], texts[4:]]


@settings(max_examples=100)
@given(st.lists(st.integers(-3, 3), max_size=20), st.integers(1, 6))
def test_no_key_is_split_between_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_words_are_normalized_and_hashed_by_content():
    words = FoldedWords.split(["Été, 2024: l'ÉTÉ!", "", "--", "漢字ab ba"])
    assert words.texts() == ["été 0000 l été", "", "", "漢 字 ab ba"]
    assert words.counts.tolist() == [4, 0, 0, 4]
    hashes = words.hashes()
    assert hashes[0] == hashes[3] and len(np.unique(hashes)) == 7


def test_to_strings_handles_nulls_and_invalid_utf8():
    # The second value is intentionally invalid UTF-8.
    texts = pa.array([None, b"a\xffb"], pa.binary()).view(pa.string())
    assert to_strings(texts) == ["", "a�b"]


def test_word_cache_reuses_results_and_stays_correct_after_eviction():
    computed_words = []

    def to_uppercase(words):
        computed_words.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.string())

    cache = WordCache(to_uppercase, max_bytes=50)
    for letters in ("ab", "bca", "def", "fab"):
        assert cache(pa.array(list(letters))).to_pylist() == list(letters.upper())
    assert computed_words == list("abcdeff")
