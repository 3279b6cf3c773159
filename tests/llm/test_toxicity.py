"""Test the toxicity models on held-out documents. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from placetally.llm.queries import read_table, toxicity_scores
from placetally.llm.toxicity import THRESHOLD, ToxicityScorer, sample_labelled_documents
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_document(rng, *phrases):
    return " ".join(f"{prose(rng, 20)} {phrase}" for phrase in phrases)


@pytest.fixture(scope="module")
def scorer(table):
    """Fit a scorer on three toxic signals: an insult, stem variants and a bigram of benign words."""
    rng = random.Random(3)
    toxic_texts = [
        make_document(rng, "clod", f"grx{prose(rng, 1)}", "get lost") for _ in range(80)
    ]
    non_toxic_texts = [
        make_document(rng, "get", "lost", "lost get") for _ in range(320)
    ]
    rows = [
        *enumerate(toxic_texts + non_toxic_texts + EDGE_CASE_TEXTS),
        (None, "clod"),
        (0, toxic_texts[0]),
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(500)] + [
        (None, 0),
        (1, None),
        (2, 0),
    ]
    return ToxicityScorer.fit(
        table(rows, DOCUMENTS_SCHEMA), table(labels, LABELS_SCHEMA)
    )


def test_detects_toxic_words_unseen_spellings_and_word_order(scorer, table):
    rng = random.Random(4)
    expected_labels = {
        "CLOD!": True,
        "grxqqq": True,
        "get lost": True,
        "lost get": False,
        "": False,
    }
    rows = [
        (n, make_document(rng, *[phrase] * 3))
        for n, phrase in enumerate(expected_labels)
    ]
    scores = collect_sorted_rows(
        scorer.score(table(rows, DOCUMENTS_SCHEMA)).select("doc_id", "score")
    )
    assert [score >= THRESHOLD for _, score in scores] == list(expected_labels.values())


def test_ngram_probabilities_are_positive_and_sum_to_one(scorer):
    symbols = np.arange(1, 253)
    for level in scorer.models.levels[:-2]:
        for context in level.contexts[:50]:
            probabilities = level.interpolate(
                np.full(252, context), symbols, np.full((252, 2), 1 / 252)
            )
            assert probabilities.min() > 0 and probabilities.sum(
                axis=0
            ) == pytest.approx([1, 1])


def test_log_likelihood_is_batch_independent_and_covers_full_text(scorer):
    texts = ["get", "lost", "z" * 5_000, "z" * 10_000]
    batched, word_counts = scorer.models.log_likelihoods(pa.array(texts))
    unbatched = [
        scorer.models.log_likelihoods(pa.array([text]))[0][0] for text in texts
    ]
    assert (
        batched == pytest.approx(np.array(unbatched))
        and word_counts.tolist() == [1] * 4
    )
    assert batched[3] == pytest.approx(2 * batched[2], rel=0.01)


def test_scores_edge_case_rows_and_preserves_columns(scorer, table):
    long_text = prose(random.Random(5), 50_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " clod" * 3_000]
    rows = [(n, text, "mine") for n, text in enumerate(texts)] + [
        (None, "one", None)
    ] * 2
    documents_df = table(rows, f"{DOCUMENTS_SCHEMA}, score string")
    scores = [
        score
        for _, score in collect_sorted_rows(
            scorer.score(documents_df).select("doc_id", "score")
        )
    ]
    assert scores[0] == scores[1] and scores[2:5] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        collect_sorted_rows(scorer.keep_ordinary(documents_df)) == rows[-2:] + rows[:-3]
    )
    assert collect_sorted_rows(scorer.score(documents_df.limit(0))) == []


def test_sample_is_capped_per_class_without_truncating_texts(table):
    documents_df = table(
        [(n, f"{n:010d}" * (1 + n % 2)) for n in range(500)], DOCUMENTS_SCHEMA
    )
    labels_df = table([(n, n % 2) for n in range(500)], LABELS_SCHEMA)
    sample_df = sample_labelled_documents(
        documents_df, labels_df, max_documents=7, max_characters=90
    )
    assert collect_sorted_rows(sample_df.groupBy("label", length("text")).count()) == [
        (0, 10, 7),
        (1, 20, 5),
    ]


def test_sample_stays_within_limits_with_skewed_doc_id(table):
    hot_key_rows = [(0, f"text {n}") for n in range(1_000)]
    documents_df = table(
        [*hot_key_rows, *[(1, "repeated")] * 1_000, (2, "single")], DOCUMENTS_SCHEMA
    )
    labels_df = table([(n, 1) for n in range(3)], LABELS_SCHEMA)
    sample_df = sample_labelled_documents(
        documents_df, labels_df, max_documents=7, max_characters=90
    )
    assert collect_sorted_rows(sample_df) == [(True, "repeated"), (True, "single")]


def test_untrained_scorer_flags_nothing_as_toxic(table):
    untrained_scorer = ToxicityScorer.fit(
        table([], DOCUMENTS_SCHEMA), table([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        untrained_scorer.keep_ordinary(table([(1, "clod")], DOCUMENTS_SCHEMA))
    ) == [(1, "clod")]


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    scores = toxicity_scores(spark, large_dir).toPandas()
    assert len(scores) == read_table(spark, large_dir, "documents").count()
    held_out = scores[scores.held_out].merge(
        read_table(spark, large_dir, "labels").toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.005
