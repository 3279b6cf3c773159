"""Two class-conditional Kneser-Ney language models with pooled counts for rare n-grams.

Each word is conditioned on the previous word. The bigram model backs off to word unigrams, then
to character n-grams of decreasing order, so out-of-vocabulary variants of a word are scored too.

As in standard Kneser-Ney, each n-gram contributes one continuation count to the next lower order.
Here that count is split between the classes in proportion to the n-gram's class counts. An n-gram
pruned for low frequency contributes its full count. When the class split is not statistically
significant, both models use the pooled count, so neutral words add no noise to the likelihood ratio.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, rint, when

from placetally.llm import arrays
from placetally.llm.tasks import Columns, map_slices
from placetally.llm.words import FoldedWords, to_strings
from placetally.operators.rows import union_all
from placetally.sources.folders import materialize

DISCOUNT = 0.75
MIN_COUNT = 5
# Topics and languages are never balanced across a sample's classes. A count is class-specific only
# if its odds differ from the prior by more than this factor, with at least this G statistic.
TOLERATED_ODDS_RATIO = 3.0
SIGNIFICANCE_THRESHOLD = 8.0
# Words are deduplicated by context window, so copied passages do not inflate the counts.
NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
# Each character is hashed to one byte, so an n-gram of up to eight fits in a 64-bit integer.
# Byte 0 pads the start of a word and byte 1 marks its end.
CHAR_NGRAM_ORDERS = (1, 3, 5, 8)
END_OF_WORD = 1
NUM_CHAR_CODES = 251
WORD_LEVEL = len(CHAR_NGRAM_ORDERS)
BIGRAM_LEVEL = len(CHAR_NGRAM_ORDERS) + 1


@dataclass(frozen=True)
class Level:
    """Lookup tables for one n-gram order, with a column per class and a last row for unseen keys."""

    grams: pd.Index
    discounted: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray

    @classmethod
    def estimate(
        cls, ngrams: pd.DataFrame, contexts: pd.DataFrame, prior: float
    ) -> "Level":
        """Estimate from ``total`` and ``positive`` counts of retained n-grams and their contexts."""
        context_index = pd.Index(contexts["context"].to_numpy())
        context_ids = context_index.get_indexer(ngrams["context"])

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(contexts), 2))
            np.add.at(sums, context_ids, values)
            return sums

        counts = _counts_by_class(ngrams)
        totals = counts.sum(axis=1, keepdims=True)
        shares, is_significant = _class_shares(counts, prior)
        pooled = np.maximum(
            _counts_by_class(contexts) - sum_by_context(counts * is_significant), 0
        )
        pooled_shares, _ = _class_shares(pooled, prior)
        context_totals = (
            sum_by_context(totals * shares * is_significant)
            + pooled.sum(axis=1)[:, None] * pooled_shares
        )
        shares = np.where(is_significant, shares, pooled_shares[context_ids])
        discounted = (totals - DISCOUNT) * shares / context_totals[context_ids]
        return cls(
            pd.Index(
                _ngram_keys(ngrams["context"].to_numpy(), ngrams["symbol"].to_numpy())
            ),
            np.vstack([discounted, [0, 0]]),
            context_index,
            np.vstack([1 - sum_by_context(discounted), [1, 1]]),
        )

    def interpolate(
        self, context: np.ndarray, symbol: np.ndarray, lower_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(symbol | context) per class, interpolated with the lower-order probabilities."""
        probs = self.discounted.take(
            self.grams.get_indexer(_ngram_keys(context, symbol)), axis=0
        )
        return (
            probs
            + self.backoff.take(self.contexts.get_indexer(context), axis=0)
            * lower_probs
        )


@dataclass(frozen=True)
class ClassModels:
    """Language models for the negative and positive classes, stored as levels of increasing order."""

    levels: list[Level]

    @classmethod
    def fit(cls, examples: DataFrame) -> "ClassModels":
        """Fit both models on rows with ``text`` and a boolean ``label``.

        Each level retains at most one n-gram per ``MIN_COUNT`` characters. The models are held in
        memory, so the caller must limit the amount of text.
        """
        counts = _count_levels(examples)
        sums = [F.sum(name).alias(name) for name in ("total", "positive")]
        contexts = counts.groupBy("level", "context").agg(
            *sums, F.max("total").alias("most")
        )
        contexts = _collect_sorted(
            contexts.where(col("most") >= MIN_COUNT), ["context"]
        )
        ngrams = _collect_sorted(
            counts.where(col("total") >= MIN_COUNT), ["context", "symbol"]
        )
        word_counts = contexts[contexts["level"] == WORD_LEVEL]
        prior = (word_counts["positive"].sum() + 1) / (word_counts["total"].sum() + 2)
        levels = [
            Level.estimate(
                ngrams[ngrams["level"] == i], contexts[contexts["level"] == i], prior
            )
            for i in range(BIGRAM_LEVEL + 1)
        ]
        return cls(levels)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's natural log-likelihood under both models, and its word count."""
        words = FoldedWords.split(to_strings(texts))
        hashes = words.hashes().view(np.int64)
        codes, vocab = pd.factorize(hashes)
        word_indices = np.empty(len(vocab), np.int64)
        word_indices[codes] = np.arange(len(codes))
        char_log_probs = self.spelling_log_likelihoods(
            *_encode_word_chars(words, word_indices)
        )
        # Clip to avoid underflow on very long words. The difference is added back in log space.
        clipped = np.maximum(char_log_probs, -500.0)
        word_level, bigram_level = self.levels[WORD_LEVEL:]
        no_context = np.zeros_like(vocab)
        unigram_probs = word_level.interpolate(no_context, vocab, np.exp(clipped))
        is_unseen = word_level.interpolate(no_context, vocab, 0.0) == 0
        prev_hashes = _neighbour_hashes(hashes, words.counts, -1)
        log_probs = np.log(
            bigram_level.interpolate(
                prev_hashes, hashes, unigram_probs.take(codes, axis=0)
            )
        )
        log_probs += ((char_log_probs - clipped) * is_unseen).take(codes, axis=0)
        return arrays.row_sums(log_probs, words.counts), words.counts

    def spelling_log_likelihoods(
        self, chars: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        codes, ngrams = pd.factorize(_pack_char_ngrams(chars, lengths))
        probs = np.full((len(ngrams), 2), 1 / (NUM_CHAR_CODES + 1))
        for order, level in zip(CHAR_NGRAM_ORDERS, self.levels):
            context = (ngrams >> 8) & (256 ** (order - 1) - 1)
            probs = level.interpolate(context, ngrams & 255, probs)
        return arrays.row_sums(np.log(probs).take(codes, axis=0), lengths)


def _count_levels(examples: DataFrame) -> DataFrame:
    """Compute ``total`` and ``positive`` counts by ``level``, ``context`` and ``symbol``."""
    schema = (
        "label boolean, setting int, context bigint, symbol bigint, spelling binary"
    )
    occurrences = map_slices(
        examples.select("label", "text"), "text", _extract_word_occurrences, schema
    ).distinct()
    bigrams = materialize(
        occurrences.groupBy("context", "symbol", "spelling").agg(
            count("*").alias("total"),
            count_if("label").cast("double").alias("positive"),
        )
    )
    unigrams = materialize(
        _sum_counts(
            _continuation_counts(bigrams).withColumn("context", lit(0)), "spelling"
        )
    )
    schema = "context bigint, symbol bigint, total bigint, positive double"
    char_ngrams = map_slices(
        _continuation_counts(unigrams), "spelling", _count_char_ngrams, schema
    )
    levels = [bigrams, unigrams, materialize(_sum_counts(char_ngrams))]
    for order in reversed(CHAR_NGRAM_ORDERS[:-1]):
        backoff_context = col("context").bitwiseAND(256 ** (order - 1) - 1)
        levels.append(
            materialize(
                _sum_counts(
                    _continuation_counts(levels[-1]).withColumn(
                        "context", backoff_context
                    )
                )
            )
        )
    return union_all(
        *(
            level.drop("spelling").withColumn("level", lit(i))
            for i, level in enumerate(reversed(levels))
        )
    )


def _continuation_counts(counts: DataFrame) -> DataFrame:
    continuation = when(col("total") >= MIN_COUNT, 1).otherwise(col("total"))
    positive = col("positive") * continuation / col("total")
    # Round to multiples of a power of two so sums are exact regardless of task completion order.
    return counts.withColumns(
        {"total": continuation, "positive": rint(positive * 2**20) / 2**20}
    )


def _sum_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy("context", "symbol", *extra_keys).agg(
        F.sum("total").alias("total"), F.sum("positive").alias("positive")
    )


def _collect_sorted(counts: DataFrame, sort_columns: list[str]) -> pd.DataFrame:
    return counts.toArrow().to_pandas().sort_values(sort_columns)


def _extract_word_occurrences(batch: pa.RecordBatch) -> Columns:
    words = FoldedWords.split(to_strings(batch["text"]))
    hashes = words.hashes().view(np.int64)
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset in NEIGHBOUR_OFFSETS:
        window_hashes = arrays.mix64(
            window_hashes
            ^ _neighbour_hashes(hashes, words.counts, offset).view(np.uint64)
        )
    return (
        batch["label"].take(arrays.parent_indices(words.counts)),
        window_hashes.astype(np.int32),
        _neighbour_hashes(hashes, words.counts, -1),
        hashes,
        arrays.to_binary_array(*_encode_word_chars(words, np.arange(len(hashes)))),
    )


def _count_char_ngrams(batch: pa.RecordBatch) -> Columns:
    chars, lengths = arrays.from_bytes(batch["spelling"], np.uint8)
    codes, ngrams = pd.factorize(_pack_char_ngrams(chars, lengths))
    total, positive = (
        np.bincount(codes, np.repeat(batch[name].to_numpy(), lengths))
        for name in ("total", "positive")
    )
    return (ngrams >> 8) & (256**7 - 1), ngrams & 255, total.astype(np.int64), positive


def _neighbour_hashes(
    hashes: np.ndarray, counts: np.ndarray, offset: int
) -> np.ndarray:
    """Return the hash of the word at ``offset`` from each word, or 0 if outside its text."""
    positions = arrays.concat_ranges(offset, counts)
    return np.where(
        (positions >= 0) & (positions < np.repeat(counts, counts)),
        np.roll(hashes, -offset),
        0,
    )


def _encode_word_chars(
    words: FoldedWords, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words as one byte per character plus a terminator, and their lengths."""
    lengths = words.lengths[indices] + 1
    code_points = words.letters[arrays.concat_ranges(words.starts[indices], lengths)]
    chars = (code_points % NUM_CHAR_CODES + END_OF_WORD + 1).astype(np.uint8)
    chars[np.cumsum(lengths) - 1] = END_OF_WORD
    return chars, lengths


def _pack_char_ngrams(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each character (lowest byte) and the preceding seven in its word into an int64."""
    positions = np.arange(len(chars)) + 7 * arrays.parent_indices(lengths)
    padded = np.zeros(len(chars) + 7 * len(lengths) + 8, np.uint8)
    padded[positions + 7] = chars
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    return windows[positions].astype(np.int64)


def _ngram_keys(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return arrays.mix64(context).view(np.int64) ^ symbol


def _counts_by_class(counts: pd.DataFrame) -> np.ndarray:
    return np.column_stack([counts["total"] - counts["positive"], counts["positive"]])


def _class_shares(counts: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class proportions and whether they differ significantly from the prior."""
    priors = np.array([1 - prior, prior])
    totals = counts.sum(axis=1, keepdims=True)
    min_shares = priors / (priors + priors[::-1] * TOLERATED_ODDS_RATIO)
    expected = np.clip(counts, totals * min_shares, totals * (1 - min_shares[::-1]))
    log_ratios = np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))
    is_significant = (
        2 * (counts * log_ratios).sum(axis=1, keepdims=True) >= SIGNIFICANCE_THRESHOLD
    )
    return (
        np.where(is_significant, (counts + priors) / (totals + 1), priors),
        is_significant,
    )
