"""Coarse lexical clustering of documents using spherical k-means on their term sets."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from placetally.llm.bm25 import Postings

MAX_TOPICS = 64
MAX_TERMS = 65_536
ITERATIONS = 6
_LOW_BITS = 14


@dataclass(frozen=True)
class Topics:
    """A topic model with a sorted vocabulary of ``terms`` and a term-by-topic weight matrix."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, sample: Postings, num_docs: int, num_topics: int) -> "Topics":
        """Fit on ``num_docs`` randomly ordered documents; the first ones seed the centroids."""
        num_topics = min(num_topics, num_docs, MAX_TOPICS)
        terms, term_ids, doc_freqs = np.unique(
            sample.terms, return_inverse=True, return_counts=True
        )
        is_top_term = np.zeros(len(terms), bool)
        is_top_term[np.argsort(-doc_freqs, kind="stable")[:MAX_TERMS]] = True
        in_vocab = is_top_term[term_ids]
        doc_ids = sample.documents[in_vocab]
        term_ids = (np.cumsum(is_top_term) - 1)[term_ids[in_vocab]]
        idf = np.log1p(num_docs / doc_freqs[is_top_term])[:, None]

        def compute_centroids(
            term_indices: np.ndarray, topic_ids: np.ndarray
        ) -> np.ndarray:
            counts = np.bincount(
                term_indices * num_topics + topic_ids, minlength=len(idf) * num_topics
            )
            sums = idf * counts.reshape(-1, num_topics)
            return (idf * sums / np.linalg.norm(sums, axis=0).clip(1e-9)).astype(
                np.float32
            )

        weights = compute_centroids(
            term_ids[doc_ids < num_topics], doc_ids[doc_ids < num_topics]
        )
        for _ in range(ITERATIONS):
            weights = compute_centroids(
                term_ids,
                _find_nearest_topics(weights, doc_ids, term_ids, num_docs)[doc_ids],
            )
        return cls(terms[is_top_term], weights.take(_chain(weights), axis=1))

    def assign(self, postings: Postings, num_docs: int) -> np.ndarray:
        """Return the topic id of each document. Topics with adjacent ids are similar."""
        term_ids = self._firsts.take(postings.terms >> _LOW_BITS)
        max_id = len(self.terms) - 1
        pending = np.flatnonzero(
            (self.terms.take(term_ids) < postings.terms) & (term_ids < max_id)
        )
        while len(pending):
            term_ids[pending] = next_ids = term_ids[pending] + 1
            pending = pending[
                (self.terms[next_ids] < postings.terms[pending]) & (next_ids < max_id)
            ]
        in_vocab = self.terms.take(term_ids) == postings.terms
        return _find_nearest_topics(
            self.weights, postings.documents[in_vocab], term_ids[in_vocab], num_docs
        )

    @cached_property
    def _firsts(self) -> np.ndarray:
        """Start offsets for term lookups, indexed by the high bits of the uniform term hashes."""
        return (
            self.terms[:-1]
            .searchsorted(np.arange(0, 2**32, 2**_LOW_BITS))
            .astype(np.int32)
        )


def _find_nearest_topics(
    weights: np.ndarray, doc_ids: np.ndarray, term_ids: np.ndarray, num_docs: int
) -> np.ndarray:
    bounds = pairwise(np.searchsorted(doc_ids, np.arange(num_docs + 1)))
    return np.array(
        [
            weights.take(term_ids[start:end], axis=0).sum(axis=0).argmax()
            for start, end in bounds
        ]
    )


def _chain(weights: np.ndarray) -> list[int]:
    """Order topics greedily so that each is followed by the most similar remaining topic."""
    normalized = weights / np.linalg.norm(weights, axis=0).clip(1e-9)
    similarity, order = normalized.T @ normalized, [0]
    while len(order) < len(similarity):
        similarity[:, order[-1]] = -1
        order.append(int(similarity[order[-1]].argmax()))
    return order
