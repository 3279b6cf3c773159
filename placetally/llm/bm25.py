"""A BM25 inverted index over one shard of documents, weighted by corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np

from placetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)

K1 = 1.2
B = 0.75
# Terms in more than this fraction of a shard's documents use a dense matrix, not posting lists.
DENSE_SHARE = 0.05
# Compact the dense matrix once unused documents make up less than this fraction of its rows.
REGATHER_SHARE = 0.85


@dataclass(frozen=True)
class Postings:
    """Term frequencies for each (document, term) pair, sorted by document."""

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(cls, terms: np.ndarray, terms_per_document: np.ndarray) -> "Postings":
        pairs = np.sort(parent_indices(terms_per_document) << 32 | terms)
        starts, counts = runs(pairs)
        pairs = pairs[starts]
        return cls(pairs >> 32, pairs.astype(np.uint32), counts)


@dataclass(frozen=True)
class CorpusStatistics:
    """The corpus size and the document frequency of each of the sorted ``terms``.

    Terms that occur in no other shard may be omitted.
    """

    terms: np.ndarray
    frequencies: np.ndarray
    documents: int
    mean_length: float

    def idf(self, shard_terms: np.ndarray, shard_frequencies: np.ndarray) -> np.ndarray:
        """Return inverse document frequencies, given all of a shard's distinct terms, sorted."""
        doc_freqs = shard_frequencies.copy()
        doc_freqs[np.searchsorted(shard_terms, self.terms)] = self.frequencies
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


class ShardIndex:
    """Scores every document in a shard, using one document's distinct terms as the query."""

    def __init__(
        self, postings: Postings, doc_lengths: np.ndarray, corpus: CorpusStatistics
    ) -> None:
        self._size = len(doc_lengths)
        length_norm = K1 * (1 - B + B * doc_lengths / corpus.mean_length)
        saturation = (
            postings.counts
            * (K1 + 1)
            / (postings.counts + length_norm[postings.documents])
        )

        # Sorting packed (term, position) pairs is several times faster than an argsort.
        positions = np.arange(len(saturation))
        term_order = np.sort(postings.terms.astype(np.int64) << 31 | positions) & (
            2**31 - 1
        )
        starts, doc_freqs = runs(postings.terms[term_order])
        term_idx = np.empty_like(positions)
        term_idx[term_order] = parent_indices(doc_freqs)
        weights = (
            corpus.idf(postings.terms[term_order[starts]], doc_freqs)[term_idx]
            * saturation
        )
        self._documents = postings.documents[term_order]
        self._weights = weights[term_order]

        is_dense = doc_freqs > max(DENSE_SHARE * self._size, 1)
        dense_idx = np.flatnonzero(is_dense[term_idx])
        columns = (np.cumsum(is_dense) - 1)[term_idx[dense_idx]]
        self._dense = np.zeros((self._size, is_dense.sum()), np.float32)
        self._dense[postings.documents[dense_idx], columns] = weights[dense_idx]
        self._holds, self._rows = self._dense > 0, np.arange(self._size)

        sparse_idx = np.flatnonzero(((doc_freqs > 1) & ~is_dense)[term_idx])
        self._list_starts = starts[term_idx[sparse_idx]]
        self._list_sizes = doc_freqs[term_idx[sparse_idx]]
        self._own = lengths_to_offsets(
            np.bincount(postings.documents[sparse_idx], minlength=self._size)
        )

    def retire(self, is_used: np.ndarray) -> None:
        """Mark documents in the ``is_used`` mask as not needing scores. They can still be seeds."""
        active_idx = np.flatnonzero(~is_used[self._rows])
        if 1 < len(active_idx) < REGATHER_SHARE * len(self._rows):
            self._rows, self._dense = self._rows[active_idx], self._dense[active_idx]

    def scores(self, seed_doc: int) -> np.ndarray:
        query_slice = slice(self._own[seed_doc], self._own[seed_doc + 1])
        hits = concat_ranges(
            self._list_starts[query_slice], self._list_sizes[query_slice]
        )
        dense_scores = np.zeros(self._size)
        dense_scores[self._rows] = self._dense @ self._holds[seed_doc].astype(
            np.float32
        )
        return dense_scores + np.bincount(
            self._documents.take(hits), self._weights.take(hits), self._size
        )
