"""In-memory inverted index for scoring a bounded set of documents against each other within one task."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatkeeper.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    to_binary,
)

# Terms that occur in more than 1 in this many documents are faster to sum as dense rows than as posting lists.
_DENSE_THRESHOLD = 24
# Cost of one sparse score update, measured in matrix multiplication steps.
_STEPS_PER_ADDITION = 256
# Maximum number of weights and queries per matrix multiplication.
_MAX_DENSE_CELLS = 6 << 20
_QUERIES_PER_PRODUCT = 384
# Number of scores and weights processed per batch, sized to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 19
# A float16 weight stored as float32 leaves the low 13 bits unused, so they hold the document index.
MAX_DOCS_PER_POSTINGS_BLOCK = 1 << 13
_DOC_BITS = np.uint32(MAX_DOCS_PER_POSTINGS_BLOCK - 1)


class TermVectors(NamedTuple):
    """Sparse vectors for a batch of documents: distinct 32-bit term IDs, each with a count or weight."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class InvertedIndex:
    """Maps each term to the documents that contain it and its weight in each."""

    def __init__(self, documents: TermVectors):
        self._n_docs = len(documents.bounds) - 1
        keys = np.sort(
            documents.terms.astype(np.uint64) << 32
            | np.arange(len(documents.terms), dtype=np.uint64)
        )
        lengths = np.diff(run_bounds(keys >> 32))
        # Skip terms that occur in only one document, since they cannot match any other.
        postings = (keys & 0xFFFFFFFF).view(np.int64)[np.repeat(lengths > 1, lengths)]
        lengths = lengths[lengths > 1]
        self._docs = bounds_to_row_indices(documents.bounds).take(postings)
        self._weights = documents.values.take(postings).astype(np.float64)
        self._starts = lengths_to_bounds(lengths)
        self._lengths = lengths

        is_frequent = lengths * _DENSE_THRESHOLD > self._n_docs
        list_indices = bounds_to_row_indices(self._starts)
        is_dense = is_frequent.take(list_indices)
        dense_rows = (np.cumsum(is_frequent) - 1).take(list_indices[is_dense])
        self._dense = np.zeros((is_frequent.sum(), self._n_docs), np.float32)
        self._dense[dense_rows, self._docs[is_dense]] = self._weights[is_dense]

        def group_by_document(mask: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
            in_document_order = np.full(len(documents.terms), -1)
            in_document_order[postings[mask]] = values
            indices = np.flatnonzero(in_document_order >= 0)
            return np.split(
                in_document_order[indices],
                np.searchsorted(indices, documents.bounds[1:-1]),
            )

        self._dense_rows = group_by_document(is_dense, dense_rows)
        self._sparse_lists = group_by_document(~is_dense, list_indices[~is_dense])

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every other document by summing its weights over the terms of document `query_doc`."""
        list_indices = self._sparse_lists[query_doc]
        postings = concat_ranges(
            self._starts.take(list_indices), self._lengths.take(list_indices)
        )
        sparse_scores = np.bincount(
            self._docs.take(postings), self._weights.take(postings), self._n_docs
        )
        return sparse_scores + self._dense.take(
            self._dense_rows[query_doc], axis=0
        ).sum(axis=0)


class Postings(NamedTuple):
    """Posting lists for up to `MAX_DOCS_PER_POSTINGS_BLOCK` documents.

    `terms` is sorted ascending. Each value in `entries` packs a weight and a document index.
    """

    n_docs: int
    terms: np.ndarray
    entries: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, documents: TermVectors) -> "Postings":
        """Build posting lists from term vectors with float16 weights."""
        if (n_docs := len(documents.bounds) - 1) > MAX_DOCS_PER_POSTINGS_BLOCK:
            raise ValueError(
                f"postings hold at most {MAX_DOCS_PER_POSTINGS_BLOCK} documents, not {n_docs}"
            )
        keys = documents.terms.astype(np.uint64) << 32
        keys |= (
            documents.values.astype(np.float16, copy=False)
            .astype(np.float32)
            .view(np.uint32)
        )
        keys |= bounds_to_row_indices(documents.bounds).view(np.uint64)
        keys.sort()
        terms = (keys >> 32).astype(np.uint32)
        bounds = run_bounds(terms).astype(np.uint32)
        return cls(n_docs, terms.take(bounds[:-1]), keys.astype(np.uint32), bounds)

    def lists(self, terms: np.ndarray) -> pa.Array:
        """Return the posting list for each of `terms` as a binary column. Unknown terms get an empty list."""
        indices = np.searchsorted(self.terms, terms)
        indices[np.append(self.terms, np.uint32(0)).take(indices) != terms] = len(
            self.terms
        )
        return to_binary(self.entries, np.append(self.bounds, self.bounds[-1])).take(
            indices
        )

    def terms_by_document(self, doc_mask: np.ndarray) -> pa.Array:
        """Return the terms of each document selected by `doc_mask` as a binary column."""
        indices = np.flatnonzero(doc_mask[self.entries & _DOC_BITS])
        terms = self.terms.take(
            np.searchsorted(self.bounds, indices.astype(np.uint32), "right") - 1
        )
        keys = np.sort(_unpack_entries(self.entries.take(indices))[0] << 32 | terms)
        starts = np.searchsorted(keys, np.flatnonzero(doc_mask) << 32)
        return to_binary(keys.astype(np.uint32), np.append(starts, len(keys)))


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack posting entries into document indices and weights."""
    return (entries & _DOC_BITS).astype(np.int64), (entries & ~_DOC_BITS).view(
        np.float32
    )


class QueryIndex:
    """Deduplicates the terms of a query batch so that each is looked up only once in a shard's postings."""

    def __init__(self, queries: TermVectors):
        self._n_queries = len(queries.bounds) - 1
        self._bounds = queries.bounds
        keys = queries.terms.astype(np.uint64) << 32
        keys |= np.arange(len(keys), dtype=np.uint32)
        keys.sort()
        bounds = run_bounds(keys >> 32)
        self._terms = (keys.take(bounds[:-1]) >> 32).astype(np.uint32)
        self._n_asking = np.diff(bounds).astype(np.int32)
        self._asked = np.empty(len(keys), np.int32)
        self._asked[keys.astype(np.uint32)] = np.arange(
            len(self._terms), dtype=np.int32
        ).repeat(self._n_asking)

    def scores(self, documents: TermVectors) -> np.ndarray:
        """Assemble all `tiles` for `documents` into one score matrix of shape (documents, queries)."""
        scores = np.zeros((self._n_queries, len(documents.bounds) - 1))
        for query_indices, tile in self.tiles(Postings.of(documents)):
            scores[query_indices] = tile
        return scores.T

    def tiles(self, shard: Postings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices, each with a score matrix of shape (queries, documents).

        A score is the sum of a document's weights over the query's terms. The most frequent terms are scored by
        dense matrix multiplication, and the rest by sparse updates. Queries that match a similar number of postings
        are multiplied together, using the number of dense terms that minimises the estimated cost. Both paths sum
        float16 weights exactly, so a score does not depend on the rest of the shard.
        """
        postings = shard.lists(self._terms)
        lengths = (
            pc.binary_length(postings).to_numpy().astype(np.int64)
            // shard.entries.itemsize
        )
        additions = lengths * self._n_asking
        dense_terms = np.flatnonzero(
            2 * additions * _STEPS_PER_ADDITION > shard.n_docs * self._n_queries
        )
        dense_terms = dense_terms[
            np.argsort(-additions[dense_terms])[: _MAX_DENSE_CELLS // shard.n_docs]
        ]
        dense_weights = _DenseWeightMatrix(postings.take(dense_terms), shard.n_docs)
        term_to_row = np.full(len(lengths), len(dense_terms), np.int32)
        term_to_row[dense_terms] = np.arange(len(dense_terms))

        query_terms = to_binary(self._asked, self._bounds)
        for batch in _group_queries_by_cost(
            np.diff(lengths_to_bounds(lengths.take(self._asked))[self._bounds])
        ):
            terms, bounds = from_binary(query_terms.take(batch), np.int32)
            rows = term_to_row.take(terms)
            saved_additions = (
                np.bincount(rows, minlength=len(dense_terms))[: len(dense_terms)]
                * lengths[dense_terms]
            )
            n_rows = lengths_to_bounds(
                saved_additions * _STEPS_PER_ADDITION - shard.n_docs * len(batch)
            ).argmax()
            term_mask = np.zeros((len(batch), n_rows + 1), np.float32)
            term_mask.ravel()[
                bounds_to_row_indices(bounds) * (n_rows + 1) + np.minimum(rows, n_rows)
            ] = 1
            rounded, residual = dense_weights.products(term_mask[:, :-1])

            sparse_indices = np.flatnonzero(
                (rows >= n_rows) & (lengths.take(terms) > 0)
            )
            terms = terms.take(sparse_indices)
            bounds = np.searchsorted(sparse_indices, bounds)
            offsets = lengths_to_bounds(lengths.take(terms))[bounds]
            for start, end in pairwise(
                run_bounds(
                    np.cumsum(np.diff(offsets) + shard.n_docs) // _CELLS_PER_BATCH
                )
            ):
                scores = rounded[start:end].astype(np.float64)
                scores[:, : residual.shape[1]] += residual[start:end]
                entries, _ = from_binary(
                    postings.take(terms[bounds[start] : bounds[end]]), np.uint32
                )
                for row, (lo, hi) in zip(
                    scores,
                    pairwise((offsets[start : end + 1] - offsets[start]).tolist()),
                ):
                    docs, weights = _unpack_entries(entries[lo:hi])
                    np.add.at(row, docs, weights.astype(np.float64))
                yield batch[start:end], scores


def _group_queries_by_cost(n_postings: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of queries that match a similar number of postings.

    Queries with very few matches, such as those in another language, are batched separately.
    """
    order = np.argsort(n_postings)
    for group in np.split(
        order, [np.count_nonzero(3 * n_postings < n_postings.mean())]
    ):
        if len(group):
            yield from np.array_split(
                group, math.ceil(len(group) / _QUERIES_PER_PRODUCT)
            )


class _DenseWeightMatrix:
    """Term-document weights, split into rounded and residual parts for fast, exact multiplication by a 0/1 mask.

    float32 weights sum exactly when rounded to the unit in the last place (ULP) of twice their total. The rounding
    residual is multiplied in float64. It is zero for most terms, and for most documents that follow the long ones.
    """

    def __init__(self, posting_lists: pa.Array, n_docs: int):
        entries, bounds = from_binary(posting_lists, np.uint32)
        (docs, weights), terms = _unpack_entries(entries), bounds_to_row_indices(bounds)
        shift = 2 * np.bincount(docs, weights).astype(np.float32).take(docs)
        rounded = weights + shift - shift
        self._rounded = np.zeros((len(posting_lists), n_docs), np.float32)
        self._rounded.ravel()[terms * n_docs + docs] = rounded
        inexact = np.flatnonzero(rounded != weights)
        self._fine_terms, rows = np.unique(terms[inexact], return_inverse=True)
        self._rest = np.zeros(
            (len(self._fine_terms), docs[inexact].max(initial=-1) + 1)
        )
        self._rest[rows, docs[inexact]] = weights[inexact] - rounded[inexact]

    def products(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Multiply `mask`, which covers the leading terms, by the rounded weights and by the residuals.

        The rounded product covers all documents; the residual product stops at the last document with a residual.
        """
        terms = self._fine_terms[self._fine_terms < mask.shape[1]]
        return (
            mask @ self._rounded[: mask.shape[1]],
            mask[:, terms].astype(np.float64) @ self._rest[: len(terms)],
        )
