"""Exact BM25 search over a whole corpus: broadcast a batch of seeds to every shard and merge the top-k results."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from seatkeeper.llm.arrays import from_binary, concat_ranges, to_binary
from seatkeeper.llm.inverted_index import (
    MAX_DOCS_PER_POSTINGS_BLOCK,
    Postings,
    QueryIndex,
    TermVectors,
)
from seatkeeper.llm.tasks import ROW_BYTES, Batches, map_batches
from seatkeeper.session import with_defaults

_LOW_BITS = 0xFFFFFFFF
_INDEX_COLUMNS = ["numbers", "terms", "entries", "bounds"]
_INDEX_SCHEMA = ", ".join(f"{name} binary" for name in _INDEX_COLUMNS)
# Shards combined into one row of postings. Long postings lists cost less per document than short ones.
_SHARDS_PER_ROW = 16
# Postings rows are large, so limit how many a task receives in one Arrow batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class DocNumberMapping(NamedTuple):
    """Maps the sorted `keys` of the stored rows to document numbers, which are independent of partitioning."""

    keys: np.ndarray
    numbers: np.ndarray

    def of(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return self.numbers[np.searchsorted(self.keys, rows["key"].to_numpy())]


class _SearchRequest(NamedTuple):
    seeds: np.ndarray
    queries: QueryIndex
    unused: np.ndarray
    depth: int


def read_term_vectors(rows: pa.RecordBatch | pa.Table) -> TermVectors:
    """Deserialize the binary `terms` and `weights` columns."""
    terms, bounds = from_binary(rows["terms"], np.uint32)
    return TermVectors(terms, from_binary(rows["weights"], np.float16)[0], bounds)


class ShardedIndex:
    """Distributed inverted index over stored `rows` with the columns `key`, `kind`, `terms` and `weights`.

    Document n has the key `keys[n]` and a size of `doc_bytes[n]`. Executors build the postings and persist them on
    disk until `release` is called. As documents are used, the index is rebuilt from the remaining ones. Documents
    are grouped into postings by `kind` and length, which is faster and does not affect scores.
    """

    def __init__(
        self, rows: DataFrame, keys: np.ndarray, doc_bytes: np.ndarray, shard_bytes: int
    ):
        self._sizes = doc_bytes
        self._shard_bytes = shard_bytes
        self._spark = rows.sparkSession
        self._context = rows.sparkSession.sparkContext
        self._cores = self._context.defaultParallelism
        self.numbering = self._context.broadcast(
            DocNumberMapping(np.sort(keys), np.argsort(keys))
        )
        # Every task returns results for every seed, so more tasks than cores would only add results to merge.
        coalesced = rows.select("key", "kind", "terms", "weights").coalesce(self._cores)
        self._rows = coalesced.sortWithinPartitions(
            "kind", octet_length("terms").desc()
        )
        self._postings, self._posted, self._share = (
            None,
            np.zeros(len(keys), bool),
            1 / self._cores,
        )

    def release(self) -> None:
        """Unpersist the postings. The next search rebuilds them from the stored rows."""
        if self._postings is not None:
            self._postings.unpersist(blocking=True)
        self._postings, self._posted = None, np.zeros_like(self._posted)

    def _post(self, wanted: np.ndarray) -> None:
        """Rebuild the postings if they miss a `wanted` document or exceed 1.5 times the required size.

        The required size is at least one shard per core, so a small index is never rebuilt just to shrink it.
        """
        required_bytes = max(self._sizes[wanted].sum(), self._shard_bytes * self._cores)
        if (wanted & ~self._posted).any() or self._sizes[
            self._posted
        ].sum() > 1.5 * required_bytes:
            self.release()
            row_bytes = _SHARDS_PER_ROW * self._shard_bytes
            build_postings = partial(
                _build_postings,
                self.numbering,
                self._context.broadcast(wanted),
                row_bytes,
            )
            self._postings = map_batches(
                self._rows, build_postings, _INDEX_SCHEMA
            ).persist(StorageLevel.DISK_ONLY)
            self._posted = wanted

    def neighbours(
        self, seeds: np.ndarray, unused: np.ndarray, top_k: int
    ) -> dict[int, np.ndarray]:
        """Return each seed's `top_k` matches among all `unused` documents, best first.

        Ties go to the next document number after the seed, wrapping around.

        Each task returns only slightly more than its expected share of the results. If this limit may have cut off
        a match, the seed is retried and the share is doubled for all later searches.
        """
        wanted = unused.copy()
        n_unused = np.count_nonzero(unused)
        neighbours_by_seed = {}
        wanted[seeds], top_k = True, min(top_k, n_unused)
        with with_defaults(self._spark, _SMALL_ARROW_BATCH_CONF):
            self._post(wanted)
            while len(seeds):
                expected_per_task = top_k * self._share
                task_limit = (
                    top_k
                    if top_k == n_unused
                    else min(
                        top_k,
                        math.ceil(expected_per_task + 6 * math.sqrt(expected_per_task))
                        + 2,
                    )
                )
                seeds, queries = self._queries(seeds)
                results = self._ask(
                    _search_postings,
                    _SearchRequest(seeds, queries, unused, task_limit),
                    "ranks binary",
                )["ranks"]
                ranks_by_task = [
                    np.frombuffer(ranks.as_buffer(), np.int64).reshape(len(seeds), -1)
                    for ranks in results
                ]
                top_ranks, is_complete = _merge_top_k(ranks_by_task, top_k, task_limit)
                doc_numbers = (seeds[:, None] + (top_ranks & _LOW_BITS)) % len(unused)
                neighbours_by_seed.update(
                    zip(
                        seeds[is_complete].tolist(),
                        doc_numbers.astype(np.uint32)[is_complete],
                    )
                )
                if len(seeds := seeds[~is_complete]):
                    self._share *= 2
        return neighbours_by_seed

    def _queries(self, seeds: np.ndarray) -> tuple[np.ndarray, QueryIndex]:
        """Return the seeds in the order they were collected, and a query index of their terms."""
        seed_terms = self._ask(_extract_seed_terms, seeds, "seed long, terms binary")
        terms, bounds = from_binary(seed_terms["terms"], np.uint32)
        return seed_terms["seed"].to_numpy(), QueryIndex(
            TermVectors(terms, np.ones(len(terms), np.uint8), bounds)
        )

    def _ask(
        self,
        func: Callable[[Broadcast, Batches], Batches],
        request: object,
        schema: str,
    ) -> pa.Table:
        """Broadcast `request`, apply `func` to each partition of the postings and collect the results."""
        request_broadcast = self._context.broadcast(request)
        try:
            return map_batches(
                self._postings, partial(func, request_broadcast), schema
            ).toArrow()
        finally:
            request_broadcast.destroy()


def _build_postings(
    numbering: Broadcast[DocNumberMapping],
    wanted: Broadcast[np.ndarray],
    row_bytes: int,
    batches: Batches,
) -> Batches:
    """Yield one row of postings for roughly every `row_bytes` of `wanted` documents."""
    buffered, n_docs, n_bytes = [], 0, 0
    for batch in batches:
        remaining = batch.filter(pa.array(wanted.value[numbering.value.of(batch)]))
        while remaining.num_rows:
            doc_bytes = (
                sum(
                    pc.binary_length(remaining[name]).to_numpy()
                    for name in ("terms", "weights")
                )
                + ROW_BYTES
            )
            cumulative_bytes = n_bytes + np.cumsum(
                doc_bytes[: MAX_DOCS_PER_POSTINGS_BLOCK - n_docs]
            )
            n_taken = min(
                np.searchsorted(cumulative_bytes, row_bytes) + 1, len(cumulative_bytes)
            )
            buffered.append(remaining[:n_taken])
            remaining, n_docs, n_bytes = (
                remaining[n_taken:],
                n_docs + n_taken,
                cumulative_bytes[n_taken - 1],
            )
            if n_docs == MAX_DOCS_PER_POSTINGS_BLOCK or n_bytes >= row_bytes:
                yield _serialize_postings(
                    numbering.value, pa.Table.from_batches(buffered)
                )
                buffered, n_docs, n_bytes = [], 0, 0
    if buffered:
        yield _serialize_postings(numbering.value, pa.Table.from_batches(buffered))


def _serialize_postings(numbering: DocNumberMapping, docs: pa.Table) -> pa.RecordBatch:
    longest_first = docs.take(np.argsort(-pc.binary_length(docs["terms"]).to_numpy()))
    arrays = (
        numbering.of(longest_first).astype(np.uint32),
        *Postings.of(read_term_vectors(longest_first))[1:],
    )
    return pa.record_batch(
        [to_binary(array, [0, len(array)]) for array in arrays], _INDEX_COLUMNS
    )


def _iter_postings(batches: Batches) -> Iterator[tuple[np.ndarray, Postings]]:
    """Yield the document numbers and postings of each row."""
    for batch in batches:
        for row in zip(*batch.columns):
            doc_numbers, *arrays = (
                np.frombuffer(cell.as_buffer(), np.uint32) for cell in row
            )
            yield doc_numbers.astype(np.int64), Postings(len(doc_numbers), *arrays)


def _extract_seed_terms(seeds: Broadcast[np.ndarray], batches: Batches) -> Batches:
    for doc_numbers, postings in _iter_postings(batches):
        if (is_seed := np.isin(doc_numbers, seeds.value)).any():
            yield pa.record_batch(
                {
                    "seed": doc_numbers[is_seed],
                    "terms": postings.terms_by_document(is_seed),
                }
            )


def _search_postings(search: Broadcast[_SearchRequest], batches: Batches) -> Batches:
    """Search one partition of the postings and yield a single row with each seed's top ranks."""
    seeds, queries, unused, top_k = search.value
    results = _TopKResults(seeds, len(unused), top_k)
    for doc_numbers, postings in _iter_postings(batches):
        # Give used documents a negative score so that they never enter the top k.
        used_penalty = np.where(unused[doc_numbers], 0, -np.inf).astype(np.float32)
        for query_indices, scores in queries.tiles(postings):
            scores = scores.astype(np.float32)
            scores += used_penalty
            results.add(doc_numbers, scores.T, query_indices)
    if (top_ranks := results.ranks()).size:
        yield pa.record_batch(
            {"ranks": to_binary(top_ranks.ravel(), [0, top_ranks.size])}
        )


class _TopKResults:
    """Running top-k documents for each seed.

    A rank is a 64-bit sort key: the negated score in the high bits, and the document's offset from the seed in the
    low bits.
    """

    def __init__(self, seeds: np.ndarray, n_docs: int, top_k: int):
        self._seeds = seeds
        self._n_docs = n_docs
        self._depth = top_k
        self._held = np.full((len(seeds), top_k), _LOW_BITS)

    def add(
        self,
        doc_numbers: np.ndarray,
        scores: np.ndarray,
        query_indices: np.ndarray | slice = slice(None),
    ) -> None:
        """Merge `scores`, of shape (documents, seeds), into the top k of the seeds at `query_indices`."""
        scores = scores.T
        seeds = self._seeds[query_indices]
        current_ranks = self._held[query_indices]
        top_k = self._depth
        thresholds = (-(current_ranks[:, -1] >> 32)).astype(np.int32).view(np.float32)
        if group_size := len(doc_numbers) // (4 * top_k):
            # The k-th largest group maximum is a lower bound on the k-th largest document score.
            group_maxima = (
                scores[:, : group_size * 4 * top_k]
                .reshape(len(seeds), group_size, -1)
                .max(axis=1)
            )
            thresholds = np.maximum(
                thresholds, np.partition(group_maxima, -top_k)[:, -top_k]
            )
        flat_indices = np.flatnonzero(scores >= thresholds[:, None])
        seed_indices = flat_indices // len(doc_numbers)
        counts = np.bincount(seed_indices, minlength=len(seeds))
        # Non-negative floats sort in the same order as their bit patterns.
        ranks = scores.take(flat_indices).view(np.int32).astype(np.int64) * -(1 << 32)
        offsets = doc_numbers.take(
            flat_indices - seed_indices * len(doc_numbers)
        ) - seeds.take(seed_indices)
        candidates = np.full((len(seeds), top_k + counts.max()), _LOW_BITS)
        candidates[:, :top_k] = current_ranks
        positions = concat_ranges(
            np.arange(len(seeds)) * candidates.shape[1] + top_k, counts
        )
        candidates.ravel()[positions] = (
            ranks + offsets + ((offsets >> 63) & self._n_docs)
        )
        candidates.partition(top_k - 1)
        self._held[query_indices] = candidates[:, :top_k]

    def ranks(self) -> np.ndarray:
        """Return the ranks, best first. All seeds are scored against the same documents, so their counts are equal."""
        return np.sort(self._held)[:, : np.count_nonzero(self._held[0] != _LOW_BITS)]


def _merge_top_k(
    ranks_by_task: list[np.ndarray], top_k: int, task_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's `top_k` ranks, and a mask of the seeds that cannot have lost a match to `task_limit`."""
    top_ranks = np.hstack(ranks_by_task)
    top_ranks.sort()
    top_ranks, is_complete = top_ranks[:, :top_k], np.full(
        len(top_ranks), top_ranks.shape[1] >= top_k
    )
    for ranks in ranks_by_task:
        if ranks.shape[1] == task_limit < top_k:
            is_complete &= ranks[:, -1] >= top_ranks[:, -1]
    return top_ranks, is_complete
