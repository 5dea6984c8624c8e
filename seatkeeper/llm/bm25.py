"""BM25 term weighting based on corpus-wide statistics."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatkeeper.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    bounds_to_row_indices,
    run_bounds,
    to_binary,
)
from seatkeeper.llm.inverted_index import TermVectors
from seatkeeper.llm.tasks import Batches, map_batches, iter_sorted_groups, slice_batch
from seatkeeper.llm.words import hash_words

K1, B = 1.2, 0.75
# Document frequencies are counted per hash table slot, so they use 16 MB regardless of vocabulary size.
TERM_SLOTS = 1 << 22
_SLOTS_PER_ROW = 1 << 14
_N_TOTALS = 3
_COUNTS_SCHEMA = "part long, slots binary, counts binary"


def term_counts(texts: pa.Array) -> TermVectors:
    """Count the occurrences of each lowercased word in each text."""
    words = hash_words(texts)
    doc_term_pairs = np.sort(
        bounds_to_row_indices(words.bounds) << 32 | (words.hashes >> 32).view(np.int64)
    )
    pair_bounds = run_bounds(doc_term_pairs)
    unique_pairs = doc_term_pairs[pair_bounds[:-1]]
    return TermVectors(
        unique_pairs.astype(np.uint32),
        np.diff(pair_bounds),
        np.searchsorted(unique_pairs, np.arange(len(texts) + 1) << 32),
    )


def most_frequent_terms(counts: TermVectors) -> np.ndarray:
    """Return each text's most frequent term, or 0 if it has none. Texts in the same language usually share it."""
    top_terms = np.zeros(len(counts.bounds) - 1, np.int64)
    np.maximum.at(
        top_terms,
        bounds_to_row_indices(counts.bounds),
        counts.values << 32 | counts.terms,
    )
    return top_terms.astype(np.uint32)


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics required for BM25 scoring."""

    idf: np.ndarray
    n_docs: int
    n_words: int
    n_bytes: int

    def idf_of(self, terms: np.ndarray) -> np.ndarray:
        return self.idf.take(terms & (TERM_SLOTS - 1))

    def weighted(self, counts: TermVectors) -> TermVectors:
        """Return each term's BM25 weight: its contribution to the document's score when a query contains it."""
        doc_lengths = np.diff(lengths_to_bounds(counts.values)[counts.bounds])
        length_norm = K1 * (
            1 - B + B * doc_lengths * (self.n_docs / max(self.n_words, 1))
        )
        tf = counts.values.astype(np.float32)
        saturated_tf = (
            tf
            * (K1 + 1)
            / (tf + np.repeat(length_norm.astype(np.float32), np.diff(counts.bounds)))
        )
        return counts._replace(values=saturated_tf * self.idf_of(counts.terms))


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute IDF and corpus totals from `text`. Counts are pre-aggregated per task, then merged by slot range."""
    partial_counts = map_batches(docs.select("text"), _count_terms, _COUNTS_SCHEMA)
    counts_by_range = partial_counts.repartition("part").sortWithinPartitions("part")
    idf = np.zeros(TERM_SLOTS, np.float32)
    totals = np.zeros(_N_TOTALS, np.int64)
    for range_id, slots, counts in map_batches(
        counts_by_range, _merge_term_counts, _COUNTS_SCHEMA
    ).collect():
        target = (
            totals
            if range_id * _SLOTS_PER_ROW == TERM_SLOTS
            else idf[range_id * _SLOTS_PER_ROW :]
        )
        target[np.frombuffer(slots, np.uint16)] = np.frombuffer(counts, np.int64)
    n_docs, n_words, n_bytes = totals.tolist()
    for doc_freqs in idf.reshape(-1, _SLOTS_PER_ROW):
        doc_freqs[:] = np.log((n_docs + 1) / (np.minimum(doc_freqs, n_docs) + 0.5))
    return CorpusStatistics(idf, n_docs, n_words, n_bytes)


def _count_terms(batches: Batches) -> Batches:
    """Count document frequencies per slot, storing the document, word and byte totals after the last slot."""
    slot_counts = np.zeros(TERM_SLOTS + _N_TOTALS, np.int64)
    for batch in batches:
        for chunk in slice_batch(batch):
            counts = term_counts(chunk["text"])
            np.add.at(slot_counts, (counts.terms & (TERM_SLOTS - 1)).astype(np.intp), 1)
            slot_counts[TERM_SLOTS:] += (
                chunk.num_rows,
                counts.values.sum(),
                pc.sum(pc.binary_length(chunk["text"])).as_py(),
            )
    nonzero_slots = np.flatnonzero(slot_counts)
    range_ids, slots = np.divmod(nonzero_slots, _SLOTS_PER_ROW)
    bounds = run_bounds(range_ids)
    columns = {
        "slots": to_binary(slots.astype(np.uint16), bounds),
        "counts": to_binary(slot_counts[nonzero_slots], bounds),
    }
    yield pa.record_batch({"part": range_ids[bounds[:-1]], **columns})


def _merge_term_counts(batches: Batches) -> Batches:
    for range_id, group_batches in iter_sorted_groups(batches, "part"):
        counts = np.zeros(_SLOTS_PER_ROW, np.int64)
        for batch in group_batches:
            np.add.at(
                counts,
                from_binary(batch["slots"], np.uint16)[0],
                from_binary(batch["counts"], np.int64)[0],
            )
        nonzero_slots = np.flatnonzero(counts).astype(np.uint16)
        yield pa.record_batch(
            {
                "part": [range_id],
                "slots": [nonzero_slots.tobytes()],
                "counts": [counts[nonzero_slots].tobytes()],
            }
        )
