"""Tests for sequence packing: lossless token ID round trips, and retrieval against a reference BM25."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from seatkeeper.llm.arrays import lengths_to_bounds
from seatkeeper.llm.bm25 import K1, B, compute_corpus_statistics, term_counts
from seatkeeper.llm.inverted_index import InvertedIndex, QueryIndex, TermVectors
from seatkeeper.llm.neighbours import ShardedIndex, _TopKResults, _search_postings
from seatkeeper.llm.packing import (
    compute_packing_order,
    pack_by_retrieval,
    build_padded_sequences,
)
from seatkeeper.llm.queries import PACKING_VOCABULARY
from seatkeeper.llm.tasks import map_batches
from seatkeeper.llm.tokens import resolve_tokenizer_path
from tests.compare import (
    assert_rows_equal,
    largest_partition_fraction,
    physical_plan,
    collect_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    reference_token_ids,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)


def packed(docs, **options):
    return pack_by_retrieval(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), **options
    )


def reference_bm25(texts: list[str]) -> np.ndarray:
    term_freqs = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freq = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def term_weight(term: str, tf: Counter) -> float:
        idf = math.log(1 + (len(texts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * tf[term]
            * (K1 + 1)
            / (tf[term] + K1 * (1 - B + B * tf.total() / mean_length))
        )

    return np.array(
        [
            [sum(term_weight(term, tf) for term in query) for tf in term_freqs]
            for query in term_freqs
        ]
    )


def test_packs_every_token_exactly_once_without_gaps(spark):
    rng = Random(1)
    texts = (
        [prose(rng, rng.choice([3, 40, 200, 2500])) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + ["tied text"] * 5
    )
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    chunks = packed(docs, shard_bytes=100_000).collect()

    ids_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(ids_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        ids_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert ids_by_doc == {
        i: reference_token_ids(PACKING_VOCABULARY, text, 0)
        for i, text in enumerate(texts)
    }
    assert all(chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) for chunk in chunks)
    for sequence_id, spans in spans_by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert (
            sum(lengths) == 1024
            or sum(lengths) < 1024
            and sequence_id + 1 not in spans_by_sequence
        )
    assert_rows_equal(packed(docs.repartition(3), shard_bytes=100_000), chunks)


def test_index_scores_match_reference_bm25_and_packing_order_is_greedy(spark):
    rng = Random(2)
    texts = [
        prose(rng, rng.randint(1, 60), VOCABULARY[:5] * 200 + VOCABULARY)
        for _ in range(90)
    ] + [""]
    statistics = compute_corpus_statistics(documents(spark, enumerate(texts)))
    index = InvertedIndex(statistics.weighted(term_counts(pa.array(texts))))
    expected = reference_bm25(texts)
    for seed in range(len(texts)):
        assert np.delete(index.scores(seed), seed) == pytest.approx(
            np.delete(expected[seed], seed), rel=1e-4
        )

    order = compute_packing_order(index, [25] * len(texts), window=100).tolist()
    assert sorted(order) == list(range(len(texts)))
    for position in range(1, len(order)):
        seed = order[max(position // 4 * 4 - 1, 0)]
        assert expected[seed, order[position]] == pytest.approx(
            expected[seed, order[position:]].max(), rel=1e-4
        )


def test_corpus_statistics_peak_memory_is_under_twice_idf_table_size(spark):
    docs = documents(spark, enumerate(["one two", "two three"]))
    tracemalloc.start()
    try:
        statistics = compute_corpus_statistics(docs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert statistics[1:] == (2, 4, 16)
    assert peak_bytes < 2 * statistics.idf.nbytes


def best_match_rate(chunks: list, scores: np.ndarray, window: int) -> float:
    """Return the fraction of documents that are their seed's best match among those remaining in the same chain."""
    chains, is_best_match = defaultdict(list), []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.start == 0:
            chains[chunk.sequence_id >> 32].append(chunk)
    for chain in chains.values():
        order = [chunk.doc_id for chunk in chain]
        seed = order[0]
        for position, chunk in enumerate(chain[1:], 1):
            is_best_match.append(
                scores[seed, chunk.doc_id]
                >= 0.998 * scores[seed, order[position:]].max()
            )
            if chunk.offset + chunk.length == window:
                seed = chunk.doc_id
    return np.mean(is_best_match)


@pytest.mark.parametrize(("n_docs", "window"), [(300, 1024), (600, 128)])
def test_retrieves_nearest_neighbours_across_all_shards(spark, n_docs, window):
    rng = Random(4)
    texts = [prose(rng, rng.randint(5, 40)) for _ in range(n_docs)]
    chunks = packed(
        documents(spark, enumerate(texts)), window=window, shard_bytes=10_000
    ).collect()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == list(
        range(n_docs)
    )
    assert best_match_rate(chunks, reference_bm25(texts), window) == 1


@pytest.mark.parametrize("depth", [1, 7, 500])
def test_top_k_pruning_preserves_exact_neighbours_and_tie_order(depth):
    rng = Random(6)
    texts = [
        prose(rng, rng.randint(0, 12), VOCABULARY[:5] * 30 + VOCABULARY[:300])
        for _ in range(300)
    ]
    seeds = np.arange(0, 300, 3)
    term_freqs = [Counter(re.findall(r"\w+", text)) for text in texts]
    queries = QueryIndex(term_counts(pa.array(texts[::3])))
    top_k = _TopKResults(seeds, 300, depth)
    for start in range(0, 300, 20):
        scores = queries.scores(term_counts(pa.array(texts[start : start + 20])))
        top_k.add(np.arange(start, start + 20), scores.astype(np.float32))

    for seed, ranks in zip(seeds, np.sort(top_k.ranks())):
        expected = [
            sum(term_freqs[(seed + step) % 300][term] for term in term_freqs[seed])
            for step in range(300)
        ]
        assert (ranks & 0xFFFFFFFF).tolist() == np.argsort(
            -np.array(expected), stable=True
        )[:depth].tolist()


def test_searches_again_when_seed_neighbours_are_exhausted(spark, monkeypatch):
    rng = Random(5)
    docs = documents(spark, [(i, prose(rng, 25, VOCABULARY[:200])) for i in range(24)])
    single_pass_rows = packed(docs, shard_bytes=4000).collect()
    monkeypatch.setattr("seatkeeper.llm.packing._FIRST_DEPTH", 2)
    monkeypatch.setattr("seatkeeper.llm.packing._NEIGHBOURS_PER_PASS", 16)
    assert_rows_equal(packed(docs, shard_bytes=4000), single_pass_rows)


def test_later_passes_skip_already_packed_documents(spark, monkeypatch):
    rng, scanned_counts = Random(7), []
    docs = documents(spark, [(i, prose(rng, 25, VOCABULARY[:200])) for i in range(12)])
    single_pass_rows = packed(docs, window=32, shard_bytes=1).collect()
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def spy_map_batches(df, batch_fn, schema):
        if batch_fn.func is _search_postings:
            scanned_counts.append(df.count())
        return map_batches(df, batch_fn, schema)

    monkeypatch.setattr("seatkeeper.llm.neighbours.map_batches", spy_map_batches)
    monkeypatch.setattr("seatkeeper.llm.packing._NEIGHBOURS_PER_PASS", 2)
    assert_rows_equal(packed(docs, window=32, shard_bytes=1), single_pass_rows)
    assert scanned_counts[0] == 12 and scanned_counts[-1] <= 4
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_search_uses_all_cores_when_corpus_exceeds_split_size(spark, monkeypatch):
    rng = Random(10)
    session = spark.newSession()
    partition_sizes = []
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")

    def spy_map_batches(df, batch_fn, schema):
        if batch_fn.func is _search_postings:
            partition_sizes.append(
                Counter(collect_rows(df.select(spark_partition_id())))
            )
        return map_batches(df, batch_fn, schema)

    monkeypatch.setattr("seatkeeper.llm.neighbours.map_batches", spy_map_batches)
    packed(
        documents(session, [(i, prose(rng, 200)) for i in range(140)]),
        shard_bytes=20_000,
    )
    assert len(partition_sizes[0]) >= min(spark.sparkContext.defaultParallelism, 7)


def make_single_term_index(
    spark, weights: np.ndarray, n_partitions: int
) -> ShardedIndex:
    """Build an index with one document per weight, all sharing a single term and partitioned in key order."""
    rows = [
        (i, 0.0, np.uint32(7).tobytes(), np.float16(weight).tobytes())
        for i, weight in enumerate(weights)
    ]
    rdd = spark.sparkContext.parallelize(rows, n_partitions)
    docs = spark.createDataFrame(
        rdd, "key long, kind float, terms binary, weights binary"
    )
    return ShardedIndex(docs, np.arange(len(rows)), np.full(len(rows), 6), 1 << 20)


def test_search_does_not_shuffle(spark):
    index = make_single_term_index(spark, np.arange(1, 41), 4)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "one search")
    try:
        neighbours = index.neighbours(np.array([0]), np.arange(40) > 0, 3)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        index.release()
    tracker = sc.statusTracker()
    assert neighbours[0].tolist() == [39, 38, 37]
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("one search")
    } == {1}


@pytest.mark.parametrize(("n_docs", "n_partitions"), [(2400, 8), (9000, 1)])
def test_top_k_is_exact_when_best_matches_are_in_one_partition(
    spark, n_docs, n_partitions
):
    weights = np.arange(n_docs) // 5 + 1
    seeds = np.array([0, n_docs - 3])
    unused_mask = ~np.isin(np.arange(n_docs), [*seeds, n_docs - 10])
    index = make_single_term_index(spark, weights, n_partitions)
    try:
        neighbours = index.neighbours(seeds, unused_mask, 256)
    finally:
        index.release()
    for seed in seeds.tolist():
        expected = sorted(
            np.flatnonzero(unused_mask).tolist(),
            key=lambda i: (-weights[i], (i - seed) % n_docs),
        )
        assert neighbours[seed].tolist() == expected[:256]


def test_evenly_distributed_tokens_are_chunked_without_shuffle(spark):
    rng = Random(8)
    docs = documents(spark, [(i, prose(rng, 25)) for i in range(40)])
    assert "Exchange" not in physical_plan(packed(docs, shard_bytes=12_000))


@pytest.mark.parametrize("asked", [0, 0.1, 1])
def test_small_and_large_weights_sum_exactly_for_common_and_rare_terms(asked):
    rng = np.random.default_rng(9)
    # Many of these term IDs share their low bits, and the first terms occur in every document.
    terms = np.arange(3000, dtype=np.uint32) * (1397 << 10)
    term_probs = 20 / np.arange(1, 3001)
    doc_mask = rng.random((400, 3000)) < term_probs
    query_mask = rng.random((256, 3000)) < term_probs * asked
    weights = (2.0 ** rng.uniform(-20, 5, doc_mask.shape)).astype(np.float16) * doc_mask

    def to_sparse(dense: np.ndarray) -> TermVectors:
        return TermVectors(
            terms[dense.nonzero()[1]],
            dense[dense > 0],
            lengths_to_bounds((dense > 0).sum(axis=1)),
        )

    assert np.array_equal(
        QueryIndex(to_sparse(query_mask)).scores(to_sparse(weights)),
        weights.astype(np.float64) @ query_mask.T,
    )


def test_documents_on_same_topic_are_packed_together(spark):
    rng, n_topics = Random(3), 20
    texts = [
        prose(rng, 30, VOCABULARY[i % n_topics :: n_topics][:12]) for i in range(1200)
    ]
    sequences_df = build_padded_sequences(
        packed(documents(spark, enumerate(texts)), shard_bytes=60_000)
    )
    topics = [
        [doc_id % n_topics for doc_id in doc_ids]
        for (doc_ids,) in collect_rows(sequences_df.select("doc_ids"))
    ]
    assert (
        np.mean([a == b for window in topics for a, b in zip(window, window[1:])]) > 0.7
    )


@pytest.mark.parametrize("text", ["the same text every time", ""])
def test_duplicate_documents_do_not_cause_partition_skew(spark, text):
    assert (
        largest_partition_fraction(
            packed(
                documents(spark, [(i, text) for i in range(3000)]), shard_bytes=20_000
            )
        )
        < 0.3
    )


def test_packs_all_rows_with_null_or_duplicate_doc_ids(spark):
    chunks_df = packed(documents(spark, [(None, "a"), (1, "a"), (1, "a")]))
    assert_rows_equal(
        chunks_df.select("doc_id", "offset", "length"),
        [(None, 0, 2), (1, 2, 2), (1, 4, 2)],
    )


@pytest.mark.parametrize(("n_docs", "padded_length"), [(0, None), (4, 4), (5, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, n_docs, padded_length
):
    chunks_df = packed(documents(spark, [(i, None) for i in range(n_docs)]), window=16)
    actual = [
        unpack_token_ids(row.ids)
        for row in build_padded_sequences(chunks_df, window=16, pad_id=9).collect()
    ]
    assert actual == ([[0] * n_docs + [9] * (padded_length - n_docs)] if n_docs else [])
