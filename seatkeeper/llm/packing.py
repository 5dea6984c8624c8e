"""Pack topically related documents into the same training windows.

Based on structured packing (Staniszewski et al., 2023): each window starts with a seed document and is filled with its
unused BM25 neighbours from the whole corpus. The document that ends a window seeds the next, so windows form chains.
Many chains are built in parallel, and one pass over all shards retrieves the neighbours of all their seeds. The search
is exact, so its cost is quadratic in the corpus size. Texts and token ids stay in Spark; only a few numbers per
document are collected to the driver, to ensure that no document is used twice.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    struct,
    when,
    xxhash64,
)

from seatkeeper.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    bounds_to_row_indices,
    to_binary,
)
from seatkeeper.llm.bm25 import (
    CorpusStatistics,
    compute_corpus_statistics,
    most_frequent_terms,
    term_counts,
)
from seatkeeper.llm.columns import select_id_and_text
from seatkeeper.llm.inverted_index import InvertedIndex
from seatkeeper.llm.neighbours import DocNumberMapping, ShardedIndex, read_term_vectors
from seatkeeper.llm.tasks import ROW_BYTES, map_slices
from seatkeeper.llm.tokens import encoder
from seatkeeper.operators.scratch import stored
from seatkeeper.session import shuffle_partitions, with_defaults

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ENCODED_SCHEMA = "doc_id long, doc_tokens long, id_bytes int, ids binary, kind float, terms binary, weights binary"
MAX_TASK_BYTES = 128 << 20
# More chains need fewer passes, but each chain ends in a partially filled window.
_WINDOWS_PER_CHAIN, _MAX_CHAINS = 64, 1024
# A chain's sequence ids start at chain * 2**32.
_SEQUENCE_BITS = 32
# Initial neighbours per seed, and maximum total per pass. A seed that exhausts its neighbours is queried again.
_FIRST_DEPTH, _NEIGHBOURS_PER_PASS = 256, 1 << 22
# Without this, Spark keeps the texts' shuffle files on disk alongside the index until its next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Tokenize the documents and split them into pieces that fill windows of `window` tokens, one row per piece.

    A piece holds `length` tokens from position `start` of its document, whose total length including `end_id` is
    `doc_tokens`. It is placed at `offset` in `sequence_id`, and `ids` holds its token ids as little-endian 32-bit
    integers. The document that overflows a window seeds the next, so only a chain's last window can be partly filled.

    A null or empty text is encoded as a single `end_id`. Every row is packed, even if its `doc_id` is null or
    duplicated. Score ties are broken by `doc_id`. `shard_bytes` limits how much data is scored at a time. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    statistics = compute_corpus_statistics(texts)
    n_bytes = statistics.n_bytes + ROW_BYTES * statistics.n_docs
    n_tasks = _choose_task_count(spark, n_bytes, shard_bytes)
    encode = partial(
        _encode_documents,
        spark.sparkContext.broadcast(statistics),
        tokenizer_path,
        end_id,
    )
    encoded = map_slices(texts.repartition(n_tasks), encode, _ENCODED_SCHEMA)
    with with_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows = stored(encoded.withColumn("key", monotonically_increasing_id())).rows

    sort_cols = ["doc_id", xxhash64("ids")]
    size_col = octet_length("terms") + octet_length("weights") + ROW_BYTES
    doc_metadata = (
        rows.select("key", "doc_tokens", size_col, struct(*sort_cols).alias("place"))
        .orderBy("place")
        .drop("place")
    )
    keys, doc_tokens, doc_bytes = (
        column.to_numpy() for column in doc_metadata.toArrow().columns
    )
    index = ShardedIndex(rows, keys, doc_bytes, shard_bytes)
    if 0 < n_bytes <= shard_bytes:
        local_index = InvertedIndex(
            read_term_vectors(
                rows.orderBy(*sort_cols).select("terms", "weights").toArrow()
            )
        )
        order = compute_packing_order(local_index, doc_tokens.tolist(), window)
        chain_ids = np.zeros(len(order), np.int16)
        starts = lengths_to_bounds(doc_tokens[order])[np.argsort(order)]
    else:
        try:
            chain_ids, starts = _build_chains(index, doc_tokens, window)
        finally:
            index.release()
    split_documents = partial(
        _split_at_window_boundaries,
        index.numbering,
        spark.sparkContext.broadcast((chain_ids, starts)),
        window,
    )
    token_rows = rows.select("key", "doc_id", "id_bytes", "ids")
    # The stored files are already evenly sized, but Spark combines small files into one partition on read.
    if 2 * token_rows.rdd.getNumPartitions() < n_tasks:
        token_rows = token_rows.repartition(n_tasks, "key")
    return map_slices(token_rows, split_documents, PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with its `n_tokens`, ordered `doc_ids` and token `ids`.

    A sequence is padded to `window` unless its length is a power of two, in which case it can be batched as is.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        padded.alias("ids"),
    )


def _choose_task_count(spark: SparkSession, n_bytes: int, shard_bytes: int) -> int:
    """Choose the number of encoding tasks, each writing one file, so that the search is balanced across cores.

    Spark would read a file that exceeds its split size as one full partition and some empty ones, leaving the cores
    with empty partitions idle in every pass. A file is about as large as its input texts.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    task_bytes = min(MAX_TASK_BYTES, split_bytes / 1.5)
    cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(n_bytes / task_bytes),
        min(shuffle_partitions(spark), n_bytes // shard_bytes),
        1,
    )
    return n_tasks if n_tasks < cores else math.ceil(n_tasks / cores) * cores


def _encode_documents(
    statistics: Broadcast[CorpusStatistics],
    tokenizer_path: str,
    end_id: int,
    docs: pa.RecordBatch,
) -> dict:
    """Tokenize documents and compute their BM25 term weights."""
    counts = term_counts(docs["text"])
    weighted = statistics.value.weighted(counts)
    ids, id_bounds = encoder(tokenizer_path).encode(docs["text"], end_id)
    return {
        "doc_id": docs["doc_id"],
        "doc_tokens": np.diff(id_bounds).astype(np.int64),
        "id_bytes": np.full(docs.num_rows, ids.itemsize, np.int32),
        "ids": to_binary(ids, id_bounds),
        "kind": statistics.value.idf_of(most_frequent_terms(counts)),
        "terms": to_binary(weighted.terms, weighted.bounds),
        "weights": to_binary(weighted.values.astype(np.float16), weighted.bounds),
    }


@dataclass
class _Chain:
    number: int
    seed: int
    n_packed: int


def _build_chains(
    index: ShardedIndex, doc_tokens: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's chain id and its token offset within that chain.

    Chains are extended greedily with the current seed's best match among all unused documents.
    """
    n_docs = len(doc_tokens)
    n_chains = min(
        max(int(doc_tokens.sum()) // (window * _WINDOWS_PER_CHAIN), 1),
        _MAX_CHAINS,
        n_docs,
    )
    initial_seeds = [chain_id * n_docs // n_chains for chain_id in range(n_chains)]
    chains = [
        _Chain(chain_id, seed, int(doc_tokens[seed]))
        for chain_id, seed in enumerate(initial_seeds)
    ]
    unused = np.ones(n_docs, bool)
    chain_ids = np.zeros(n_docs, np.int16)
    starts = np.zeros(n_docs, np.int64)
    unused[initial_seeds], chain_ids[initial_seeds] = False, np.arange(n_chains)

    def try_fill_window(chain: _Chain, neighbours: np.ndarray) -> bool:
        for doc_number in neighbours[unused[neighbours]].tolist():
            unused[doc_number], chain_ids[doc_number], starts[doc_number] = (
                False,
                chain.number,
                chain.n_packed,
            )
            chain.n_packed += int(doc_tokens[doc_number])
            if chain.n_packed // window > starts[doc_number] // window:
                chain.seed = doc_number
                return True
        return False

    top_k = _FIRST_DEPTH
    while n_unused := int(unused.sum()):
        seeds = np.array([chain.seed for chain in chains])
        if (n_chains + n_unused) * n_unused <= _NEIGHBOURS_PER_PASS:
            # Few enough documents remain to rank them for every future seed in a single pass.
            seeds = np.concatenate([seeds, np.flatnonzero(unused)])
            top_k = n_unused
        neighbours_by_seed = index.neighbours(seeds, unused, top_k)
        active_chains = [
            chain
            for chain in chains
            if try_fill_window(chain, neighbours_by_seed[chain.seed])
        ]
        if len(active_chains) < 0.9 * n_chains:
            top_k = min(2 * top_k, _NEIGHBOURS_PER_PASS // n_chains)
        while active_chains:
            active_chains = [
                chain
                for chain in active_chains
                if chain.seed in neighbours_by_seed
                and try_fill_window(chain, neighbours_by_seed[chain.seed])
            ]
    return chain_ids, starts


def _split_at_window_boundaries(
    numbering: Broadcast[DocNumberMapping],
    places: Broadcast[tuple],
    window: int,
    docs: pa.RecordBatch,
) -> dict:
    """Split each document into pieces at the window boundaries of its chain."""
    ids, id_bounds = from_binary(docs["ids"], f"<u{docs['id_bytes'][0]}")
    doc_tokens = np.diff(id_bounds)
    doc_numbers = numbering.value.of(docs)
    chain_ids, starts = (
        values[doc_numbers].astype(np.int64) for values in places.value
    )
    ends = starts + doc_tokens
    n_pieces = (ends - 1) // window - starts // window + 1
    doc_indices = bounds_to_row_indices(lengths_to_bounds(n_pieces))
    window_indices = concat_ranges(starts // window, n_pieces)
    piece_starts = np.maximum(starts[doc_indices], window_indices * window)
    lengths = (
        np.minimum(ends[doc_indices], (window_indices + 1) * window) - piece_starts
    )
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": piece_starts - starts[doc_indices],
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": (chain_ids[doc_indices] << _SEQUENCE_BITS) + window_indices,
        "offset": piece_starts % window,
        "ids": to_binary(ids.astype("<u4"), lengths_to_bounds(lengths)),
    }


def compute_packing_order(
    index: InvertedIndex, doc_tokens: list[int], window: int
) -> np.ndarray:
    """Return the document packing order for a corpus that fits in one shard.

    The first document is the initial seed. A seed's best unused neighbours are appended until one reaches the end of
    the window and becomes the next seed.
    """
    order = []
    scores = 0.0
    used_penalty = np.zeros(len(doc_tokens))
    n_packed = 0
    for _ in doc_tokens:
        best_doc = int((scores + used_penalty).argmax())
        used_penalty[best_doc] = -np.inf
        ends_window = n_packed % window + doc_tokens[best_doc] >= window
        if ends_window or not order:
            scores = index.scores(best_doc)
        order.append(best_doc)
        n_packed += doc_tokens[best_doc]
    return np.array(order)
