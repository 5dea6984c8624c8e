"""Near-duplicate document clustering using ProbMinHash signatures, LSH banding and exact verification.

Two texts are linked if they share a bucket in any band and their exact similarity reaches the threshold. A cluster
(the `class` column) is a connected component of these links. The components are exact for buckets of any size, without
an all-pairs comparison:

1. Deduplicate exact copies.
2. Compare each document with the most central document in its bucket. This resolves nearly every bucket.
3. In buckets that still span several clusters, compare the documents outside the largest cluster with all the others.

The last step prunes a document only if it provably has no link. The overlap between two texts from different clusters
is limited to the shingles that each shares with any other cluster, which gives an upper bound on their similarity. This
prunes buckets inflated by a common passage, and most outliers of a large group of edited copies. The remaining
candidates are compared in tiles of bounded size, which return only the links that merge clusters.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    md5,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from seatkeeper.llm.arrays import GOLDEN_GAMMA, mix64, bounds_to_row_indices
from seatkeeper.llm.columns import (
    pack_passthrough_columns,
    select_id_and_text,
    unpack_passthrough_columns,
    valid_utf8_text,
)
from seatkeeper.llm.inverted_index import InvertedIndex, TermVectors
from seatkeeper.llm.probminhash import compute_signatures, similarity, weighted_shingles
from seatkeeper.llm.tasks import ROW_BYTES, Batches, map_batches, map_groups, map_slices
from seatkeeper.operators.components import connected_components
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import MaterializedTable, stored

# Allow for rounding error in a similarity that equals the threshold, and in its upper bound (a single-precision sum).
_TOLERANCE, _BOUND_TOLERANCE = 1e-9, 1e-3


@dataclass(frozen=True)
class Likeness:
    """Near-duplicate detection settings.

    The default bands miss one pair in 5,000 at a similarity of 0.8, and one in a million at 0.85.

    The last three fields only affect performance: similarity bounds are computed for buckets with more than `crowd`
    documents, each side of a tile holds about `tile_bytes` of text, and a single task clusters up to `links_per_task`
    links before results have to be merged across tasks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    rows_per_band: int = 7
    crowd: int = 8
    tile_bytes: int = 1 << 20
    links_per_task: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, likeness: Likeness = Likeness()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id` (the lowest id in its cluster) and an `is_duplicate` flag.

    Case and whitespace are normalized, so null, empty and blank texts form one cluster. Rows that share a `doc_id`
    count as one document, represented by the text with the lowest MD5. Rows with a null id are skipped and produce
    no output. Other columns are ignored.
    """
    clusters = _assign_clusters(docs, likeness)
    return clusters.select(
        "doc_id", "class_id", (col("doc_id") != col("class_id")).alias("is_duplicate")
    )


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster, plus all rows with a null id. Preserves all columns."""
    representatives = (
        _assign_clusters(docs, likeness)
        .filter(col("doc_id") == col("class_id"))
        .select("doc_id", "content")
    )
    rows = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        _content_hash(valid_utf8_text()),
        pack_passthrough_columns(docs),
    )
    deduplicated = rows.join(
        representatives, ["doc_id", "content"], "semi"
    ).dropDuplicates(["doc_id", "content"])
    return unpack_passthrough_columns(deduplicated).union(
        docs.filter(col("doc_id").isNull())
    )


def _content_hash(text: Column) -> Column:
    return unhex(md5(text)).alias("content")


def _assign_clusters(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """Return each `doc_id` with its `content` hash and `class_id`. A `node` is the lowest id among exact duplicates."""
    texts = (
        select_id_and_text(docs)
        .filter(col("doc_id").isNotNull())
        .select("*", _content_hash(col("text")))
    )
    sketches = map_slices(
        texts,
        partial(_compute_lsh_buckets, likeness),
        "doc_id long, content binary, buckets array<long>",
    )
    sketches = stored(sketches).rows
    min_content_hash = F.min("content").alias("content")
    by_content = (
        sketches.groupBy("doc_id")
        .agg(min_content_hash, min_by("buckets", "content").alias("buckets"))
        .groupBy("content")
    )
    unique_docs = stored(
        by_content.agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )

    roots = _find_cluster_roots(unique_docs.rows, texts, likeness)
    with_roots = roots.attach(
        unique_docs.rows.select("content", "node"), spread_by="content"
    )
    clusters = with_roots.select("content", coalesce("root", "node").alias("class_id"))
    doc_hashes = sketches.groupBy("doc_id").agg(min_content_hash)
    return Lookup(clusters, ["content"], unique_docs.n_bytes).attach(
        doc_hashes, spread_by="doc_id", counted_on=sketches
    )


def _find_cluster_roots(
    unique_docs: DataFrame, texts: DataFrame, likeness: Likeness
) -> Lookup:
    """Map each `node` that has a near duplicate to its `root`, the lowest node in its cluster."""
    banded = unique_docs.select(
        "node", col("node").alias("class"), explode("buckets").alias("bucket")
    )
    members = _filter_multi_cluster_buckets(banded)
    candidate_keys = unique_docs.join(members.rows, "node", "semi").select(
        col("node").alias("doc_id"), "content"
    )
    corpus = texts.join(candidate_keys, candidate_keys.columns, "semi").dropDuplicates(
        candidate_keys.columns
    )
    corpus = stored(corpus.select(col("doc_id").alias("node"), "text")).rows

    roots = _connected_components(
        stored(_verified(_pair_with_bucket_centres(members.rows), corpus, likeness)),
        likeness,
    )
    with_roots = roots.attach(members.rows, spread_by="bucket")
    members = _filter_multi_cluster_buckets(
        with_roots.select("node", coalesce("root", "node").alias("class"), "bucket")
    )
    if not members.n_rows:
        return roots
    tiles = _tiles(
        _filter_link_candidates(
            _with_overlap_bounds(members, corpus, likeness), likeness
        ).join(corpus, "node"),
        likeness,
    )
    links = map_groups(
        tiles,
        "tile",
        partial(_find_links_in_tile, likeness),
        "source long, target long",
    )
    return _connected_components(
        stored(links.union(roots.rows.select("node", "root"))), likeness
    )


def _compute_lsh_buckets(likeness: Likeness, docs: pa.RecordBatch) -> dict:
    n_registers = likeness.bands * likeness.rows_per_band
    registers = compute_signatures(
        weighted_shingles(docs["text"], likeness.shingle_words), n_registers
    )
    salted_hashes = mix64(
        registers + GOLDEN_GAMMA * np.arange(n_registers, dtype=np.uint64)
    )
    buckets = (
        salted_hashes.reshape(-1, likeness.rows_per_band).sum(axis=1).view(np.int64)
    )
    bounds = np.arange(docs.num_rows + 1, dtype=np.int32) * likeness.bands
    return {
        "doc_id": docs["doc_id"],
        "content": docs["content"],
        "buckets": pa.ListArray.from_arrays(bounds, buckets),
    }


def _filter_multi_cluster_buckets(members: DataFrame) -> MaterializedTable:
    """Keep the members of buckets that span more than one cluster, and add the bucket `size`."""
    is_multi_cluster = (F.min("class") != F.max("class")).alias("mixed")
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), is_multi_cluster)
        .filter("mixed")
        .drop("mixed")
    )
    return stored(
        Lookup.stored(buckets, ["bucket"]).attach(members, "inner", spread_by="node"),
        largest=F.max("size"),
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre, the member with the most collisions across all bands.

    In a group of edited copies, the original collides with more of them than any copy does.
    """
    with_collisions = members.withColumn(
        "agreements", F.sum("size").over(Window.partitionBy("node"))
    )
    centres = with_collisions.groupBy("bucket").agg(
        F.max(struct("agreements", "node"))["node"].alias("target")
    )
    pairs = Lookup.stored(centres, ["bucket"]).attach(
        members, "inner", spread_by="node"
    )
    return (
        pairs.filter(col("node") != col("target"))
        .select(col("node").alias("source"), "target")
        .distinct()
    )


def _with_overlap_bounds(
    members: MaterializedTable, corpus: DataFrame, likeness: Likeness
) -> DataFrame:
    """Add each member's total `weight`, its count of shingles shared with other clusters (`n_shared`) and `excess`.

    `excess` is the sum of (weight - 1) over the shared shingles. Members of small buckets get placeholder values
    that disable pruning.
    """
    is_large_bucket = col("size") > likeness.crowd
    small_bucket_members = members.rows.filter(~is_large_bucket).selectExpr(
        "*", "1d as weight", "1L as n_shared", "0d as excess"
    )
    if members.totals["largest"] <= likeness.crowd:
        return small_bucket_members

    def explode_shingles(texts: pa.RecordBatch) -> dict:
        shingles = weighted_shingles(texts["text"], likeness.shingle_words)
        row_indices = bounds_to_row_indices(shingles.bounds)
        doc_columns = {
            name: texts[name].take(row_indices) for name in ("node", "class")
        } | {"weight": shingles.totals()[row_indices]}
        return {
            **doc_columns,
            "shingle": shingles.hashes.view(np.int64),
            "excess": shingles.weights - 1,
        }

    large_bucket_docs = corpus.join(
        members.rows.filter(is_large_bucket).select("node", "class").distinct(), "node"
    )
    schema = "node long, class long, weight double, shingle long, excess double"
    shingles = stored(map_slices(large_bucket_docs, explode_shingles, schema)).rows
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("class") != F.max("class")).alias("several")
    )
    shared_shingles = Lookup.stored(
        shingle_flags.filter("several").select("shingle"), ["shingle"]
    )
    shared_by_node = shared_shingles.attach(shingles, "semi", spread_by="node").groupBy(
        "node"
    )
    overlap_aggs = (
        F.max("weight").alias("weight"),
        count("*").alias("n_shared"),
        F.sum("excess").alias("excess"),
    )
    return stored(
        members.rows.filter(is_large_bucket)
        .join(shared_by_node.agg(*overlap_aggs), "node")
        .unionByName(small_bucket_members)
    ).rows


def _can_reach_threshold[T: (Column, np.ndarray)](p: T, q: T, likeness: Likeness) -> T:
    """Check whether the upper bound on the similarity of two texts reaches the threshold.

    If they share at most the fractions `p` and `q` of their weights, their similarity is at most 1 / (1/p + 1/q - 1).
    """
    return p * q > (likeness.threshold - _BOUND_TOLERANCE) * (p + q - p * q)


def _filter_link_candidates(members: DataFrame, likeness: Likeness) -> DataFrame:
    """Keep members that could link given their bucket's best-case values, and add its largest cluster as `hub`."""
    best_case_aggs = F.min("weight").alias("weight"), F.max("excess").alias("excess")
    cluster_stats = members.groupBy("bucket", "class").agg(
        count("*").alias("size"), *best_case_aggs
    )
    hub = F.max(struct("size", "class"))["class"].alias("hub")
    bucket_stats = Lookup.stored(
        cluster_stats.groupBy("bucket").agg(hub, struct(*best_case_aggs).alias("best")),
        ["bucket"],
    )

    member_overlap = (col("n_shared") + col("excess")) / col("weight")
    max_other_overlap = least(
        (col("n_shared") + col("best.excess")) / col("best.weight"), lit(1.0)
    )
    candidates = bucket_stats.attach(members, "inner", spread_by="node").filter(
        _can_reach_threshold(member_overlap, max_other_overlap, likeness)
    )
    return candidates.select("hub", "node", "class").distinct()


def _tiles(around_hubs: DataFrame, likeness: Likeness) -> DataFrame:
    """Replicate each hub's texts across a grid so that every `probe` shares a `tile` with each of them.

    A probe is a text outside the hub cluster.
    """
    texts = stored(around_hubs).rows
    is_outside_hub = col("class") != col("hub")
    tile_fraction = (octet_length("text") + ROW_BYTES) / likeness.tile_bytes
    grids = texts.groupBy("hub").agg(
        ceil(F.sum(tile_fraction)).alias("n_rows"),
        ceil(F.sum(when(is_outside_hub, tile_fraction))).alias("n_columns"),
    )
    with_grid = Lookup.stored(grids.dropna(), ["hub"]).attach(
        texts, "inner", spread_by="node"
    )
    with_probe_flag = with_grid.withColumn(
        "probe", explode(array_distinct(array(lit(False), is_outside_hub)))
    )
    is_probe = col("probe")

    def explode_grid_indices(count_col: str, replicate: Column) -> Column:
        hashed_index = pmod(xxhash64("node"), count_col)
        return explode(
            when(replicate, sequence(lit(0), col(count_col) - 1)).otherwise(
                array(hashed_index)
            )
        )

    tiled = with_probe_flag.withColumn(
        "row", explode_grid_indices("n_rows", is_probe)
    ).withColumn("column", explode_grid_indices("n_columns", ~is_probe))
    return tiled.select(
        xxhash64("hub", "row", "column").alias("tile"), "probe", "node", "class", "text"
    )


def _find_links_in_tile(likeness: Likeness, tile: pa.Table) -> dict:
    """Find the links that merge clusters within one tile.

    An inverted index gives each probe's overlap with every text. Exact similarity is computed only for texts in
    another cluster whose overlap could reach the threshold.
    """
    shingles = weighted_shingles(tile["text"].combine_chunks(), likeness.shingle_words)
    index = InvertedIndex(
        TermVectors(
            np.unique(shingles.hashes, return_inverse=True)[1],
            shingles.weights,
            shingles.bounds,
        )
    )
    weights = shingles.totals()
    excess = weights - np.diff(shingles.bounds)
    clusters = tile["class"].to_numpy().copy()
    links = []
    for probe in np.flatnonzero(tile["probe"]):
        shared_weights = index.scores(probe)
        probe_overlap = np.minimum((shared_weights + excess[probe]) / weights[probe], 1)
        candidates = np.flatnonzero(
            _can_reach_threshold(probe_overlap, shared_weights / weights, likeness)
        )
        while len(candidates := candidates[clusters[candidates] != clusters[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if (
                similarity(shingles.of(probe), shingles.of(candidate))
                >= likeness.threshold - _TOLERANCE
            ):
                clusters[clusters == clusters[probe]] = clusters[candidate]
                links += probe, candidate
    endpoints = tile["node"].to_numpy()[links]
    return {"source": endpoints[::2], "target": endpoints[1::2]}


def _verified(pairs: DataFrame, corpus: DataFrame, likeness: Likeness) -> DataFrame:
    """Return the pairs whose exact similarity reaches the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> dict:
        texts = pa.concat_arrays(
            [batch["source_text"], batch["target_text"]]
        ).dictionary_encode()
        shingles = weighted_shingles(texts.dictionary, likeness.shingle_words)
        similarities = [
            similarity(shingles.of(a), shingles.of(b))
            for a, b in texts.indices.to_numpy().reshape(2, -1).T
        ]
        linked = batch.filter(np.array(similarities) >= likeness.threshold - _TOLERANCE)
        return {"source": linked["source"], "target": linked["target"]}

    for endpoint in ("source", "target"):
        pairs = pairs.join(
            corpus.select(
                col("node").alias(endpoint), col("text").alias(f"{endpoint}_text")
            ),
            endpoint,
        )
    return map_slices(pairs, verify_batch, "source long, target long")


def _connected_components(links: MaterializedTable, likeness: Likeness) -> Lookup:
    """Map each linked `node` to its `root`, the lowest node in its connected component.

    Each task first reduces its own links to star graphs.
    """
    n_tasks = max(1, math.ceil(links.n_rows / likeness.links_per_task))
    partitioned_links = (
        links.rows.repartitionByRange(n_tasks, "target", "source")
        if n_tasks > 1
        else links.rows.coalesce(1)
    )
    star_edges = map_batches(
        partitioned_links, _reduce_to_star_edges, "node long, root long"
    )
    return (
        connected_components(star_edges.toDF("source", "target"))
        if n_tasks > 1
        else Lookup.stored(star_edges, ["node"])
    )


def _reduce_to_star_edges(batches: Batches) -> Batches:
    links = [np.stack([batch["source"], batch["target"]]) for batch in batches]
    nodes, endpoints = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *links]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
