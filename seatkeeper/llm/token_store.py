"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time access by `doc_id`.

A store is a directory containing:

- `shards/NAME.ids`: raw little-endian token ids (2 bytes each if the vocabulary fits, otherwise 4), in
  ascending `doc_id` order; and `shards/NAME.keys`: the 64-bit keys of those documents.
- `index/NAME.mph`: one hash partition of the index, with a 32-bit pilot per key followed by a `SLOT` per key.
- `shard_list` and `index_list`: Parquet manifests of the files that belong to the store. `index_list` is
  written last and acts as the commit marker: without it, the store is incomplete.

Fetching a document takes three reads regardless of store size: its pilot, its slot and its token ids.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from seatkeeper.filesystem import Location
from seatkeeper.llm import files
from seatkeeper.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    run_bounds,
    to_binary,
)
from seatkeeper.llm.columns import select_id_and_text
from seatkeeper.llm.perfect_hash import (
    PILOT,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from seatkeeper.llm.tasks import (
    SLICE_BYTES,
    Batches,
    split_on_label_change,
    map_batches,
    map_groups,
    map_slices,
    iter_sorted_groups,
    slice_batch,
)
from seatkeeper.llm.tokens import encoder
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.session import shuffle_partitions

SLOT = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("length", "<u4")]
)
_ENTRY_SCHEMA = (
    "doc_id long, shard long, offset long, length long, name string, id_bytes int"
)
_SHARD_SCHEMA = (
    "shard long, name string, id_bytes int, n_docs long, n_ids long, start long"
)
_PART_SCHEMA = "part long, name string, n_keys long, n_parts long"
# Each task numbers its shards starting at its partition id times 2**24.
_SHARD_BITS = 24


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_ids: int = 1 << 27,
    part_keys: int = 1 << 14,
) -> "TokenStore":
    """Tokenize each document, append `end_id`, and write a new store to `folder`, which must be on shared storage.

    A shard rolls over after the document that takes it past `shard_ids` tokens. Each index partition holds about
    `part_keys` keys. Null or empty text is encoded as just `end_id`. Rows with a null `doc_id` are dropped, and
    the rest are deduplicated by `doc_id`, keeping the text that sorts first. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    if Location(spark, folder).n_entries():
        raise FileExistsError(f"{folder} is not empty")
    keyed_df = select_id_and_text(docs_df).filter(col("doc_id").isNotNull())
    sorted_df = keyed_df.repartitionByRange(
        shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    write_partition = partial(_write_shards, folder, tokenizer_path, end_id, shard_ids)
    entries = stored(
        map_batches(
            sorted_df.withColumn("task", spark_partition_id()),
            write_partition,
            _ENTRY_SCHEMA,
        )
    )

    size_aggs = F.count("*").alias("n_docs"), F.sum("length").alias("n_ids")
    shards_df = add_group_positions(
        entries.rows.groupBy("shard", "name", "id_bytes").agg(*size_aggs),
        [],
        ["shard"],
        weight="n_ids",
    )
    shards_df = shards_df.withColumn("start", col("position") - col("n_ids")).drop(
        "position", "group_size"
    )
    shards_df.write.parquet(f"{folder}/shard_list")

    n_parts = max(1, math.ceil(entries.n_rows / part_keys))
    locations_df = _with_index_part(
        entries.rows.select("doc_id", "shard", "offset", "length"), n_parts
    )
    index_parts_df = map_groups(
        locations_df, "part", partial(_write_index_part, folder, n_parts), _PART_SCHEMA
    )
    index_parts_df.write.parquet(f"{folder}/index_list")
    return TokenStore(spark, folder)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Use `store[doc_id]` for point lookups and `fetch` for parallel bulk reads.

    The first `store[doc_id]` caches the two manifests, but not the keys or token ids.
    """

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return one row per shard; `start` is the total token count of all preceding shards."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.folder}/shard_list"
        )

    def index_parts(self) -> DataFrame:
        """Return one row per index file."""
        return self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.folder}/index_list")

    def keys(self) -> DataFrame:
        """Return the `doc_id` of every stored document."""
        shard_names_df = (
            self.shards()
            .select("name")
            .repartition(shuffle_partitions(self.spark), "name")
        )
        return map_batches(
            shard_names_df, partial(_read_keys, self.folder), "doc_id long"
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return `start` (the global token offset), `n_tokens` and `ids` for each distinct `doc_id` in `keys_df`.

        `ids` are little-endian 32-bit integers. Null keys and keys missing from the store are skipped.
        """
        n_parts = self.index_parts().agg(F.max("n_parts")).first()[0] or 1
        requested_df = _with_index_part(
            keys_df.select(col("doc_id").cast("bigint")).dropna(), n_parts
        )
        requested_df = Lookup.computed(self.index_parts(), ["part"]).attach(
            requested_df, "inner", spread_by="doc_id"
        )
        schema = "doc_id long, shard long, offset long, length long"
        locations_df = map_groups(
            requested_df.distinct(),
            "part",
            partial(_lookup_locations, self.folder),
            schema,
        )
        locations_df = Lookup.computed(self.shards(), ["shard"]).attach(
            locations_df, "inner", spread_by="doc_id"
        )
        partitioned_df = locations_df.repartition(
            shuffle_partitions(self.spark), "shard"
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "offset")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(sorted_df, partial(_read_documents, self.folder), schema)

    def __getitem__(self, doc_id: int) -> np.ndarray:
        fingerprint = _fingerprint_keys(np.array([doc_id], np.int64))
        n_parts = next((part.n_parts for part in self._parts.values()), 1)
        part = self._parts.get(int(fingerprint[0]) % n_parts)
        if part is None:
            raise KeyError(doc_id)
        with files.open_file(f"{self.folder}/index/{part.name}.mph") as index_file:
            pilot = _read_array(
                index_file, PILOT, compute_buckets(fingerprint, part.n_keys)[0], 1
            )
            slot_index = compute_slots(fingerprint, pilot, part.n_keys)[0]
            (slot,) = _read_array(
                index_file, SLOT, slot_index, 1, after=part.n_keys * PILOT.itemsize
            )
        if slot["fingerprint"] != fingerprint[0]:
            raise KeyError(doc_id)
        shard = self._shards[slot["shard"]]
        with files.open_file(f"{self.folder}/shards/{shard.name}.ids") as ids_file:
            return _read_array(
                ids_file,
                np.dtype(f"<u{shard.id_bytes}"),
                slot["offset"],
                slot["length"],
            )

    @cached_property
    def _parts(self) -> dict[int, Row]:
        return {row.part: row for row in self.index_parts().collect()}

    @cached_property
    def _shards(self) -> dict[int, Row]:
        return {row.shard: row for row in self.shards().collect()}


def _fingerprint_keys(doc_ids: np.ndarray) -> np.ndarray:
    """Compute collision-free key fingerprints, so index lookups never return false positives."""
    return mix64(doc_ids.view(np.uint64) + GOLDEN_GAMMA)


def _with_index_part(df: DataFrame, n_parts: int) -> DataFrame:
    def add_part(batch: pa.RecordBatch) -> dict:
        part_ids = _fingerprint_keys(batch["doc_id"].to_numpy()) % n_parts
        return {
            "part": part_ids.view(np.int64),
            **dict(zip(batch.column_names, batch.columns)),
        }

    return map_slices(df, add_part, f"part long, {df.schema.toDDL()}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start_index: int, count: int, after: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(count) * dtype.itemsize, after + int(start_index) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))


def _write_shards(
    folder: str, tokenizer_path: str, end_id: int, shard_ids: int, batches: Batches
) -> Batches:
    for shard, chunks in groupby(
        _encode_unique_documents(batches, tokenizer_path, end_id, shard_ids),
        itemgetter(0),
    ):
        name = files.unique_attempt_filename(f"{shard:016x}")
        n_ids = 0
        path = f"{folder}/shards/{name}"
        with files.create(f"{path}.ids") as ids_file, files.create(
            f"{path}.keys"
        ) as keys_file:
            for _, doc_ids, ids, bounds in chunks:
                ids_file.write(ids.tobytes())
                keys_file.write(doc_ids.astype("<i8").tobytes())
                entries = {
                    "doc_id": doc_ids,
                    "shard": np.full(len(doc_ids), shard),
                    "offset": n_ids + bounds[:-1],
                    "length": np.diff(bounds),
                    "name": pa.repeat(name, len(doc_ids)),
                    "id_bytes": np.full(len(doc_ids), ids.itemsize, np.int32),
                }
                yield pa.record_batch(entries)
                n_ids += len(ids)


def _encode_unique_documents(
    batches: Batches, tokenizer_path: str, end_id: int, shard_ids: int
) -> Iterator[tuple]:
    """Deduplicate a sorted partition by `doc_id` and tokenize it, yielding (shard, keys, ids, bounds)."""
    n_ids, last_key = 0, None
    for docs in (
        batch_slice for batch in batches for batch_slice in slice_batch(batch)
    ):
        keys = docs["doc_id"].to_numpy()
        is_first = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        last_key, keys = keys[-1], keys[is_first]
        ids, bounds = encoder(tokenizer_path).encode(
            docs["text"].filter(is_first), end_id
        )
        shards = (docs["task"][0].as_py() << _SHARD_BITS) + (
            n_ids + bounds[:-1]
        ) // shard_ids
        shard_bounds = run_bounds(shards)
        for start, end in zip(shard_bounds, shard_bounds[1:]):
            yield shards[start], keys[start:end], ids[
                bounds[start] : bounds[end]
            ], bounds[start : end + 1] - bounds[start]
        n_ids += len(ids)


def _write_index_part(folder: str, n_parts: int, entries: pa.Table) -> dict:
    part = entries["part"][0].as_py()
    n_keys = entries.num_rows
    fingerprints = _fingerprint_keys(entries["doc_id"].to_numpy())
    pilots = find_pilots(fingerprints)
    slot_indices = compute_slots(
        fingerprints, pilots[compute_buckets(fingerprints, n_keys)], n_keys
    )
    slots = np.zeros(n_keys, SLOT)
    slots["fingerprint"][slot_indices] = fingerprints
    for field in ("shard", "offset", "length"):
        slots[field][slot_indices] = entries[field].to_numpy()
    name = files.unique_attempt_filename(f"{part:08x}")
    with files.create(f"{folder}/index/{name}.mph") as index_file:
        index_file.write(pilots.tobytes() + slots.tobytes())
    return {"part": [part], "name": [name], "n_keys": [n_keys], "n_parts": [n_parts]}


def _read_keys(folder: str, batches: Batches) -> Batches:
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with files.open_file(f"{folder}/shards/{name}.keys") as keys_file:
            while data := keys_file.read(SLICE_BYTES):
                yield pa.record_batch({"doc_id": np.frombuffer(data, "<i8")})


def _lookup_locations(folder: str, wanted: pa.Table) -> dict:
    n_keys = wanted["n_keys"][0].as_py()
    doc_ids = wanted["doc_id"].to_numpy()
    with files.open_file(f"{folder}/index/{wanted['name'][0]}.mph") as index_file:
        pilots = _read_array(index_file, PILOT, 0, n_keys)
        slots = _read_array(index_file, SLOT, 0, n_keys, after=pilots.nbytes)
    fingerprints = _fingerprint_keys(doc_ids)
    slots = slots[
        compute_slots(
            fingerprints, pilots[compute_buckets(fingerprints, n_keys)], n_keys
        )
    ]
    is_present = slots["fingerprint"] == fingerprints
    locations = {
        field: slots[field][is_present].astype(np.int64)
        for field in ("shard", "offset", "length")
    }
    return {"doc_id": doc_ids[is_present], **locations}


def _read_documents(folder: str, batches: Batches) -> Batches:
    for name, shard_batches in iter_sorted_groups(batches, "name"):
        with files.open_file(f"{folder}/shards/{name}.ids") as ids_file:
            for batch in shard_batches:
                for batch_slice in split_on_label_change(
                    batch, np.cumsum(batch["length"].to_numpy()) // SLICE_BYTES
                ):
                    yield _read_document_batch(ids_file, batch_slice)


def _read_document_batch(
    ids_file: pa.NativeFile, locations: pa.RecordBatch
) -> pa.RecordBatch:
    """Read a batch of documents from a shard, coalescing contiguous documents into a single read."""
    offsets = locations["offset"].to_numpy()
    lengths = locations["length"].to_numpy()
    dtype = np.dtype(f"<u{locations['id_bytes'][0]}")
    bounds = lengths_to_bounds(lengths)
    read_bounds = run_bounds(offsets - bounds[:-1])
    ids = [
        _read_array(ids_file, dtype, offsets[start], bounds[end] - bounds[start])
        for start, end in zip(read_bounds, read_bounds[1:])
    ]
    documents = {
        "doc_id": locations["doc_id"],
        "start": locations["start"].to_numpy() + offsets,
        "n_tokens": lengths,
        "ids": to_binary(np.concatenate(ids).astype("<u4"), bounds),
    }
    return pa.record_batch(documents)
