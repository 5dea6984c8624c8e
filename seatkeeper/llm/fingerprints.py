"""Fingerprints of texts as multisets of paragraphs, which can be updated without the text.

A paragraph is a line that is not blank, without its outer white space. SHAKE-128 stretches each into a wide vector,
and a fingerprint is the sum of these vectors modulo 2**16 in every lane (the lattice hash of Bellare and Micciancio,
1997). So the order of paragraphs does not matter, how often each occurs does, and inserting or deleting one is
adding or subtracting its vector.

The first lanes are uniformly random and decide equality. The others hold +1 or -1 for each paragraph, which adds
up to a tug-of-war sketch (Alon, Matias and Szegedy, 1996) and tells how much two unequal multisets overlap.

A text without paragraphs, null included, has the zero fingerprint, and so does a null in place of a fingerprint.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, to_json

from seatkeeper.functions.columns import ColumnOrName, quoted
from seatkeeper.llm.arrays import from_binary, to_binary
from seatkeeper.llm.columns import text_or_empty
from seatkeeper.llm.tasks import (
    Batches,
    map_batches,
    iter_sorted_groups,
    slice_batch,
    ship_library,
)

EQUALITY_LANES, OVERLAP_LANES = 256, 128
LANES = EQUALITY_LANES + OVERLAP_LANES
LANE = np.dtype("<u2")
ZERO_FINGERPRINT = bytes(LANES * LANE.itemsize)
_DIGEST_BYTES = EQUALITY_LANES * LANE.itemsize + OVERLAP_LANES // 8
_PARAGRAPH_BATCH_SIZE = 2048


def fingerprint(text: ColumnOrName) -> Column:
    """The fingerprint of a text, as binary."""
    return updated(lit(None), inserted=text)


def updated(
    start: ColumnOrName,
    inserted: ColumnOrName | None = None,
    deleted: ColumnOrName | None = None,
) -> Column:
    """The fingerprint `start` with the paragraphs of one text inserted and those of another deleted.

    Deleting a paragraph that is not there leaves a debt, which inserting it pays off.
    """

    def update(start: pa.Array, inserted: pa.Array, deleted: pa.Array) -> pa.Array:
        return _serialize_fingerprints(
            _deserialize_fingerprints(start)
            + _compute_fingerprints(inserted)
            - _compute_fingerprints(deleted)
        )

    ship_library(SparkSession.active())
    texts = (
        _to_utf8_bytes(lit(None) if text is None else text)
        for text in (inserted, deleted)
    )
    return arrow_udf(update, "binary")(
        coalesce(start, lit(None).cast("binary")), *texts
    )


def with_fingerprints(
    docs: DataFrame, compared_with: Mapping[str, ColumnOrName] | None = None
) -> DataFrame:
    """Add the `fingerprint` of every `text`; rows stay as they are, repeated ones too.

    For each NAME and text in `compared_with`, also add that text's `NAME_fingerprint` and `near_NAME`: 1 if the two
    fingerprints are equal, and otherwise an estimate in [0, 1) of the Jaccard similarity of their paragraphs,
    with a standard error of about 0.05.
    """
    others = dict(compared_with or {})
    fields = {"fingerprint": "binary"}
    for name in others:
        fields |= {f"{name}_fingerprint": "binary", f"near_{name}": "double"}
    names = list(fields)

    def compare(texts: pa.Array) -> pa.Array:
        own, *theirs = map(_compute_fingerprints, texts.flatten())
        columns = [_serialize_fingerprints(own)]
        for other in theirs:
            columns += _serialize_fingerprints(other), pa.array(likeness(own, other))
        return pa.StructArray.from_arrays(columns, names)

    ship_library(docs.sparkSession)
    schema = ", ".join(f"{quoted(name)} {kind}" for name, kind in fields.items())
    result = arrow_udf(compare, schema)(
        struct(*map(_to_utf8_bytes, ["text", *others.values()]))
    )
    return docs.withColumns({name: result[name] for name in names})


def aggregate_fingerprints(
    fingerprints: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """The `fingerprint` of all paragraphs of each group of rows together, such as a source or a whole corpus.

    Every task sums its own rows first, so a large group sends one row per task. Null keys form a group.
    """
    group = struct(lit(0).alias("all"), *map(quoted, keys))
    rows = fingerprints.select(
        to_json(group).alias("name"), group.alias("keys"), "fingerprint"
    )

    def add_up(batches: Batches) -> Batches:
        for _, parts in iter_sorted_groups(batches, "name"):
            total = np.zeros((1, LANES), LANE)
            for part in parts:
                total += _deserialize_fingerprints(part["fingerprint"]).sum(
                    axis=0, dtype=LANE
                )
            yield part.slice(0, 1).set_column(
                2, "fingerprint", _serialize_fingerprints(total)
            )

    partial_sums = map_batches(
        rows.sortWithinPartitions("name"), add_up, rows.schema.toDDL()
    )
    sums = map_batches(
        partial_sums.repartition("name").sortWithinPartitions("name"),
        add_up,
        rows.schema.toDDL(),
    )
    return sums.select(*(col("keys")[key].alias(key) for key in keys), "fingerprint")


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compare two matrices of fingerprints row by row."""
    a, b = (
        side[:, EQUALITY_LANES:].astype(np.int16).astype(np.float64)
        for side in (left, right)
    )
    shared = (a * b).sum(axis=1)
    either = (a * a).sum(axis=1) + (b * b).sum(axis=1) - shared
    estimate = np.clip(shared / np.maximum(either, 1), 0, 1 - 1 / OVERLAP_LANES)
    return np.where((left == right).all(axis=1), 1.0, estimate)


def _to_utf8_bytes(text: ColumnOrName) -> Column:
    return text_or_empty(text).cast("binary")


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), LANES), LANE)
    for paragraphs in batched(_iter_paragraphs(texts), _PARAGRAPH_BATCH_SIZE):
        digests = b"".join(
            [
                hashlib.shake_128(paragraph).digest(_DIGEST_BYTES)
                for _, paragraph in paragraphs
            ]
        )
        uniform, bits = np.split(
            np.frombuffer(digests, LANE).reshape(len(paragraphs), -1),
            [EQUALITY_LANES],
            axis=1,
        )
        signs = 2 * np.unpackbits(bits.view(np.uint8), axis=1).astype(LANE) - 1
        rows, firsts = np.unique([row for row, _ in paragraphs], return_index=True)
        sums[rows] += np.add.reduceat(np.hstack([uniform, signs]), firsts, dtype=LANE)
    return sums


def _iter_paragraphs(texts: pa.Array) -> Iterable[tuple[int, bytes]]:
    each_text = (
        text
        for part in slice_batch(pa.record_batch({"text": texts}))
        for text in part["text"].to_pylist()
    )
    lines = (
        (row, line.strip())
        for row, text in enumerate(each_text)
        for line in text.split(b"\n")
    )
    return (entry for entry in lines if entry[1])


def _serialize_fingerprints(vectors: np.ndarray) -> pa.Array:
    return to_binary(vectors.ravel(), np.arange(len(vectors) + 1) * LANES)


def _deserialize_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return from_binary(fingerprints.fill_null(ZERO_FINGERPRINT), LANE)[0].reshape(
        -1, LANES
    )
