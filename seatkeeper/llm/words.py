"""Vectorized word hashing for batches of texts, without allocating Python strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatkeeper.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
)

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_CHUNK_BYTES + 1)], np.uint64)
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
# UTF-8 lead byte and sequence length for the punctuation and symbol ranges U+0080-00BF and U+2000-2FFF.
_SYMBOL_RANGES = {0xC2: 2, 0xE2: 3}


class HashedWords(NamedTuple):
    """The 64-bit hash and eight-byte prefix of each word in a batch of texts, in order, with per-text bounds."""

    hashes: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array, *, punctuation: bool = False) -> HashedWords:
    """Lowercase and hash each alphanumeric word. With `punctuation`, split words only on ASCII whitespace."""
    data, text_bounds = from_binary(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    byte_classes = (data.tobytes() + b" ").translate(
        _NOT_SPACE if punctuation else _ALPHANUMERIC
    )
    is_word_byte = np.frombuffer(bytearray(byte_classes), bool)
    if not punctuation:
        for lead_byte, length in _SYMBOL_RANGES.items():
            is_word_byte[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    return HashedWords(
        *hash_spans(data, starts, lengths), np.searchsorted(starts, text_bounds)
    )


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and eight-byte prefix of each byte span in `data`."""
    chunk_view = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(_CHUNK_BYTES), strides=1
    )
    prefixes = chunk_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    long_spans = np.flatnonzero(lengths > _CHUNK_BYTES)
    n_chunks = (lengths[long_spans] - 1) // _CHUNK_BYTES
    span_indices = np.repeat(long_spans, n_chunks)
    chunk_offsets = concat_ranges(1, n_chunks) * _CHUNK_BYTES
    chunks = chunk_view[starts[span_indices] + chunk_offsets] & _PREFIX_MASKS.take(
        lengths[span_indices] - chunk_offsets, mode="clip"
    )
    chunk_hashes = mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(chunk_hashes, lengths_to_bounds(n_chunks)[:-1])
    )
    return hashes, prefixes
