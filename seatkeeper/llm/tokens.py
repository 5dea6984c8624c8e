"""Tokenization with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

import os
import re
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seatkeeper.llm.arrays import lengths_to_bounds, from_binary, concat_ranges
from seatkeeper.llm.words import hash_spans

# A hash table of this size caches three million words in about 100 MB.
WORD_CACHE_SLOTS = 1 << 22
_WORDS_PER_CALL = 64

# Byte class flags that determine whether text can be split before or next to a byte.
_GAP, _STOP, _LETTER, _VISIBLE = 1, 2, 4, 8
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    _GAP * (byte in b" \n")
    | _STOP * (byte in b".,!?;:#$%&*")
    | _LETTER * bytes([byte]).isalpha()
    | _VISIBLE * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    for byte in range(256)
)
# Markers that vocabularies use for the first or last token of a word.
_WORD_START, _WORD_END = "Ġ", "</w>"
_PROBE_TEXT = "It's a test, of   cuts.\nNew line;\n\n  Où: 12.5!? e.g. \t'tis so.\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Word-level and byte-level BPE never merge across the last whitespace before a word, nor from a letter to a
    punctuation mark. Texts are split at those points, except at special tokens, and each segment's ids are cached
    by its 64-bit hash. Falls back to encoding whole texts if splitting changes the ids of a probe text.
    """

    def __init__(self, path: str, memory_slots: int = WORD_CACHE_SLOTS):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        self._starts_word = np.array(
            [token.startswith(_WORD_START) for token in tokens]
        )
        self._ends_word = np.array([token.endswith(_WORD_END) for token in tokens])
        self.dtype = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")
        special_tokens = (
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._memory = _WordCache(memory_slots, self.dtype)
        self._may_cut = np.array_equal(
            self._by_words(pa.array([_PROBE_TEXT]))[0], self._whole([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text followed by `end_id`, returning the concatenated token ids and per-text bounds."""
        ids, bounds = (
            self._by_words(texts) if self._may_cut else self._whole(texts.to_pylist())
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), self.dtype), lengths_to_bounds(
            np.fromiter(map(len, ids), np.int64)
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = from_binary(texts)
        split_points = _find_safe_split_points(
            data.tobytes(), text_bounds, self._special
        )
        batch_size = self._memory.words_at_once
        encoded_batches = [
            self._recall(data, split_points[start : start + batch_size + 1])
            for start in range(0, len(split_points), batch_size)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_batches))
        return (
            ids,
            lengths_to_bounds(lengths)[np.searchsorted(split_points, text_bounds)],
        )

    def _recall(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and token counts for the words delimited by `bounds`, encoding any cache misses."""
        data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
        slots, misses = self._memory.find(
            hash_spans(data, bounds[:-1], np.diff(bounds))[0]
        )
        text = data.tobytes()
        words = np.array(
            [
                text[start:end].decode()
                for start, end in zip(
                    bounds[misses].tolist(), bounds[misses + 1].tolist()
                )
            ],
            object,
        )
        is_plain_word = np.array(
            [word[0] == " " and word[1:].isalpha() for word in words], bool
        )
        self._memory.store(
            slots[misses[is_plain_word]],
            *self._plain_words(words[is_plain_word].tolist())
        )
        self._memory.store(
            slots[misses[~is_plain_word]], *self._whole(words[~is_plain_word].tolist())
        )
        return self._memory.ids(slots)

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed alphabetic words concatenated, which halves the cost, then split on word markers."""
        ids, _ = self._whole(list(map("".join, batched(words, _WORDS_PER_CALL))))
        is_boundary = np.append(self._starts_word[ids], True)
        is_boundary[1:] |= self._ends_word[ids]
        is_boundary[0] = True
        return (
            (ids, np.flatnonzero(is_boundary))
            if is_boundary.sum() == len(words) + 1
            else self._whole(words)
        )


class _WordCache:
    """An open-addressing hash table from word hashes to token ids, cleared when it fills up."""

    def __init__(self, n_slots: int, dtype: np.dtype):
        self.words_at_once = n_slots // 16
        self._n_slots, self._dtype = n_slots, dtype
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(self._n_slots, np.uint64)
        self._spans = np.zeros((self._n_slots, 2), np.int32)
        self._ids = np.zeros(4 * self._n_slots, self._dtype)
        self._n_words = self._n_ids = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or allocate a slot per hash. Return the slots and one index into `hashes` per distinct cache miss."""
        if self._n_words > 0.72 * self._n_slots or self._n_ids > 4 * self._n_slots:
            self._clear()
        keys = np.maximum(hashes, 1)
        slots = keys.view(np.int64) & (self._n_slots - 1)
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        misses = [pending[:0]]
        while len(pending):
            insert_candidates = pending[self._keys[slots[pending]] == 0]
            misses.append(
                insert_candidates[
                    np.unique(slots[insert_candidates], return_index=True)[1]
                ]
            )
            self._keys[slots[misses[-1]]] = keys[misses[-1]]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) & (self._n_slots - 1)
        return slots, np.concatenate(misses)

    def store(self, slots: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        end = self._n_ids + len(ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._n_ids : end] = ids
        self._spans[slots] = np.column_stack(
            [self._n_ids + bounds[:-1], np.diff(bounds)]
        )
        self._n_words, self._n_ids = self._n_words + len(slots), end

    def ids(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths = self._spans.take(slots, axis=0).T.astype(np.int64, order="C")
        return self._ids.take(concat_ranges(starts, lengths)), lengths


def _find_safe_split_points(
    data: bytes, text_bounds: np.ndarray, special_token_pattern: re.Pattern[bytes]
) -> np.ndarray:
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    left, right = byte_classes[:-1], byte_classes[1:]
    can_split = np.zeros(len(data) + 1, bool)
    can_split[: len(left)] = (left & _GAP > 0) & (right & _VISIBLE > 0)
    # Trailing whitespace is not a prefix of the next text's first word.
    can_split[text_bounds - 1] = False
    can_split[1:-1] |= (left & _LETTER > 0) & (right & _STOP > 0)
    # The tokenizer extracts special tokens first, so whitespace before one also counts as trailing whitespace.
    for match in special_token_pattern.finditer(data):
        can_split[max(match.start() - 1, 0) : match.end()] = False
    can_split[text_bounds] = True
    return np.flatnonzero(can_split)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the per-process cached encoder for the vocabulary at `path`, which must exist on every executor."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
