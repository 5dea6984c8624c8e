"""Tests for vectorised word hashing and tokenization against per-text reference implementations."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from seatkeeper.llm.tasks import iter_sorted_groups, slice_batch
from seatkeeper.llm.tokens import Encoder, encoder, resolve_tokenizer_path
from seatkeeper.llm.words import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, prose

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r.,!'#aZ9éΣİ汉🙂\u00a0\u0085\u2003\u3000\u0301\x1c\x00",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]
tricky_text = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
tricky_texts = st.lists(tricky_text, min_size=1, max_size=5)


def split_token_ids(ids: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    return [row.tolist() for row in np.split(ids, bounds[1:-1])]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None)
@given(texts=tricky_texts)
@example(texts=["\n\n", "."])
@example(texts=["<|endoftext|>", "one\n\n<|endoftext|>two", "<|endof", "text|>"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    actual = split_token_ids(
        *encoder(resolve_tokenizer_path(name)).encode(pa.array(texts), 7)
    )
    assert actual == [reference_token_ids(name, text, 7) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cache_overflow_does_not_change_token_ids(name):
    texts = [prose(Random(seed), 900) for seed in range(4)] + EDGE_CASE_TEXTS[1:]
    actual = split_token_ids(
        *Encoder(resolve_tokenizer_path(name), memory_slots=256).encode(
            pa.array(texts)[1:], 0
        )
    )
    assert actual == [reference_token_ids(name, text, 0) for text in texts[1:]]


def test_falls_back_to_full_text_encoding_when_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARIES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    ids, _ = Encoder(f"{tmp_path}/prefixed.json").encode(
        pa.array(["one, two.\nthree"]), 0
    )
    assert ids[:-1].tolist() == tokenizer.encode("one, two.\nthree").ids


def test_added_tokens_are_never_split(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARIES[0]))
    text = "a <new page>\n\n<file.name> b"
    tokenizer.add_special_tokens(["<new page>", "<file.name>"])
    tokenizer.save(f"{tmp_path}/extended.json")
    ids, _ = Encoder(f"{tmp_path}/extended.json").encode(pa.array([text]), 0)
    assert ids[:-1].tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    ("punctuation", "pattern"), [(True, r"[^ \t\n]+"), (False, r"\w+")]
)
@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*" \n\t.«—aAé7", "abcdefgh"]), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_hashes_are_equal_iff_words_are_equal(punctuation, pattern, texts):
    hashed = hash_words(pa.array(texts), punctuation=punctuation)
    words_per_text = [re.findall(pattern, text.lower()) for text in texts]
    assert np.diff(hashed.bounds).tolist() == list(map(len, words_per_text))
    all_words = sum(words_per_text, [])
    assert (
        len(set(zip(all_words, hashed.hashes)))
        == len(set(all_words))
        == len(set(hashed.hashes))
    )


def test_batch_slicing_and_grouping_preserve_all_rows():
    batch = pa.record_batch(
        {
            "key": [1, 1, 1, 2, 3, 3],
            "text": ["a" * 5000, None, "", "b" * 900, "c" * 900, "d"],
        }
    )
    slices = list(slice_batch(batch, 2000))
    assert (
        len(slices) > 2
        and pa.Table.from_batches(slices).to_pydict() == batch.to_pydict()
    )
    assert [
        (key, sum(map(len, group)))
        for key, group in iter_sorted_groups(iter(slices), "key")
    ] == [(1, 3), (2, 1), (3, 2)]
