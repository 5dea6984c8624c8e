"""Tests for the token store: lossless round trips through its shard files and perfect hash index."""

import shutil
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatkeeper.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from seatkeeper.llm.queries import STORE_VOCABULARY, stored_tokens
from seatkeeper.llm.token_store import TokenStore, write_token_store
from seatkeeper.llm.tokens import resolve_tokenizer_path
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.tables import make_df

_random = Random(1)
_texts = EDGE_CASE_TEXTS + [prose(_random, _random.randint(1, 200)) for _ in range(150)]
TEXTS = dict(
    zip(
        [-(2**63), 2**63 - 1, 0, *_random.sample(range(1, 10**12), len(_texts))], _texts
    )
)
TOKEN_IDS = {
    key: reference_token_ids(STORE_VOCABULARY, TEXTS[key], 2) for key in sorted(TEXTS)
}
START_OFFSETS = dict(
    zip(TOKEN_IDS, accumulate(map(len, TOKEN_IDS.values()), initial=0))
)


def write(docs, store_dir, **options) -> TokenStore:
    return write_token_store(
        docs,
        str(store_dir),
        resolve_tokenizer_path(STORE_VOCABULARY),
        end_id=2,
        **options,
    )


def fetch_rows(store: TokenStore, keys_df) -> list[tuple]:
    return sorted(
        (key, start, length, unpack_token_ids(ids))
        for key, start, length, ids in collect_rows(store.fetch(keys_df))
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write(
        with_conflicting_columns(documents(spark, TEXTS.items())),
        store_dir,
        shard_ids=3000,
        part_keys=16,
    )
    return store_dir


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 2**64 - 1), min_size=1) | st.integers(1, 20_000).map(range)
)
def test_hash_function_is_minimal_and_perfect(keys):
    keys = np.array(list(keys), np.uint64)
    slots = compute_slots(
        keys, find_pilots(keys)[compute_buckets(keys, len(keys))], len(keys)
    )
    assert sorted(slots) == list(range(len(keys)))


def test_find_pilots_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 4], np.uint64))


def test_shards_contain_only_token_ids_in_key_order(folder):
    shard_paths = sorted((folder / "shards").glob("*.ids"))
    assert len(shard_paths) > 8
    assert np.concatenate(
        [np.fromfile(path, "<u2") for path in shard_paths]
    ).tolist() == sum(TOKEN_IDS.values(), [])


def test_round_trip_ignores_orphan_files_from_failed_task_attempts(
    crowded_spark, folder, tmp_path
):
    store_dir = shutil.copytree(folder, tmp_path / "copy")
    for path in [*store_dir.glob("shards/*"), *store_dir.glob("index/*")]:
        path.with_stem(f"{path.stem}0").write_bytes(path.read_bytes()[:8])
    store = TokenStore(crowded_spark, str(store_dir))
    assert fetch_rows(store, store.keys()) == [
        (key, START_OFFSETS[key], len(ids), ids) for key, ids in TOKEN_IDS.items()
    ]


def test_lookup_and_fetch_handle_existing_and_missing_keys(spark, folder):
    store = TokenStore(spark, str(folder))
    assert {key: store[key].tolist() for key in TOKEN_IDS} == TOKEN_IDS
    for missing_key in range(-300, 0):
        with pytest.raises(KeyError):
            store[missing_key]
    sample_keys = list(TOKEN_IDS)[::7]
    keys_df = make_df(
        spark,
        [(key,) for key in [*sample_keys, *sample_keys, None, *range(-300, 0)]],
        doc_id="bigint",
    )
    assert fetch_rows(store, keys_df) == [
        (key, START_OFFSETS[key], len(TOKEN_IDS[key]), TOKEN_IDS[key])
        for key in sample_keys
    ]


def test_write_deduplicates_keys_and_drops_null_keys(spark, tmp_path):
    store = write(
        documents(spark, [(5, "b"), (5, "a"), (5, "a"), (None, "c")]), tmp_path
    )
    assert fetch_rows(store, store.keys()) == [
        (5, 0, 2, reference_token_ids(STORE_VOCABULARY, "a", 2))
    ]
    with pytest.raises(FileExistsError):
        write(documents(spark, []), tmp_path)


def test_empty_store_has_no_keys(spark, tmp_path):
    store = write(documents(spark, []), tmp_path)
    assert fetch_rows(store, store.keys().union(spark.range(3))) == []
    with pytest.raises(KeyError):
        store[0]


def test_checksums_match_stored_token_ids(spark, tmp_path):
    documents(spark, TEXTS.items()).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (key, START_OFFSETS[key], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for key, ids in TOKEN_IDS.items()
    ]
    assert_rows_equal(stored_tokens(spark, str(tmp_path)), expected)
