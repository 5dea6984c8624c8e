"""Near-duplicate classes against comparing all pairs by the definition."""

import math
from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from seatkeeper.llm import near_duplicates
from seatkeeper.llm.arrays import GOLDEN_GAMMA, hash_to_exponential, mix64
from seatkeeper.llm.near_duplicates import (
    Likeness,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from seatkeeper.llm.probminhash import compute_signatures, similarity, weighted_shingles
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)


def plain_shingles(text: str | None) -> dict:
    words = (text or "").lower().encode().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(n) for shingle, n in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    kinds = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    shared = ((a, b, n) for (a, b), n in kinds.items() if a and b)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in kinds.items())
        for a, b, n in shared
    )


def reference_clusters(texts: list) -> list[tuple]:
    shingles, classes = list(map(plain_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            classes[a] != classes[b]
            and reference_similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted([classes[a], classes[b]])
            classes = [low if number == high else number for number in classes]
    return [(n, number, n != number) for n, number in enumerate(classes)]


def make_edge_case_corpus() -> list:
    """Groups on both sides of the threshold, a chain, cut copies, a common passage, and a pair at exactly 0.8."""
    random = Random(1)
    texts = (
        [prose(random, 60) for _ in range(20)] + EDGE_CASE_TEXTS + ["X", "one two  one"]
    )
    for n_copies in (2, 3, 5, 60):
        base = prose(random, 150)
        texts += [
            replace_random_words(random, base, random.randint(1, 4))
            for _ in range(n_copies)
        ]
    chain = [prose(random, 150)]
    for _ in range(25):
        chain.append(replace_random_words(random, chain[-1], 3))
    words = prose(random, 200).split()
    passage = prose(random, 100)
    texts += chain + [
        " ".join(words[n : n + random.randint(90, 120)]) for n in range(0, 80, 4)
    ]
    texts += [f"{passage} {prose(random, 20)}" for _ in range(40)] + [
        texts[0].upper()
    ] * 30
    texts += [" ".join(f"w{n}" for n in range(end)) for end in (44, 54)]
    random.shuffle(texts)
    return texts


def test_signatures_estimate_the_exact_weighted_similarity():
    random = Random(2)
    texts = [
        " ".join(random.choices("ab", [1, bias], k=300)) for bias in (1, 1, 2, 5, 30)
    ] + ["", "a"]
    shingles = weighted_shingles(pa.array(texts), 5)
    registers = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        exact = reference_similarity(plain_shingles(texts[a]), plain_shingles(texts[b]))
        assert similarity(shingles.of(a), shingles.of(b)) == pytest.approx(exact)
        assert (registers[a] == registers[b]).mean() == pytest.approx(exact, abs=0.03)


def test_stopping_early_gives_the_signature_of_all_arrivals():
    shingles = weighted_shingles(
        pa.array([prose(Random(3), n, "abc") for n in (3, 30, 400)]), 5
    )
    for row, found in enumerate(compute_signatures(shingles, 16)):
        hashes, weights = shingles.of(row)
        random = mix64(
            hashes + GOLDEN_GAMMA * np.arange(1, 500, dtype=np.uint64)[:, None]
        )
        times, registers = (hash_to_exponential(random) / weights).cumsum(axis=0), (
            random & 0xFFFFFF
        ) >> 20
        winners = [
            np.where(registers == n, times, np.inf).min(axis=0).argmin()
            for n in range(16)
        ]
        assert found.tolist() == hashes[winners].tolist()


@pytest.mark.parametrize(
    ("session", "likeness"),
    [
        ("spark", Likeness()),
        ("spark", Likeness(crowd=10**6, tile_bytes=9000, links_per_task=60)),
        ("crowded_spark", Likeness(crowd=1, tile_bytes=20_000)),
    ],
)
def test_classes_equal_those_of_all_pairs(request, session, likeness):
    texts = make_edge_case_corpus()
    docs = documents(request.getfixturevalue(session), enumerate(texts))
    assert_rows_equal(
        cluster_near_duplicates(docs, likeness), reference_clusters(texts)
    )


def test_crowded_buckets_cost_few_comparisons_per_document(spark, monkeypatch):
    random, n_rows = Random(4), {}
    base = prose(random, 200)
    passage = prose(random, 100)
    texts = [
        replace_random_words(random, base, n_edits)
        for n_edits in (1, 2, 9)
        for _ in range(400)
    ]
    texts += [f"{passage} {prose(random, 25)}" for _ in range(800)]

    def counting(step, rows, *arguments):
        n_rows[step.__name__] = rows.count()
        return step(rows, *arguments)

    for step in (near_duplicates._verified, near_duplicates._tiles):
        monkeypatch.setattr(near_duplicates, step.__name__, partial(counting, step))
    classes = cluster_near_duplicates(documents(spark, enumerate(texts))).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(classes, [(n, 0 if n < 800 else n) for n in range(len(texts))])
    assert n_rows["_verified"] + n_rows["_tiles"] < 5 * len(texts)


def test_one_row_of_each_class_stays_with_all_its_columns(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, "A"),
        (5, "b"),
        (None, "a"),
        (None, "a"),
        (7, ""),
        (6, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    kept = drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    expected = [(3, "a"), (5, "b"), (None, "a"), (None, "a"), (6, None)]
    assert_rows_equal(
        kept.select("doc_id", "text", "content"), [(*row, "theirs") for row in expected]
    )


def test_an_empty_table_has_no_classes(spark):
    assert_rows_equal(cluster_near_duplicates(documents(spark, [])), [])
