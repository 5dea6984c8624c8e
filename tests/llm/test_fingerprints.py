"""Test multiset fingerprints against exact paragraph counts."""

import hashlib
import struct
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array_join, collect_list, lit

from seatkeeper.llm.fingerprints import (
    EQUALITY_LANES,
    ZERO_FINGERPRINT,
    aggregate_fingerprints,
    fingerprint,
    updated,
    with_fingerprints,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.tables import make_df


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        filter(None, (line.strip() for line in (text or "").encode().split(b"\n")))
    )


def test_fingerprints_sum_paragraph_hashes_and_match_for_equal_multisets(spark):
    rng = Random(1)
    texts = [
        "\n".join(rng.choices(["a", " a", "b c", "é", ""], k=rng.randrange(5)))
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 15_000, line_words=3)]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    ).withColumn("fingerprint", lit(1))
    actual = collect_rows(with_fingerprints(docs_df).select("text", "fingerprint"))
    assert Counter(text for text, _ in actual) == Counter(texts)

    lane_struct = struct.Struct(f"<{EQUALITY_LANES}H")
    for text, digest in actual:
        vectors = [
            lane_struct.unpack(hashlib.shake_128(paragraph).digest(lane_struct.size))
            for paragraph in count_paragraphs(text).elements()
        ]
        assert list(lane_struct.unpack_from(digest)) == [
            sum(lane) % 2**16 for lane in zip([0] * EQUALITY_LANES, *vectors)
        ]
    pairs = {
        (frozenset(count_paragraphs(text).items()), digest) for text, digest in actual
    }
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


def test_fingerprints_support_incremental_inserts_and_deletes(spark):
    edits = [
        ("a\nb\nb", "c\nd", "b\na", "d\nb\nc"),
        (None, "a", None, "a"),
        ("a", None, "a", ""),
        ("a", "z", "z", "a"),
    ]
    edits_df = make_df(
        spark, edits, old="string", inserted="string", deleted="string", new="string"
    )
    assert_rows_equal(
        edits_df.select(
            updated(fingerprint("old"), "inserted", "deleted") == fingerprint("new")
        ),
        [(True,)] * 4,
    )
    negated_fingerprint = updated(lit(None), deleted="inserted")
    assert_rows_equal(
        edits_df.select(updated(negated_fingerprint, inserted="inserted")),
        [(ZERO_FINGERPRINT,)] * 4,
    )


def test_fingerprints_estimate_paragraph_jaccard_similarity(spark):
    def make_text(start: int) -> str:
        return "\n".join(f"paragraph {n}" for n in range(start, start + 40))

    cases = [
        (make_text(0), make_text(shift), (40 - shift) / (40 + shift))
        for shift in range(41)
    ]
    cases += [(None, "", 1), ("a", None, 0)]
    pairs_df = make_df(
        spark, [case[:2] for case in cases], text="string", other="string"
    )
    scores = [
        score
        for (score,) in collect_rows(
            with_fingerprints(pairs_df, {"other": "other"}).select("near_other")
        )
    ]
    assert scores == pytest.approx([case[2] for case in cases], abs=0.15)
    assert [score == 1 for score in scores] == [case[2] == 1 for case in cases]


def test_aggregated_fingerprint_matches_concatenated_text(spark):
    docs_df = with_fingerprints(
        documents(
            spark, [(n, f"line {n % 50}", [None, "a", "a"][n % 3]) for n in range(600)]
        )
    )
    expected_fingerprint = fingerprint(array_join(collect_list("text"), "\n"))
    assert_rows_equal(
        aggregate_fingerprints(docs_df, ["source"]),
        collect_rows(docs_df.groupBy("source").agg(expected_fingerprint)),
    )
    assert_rows_equal(
        aggregate_fingerprints(docs_df), collect_rows(docs_df.agg(expected_fingerprint))
    )


def test_empty_input_produces_no_fingerprints(spark):
    assert_rows_equal(
        aggregate_fingerprints(with_fingerprints(documents(spark, []))), []
    )
