"""Test temperature-based source mixing against the sampling weight formulas."""

import math
import re
from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from seatkeeper.llm.mixing import MixTarget, sample_documents, mix_sources
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

_random = Random(1)
_sources = ["web"] * 1500 + ["books"] * 300 + [None] * 120 + ["code"] * 60
ROWS = [
    (doc_id, "word " * _random.randrange(40), source)
    for doc_id, source in enumerate(_sources)
]
TOKENS = Counter()
for _, _text, _source in ROWS:
    TOKENS[_source] += len(_text.split()) + 1


def weights(exponent: float) -> dict:
    return {
        source: n**exponent / sum(n**exponent for n in TOKENS.values())
        for source, n in TOKENS.items()
    }


def normalized_entropy(exponent: float) -> float:
    return -sum(
        weight * math.log(weight, len(TOKENS)) for weight in weights(exponent).values()
    )


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_fills_source_quotas_by_epoch_at_target_entropy(request, session):
    docs_df = documents(request.getfixturevalue(session), ROWS)
    target = MixTarget(entropy=0.9, max_epochs=9, block_tokens=400)
    mixture = mix_sources(docs_df, target)
    assert normalized_entropy(mixture.exponent) == pytest.approx(0.9, abs=1e-6)
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixture.documents))

    sampled_rows = sorted(mixture.documents.collect(), key=lambda row: row.progress)
    for source, weight in weights(mixture.exponent).items():
        source_rows = [row for row in sampled_rows if row.source == source]
        *offsets, total_tokens = accumulate(
            (row.n_tokens for row in source_rows), initial=0
        )
        assert [row.source_offset for row in source_rows] == offsets
        assert total_tokens == pytest.approx(weight * TOKENS.total(), abs=21)
        assert source_rows[0].source_weight == pytest.approx(weight)

        *full_epochs, last_epoch = (
            [row.doc_id for row in source_rows if row.epoch == epoch]
            for epoch in range(source_rows[-1].epoch + 1)
        )
        assert all(
            sorted(epoch)
            == [doc_id for doc_id, _, doc_source in ROWS if doc_source == source]
            != epoch
            for epoch in full_epochs
        )
        assert len(set(last_epoch)) == len(last_epoch) and len(
            set(map(tuple, full_epochs))
        ) == len(full_epochs)
        prefix_tokens = sum(row.n_tokens for row in source_rows if row.progress < 0.2)
        assert prefix_tokens / (0.2 * TOKENS.total()) == pytest.approx(weight, abs=0.01)
    assert_rows_equal(
        mix_sources(docs_df.repartition(3), target).documents, sampled_rows
    )


def test_max_epochs_caps_upsampling(spark):
    mixture = mix_sources(
        documents(spark, ROWS), MixTarget(entropy=1, max_epochs=2, budget=0.8)
    )
    assert 0.8 * TOKENS.total() * weights(mixture.exponent)["code"] / TOKENS[
        "code"
    ] == pytest.approx(2, abs=1e-5)
    sample_counts = Counter(row.doc_id for row in mixture.documents.collect())
    assert (
        max(sample_counts.values())
        == 2
        == min(sample_counts[doc_id] for doc_id, _, source in ROWS if source == "code")
    )


def test_preserves_all_edge_case_rows_when_corpus_meets_target(spark):
    rows = [
        (None, text, source, None)
        for text in EDGE_CASE_TEXTS * 2
        for source in ("a", None)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixture = mix_sources(docs_df, n_tokens="n_chars")
    assert mixture.exponent == 1
    expected = [
        (text, source, max(len(text or ""), 1), 0, "theirs")
        for _, text, source, _ in rows
    ]
    assert_rows_equal(
        mixture.documents.select("text", "source", "n_tokens", "epoch", "weight"),
        expected,
    )
    assert_rows_equal(
        sample_documents(docs_df, MixTarget(budget=2)), docs_df.collect() * 2
    )


@pytest.mark.parametrize("n_docs", [0, 10])
def test_single_source_or_empty_input_scales_by_budget(spark, n_docs):
    mixture = mix_sources(
        documents(spark, [(doc_id, "a b") for doc_id in range(n_docs)]),
        MixTarget(budget=1.5),
    )
    assert mixture.documents.count() == 1.5 * n_docs


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(max_epochs=1, budget=2)
