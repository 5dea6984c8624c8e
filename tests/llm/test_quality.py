"""Tests for quality counts against a Python reference, and for the label model on votes with known accuracies."""

import re
from collections import Counter
from random import Random

import pytest

from seatkeeper.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    REPORTED_COUNTS,
    LabelingRule,
    assess_quality,
    fit_label_model,
    filter_by_quality,
)
from tests.compare import assert_rows_equal, physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(f"{word}$#*" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:15] for _ in range(7)),
]


def reference_quality_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = Random(1)
    tokens = ["a ", "a ", "b ", "b\n", "é🙂\t", "#<|\x0b", "\r\n", "\u00a0", " "]
    texts = [
        "".join(rng.choices(tokens[: rng.randint(2, 9)], k=rng.randrange(120)))
        for _ in range(300)
    ]
    unique_words = [f"w{i}" for i in range(100)]
    boundary_texts = [
        " ".join(unique_words[:15] * 2 + unique_words[15:end]) for end in (84, 85)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(" ".join(unique_words[:n]) for n in (19, 20)),
        prose(rng, 60_000) * 2,
    ]
    assessed_df = assess_quality(documents(spark, enumerate(texts))).documents
    expected = [(i, *reference_quality_counts(text)) for i, text in enumerate(texts)]
    assert_rows_equal(
        assessed_df.select("doc_id", *REPORTED_COUNTS, "base_failed"), expected
    )
    assert assessed_df.where("base_failed and kept").isEmpty()
    assert not re.search("Python|Arrow|Pandas", physical_plan(assessed_df))


def test_label_model_recovers_accuracies_without_labels():
    rng = Random(2)
    true_accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.9), (0.85, 0.8), (0.6, 0.55)]

    def sample_votes(is_good: bool) -> tuple:
        correct, incorrect = (GOOD, BAD) if is_good else (BAD, GOOD)
        votes = (
            correct if rng.random() < accuracy[not is_good] else incorrect
            for accuracy in true_accuracies
        )
        return tuple(vote if rng.random() < 0.7 else ABSTAIN for vote in votes)

    corpus = [
        (is_good, sample_votes(is_good))
        for is_good in (rng.random() < 0.7 for _ in range(40_000))
    ]
    model = fit_label_model(
        Counter(pattern for _, pattern in corpus), len(true_accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [
        pytest.approx(accuracy, abs=0.03) for accuracy in true_accuracies
    ] == model.accuracies
    n_correct = sum(
        (model.probability(pattern) >= 0.5) == is_good for is_good, pattern in corpus
    )
    assert n_correct > 1.3 * sum(
        (BAD not in pattern) == is_good for is_good, pattern in corpus
    )


@pytest.mark.parametrize("n_spoilt", [0, 60])
def test_drops_corrupted_documents_but_keeps_those_with_one_bad_vote(spark, n_spoilt):
    rng = Random(3)
    clean = [prose(rng, rng.randint(25, 400)) for _ in range(300)]
    with_repeated_lines = [
        prose(rng, 200).replace("\n", "\nla la\n") + "\nla la" for _ in range(3)
    ]
    corrupted = [
        TEXT_CORRUPTIONS[i % 4](prose(rng, 150).split()) for i in range(n_spoilt)
    ]
    assessed_df = assess_quality(
        documents(spark, enumerate(clean + with_repeated_lines + corrupted)),
        carry=["doc_id"],
    ).documents
    assert_rows_equal(
        assessed_df.where("kept").select("doc_id"), [(i,) for i in range(303)]
    )
    assert_rows_equal(
        assessed_df.where("doc_id between 300 and 302").select("objections"),
        [(["repeated_lines"],)] * 3,
    )


def test_filter_preserves_schema_and_duplicate_rows(spark):
    good_rows = [(None, prose(Random(4), 50), None, None)] * 2
    docs = with_conflicting_columns(
        documents(spark, good_rows + list(enumerate(EDGE_CASE_TEXTS)))
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df, collect_rows(docs.where("doc_id is null")))


def test_supports_custom_rules_and_empty_input(spark):
    assessment = assess_quality(
        documents(spark, []), rules={"long": LabelingRule("n_words > 99", "false")}
    )
    assert list(assessment.accuracies) == ["long"]
    assert_rows_equal(assessment.documents, [])
