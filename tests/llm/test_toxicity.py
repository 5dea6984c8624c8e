"""Tests for the toxicity classifier on held-out documents. The insults are made-up words."""

import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from seatkeeper.llm import toxicity
from seatkeeper.llm.queries import read_corpus_table, is_held_out, toxicity_scores
from seatkeeper.llm.text_cnn import TextCnnConfig, TextCnn, encode
from seatkeeper.llm.toxicity import TrainingConfig, calibrate_thresholds, score_toxicity
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.tables import make_df

SMALL_ARCHITECTURE = TextCnnConfig(table_rows=1 << 16, steps=200)
INSULTS = ["zorgle", "zorglish", "Blarfhead,", "SNIVWIT!"]


def generate_labelled_texts(n_docs: int) -> list[tuple[str, int]]:
    rng = Random(1)

    def generate_text(is_toxic: bool) -> str:
        words = prose(rng, rng.randint(10, 300)).split(" ") + rng.choices(
            INSULTS, k=2 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    return [(generate_text(i % 6 == 0), int(i % 6 == 0)) for i in range(n_docs)]


def make_labels_df(spark, rows):
    return make_df(spark, list(rows), doc_id="bigint", toxic="bigint")


def random_network() -> TextCnn:
    network = TextCnn(SMALL_ARCHITECTURE)
    rng = np.random.default_rng(2)
    network.table[1:] = rng.normal(0, 0.3, network.table[1:].shape)
    network.output[:] = rng.normal(0, 0.3, len(network.output))
    return network


def test_scores_match_reference_forward_pass():
    network = random_network()
    texts = pa.array(["", "one", "one two", prose(Random(3), 50), ""])
    encoded = encode(texts, SMALL_ARCHITECTURE)
    for row_indices, score in zip(encoded.texts(), network.scores(encoded)):
        embeddings = network.table[row_indices].sum(axis=0)
        conv_outputs = [
            np.einsum("td,tfd->f", embeddings[i : i + 3], network.filters)
            for i in range(len(embeddings) - 2)
        ]
        hidden = np.maximum(np.max(conv_outputs, axis=0) + network.filter_bias, 0)
        assert score == pytest.approx(
            1 / (1 + np.exp(-hidden @ network.output)), abs=1e-5
        )


def test_gradients_match_finite_differences():
    network = random_network()
    labels = np.array([0, 1, 1])
    network.table, network.filters = network.table.astype(
        float
    ), network.filters.astype(float)
    encoded = encode(
        pa.array([prose(Random(seed), 12) for seed in range(3)]), SMALL_ARCHITECTURE
    )
    dense_grads, row_indices, row_grads = network.gradients(
        encoded, labels, network.table[encoded.rows, 0].sum(axis=0)
    )
    embedding_grad = np.zeros_like(network.table)
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.scores(encoded))).mean()

    for weights, gradient in zip(
        [*network.dense, network.table], [*dense_grads, embedding_grad]
    ):
        loss_before = compute_loss()
        weights += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_scores_held_out_and_edge_case_documents_on_full_text(spark):
    examples, long_text = generate_labelled_texts(900), prose(Random(4), 40_000)
    examples += [
        (long_text, 0),
        (f"{long_text} zorgle", 1),
        *((text, 0) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        (i, text, None, [None, "en"][i % 5 > 1]) for i, (text, _) in enumerate(examples)
    ]
    labels = [
        *enumerate(label for _, label in examples[:600]),
        (0, 0),
        (1, 0),
        (601, None),
        (None, 1),
        (10**9, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "zorgle")])
    )
    scored_df = score_toxicity(
        docs, make_labels_df(spark, labels), TrainingConfig(network=SMALL_ARCHITECTURE)
    )
    expected = [(i, bool(label)) for i, (_, label) in enumerate(examples)] + [
        (0, True),
        (None, True),
    ]
    assert_rows_equal(scored_df.select("doc_id", "flagged"), expected)
    assert_rows_equal(scored_df.select("doc_id", col("score") >= 0.5), expected)


def test_calibrated_thresholds_minimise_errors_per_language(spark):
    scores_by_lang = {"low": (0.1, 0.25), "high": (0.805, 0.9), None: (0.2, 0.7)}
    rows = [
        (lang, score, label)
        for lang, scores in scores_by_lang.items()
        for label, score in enumerate(scores)
    ] * 3
    scored_df = spark.createDataFrame(
        [*rows, ("high", 0.1, 1), ("rare", 0.1, 1)],
        "lang string, score double, toxic int",
    )
    assert_rows_equal(
        calibrate_thresholds(scored_df, 3), [("low", 0.25), ("high", 0.81), (None, 0.5)]
    )


@pytest.mark.parametrize("bound", [{"max_examples": 20}, {"max_bytes": 20_000}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    examples = generate_labelled_texts(300)
    sample_sizes = []
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, *_: sample_sizes.append(len(texts))
        or TextCnn(SMALL_ARCHITECTURE),
    )
    texts, labels = map(enumerate, zip(*examples))
    assert (
        score_toxicity(
            documents(spark, texts),
            make_labels_df(spark, labels),
            TrainingConfig(**bound),
        ).count()
        == 300
    )
    assert 5 < sample_sizes[0] <= 20


@pytest.mark.parametrize(("n_docs", "n_labels"), [(0, 0), (9, 0), (9, 9)])
def test_flags_nothing_without_toxic_training_examples(spark, n_docs, n_labels):
    docs = documents(spark, enumerate("a" * n_docs))
    labels_df = make_labels_df(spark, enumerate([0] * n_labels))
    scored_df = score_toxicity(
        docs, labels_df, replace(TrainingConfig(), network=SMALL_ARCHITECTURE)
    )
    assert_rows_equal(
        scored_df.select(col("score").between(0, 0.5), "flagged"),
        [(True, False)] * n_docs,
    )


def test_predicts_held_out_labels_without_label_or_language_leakage(
    spark, given, tmp_path
):
    labels_df = read_corpus_table(spark, given, "labels")
    scored_df = toxicity_scores(spark, given)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in collect_rows(scored_df.select("doc_id", "held_out"))
    )
    held_out_pdf = scored_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > max(
        0.9, (held_out_pdf.toxic == 0).mean()
    )

    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, given).withColumn("lang", lit("xx")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = toxicity_scores(spark, str(tmp_path))
    assert_rows_equal(
        rescored_df.select("doc_id", "score"),
        collect_rows(scored_df.select("doc_id", "score")),
    )
