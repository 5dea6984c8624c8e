"""Document toxicity scoring with a convolutional network and per-language threshold calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    collect_list,
    count_if,
    floor,
    least,
    lit,
    md5,
    min_by,
    octet_length,
    sequence,
    struct,
    transform,
    when,
)

from seatkeeper.functions.columns import deterministic_uniform
from seatkeeper.llm.columns import select_id_and_text, valid_utf8_text
from seatkeeper.llm.tasks import map_slices, slice_batch
from seatkeeper.llm.text_cnn import TextCnnConfig, TextCnn, encode, train
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored

DEFAULT_THRESHOLD = 0.5
_BINS = 100
# All filter activations for a slice should fit in the CPU cache.
_SCORING_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training and threshold calibration.

    The model is trained on at most `max_examples` labelled documents, class-balanced where possible, with at most
    `max_bytes` of untruncated text. A `calibration_share` fraction of the labels is held out to calibrate the
    thresholds, with no size cap. Calibrating a language requires `min_calibration` held-out documents per class.
    """

    max_examples: int = 8000
    max_bytes: int = 48 << 20
    calibration_share: float = 0.15
    min_calibration: int = 5
    network: TextCnnConfig = TextCnnConfig()


def score_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `labels_df` (`doc_id`, `toxic` 0 or 1), then score every row of `docs_df` using only its text.

    Returns `doc_id`, `lang`, `score` (the probability of being toxic), the language's `threshold`, and `flagged`
    (`score >= threshold`). The threshold minimizes classification errors, with ties broken by proximity to 0.5.
    Languages with too few labels default to 0.5. A null language is treated as its own group.

    Null or empty text is scored as a text with no words. Null labels are ignored, conflicting labels resolve to
    toxic, and duplicate rows are each scored. Other columns are ignored.
    """
    valid_labels = labels_df.filter(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    ).agg(F.max("toxic").cast("int").alias("toxic"))
    valid_labels = stored(valid_labels, n_toxic=count_if(col("toxic") == 1))
    is_calibration = (
        deterministic_uniform("calibration", "doc_id") < config.calibration_share
    )
    toxic_prior = (valid_labels.totals["n_toxic"] + 0.1) / (valid_labels.n_rows + 1)
    network = _fit_classifier(
        docs_df, valid_labels.rows.filter(~is_calibration), toxic_prior, config
    )

    scored_df = stored(score_texts(docs_df, network)).rows
    thresholds_df = calibrate_thresholds(
        scored_df.join(valid_labels.rows.filter(is_calibration), "doc_id"),
        config.min_calibration,
    )
    result_df = Lookup.stored(thresholds_df, ["lang"]).attach(
        scored_df, spread_by="doc_id"
    )
    result_df = result_df.fillna({"threshold": DEFAULT_THRESHOLD})
    return result_df.select(
        "doc_id",
        "lang",
        "score",
        "threshold",
        (col("score") >= col("threshold")).alias("flagged"),
    )


def score_texts(docs_df: DataFrame, network: TextCnn) -> DataFrame:
    """Return `doc_id`, `lang` and `score` for each row. The model is broadcast; its architecture fixes its size."""
    broadcast_network = docs_df.sparkSession.sparkContext.broadcast(network)

    def score_batch(batch: pa.RecordBatch) -> dict:
        scores = broadcast_network.value.scores(
            encode(batch["text"], broadcast_network.value.shape)
        )
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores}

    input_df = docs_df.select(
        col("doc_id").cast("bigint"),
        col("lang").cast("string"),
        valid_utf8_text().alias("text"),
    )
    return map_slices(
        input_df,
        score_batch,
        "doc_id long, lang string, score double",
        _SCORING_SLICE_BYTES,
    )


def calibrate_thresholds(scored_df: DataFrame, min_examples: int) -> DataFrame:
    """Find the `threshold` per `lang`, in steps of 0.01, that minimizes errors in predicting `toxic` from `score`."""
    class_counts = F.sum("toxic").alias("n_toxic"), F.sum(1 - col("toxic")).alias(
        "n_clean"
    )
    bins_df = scored_df.groupBy("lang", floor(col("score") * _BINS).alias("bin")).agg(
        *class_counts
    )
    histogram = collect_list(struct("bin", "n_toxic", "n_clean")).alias("bins")
    histograms_df = bins_df.groupBy("lang").agg(
        histogram, least(F.sum("n_toxic"), F.sum("n_clean")).alias("n_rarer")
    )

    def evaluate_threshold(cutoff: Column) -> Column:
        errors_per_bin = transform(
            "bins",
            lambda score_bin: when(
                score_bin["bin"] < cutoff, score_bin["n_toxic"]
            ).otherwise(score_bin["n_clean"]),
        )
        n_errors = aggregate(
            errors_per_bin, lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return struct(
            n_errors,
            F.abs(cutoff - DEFAULT_THRESHOLD * _BINS),
            (cutoff / _BINS).alias("threshold"),
        )

    best_candidate = array_min(
        transform(sequence(lit(1), lit(_BINS - 1)), evaluate_threshold)
    )
    return histograms_df.filter(col("n_rarer") >= min_examples).select(
        "lang", best_candidate["threshold"].alias("threshold")
    )


def _fit_classifier(
    docs_df: DataFrame, labels_df: DataFrame, toxic_prior: float, config: TrainingConfig
) -> TextCnn:
    candidates_df = labels_df.withColumn(
        "draw", deterministic_uniform("training", "doc_id")
    )
    class_samples = (
        candidates_df.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(config.max_examples // 2)
        for label in (0, 1)
    )
    # Every DataFrame broadcast or sorted below has at most max_examples rows.
    examples_df = select_id_and_text(docs_df).join(
        broadcast(union_all(class_samples)), "doc_id"
    )
    examples_df = stored(
        examples_df.groupBy("doc_id", "toxic", "draw").agg(F.min("text").alias("text"))
    ).rows
    # Deduplicate texts so that copies do not inflate the evidence for their words.
    deduplicated = examples_df.groupBy(
        md5("text"), octet_length("text").alias("size"), "toxic"
    )
    deduplicated = deduplicated.agg(
        min_by("doc_id", "draw").alias("doc_id"), F.min("draw").alias("draw")
    )
    cumulative_size_df = deduplicated.withColumn(
        "n_bytes", F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    )
    examples_df = examples_df.join(
        broadcast(cumulative_size_df.filter(2 * col("n_bytes") <= config.max_bytes)),
        "doc_id",
        "semi",
    )

    sample = examples_df.select("doc_id", "toxic", "text").toArrow().sort_by("doc_id")
    batch_slices = (
        batch_slice
        for batch in sample.to_batches()
        for batch_slice in slice_batch(batch)
    )
    encoded_texts = [
        text
        for batch_slice in batch_slices
        for text in encode(batch_slice["text"], config.network).texts()
    ]
    return train(
        encoded_texts, np.asarray(sample["toxic"]), toxic_prior, config.network
    )
