"""Queries that run the corpus operators with production settings on the Parquet tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from seatkeeper.llm.line_templates import drop_recurring_lines
from seatkeeper.llm.mixing import mix_sources
from seatkeeper.llm.near_duplicates import cluster_near_duplicates
from seatkeeper.llm.packing import pack_by_retrieval
from seatkeeper.llm.page_templates import extract_main_text
from seatkeeper.llm.quality import assess_quality
from seatkeeper.llm.token_store import write_token_store
from seatkeeper.llm.tokens import resolve_tokenizer_path
from seatkeeper.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from seatkeeper.operators.scratch import new_scratch_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace the binary `ids` column with its CRC-32, so runs can be compared without transferring the ids."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return piece_layout(read_corpus_table(spark, folder), tokenizers)


def piece_layout(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Compute the `packed_pieces` output for any DataFrame of documents."""
    chunks = with_checksums(
        pack_by_retrieval(docs, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizers))
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts, failed rules, quality score and filter decision."""
    return assess_quality(read_corpus_table(spark, folder), carry=["doc_id"]).documents


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, folder))


def texts_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents from every text."""
    return drop_recurring_lines(
        read_corpus_table(spark, folder).select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are reserved for evaluating the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its prediction at 0.5, and its flag at the per-language threshold."""
    scored = score_toxicity(
        read_corpus_table(spark, folder),
        read_corpus_table(spark, folder, "labels").filter(~is_held_out()),
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "lang",
        "threshold",
        "flagged",
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read them all back through its index."""
    tokenizer_path = resolve_tokenizer_path(STORE_VOCABULARY, tokenizers)
    output = output or new_scratch_path(spark, "tokens")
    store = write_token_store(
        read_corpus_table(spark, folder), output, tokenizer_path, end_id=STORE_END_ID
    )
    return with_checksums(store.fetch(store.keys()))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture, returning each document occurrence with its position in the training order."""
    return mix_sources(
        read_corpus_table(spark, folder), carry=["doc_id", "source"]
    ).documents
