"""Corpus cleaning and tokenization pipeline built from the ``viewmart.llm`` operators.

Each stage takes the previous stage's output and a corpus directory containing auxiliary tables.
All stages except the last preserve the input columns. Null and empty texts are treated as clean
and retained; each operator documents how it handles null and duplicate ids. Stages can run
independently, so each one configures the session's buffer sizes for long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from viewmart.llm.bpe.tokenizer import Tokenizer
from viewmart.llm.decontamination import drop_contaminated
from viewmart.llm.near_duplicates.grouping import drop_near_duplicates
from viewmart.llm.pii.model import SpanClassifier
from viewmart.llm.pii.redaction import redact_documents
from viewmart.llm.tables import read_corpus_table
from viewmart.llm.toxicity.model import ToxicityModel, drop_toxic, is_holdout
from viewmart.session import limit_text_buffers
from viewmart.sources.scratch import materialize


def without_abuse(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    limit_text_buffers(spark)
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_holdout(col("doc_id"))
    )
    return drop_toxic(docs, ToxicityModel.fit(docs, train_labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    limit_text_buffers(spark)
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with any benchmark item."""
    limit_text_buffers(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    limit_text_buffers(spark)
    redacted = redact_documents(docs, SpanClassifier.fit(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and whether the ids decode to the text."""
    limit_text_buffers(spark)
    encoded = docs.select(
        "doc_id", "text", Tokenizer(spark).round_trip(docs["text"]).alias("trip")
    )
    return encoded.selectExpr(
        "doc_id",
        "trip.token_ids",
        "bigint(size(trip.token_ids)) AS n_tokens",
        "trip.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("toxicity", without_abuse),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("pii", without_personal_data),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
