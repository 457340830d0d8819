"""Reports that run each operator over a full table in a corpus folder.

The reports replace texts, token lists and files with counts and SHA-256 digests, so that two runs
can be compared without storing their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from viewmart.functions.evaluation import evaluate_once
from viewmart.llm.bpe.tokenizer import Tokenizer
from viewmart.llm.chat.template import extract_masked_texts, parse_turns
from viewmart.llm.chat.windows import WindowConfig, format_windows
from viewmart.llm.decontamination import find_contamination
from viewmart.llm.licenses.scan import scan_licenses
from viewmart.llm.near_duplicates.grouping import group_near_duplicates
from viewmart.llm.pii.candidates import BASE_PII_TYPES
from viewmart.llm.pii.model import SpanClassifier
from viewmart.llm.pii.redaction import find_pii_spans
from viewmart.llm.repeats.removal import remove_repeats
from viewmart.llm.search.index import PivotIndex, quantise
from viewmart.llm.tables import read_corpus_table
from viewmart.llm.toxicity.model import THRESHOLD, ToxicityModel, is_holdout
from viewmart.llm.warc.archives import read_archives, resolve_revisits, write_archives
from viewmart.sources.scratch import materialize, scratch_path


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base PII span counts by type, their digest, and all spans as text."""
    documents = read_corpus_table(spark, folder, "documents")
    pii_spans = find_pii_spans(col("text"), SpanClassifier.fit(documents))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return _join_with_commas(
            transform(spans, lambda span: concat_ws(":", *(span[f] for f in fields)))
        )

    def count_spans(type_name: str) -> Column:
        return size(F.filter("found", lambda span: span["kind"] == type_name)).cast(
            "long"
        )

    return documents.select("doc_id", evaluate_once(pii_spans).alias("found")).select(
        "doc_id",
        *(
            count_spans(pii_type.name).alias(f"n_{pii_type.name}")
            for pii_type in BASE_PII_TYPES
        ),
        _sha256(format_spans(F.filter("found", lambda span: span["base"]))).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark n-gram, and from which items."""
    tables = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        _total_span_length(col("hit_spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(_join_with_commas(item_ids)).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences, their most restrictive category, and matched sentences."""
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        _join_with_commas(col("licenses")).alias("licenses"),
        "category",
        _join_with_commas(col("sentences")).alias("sentences"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a toxicity model trained without the ``held_out`` rows' labels."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = is_holdout(col("doc_id"))
    train_labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    score = ToxicityModel.fit(documents, train_labels).score(col("text"))
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes removed as repeats of 100+ bytes, and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``target`` (default: scratch) and read their metadata back."""
    target = target or scratch_path(spark, "warc")
    write_archives(read_corpus_table(spark, folder, "pages"), target)
    pages = resolve_revisits(read_archives(spark, target))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trips(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, folder, "documents")
    round_trip = Tokenizer(spark, vocabulary).round_trip(col("text"))
    return documents.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        size("trip.token_ids").cast("long").alias("n_tokens"),
        _sha256(_join_with_commas(col("trip.token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(col("trip.decoded")).alias("decoded_sha256"),
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Report the top ``k`` matches for each vector whose id is divisible by ``query_stride``."""
    vectors = materialize(
        quantise(read_corpus_table(spark, folder, "embeddings")), "vectors"
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_stride == 0), k
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shingle count, near-duplicate group, and whether it is retained."""
    return group_near_duplicates(read_corpus_table(spark, folder, "documents"))


def chat_digests(turns: DataFrame, config: WindowConfig = WindowConfig()) -> DataFrame:
    """Report each conversation's turns and loss targets, parsed back from the formatted windows.

    Computing a digest collects a whole conversation into one row, which formatting alone never does.
    """
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("n_repeated")
    )
    lines = flatten(
        transform(new_turns, lambda turn: array(turn["role"], turn["text"]))
    )
    loss_text = array_join(extract_masked_texts(col("text"), col("loss_spans")), "")
    window = struct("section", "window", lines.alias("lines"), loss_text.alias("loss"))
    conversations = (
        format_windows(turns, config)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(window)).alias("windows"),
            F.sum(length("text")).alias("formatted_chars"),
        )
    )
    all_lines = flatten("windows.lines")
    all_loss_text = array_join("windows.loss", "")
    return conversations.select(
        "conv_id",
        (size(all_lines) / 2).cast("long").alias("n_turns"),
        _sha256(concat_ws("\n", all_lines, lit(""))).alias("turns_sha256"),
        length(all_loss_text).cast("long").alias("loss_chars"),
        _sha256(all_loss_text).alias("loss_sha256"),
        "formatted_chars",
        size("windows").cast("long").alias("n_windows"),
    )


def _sha256(content: Column) -> Column:
    return sha2(content, 256)


def _join_with_commas(strings: Column) -> Column:
    return array_join(strings, ",")


def _total_span_length(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
