"""Schemas and reader for the tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.sources.filesystem import escape_glob

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{folder}/{name}.parquet")
    )
