import os
import re

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm import reports
from viewmart.llm.bpe.tokenizer import DEFAULT_VOCAB_FILE
from viewmart.llm.tables import SCHEMAS, read_corpus_table
from viewmart.session import TEXT_BUFFER_CONFIG, limit_text_buffers


def make_text(prefix, num_words=40):
    return " ".join(
        f"{prefix}{'abcdefgh'[n % 8]}{'klmnopqr'[n // 8]}" for n in range(num_words)
    )


@pytest.fixture
def corpus(table, tmp_path):
    def write_corpus(**rows_by_table):
        for name in ("documents", "labels", "benchmark"):
            table(rows_by_table.get(name, []), SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, table, corpus, tmp_path):
    # The insult and the email address are synthetic test data.
    toxic_texts = {
        doc_id: f"snarfle {make_text('all')} snarfle {doc_id}"
        for doc_id in range(20, 40)
    }
    texts = toxic_texts | {
        doc_id: f"{make_text('all')} {doc_id}" for doc_id in range(40, 80)
    }
    texts |= {
        1: make_text("twin"),
        2: make_text("twin", 39),
        3: f"so {make_text('exam', 12)}",
        4: None,
        5: "",
    }
    texts |= {6: "write to x@y.test today", None: "no id"}
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    labels = [(doc_id, None, int(doc_id in toxic_texts)) for doc_id in range(20, 80)]
    corpus_dir = corpus(labels=labels, benchmark=[(1, make_text("exam"))])

    docs_df = table(rows, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(["trip", "row"], lit(0))
    )
    input_columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [row[0] for row in sorted_rows(docs_df)]
    assert ids_by_stage["toxicity"] == [None, 1, 1, 2, 3, 4, 5, 6, *range(40, 80)]
    assert ids_by_stage["near_duplicates"] == [None, 1, 3, 4, 5, 6, 40]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii"]
        == ids_by_stage["bpe"]
        == [None, 1, 4, 5, 6, 40]
    )

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCAB_FILE}"
    )
    assert (
        reference_tokenizer.decode(docs_df.filter("doc_id = 6").first().token_ids)
        == "write to [EMAIL] today"
    )
    assert all(row.round_trips for row in docs_df.collect())


def test_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []


def test_sql_only_operators_run_no_python_on_executors(spark, capsys):
    sample_dir = get_sample_dir("sf0.001")
    reports.personal_data(spark, sample_dir).explain()
    reports.document_licenses(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    reports.chat_digests(
        read_corpus_table(spark, sample_dir, "conversations")
    ).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_arrow_batch_size_is_bounded_for_long_texts(spark, corpus, configure):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    configure(TEXT_BUFFER_CONFIG)
    for key in TEXT_BUFFER_CONFIG:
        spark.conf.unset(key)
    ids_df = spark.range(2000, numPartitions=1)
    docs_df = ids_df.selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    decontaminated_df = corpus_pipeline.without_benchmark_text(spark, docs_df, corpus())
    batch_stats = decontaminated_df.mapInArrow(
        measure_batches, "rows long, size long"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.size for batch in batch_stats) < 2 << 20


def test_preserves_user_configured_buffer_size(spark, configure):
    configure({"spark.sql.parquet.columnarReaderBatchSize": "77"})
    limit_text_buffers(spark)
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "77"
