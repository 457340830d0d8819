"""Spark source and sink for WARC archives. One task streams each file, record by record."""

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    raise_error,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from viewmart.llm.texts import rebatch_by_size
from viewmart.llm.warc.frames import Frame, read_frames, train_dictionary, write_frames
from viewmart.llm.warc.records import InvalidRecord, format_record, parse_record
from viewmart.operators.skew import skew_join
from viewmart.sources.filesystem import Folder, escape_glob
from viewmart.sources.scratch import materialize

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"

RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# WARC 1.1 profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_SAMPLE_BYTES = 1 << 21
_BATCH_BYTES = 1 << 22


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files in a folder, returning one row per frame.

    Valid records have ``headers`` (keyed by lowercase name) and a ``payload``. A frame that fails
    validation or exceeds ``max_record_bytes`` has an ``error`` instead, and reading continues.
    Every row has the ``path``, ``offset`` and compressed ``length``. Empty files produce no rows.
    """
    scheme = Folder(spark, folder).uri().partition(":")[0]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            fs, fs_path = FileSystem.from_uri(f"{scheme}:{path.partition(':')[2]}")
            with fs.open_input_stream(fs_path, compression=None) as stream:
                rows, size = [], 0
                for frame in read_frames(stream, max_record_bytes):
                    rows.append({"path": path, **_frame_to_row(frame)})
                    size += len(frame.content or frame.error or "") + len(path)
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    files = reader.load(escape_glob(folder), "binaryFile").select("_metadata.file_path")
    return files.mapInArrow(read_partition, from_arrow_schema(RECORDS))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the rest as revisits. Returns each file's ``path`` and
    ``records`` count. Files are renamed into place once complete, so retries leave no duplicates.

    A null html is written as empty and a null url as ``about:blank``. Null ids sort last. Rows
    that tie for the smallest id are all written as responses. Other columns are ignored, and empty
    input produces an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(target.location)
    target.make()
    target_uri = target.uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for block in rebatch_by_size(batches, "payload")
            for row in block.to_pylist()
        )
        records = (_format_page_record(row, date) for row in rows)
        samples, size = [], 0
        while size < _SAMPLE_BYTES and (record := next(records, None)):
            samples.append(record)
            size += len(record)
        if samples:
            fs, fs_path = FileSystem.from_uri(target_uri)
            filename = f"pages-{TaskContext.get().partitionId():06}{SUFFIX}"
            temp_path = f"{fs_path}/.{uuid.uuid4().hex}.open"
            with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
                all_records = itertools.chain(samples, records)
                count = write_frames(stream, all_records, train_dictionary(samples))
            fs.move(temp_path, f"{fs_path}/{filename}")
            yield pa.record_batch(
                {"path": [f"{target_uri}/{filename}"], "records": [count]}
            )

    prepared = _with_revisit_targets(pages, min_revisit_bytes)
    return materialize(
        prepared.mapInArrow(write_partition, "path string, records long"), "archives"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit, joining revisits to their responses.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` and, for a
    revisit, the page id it ``refers_to``. The last three are null if the response is missing.
    Any row with an ``error`` fails the job, so filter those out first to tolerate corrupt records.
    """
    error_expr = raise_error(concat_ws(" ", "path", "offset", "error"))
    headers = when(isnull("error"), col("headers")).otherwise(error_expr)
    metadata = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
    )
    metadata = materialize(metadata, "records")
    responses = metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = metadata.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = skew_join(revisits, originals, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each payload's ``digest`` and, for a revisit, the ``original`` page."""
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", sha2("payload", 256))
    original = F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias(
        "original"
    )
    duplicates = (
        hashed.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    is_original = col("original.page_id").eqNullSafe(col("page_id"))
    joined = skew_join(
        hashed, materialize(duplicates, "repeated-payloads"), "digest", "left"
    )
    return joined.withColumn("original", when(~is_original, col("original")))


def _format_page_record(page: dict, date: str) -> bytes:
    def make_record_id(row: dict) -> str:
        name = f"{row['page_id']} {row['url']} {page['digest']} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def encode_uri(row: dict) -> str:
        return quote(row["url"] or "about:blank", _URI_SAFE_CHARS)

    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = page["page_id"]
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = encode_uri(original)
        headers["WARC-Refers-To-Date"] = date
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return format_record(
        headers, http_headers.encode() + (b"" if original else page["payload"])
    )


def _frame_to_row(frame: Frame) -> dict:
    position = {"offset": frame.offset, "length": frame.length}
    if frame.content is None:
        return position | {"error": frame.error}
    try:
        record = parse_record(frame.content)
    except InvalidRecord as error:
        return position | {"error": str(error)}
    return position | {"headers": record.headers, "payload": record.payload}
