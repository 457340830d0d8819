import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard

from tests.llm.samples import SCALE_FACTOR, read_sample_rows, sha256
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.reports import archived_pages
from viewmart.llm.warc.archives import read_archives, resolve_revisits, write_archives
from viewmart.llm.warc.frames import DICTIONARY_MAGIC, read_frames, train_dictionary
from viewmart.llm.warc.records import InvalidRecord, format_record, parse_record

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2021-01-06",
}


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read_frame_contents(archive, max_bytes=1 << 24):
    frames = list(read_frames(io.BytesIO(archive), max_bytes))
    assert all((frame.content is None) == bool(frame.error) for frame in frames)
    return [frame.content for frame in frames]


@pytest.mark.parametrize("is_packed", [False, True])
def test_decompresses_all_frames_with_leading_dictionary(is_packed):
    records = [format_record(HEADERS, b"<p>page %d</p>" % i * 9) for i in range(300)]
    records += [b"\0" * 400_000, random.Random(1).randbytes(3_000_000)]
    dictionary = train_dictionary(records[:300])
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=is_packed
    )
    frames = make_skippable_frame(DICTIONARY_MAGIC - 1, b"note").join(
        map(compressor.compress, records)
    )
    dictionary_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if is_packed
        else dictionary.as_bytes()
    )
    assert (
        read_frame_contents(
            make_skippable_frame(DICTIONARY_MAGIC, dictionary_bytes) + frames
        )
        == records
    )
    assert not any(read_frame_contents(frames))


def test_reader_recovers_after_corrupt_frames():
    # The frames are deliberately corrupted.
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(b"record")
    bad_checksum = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    oversized = zstandard.compress(b"x" * 5_000)
    archive = valid_frame.join(
        [b"junk" * 300_000, bad_checksum, oversized, valid_frame[:-3]]
    )
    assert read_frame_contents(archive, max_bytes=1_000) == [None, b"record"] * 3 + [
        None
    ]


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"WARC-Type:", b"WARC-Type", "no colon"),
        (b"WARC-Type", b"Other", "warc-type"),
        (b"2021-01-06", b"yesterday", "warc-date"),
        (b"Length: 4", b"Length: -4", "content-length"),
        (b"Length: 4", b"Length: 5", "declared length"),
        (b"body\r\n", b"body..", "declared length"),
        (b"body", b"bady", "digest"),
    ],
)
def test_rejects_malformed_records(old, new, complaint):
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    record = format_record(
        HEADERS | {"WARC-Block-Digest": digest, "Folded": "a\r\n b"}, b"body"
    )
    assert parse_record(record).headers["folded"] == "a b"
    with pytest.raises(InvalidRecord, match=complaint):
        parse_record(record.replace(old, new))


def test_malformed_records_become_error_rows(spark, tmp_path):
    valid_frame = zstandard.compress(format_record(HEADERS, b"body"))
    (tmp_path / "a b.warc.zst").write_bytes(
        valid_frame + zstandard.compress(b"not a record")
    )
    (tmp_path / "empty.warc.zst").touch()
    records_df = read_archives(spark, str(tmp_path)).select(
        "offset", "payload", "error"
    )
    assert sorted_rows(records_df) == [
        (0, b"body", None),
        (len(valid_frame), None, "no WARC header"),
    ]
    with pytest.raises(Exception, match="no WARC header"):
        resolve_revisits(read_archives(spark, str(tmp_path)))


def test_round_trips_edge_case_rows(spark, table, tmp_path):
    # The URL and payload that imitate WARC headers are synthetic test data.
    fake_headers = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n" * 60_000
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    pages = [
        (5, "u", at_threshold),
        (3, None, at_threshold),
        (3, None, at_threshold),
        (None, "", at_threshold),
    ]
    pages += [
        (6, fake_headers[:40], fake_headers),
        (7, "u", below_threshold),
        (8, "u", below_threshold),
    ]
    pages += [(9, "u", None), (10, "u", "")]
    archive_dir = str(tmp_path / "archives 1%")
    write_archives(
        table(pages, PAGES_SCHEMA).selectExpr("*", "0 AS digest", "0 AS payload"),
        archive_dir,
    )
    resolved_df = resolve_revisits(read_archives(spark, archive_dir)).drop("url")
    assert sorted_rows(resolved_df) == sorted_rows(
        (
            (page_id, "revisit", 100, sha256(at_threshold), 3)
            if page_id in (5, None)
            else (
                page_id,
                "response",
                len((html or "").encode()),
                sha256(html or ""),
                None,
            )
        )
        for page_id, _, html in pages
    )
    with pytest.raises(FileExistsError):
        write_archives(table(pages, PAGES_SCHEMA), archive_dir)


def test_empty_table(spark, table, tmp_path):
    assert (
        write_archives(table([], PAGES_SCHEMA), str(tmp_path / "none")).collect() == []
    )
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "none"))).collect() == []
    )


def test_report_on_sample_corpus(spark, tmp_path):
    report_df = archived_pages(
        spark, get_sample_dir(SCALE_FACTOR), str(tmp_path / "archives")
    )
    assert sorted_rows(report_df) == sorted(
        (page_id, len(html.encode()), sha256(html), "response", None)
        for page_id, html in read_sample_rows("pages", "page_id", "html")
    )
    magic_numbers = {
        path.read_bytes()[:4] for path in (tmp_path / "archives").iterdir()
    }
    assert magic_numbers == {struct.pack("<I", DICTIONARY_MAGIC)}
