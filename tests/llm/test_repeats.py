import random
import re

import pyarrow as pa
import pytest

from tests.llm.samples import SCALE_FACTOR, read_sample_rows, sha256
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.repeats.buckets import compute_bucket_pointers
from viewmart.llm.repeats.removal import remove_repeats
from viewmart.llm.reports import repeated_bytes
from viewmart.llm.texts import Texts


def brute_force_remove_repeats(docs, min_length):
    seen = set()
    for doc_id, text in sorted(docs):
        content = (text or "").encode()
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                repeat_mask[start : start + min_length] = b"\1" * min_length
            seen.add(content[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_repeat in zip(content, repeat_mask) if not is_repeat
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ], deduplicated


def generate_docs_with_repeats(seed, length):
    """Generate documents mixing random text with roughly ``length``-long excerpts of shared passages."""
    rng = random.Random(seed)

    def random_text(size):
        return "".join(rng.choices("abcdé ", k=size))

    def random_excerpt():
        start = rng.randrange(length)
        return rng.choice(passages)[start : start + rng.randrange(2 * length)]

    passages = [
        random_text(3 * length),
        random_text(3 * length),
        "ab" * 2 * length,
        "\0" * 3 * length,
    ]
    texts = [
        "".join(random_excerpt() + random_text(20) for _ in range(rng.randrange(4)))
        for _ in range(150)
    ]
    return list(zip(rng.sample(range(-500, 500), 160), texts + texts[:10]))


@pytest.mark.parametrize("depth", [3, 8, 21, 100])
def test_bucket_pointers_order_suffixes_by_prefix(depth):
    texts = [text.encode() for _, text in generate_docs_with_repeats(depth, depth)[:25]]
    batch = Texts.of(pa.array(texts))
    pointers = compute_bucket_pointers(batch, depth)
    buckets = sorted(
        {
            (text[start : start + depth], pointers[offset + start])
            for text, offset in zip(texts, batch.offsets)
            for start in range(len(text) - depth + 1)
        }
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for prev, curr in zip(buckets, buckets[1:])
    )


@pytest.mark.parametrize(
    "length, hot_runs", [(100, 8192), (100, 3), (8, 20), (33, 8192)]
)
def test_matches_brute_force_across_arrow_batches(
    documents, configure, length, hot_runs
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    docs = generate_docs_with_repeats(hot_runs, length)
    result_df = remove_repeats(documents(docs), length, hot_runs)
    assert sorted_rows(result_df) == list(brute_force_remove_repeats(docs, length))


def test_repeat_must_reach_min_length_within_one_document(documents):
    text = "".join(random.Random(1).choices("abcdefgh", k=700_000))
    docs = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text),
        (4, text[500:599]),
        (5, text[500:600]),
        (6, text[-300_000:] + "z" * 100_000),
        (7, text[:60]),
    ]
    result = sorted_rows(remove_repeats(documents(docs)))
    assert result == list(brute_force_remove_repeats(docs, 100))
    assert [len(row[2]) for row in result] == [0, 0, 0, 0, 1, 2, 0]


def test_removes_overlapping_repeats_in_periodic_text(documents):
    docs = [
        (period, (sha256(str(period))[:period] * 99)[: 100 + period])
        for period in range(2, 65)
    ]
    assert sorted_rows(remove_repeats(documents(docs))) == list(
        brute_force_remove_repeats(docs, 100)
    )


def test_handles_edge_case_rows(documents):
    text = "".join(map(str, range(100)))
    docs = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
        (None, text),
        (5, text),
        (5, "x"),
    ]
    unchanged = (len(text), [], text.encode())
    assert sorted_rows(remove_repeats(documents(docs, "spans", "is_copy", "kept"))) == [
        (None, *unchanged),
        (1, 0, [], b""),
        (2, 0, [], b""),
        (3, *unchanged),
        (3, *unchanged),
        (4, len(text), [(0, len(text))], b""),
        (5, 1, [], b"x"),
        (5, *unchanged),
    ]
    assert remove_repeats(documents([])).collect() == []


def test_report_on_sample_corpus(spark):
    docs = read_sample_rows("documents", "doc_id", "text")
    assert sorted_rows(repeated_bytes(spark, get_sample_dir(SCALE_FACTOR))) == [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(docs, 100)
    ]
