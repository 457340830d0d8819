import random
import re
from collections import defaultdict

import pytest

from tests.llm.samples import SCALE_FACTOR, read_sample_rows, sha256
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.decontamination import drop_contaminated, find_contamination
from viewmart.llm.reports import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window=10):
    """Yield each document's id, word count, matched word positions and matched item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def collect_contamination(result_df):
    return sorted_rows(
        (
            doc_id,
            n_words,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for doc_id, n_words, spans, item_ids, _ in result_df.collect()
    )


@pytest.mark.parametrize("window, gram", [(10, 5), (7, 1), (8, 8)])
def test_finds_all_shared_windows_in_repetitive_text(documents, table, window, gram):
    rng = random.Random(window)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B", "é"], [5, 4, 1], k=n_words))

    docs = [(doc_id, make_text(rng.randrange(60))) for doc_id in range(150)]
    items = [
        (item_id, make_text(size))
        for item_id, size in enumerate([6, 7, 9, 10, 11, 25, 40])
    ]
    result_df = find_contamination(
        documents(docs), table(items, BENCHMARK_SCHEMA), window, gram
    )
    assert collect_contamination(result_df) == sorted_rows(
        brute_force_contamination(docs, items, window)
    )


def test_handles_edge_case_rows(documents, table):
    docs = [
        (1, None),
        (2, ""),
        (3, TEN_WORDS.upper().replace(" ", ",_\n")),
        (3, "another text under the same id"),
        (4, "Ünique"),
        (5, "an ünique word"),
        (5, "an ünique word"),
        (None, TEN_WORDS),
        (6, "one two three four five"),
        (7, "six seven eight nine ten"),
        (8, "filler " * 200_000 + TEN_WORDS),
        (9, "la " * 5_000),
        (10, "has no name"),
    ]
    items = [
        (1, TEN_WORDS),
        (1, TEN_WORDS),
        (10, TEN_WORDS),
        (2, "ünique"),
        (3, None),
        (4, "?!"),
        (5, "la " * 30),
    ]
    items.append((None, "no name"))
    benchmark_df = table(items, BENCHMARK_SCHEMA).selectExpr(
        "*", "0 AS doc_id", "0 AS window"
    )
    docs_df = documents(docs, "row_key", "found", "item_id")
    expected = sorted_rows(brute_force_contamination(docs, items))
    assert collect_contamination(find_contamination(docs_df, benchmark_df)) == expected

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row[:2] for row in sorted_rows(clean_df)] == [
        *docs[:2],
        *docs[3:5],
        *docs[8:10],
    ]


def test_handles_empty_tables(documents, table):
    assert (
        collect_contamination(
            find_contamination(documents([]), table([(1, TEN_WORDS)], BENCHMARK_SCHEMA))
        )
        == []
    )
    result_df = find_contamination(
        documents([(1, TEN_WORDS)]), table([], BENCHMARK_SCHEMA)
    )
    assert collect_contamination(result_df) == [(1, 10, [], [])]


def test_report_on_sample_corpus(spark):
    docs = read_sample_rows("documents", "doc_id", "text")
    items = read_sample_rows("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(
        benchmark_contamination(spark, get_sample_dir(SCALE_FACTOR))
    ) == sorted(expected)
