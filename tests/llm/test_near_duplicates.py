import itertools
import random
import re

from tests.llm.samples import SCALE_FACTOR, read_sample_rows
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.near_duplicates import candidates
from viewmart.llm.near_duplicates.grouping import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from viewmart.llm.reports import near_duplicate_groups


def make_shingles(text):
    words = (text or "").encode().lower().split()
    n_shingles = max(len(words) - 4, bool(words))
    return {b" ".join(words[start : start + 5]) for start in range(n_shingles)}


def brute_force_groups(docs):
    shingles = {doc_id: make_shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            if 7 * len(left & right) >= 3 * (len(left) + len(right)):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    )


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_groups_match_brute_force_near_similarity_threshold(documents, monkeypatch):
    monkeypatch.setattr(candidates, "SLICE_MEMBERS", 7)
    rng = random.Random(3)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = str(rng.random())
        return " ".join(words)

    chain = [
        make_numbered_words(offset, offset + 60, "c") for offset in range(0, 200, 7)
    ]
    variants = [
        replace_random_words(make_numbered_words(0, 80, "f"), rng.randrange(2, 4))
        for _ in range(120)
    ]
    boilerplate = [
        make_numbered_words(0, 50) + make_numbered_words(0, 5 + n % 9, f" own{n}-")
        for n in range(60)
    ]
    texts = chain + variants + boilerplate + variants[:5]
    docs = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert sorted_rows(group_near_duplicates(documents(docs))) == brute_force_groups(
        docs
    )


def test_documents_sharing_only_boilerplate_are_not_compared(documents, monkeypatch):
    monkeypatch.setattr(candidates, "SLICE_MEMBERS", 1)
    member_counts = []

    def count_members(members_df, *args):
        member_counts.append(members_df.count())
        return candidates.open_pairs(members_df, *args)

    monkeypatch.setattr(
        "viewmart.llm.near_duplicates.grouping.open_pairs", count_members
    )
    docs = [
        (n, make_numbered_words(0, 60) + make_numbered_words(0, 12, f" own{n}-"))
        for n in range(200)
    ]
    assert all(row.kept for row in group_near_duplicates(documents(docs)).collect())
    assert member_counts == [0]


def test_pair_comparison_codegen_stays_within_jit_method_size_limit(
    documents, configure, monkeypatch, capsys
):
    jit_method_size_limit = 8000
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain_codegen(*args):
        pairs_df = candidates.open_pairs(*args)
        pairs_df.collect()
        pairs_df.explain("codegen")
        return pairs_df

    monkeypatch.setattr(
        "viewmart.llm.near_duplicates.grouping.open_pairs", explain_codegen
    )
    docs = [
        (n, make_numbered_words(0, 60) + make_numbered_words(0, 12, f" own{n}-"))
        for n in range(20)
    ]
    edge_case_docs = [
        (None, docs[0][1]),
        (20, None),
        (21, ""),
        (3, docs[4][1] + " more"),
    ]
    groups_df = group_near_duplicates(documents(docs + edge_case_docs))
    assert sorted_rows(groups_df.filter("NOT kept")) == [(4, 68, 3, False)]

    generated_code = capsys.readouterr().out
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    ]
    assert "bitCount" in generated_code and max(method_sizes) <= jit_method_size_limit


def test_handles_edge_case_rows(documents):
    docs = [
        (1, None),
        (2, " \t\n"),
        (3, " \t\n"),
        (4, "Few\vWORDS É"),
        (5, "few words  É"),
        (6, "few words é"),
        (7, make_numbered_words(0, 7)),
        (7, make_numbered_words(0, 7)),
        (8, make_numbered_words(0, 8)),
        (None, make_numbered_words(0, 7)),
        (9, make_numbered_words(0, 150_000, "long")),
        (10, make_numbered_words(9_000, 150_000, "long")),
        (11, "la " * 1_000),
    ]
    docs_df = documents(docs, "row", "place", "kept", "digest")
    assert sorted_rows(group_near_duplicates(docs_df)) == [
        (None, 3, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 3, 7, True),
        (7, 3, 7, True),
        (8, 4, 7, False),
        (9, 149_996, 9, True),
        (10, 140_996, 9, False),
        (11, 1, 11, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        11,
    ]


def test_handles_empty_table(documents):
    assert group_near_duplicates(documents([])).collect() == []


def test_false_negative_rate_is_negligible_at_threshold():
    assert SimilarityConfig().miss_chance(0.75) < 4e-5


def test_report_on_sample_corpus(spark):
    expected = brute_force_groups(read_sample_rows("documents", "doc_id", "text"))
    assert (
        sorted_rows(near_duplicate_groups(spark, get_sample_dir(SCALE_FACTOR)))
        == expected
    )
