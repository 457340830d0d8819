import itertools
import json
import os
import random

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql.functions import col

from tests.llm.samples import SCALE_FACTOR, read_sample_rows, sha256
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.bpe.automaton import compile_merges
from viewmart.llm.bpe.tokenizer import DEFAULT_VOCAB_FILE, Tokenizer, Vocabulary
from viewmart.llm.reports import token_round_trips
from viewmart.llm.texts import Texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(spark, path):
    return Tokenizer(spark, path)


def reference_encode(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_merges(word, merges):
    tokens = [bytes([value]) for value in word]
    for pair in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_applying_random_merges_in_order(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    automaton, labels = compile_merges(merges)
    words = [
        bytes(word)
        for size in range(10)
        for word in itertools.product(b"ab", repeat=size)
    ]
    arcs, offsets = automaton.paths(Texts.of(pa.array(words)))
    for word, start, end in zip(words, offsets, offsets[1:]):
        assert [labels[arc] for arc in arcs[start:end]] == apply_merges(word, merges)


def test_encoding_matches_reference_tokenizer_on_edge_case_strings(path, library):
    fragments = [
        *"  ''stdm\n\ta0-=.é😀中²\x85\x1c\xa0 \0",
        "re",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [char * count for char in "a-0. =\n" for count in range(140)]
    texts += [f"a{chr(code_point)}1" for code_point in range(0xE000, 0x33000, 7)] + [
        "<|endo",
        "ftext|>",
    ]
    encoded = Vocabulary.read(path).encode(pa.array(texts)).to_pylist()
    assert encoded == [reference_encode(library, text) for text in texts]


def test_handles_edge_case_rows(documents, tokenizer, library):
    docs = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    docs += [(4, "a long text. " * 100_000), (5, "xy" * 20_000)]
    docs_df = documents(docs, "token_ids", "decoded")
    token_ids = tokenizer.encode(col("text"))
    assert sorted_rows(
        docs_df.select("doc_id", token_ids, tokenizer.decode(token_ids))
    ) == sorted_rows(
        (doc_id, reference_encode(library, text), text or "") for doc_id, text in docs
    )
    assert documents([]).select(token_ids).collect() == []


def test_decode_handles_incomplete_utf8_and_unknown_ids(table, tokenizer, library):
    partial_char_ids = reference_encode(library, "😀")[:1]
    id_lists = [[*partial_char_ids, 64], [64, 99_999, 50_256], None, [None, -1, 65]]
    df = table(enumerate(id_lists), "id int, ids array<int>")
    decoded = [
        text for _, text in sorted_rows(df.select("id", tokenizer.decode(col("ids"))))
    ]
    assert decoded == [
        *library.decode_batch(id_lists[:2], skip_special_tokens=False),
        "",
        "b",
    ]


def test_rejects_unsupported_vocabularies(tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "Unigram"}}))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(tmp_path / "other.json")
    with pytest.raises(ValueError, match="known tokens"):
        compile_merges([(b"ab", b"c")])


def test_report_on_sample_corpus(spark, library):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        token_ids = reference_encode(library, text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text),
            )
        )
    assert sorted_rows(
        token_round_trips(spark, get_sample_dir(SCALE_FACTOR))
    ) == sorted(expected)
