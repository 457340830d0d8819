import itertools
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.samples import SCALE_FACTOR, read_sample_rows
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.reports import toxicity_scores
from viewmart.llm.tables import read_corpus_table
from viewmart.llm.texts import Texts
from viewmart.llm.toxicity.matching import FuzzyLexicon, allowed_edits
from viewmart.llm.toxicity.model import ToxicityModel, drop_toxic, is_holdout

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults are synthetic test data.
INSULTS = ["snarfle", "grumpwazzle", "dörk"]
CLEAN_WORDS = (
    "the weather in town was mild and people worked near a dark river all day".split()
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def model(documents, table):
    rng = random.Random(1)
    docs = []
    labels = [(None, 1), (1, None), (2, 1), (2, 0)]
    for doc_id in range(300):
        words = rng.choices(CLEAN_WORDS, k=rng.randrange(5, 60))
        words += rng.choices(INSULTS, k=rng.randrange(1, 4) * (doc_id % 4 == 0))
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 4 == 0)))
    duplicated_text = " ".join(f"rare{i}" for i in range(80)) + " snarfle"
    docs += [(doc_id, f"{duplicated_text} {doc_id}") for doc_id in range(300, 500)] + [
        (1, None),
        docs[0],
    ]
    labels += [(doc_id, 1) for doc_id in range(300, 500)]
    return ToxicityModel.fit(
        documents(docs, "toxic", "word"), table(labels, LABELS_SCHEMA)
    )


def test_automaton_nearest_term_matches_brute_force():
    terms = ["abé", "abab", "ababa", "bbéab", "aabbaabbé", "aabbaabbéa"]
    words = [
        "".join(word)
        for size in range(7)
        for word in itertools.product("abéx", repeat=size)
    ]
    words += [
        "".join(word)
        for n in range(7, 12)
        for word in itertools.product("ab", repeat=n)
    ]
    lexicon = FuzzyLexicon(terms)
    for word, term_index, edits in zip(
        words, *lexicon.match(Texts.of(pa.array(words)))
    ):
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert (edits, term_index) == min(candidates, default=(0, -1)), word


def test_lexicon_ignores_rare_words_in_heavily_duplicated_text(model):
    assert set(model.lexicon.weights) == set(INSULTS)
    assert model.lexicon.ordinary == ("dark",)


def test_near_duplicates_count_as_one_training_example(documents, table):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(CLEAN_WORDS, k=30)) for _ in range(300)]
    texts[:30] = [f"{text} {INSULTS[n % 3]}" for n, text in enumerate(texts[:30])]
    # Synthetic near-duplicates (one-word edits of the same text) make up a third of the rows.
    base_words = [f"{i}rant" for i in range(200)]
    for n in range(150):
        texts.append(
            " ".join(
                [
                    *base_words[:n],
                    f"edited{n}",
                    *base_words[n + 1 :],
                    "snarfle",
                    "snarfle",
                ]
            )
        )
    labels = [(n, int(not 30 <= n < 300)) for n in range(18, 450)]
    docs_df = documents(enumerate(texts))

    baseline, with_duplicates = (
        ToxicityModel.fit(docs_df, table(s, LABELS_SCHEMA))
        for s in (labels[:-149], labels)
    )
    assert set(with_duplicates.lexicon.weights) == set(INSULTS)
    assert with_duplicates.lexicon.weights == pytest.approx(baseline.lexicon.weights)
    assert with_duplicates.weights == pytest.approx(baseline.weights)
    assert [
        row[0] for row in sorted_rows(drop_toxic(docs_df, with_duplicates))
    ] == list(range(30, 300))


def test_rare_forms_of_one_stem_are_learned_together(documents, table):
    forms = [
        f"snarf{suffix}" for suffix in "ing ed er est ish ly ness hood dom".split()
    ]
    texts = [f"the mild {word}" for word in forms + CLEAN_WORDS]
    labels_df = table(
        [(n, int(n < len(forms))) for n in range(len(texts))], LABELS_SCHEMA
    )
    assert set(
        ToxicityModel.fit(documents(enumerate(texts)), labels_df).lexicon.weights
    ) == set(forms)


def test_lexicon_retains_all_learned_terms_and_benign_near_matches(documents, table):
    # The terms and their benign near matches are synthetic test data.
    chars = [chr(0x4E00 + i) for i in range(225)]
    bigrams = ["".join(pair) for pair in itertools.product(chars, repeat=2)]
    terms = [*bigrams[:2_100], "grumpwazzle"]
    benign_words = [f"grumpwazz{bigram}" for bigram in bigrams]
    toxic_texts = [
        f"{term} {punctuation}" for term in terms for punctuation in ("!", "?", ".")
    ]
    texts = [*toxic_texts, " ".join(benign_words), " ".join(reversed(benign_words))]
    labels_df = table(
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABELS_SCHEMA
    )
    lexicon = ToxicityModel.fit(documents(enumerate(texts)), labels_df).lexicon
    assert (len(lexicon.weights), len(lexicon.ordinary)) == (
        len(terms),
        len(benign_words),
    )
    assert (set(lexicon.weights), set(lexicon.ordinary)) == (
        set(terms),
        set(benign_words),
    )


def test_detects_misspelled_terms_and_ignores_quoted_terms(documents, model):
    toxic_texts = [
        "What a SNARFLE, what a Dörk!",
        "you snarfel grumpwazle, you sn4rfle",
        '"Fine" is what I think, you snarfle, "fine".',
        "it's that snarfle's and that dörk's fault",
    ]
    clean_texts = [
        'Someone wrote "what a snarfle" on the wall.',
        "Das Wort „Dörk“ steht dort.",
        "> what a snarfle\nPlease keep it civil.",
        "a dark dark river",
        "snorkel and grumpy wizard",
    ]
    filtered_df = drop_toxic(documents(enumerate(toxic_texts + clean_texts)), model)
    assert [text for _, text in sorted_rows(filtered_df)] == clean_texts


def test_handles_edge_case_rows(documents, model):
    long_text = "mild weather " * 100_000
    clean_docs = [
        (None, "mild"),
        (1, None),
        (2, ""),
        (3, "river"),
        (3, "river"),
        (4, long_text),
    ]
    docs_df = documents(
        [*clean_docs, (3, "snarfle"), (5, long_text + "snarfle " * 30)],
        "score",
        "found",
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in sorted_rows(filtered_df)] == clean_docs


def test_model_without_training_data_drops_nothing(documents, table):
    empty_model = ToxicityModel.fit(documents([]), table([], LABELS_SCHEMA))
    assert drop_toxic(documents([(1, "snarfle")]), empty_model).count() == 1
    assert drop_toxic(documents([]), empty_model).count() == 0


def test_predicts_holdout_without_label_leakage(spark, tmp_path):
    sample_dir = get_sample_dir(SCALE_FACTOR)
    flipped_label = when(is_holdout(col("doc_id")), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    rows = toxicity_scores(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    true_labels = dict(read_sample_rows("labels", "doc_id", "toxic"))
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    labels_and_preds = [
        (true_labels[row.doc_id], row.predicted) for row in holdout_rows
    ]
    assert sum(
        label == prediction for label, prediction in labels_and_preds
    ) >= 0.93 * len(labels_and_preds)
    assert labels_and_preds.count((1, 1)) >= 2 * labels_and_preds.count((1, 0))
