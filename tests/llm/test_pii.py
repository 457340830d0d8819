"""All addresses, numbers, names and keys in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import SCALE_FACTOR, read_sample_rows, sha256
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.pii.model import SpanClassifier, fit_label_model
from viewmart.llm.pii.redaction import find_pii_spans, redact_documents
from viewmart.llm.reports import personal_data


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(x, 10)) for x in luhn_terms) % 10 == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def untaught(documents):
    return SpanClassifier.fit(documents([]))


def test_base_spans_match_reference_regexes(documents):
    fragments = [
        *"..  --+@@_()a0😀\n",
        "25",
        "256",
        "1.2.",
        "007",
        "b.c",
        "+49 ",
        "4111 1111",
        "1" * 8,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4_000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000000000000001.2.3.4",
    ]
    docs_df = documents(enumerate(texts))
    spans_col = find_pii_spans(col("text"), SpanClassifier.fit(docs_df))
    spans_by_doc = dict(docs_df.select("doc_id", spans_col).collect())
    assert {
        pii_type for text in texts for pii_type, *_ in find_base_spans(text)
    } == set(BASE_PII_RULES)
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.base
        ] == find_base_spans(text), text


def test_label_model_recovers_labeler_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    polarities = np.array([1, 1, 1, -1])
    is_pii = rng.random(50_000) < 0.25
    is_correct = is_pii[:, None] == (polarities > 0)
    vote_rates = np.where(is_correct, [0.9, 0.5, 0.12, 0.6], [0.01, 0.05, 0.09, 0.08])
    votes = polarities * (rng.random(is_correct.shape) < vote_rates)
    ones = np.ones((len(is_pii), 1))
    accuracies, priors, posteriors = fit_label_model(ones, votes, ones[:, 0])
    assert accuracies == pytest.approx(
        np.average(is_correct, axis=0, weights=votes != 0), abs=0.02
    )
    assert priors == pytest.approx([0.25], abs=0.02)
    assert np.mean((posteriors > 0.5) == is_pii) > np.mean(
        (votes.sum(axis=1) > 0) == is_pii
    )


def test_classifier_redacts_additional_spans_without_false_positives(documents):
    redactions = {
        "We met Maria Schneider today.": "We met [NAME] today.",
        "ask Dr. Zorla Quenby first": "ask Dr. [NAME] first",
        "call (555) 010-2345 now": "call [NUMBER] now",
        "call +1 (555) 010-2345 now": "call [PHONE] now",
        "+1 (555) 010-2345 203.0.113.9": "[NUMBER] [IP]",
        "4111111111111111 4111111111111111": "[PAYMENT_CARD] [PAYMENT_CARD]",
        "ssn: 000-12-3456": "ssn: [NUMBER]",
        "write to anna [at] mail [dot] test": "write to [SPELLED_EMAIL]",
        "she lives at 12 Madeup Street.": "she lives at [ADDRESS].",
        "IBAN DE00 1234 0000 0000 0000 00": "IBAN [ACCOUNT]",
        'token = "made0up0for0this0test"': 'token = "[SECRET]"',
        "😀 x@y.test, 203.0.113.9 é 4111-1111-1111-1111": "😀 [EMAIL], [IP] é [CARD]",
        "x@203.0.113.9.test": "[EMAIL]",
    }
    non_pii_texts = [
        "the General Public License of Saint Peter Hospital",
        "order 5550102345 of 2021-01-06",
        "commit 0a1b2c3d4e5f6a7b8c9d",
        "4111 1111 1111 1112 and 256.1.1.1",
        "Blue Harbour is calm",
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    docs_df = documents(enumerate(expected))
    redacted_df = redact_documents(docs_df, SpanClassifier.fit(docs_df))
    assert [text for _, text in sorted_rows(redacted_df)] == list(expected.values())


def test_handles_edge_case_rows(documents, untaught):
    docs = [(None, "x@y.test"), (1, None), (2, ""), (3, "x@y.test"), (3, "x@y.test")]
    docs += [(4, "7" * 300_000), (5, "a" * 300_000 + "@"), (6, "é x@y.test " * 10_000)]
    docs += [(7, "x@y" + ".z" * 100_000), (8, "1 " * 100_000), (9, "Ab " * 30_000)]
    docs_df = documents(docs, "candidate", "count")
    redacted_df = redact_documents(docs_df, SpanClassifier.fit(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert [row[:2] for row in sorted_rows(redacted_df)] == [
        (doc_id, text and re.sub(r"x@\S+", "[EMAIL]", text)) for doc_id, text in docs
    ]
    assert redact_documents(documents([]), untaught).collect() == []


def test_report_on_sample_corpus(spark):
    report = {
        row.doc_id: row
        for row in personal_data(spark, get_sample_dir(SCALE_FACTOR)).collect()
    }
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        spans = find_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in BASE_PII_RULES
        ]
        assert report[doc_id][1:6] == (*counts, sha256(serialized_spans))
        assert report[doc_id].spans.startswith(serialized_spans)
        assert re.search("[0-9]", text) or not report[doc_id].spans
