import re
import textwrap

from tests.llm.samples import SCALE_FACTOR, read_sample_rows
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.licenses import scan
from viewmart.llm.licenses.knowledge import FALLBACK_RULE, RULES, SENTENCE_PATTERNS
from viewmart.llm.licenses.scan import scan_licenses
from viewmart.llm.reports import document_licenses

# Abridged sentences from public license texts; the copyright holder is fictional.
COPYRIGHT = "Copyright (c) 2020 Made Up Ltd. All rights reserved."
BSD_SENTENCES = [
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " to deal in it, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU_NOTICE_TEMPLATE = (
    "This is free software; you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation; either version {} of the"
    " License, or (at your option) any later version."
)


def format_block_comment(*sentences):
    return textwrap.fill(
        " ".join(sentences), 50, initial_indent="/* ", subsequent_indent=" * "
    )


def test_detects_licenses_from_sentence_sequences(documents):
    expected = {
        format_block_comment(COPYRIGHT, *BSD_SENTENCES): ["BSD-3-Clause"],
        format_block_comment(*BSD_SENTENCES[:3]): ["BSD-2-Clause"],
        format_block_comment(*BSD_SENTENCES[:3], *BSD_SENTENCES): [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        format_block_comment(
            *BSD_SENTENCES[:2], "The weather is mild.", BSD_SENTENCES[2]
        ): ["BSD-2-Clause"],
        format_block_comment(
            *BSD_SENTENCES[:2], "This licence forbids military use.", BSD_SENTENCES[2]
        ): [],
        format_block_comment(*reversed(BSD_SENTENCES)): [],
        format_block_comment(*MIT): ["MIT"],
        format_block_comment(MIT[0], MIT[2]): ["MIT-0"],
        format_block_comment(MIT[0]): [],
        format_block_comment(GNU_NOTICE_TEMPLATE.format("General", "2")): [
            "GPL-2.0-or-later"
        ],
        format_block_comment(GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1")): [
            "LGPL-2.1-or-later"
        ],
        "Released under the AGPLv3.": ["AGPL-3.0-only"],
        "This is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL-2.0"
        ],
        "Available under a Creative Commons Attribution-ShareAlike 3.0 Licence.": [
            "CC-BY-SA-3.0"
        ],
        "Licensed under CC BY-NC-SA": ["CC-BY-NC-SA"],
        "This is not licensed under the MIT License. We like the Apache License 2.0.": [],
        COPYRIGHT: ["All-Rights-Reserved"],
    }
    results = sorted_rows(scan_licenses(documents(enumerate(expected))))
    assert dict(zip(expected, (row[2] for row in results))) == expected


def test_prefilter_does_not_change_results(documents, monkeypatch):
    verbs = [
        "Released",
        "Distributed",
        "Available",
        "Published",
        "Provided",
        "Modify\nit",
    ]
    separators = [" ", "\n", "\t ", "\r\n * ", "\n# "]
    expected = {
        f"{verb}{sep}under MIT.": ["MIT"] for verb in verbs for sep in separators
    } | {
        "Available under Apache 2.0.": ["Apache-2.0"],
        "Published under the MIT terms.": ["MIT"],
        "Provided under BSD 3-Clause.": ["BSD-3-Clause"],
        "Governed by the new BSD terms.": ["BSD-3-Clause"],
        "Available under CC\nZero.": ["CC0-1.0"],
        "This file is subject to the terms of the MPL 2.0.": ["MPL-2.0"],
        "Released by its authors under MIT.": ["MIT"],
        format_block_comment(*BSD_SENTENCES).replace("permission", "consent"): [
            "BSD-3-Clause"
        ],
        format_block_comment(
            *BSD_SENTENCES[:2], "Tea is available sooner or later.", BSD_SENTENCES[2]
        ): ["BSD-2-Clause"],
        "Licensed under GPL v3. Sooner or later it rains.": ["GPL-3.0-only"],
        "Published by MIT Press.": [],
    }
    docs_df = documents(enumerate(expected))
    results = sorted_rows(scan_licenses(docs_df))
    assert dict(zip(expected, (row[2] for row in results))) == expected
    monkeypatch.setattr(scan, "_is_worth_a_look", lambda text: text.isNotNull())
    assert sorted_rows(scan_licenses(docs_df)) == results


def test_handles_edge_case_rows(documents):
    dual_license_text = (
        "Released under the MIT License. "
        + "Word word. " * 100_000
        + "Licensed under GPL v3"
    )
    docs = [
        (None, COPYRIGHT),
        (1, None),
        (2, ""),
        (3, "A licence."),
        (3, "A licence."),
        (4, dual_license_text),
    ]
    assert sorted_rows(scan_licenses(documents(docs, "sentences", "matched"))) == [
        (
            None,
            ["copyright", "rights-reserved"],
            ["All-Rights-Reserved"],
            "proprietary",
        ),
        (1, [], [], None),
        (2, [], [], None),
        (3, ["unknown"], [], None),
        (3, ["unknown"], [], None),
        (4, ["mit-named", "gpl-3.0"], ["GPL-3.0-only", "MIT"], "copyleft"),
    ]
    assert scan_licenses(documents([])).collect() == []


def test_rules_reference_only_defined_sentence_patterns():
    for rule in (*RULES, FALLBACK_RULE):
        assert set(rule.sentences.replace("?", "").split()) <= set(SENTENCE_PATTERNS)


def test_report_on_sample_corpus(spark):
    notices = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0-only": "licensed under the gnu general public license version 3",
        "MIT": "released under the mit license",
    }
    report_df = document_licenses(spark, get_sample_dir(SCALE_FACTOR))
    licenses_by_doc = dict(report_df.select("doc_id", "licenses").collect())
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        normalized_text = re.sub(r"\W+", " ", text.lower())
        fallback_license = "All-Rights-Reserved" * (
            "all rights reserved" in normalized_text
        )
        matched_licenses = ",".join(
            name for name, notice in notices.items() if notice in normalized_text
        )
        assert licenses_by_doc[doc_id] == (matched_licenses or fallback_license)
    assert set(notices) < set(licenses_by_doc.values())
